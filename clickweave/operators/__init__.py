"""DataFrame-to-DataFrame building blocks of the reports.

Most operators take ``by``: extra grouping columns (``("task_id",)`` when one
plan serves many tasks at once). With ``by=()`` they describe one cohort.
"""
