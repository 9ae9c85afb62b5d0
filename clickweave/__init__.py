"""Clickstream session analytics on Apache Spark.

The package turns an e-commerce action log, a user dimension and a table of
analysis tasks into session and category reports. Every step is a DataFrame
transformation built from Spark's built-in expressions, so Catalyst can push
filters into the scans, prune columns and plan the shuffles.

Layout:

* ``sources``   - typed readers for the raw tables.
* ``functions`` - column expressions (time parsing, buckets, task JSON, draws).
* ``operators`` - DataFrame-to-DataFrame building blocks of the reports.
* ``plans``     - end-to-end jobs and named reports over a data folder.
* ``sinks``     - idempotent table writers.
* ``streaming`` - Structured Streaming versions of the incremental reports.
"""

__all__ = ["session"]
