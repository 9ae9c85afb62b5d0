"""Structured Streaming versions of the ingest job and the running reports.

Every query reads the action log as a file stream with the log's explicit
schema and keeps its progress and state in a checkpoint folder, so a stopped
query resumes where it left off. Results land in Parquet tables through
``foreachBatch`` functions that are idempotent per batch id: a batch replayed
after a failure rewrites exactly what it wrote before.
"""
