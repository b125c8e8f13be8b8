"""Structured Streaming jobs that ingest Parquet files from landing directories.

Each job returns its running query and stores its checkpoint alongside its output tables, so it can
be stopped and restarted at any time. Micro-batches are idempotent when replayed after a failure.
"""
