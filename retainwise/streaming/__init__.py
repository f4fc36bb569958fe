"""Incremental versions of two history tables, kept current by Structured Streaming.

Orders and order lines land as Parquet files in a folder. A streaming query
reads new files per micro-batch, folds them into Spark's state store and
appends the rows whose aggregate changed to a change table. The current
table is the latest row per key of that change table. Progress lives in a
checkpoint folder, so a query stopped at any point resumes where it left off
and never counts a file twice.
"""
