"""Micro-batch output as a change table, with periodic snapshots of the current table.

Each micro-batch of an update-mode aggregation carries the new value of every
key whose aggregate changed. `append_batch` writes those rows to a new folder
`batch_id=<id>/attempt=<random>`, so nothing is ever replaced. A batch that
Spark replays after a failure recomputes the same rows from the same state
version and offsets, so a second attempt of a batch holds the same value per
key as the first, and reading every attempt gives the same current table.

`latest_rows` reads the current table back: for every key, the row of the
highest batch id, found by one shuffle-aggregate over the key. Without help
that read grows with every batch ever written, so `compact` writes the
current table as of one batch as a snapshot and appends a record of it to a
log. Later reads take the newest snapshot plus only the batches after it,
which the partition filter on `batch_id` prunes at the file listing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ID = "batch_id"
ATTEMPT = "attempt"


def append_batch(sink: str) -> Callable[[DataFrame, int], str]:
    """A foreachBatch function writing each micro-batch attempt to its own new folder of `sink`, which it returns."""

    def write(batch: DataFrame, batch_id: int) -> str:
        path = f"{sink}/{BATCH_ID}={batch_id}/{ATTEMPT}=a{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(path)
        return path

    return write


def snapshot_folders(sink: str) -> tuple[str, str]:
    """The (snapshot tables, snapshot log) folders kept beside change table `sink`."""
    base = sink.rstrip("/")
    return f"{base}-snapshots", f"{base}-snapshot-log"


def latest_snapshot(spark: SparkSession, sink: str) -> tuple[int, str] | None:
    """(batch id, path) of the newest snapshot of `sink`, read from its log (one row), or None."""
    _, log = snapshot_folders(sink)
    try:
        records = spark.read.schema(f"{BATCH_ID} bigint, path string").json(log)
        rows = records.orderBy(F.col(BATCH_ID).desc(), F.col("path").desc()).take(1)
    except AnalysisException:
        return None
    return (rows[0][BATCH_ID], rows[0]["path"]) if rows else None


def latest_rows(
    spark: SparkSession,
    sink: str,
    key: Sequence[str],
    columns: Sequence[str],
    schema: str,
    upto: int | None = None,
    use_snapshots: bool = True,
) -> DataFrame:
    """The current table: per key, the values written by the highest batch id.

    Starts from the newest snapshot, if any (and `use_snapshots`), and reads
    only the batches after it. `upto` limits the read to batches up to that
    id. `schema` is the DDL of the result, used for an empty result when no
    batch has been written.
    """
    try:
        changes = spark.read.parquet(sink)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [c for c in columns if c not in key]
    rows = changes.select(*columns, F.col(BATCH_ID).cast("long").alias(BATCH_ID))
    snap = latest_snapshot(spark, sink) if use_snapshots else None
    if snap is not None and (upto is None or snap[0] <= upto):
        snap_batch, snap_path = snap
        rows = rows.where(F.col(BATCH_ID) > snap_batch).unionByName(
            spark.read.parquet(snap_path).select(*columns, F.lit(snap_batch).cast("long").alias(BATCH_ID))
        )
    if upto is not None:
        rows = rows.where(F.col(BATCH_ID) <= upto)
    newest = F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v")
    return rows.groupBy(*key).agg(newest).select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(
    spark: SparkSession, sink: str, key: Sequence[str], columns: Sequence[str], schema: str, upto: int
) -> str:
    """Write the current table as of batch `upto` as a new snapshot and log it; returns its path.

    The snapshot goes to a new folder and the log only gains a record, so a
    compaction that fails part-way leaves the earlier snapshot in charge.
    """
    tables, log = snapshot_folders(sink)
    path = f"{tables}/upto-{upto}-{uuid.uuid4().hex[:12]}"
    latest_rows(spark, sink, key, columns, schema, upto=upto).write.mode("errorifexists").parquet(path)
    record = spark.range(1).select(F.lit(upto).cast("long").alias(BATCH_ID), F.lit(path).alias("path"))
    record.write.mode("append").json(log)
    return path


def compact_if_due(
    spark: SparkSession,
    sink: str,
    key: Sequence[str],
    columns: Sequence[str],
    schema: str,
    last_batch: int | None,
    every: int,
) -> str | None:
    """Snapshot the table when `every` or more batches were written since the last snapshot."""
    if last_batch is None or every <= 0:
        return None
    snap = latest_snapshot(spark, sink)
    since = last_batch + 1 if snap is None else last_batch - snap[0]
    if since < every:
        return None
    return compact(spark, sink, key, columns, schema, last_batch)


def last_batch_id(query) -> int | None:
    """The id of the last micro-batch a finished query ran, or None if it ran none."""
    progress = query.lastProgress
    if not progress:
        return None
    return int(progress["batchId"])


# Names the change-table layout in the stream folders, so a table written in
# another layout is never mixed with this one (nor its checkpoint resumed).
CHANGE_TABLE_LAYOUT = "attempt-folders"


def stream_folders(root: str, name: str) -> tuple[str, str]:
    """The (change table, checkpoint) folders of stream `name` under `root`."""
    base = f"{root.rstrip('/')}/streams/{CHANGE_TABLE_LAYOUT}/{name}"
    return f"{base}/table", f"{base}/checkpoint"
