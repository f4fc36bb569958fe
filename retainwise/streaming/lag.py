"""Whether the summaries that streaming jobs keep are current, from the jobs' own records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.sources.raw import read_table


def summary_lag(files: DataFrame, batches: DataFrame) -> DataFrame:
    """Per job: batches not yet written, files that no written batch holds, and since when they wait.

    Files are counted per job and batch before the join, so files without a
    batch, or one large batch, come to it as one row.
    """
    batches = batches.distinct()
    written = batches.where(F.col("written_at").isNotNull()).select("batch_id").distinct()
    per_batch = files.distinct().groupBy("job_name", "batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("since")
    )
    held = per_batch.join(written.withColumn("held", F.lit(True)), "batch_id", "left")
    pending = F.col("held").isNull()
    of_files = held.select(
        "job_name",
        F.lit(0).cast("long").alias("behind"),
        F.when(pending, F.col("n")).otherwise(0).alias("pending"),
        F.when(pending, F.col("since")).alias("since"),
    )
    of_batches = batches.select(
        "job_name",
        F.col("written_at").isNull().cast("long").alias("behind"),
        F.lit(0).cast("long").alias("pending"),
        F.lit(None).cast("timestamp_ntz").alias("since"),
    )
    jobs = of_files.unionByName(of_batches).groupBy("job_name").agg(
        F.sum("behind").alias("batches_behind"), F.sum("pending").alias("files_pending"), F.min("since").alias("waiting_since")
    )
    return jobs.select("*", ((F.col("batches_behind") == 0) & (F.col("files_pending") == 0)).alias("is_current"))


def stream_summary_lag(spark: SparkSession, location: str) -> DataFrame:
    """Batches behind and files pending of every streaming job recorded at `location`."""
    return summary_lag(read_table(spark, location, "stream_files"), read_table(spark, location, "stream_batches"))
