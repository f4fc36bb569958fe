"""Per-order value and freight totals, kept current from a stream of order-line files.

Every line counts, repeated identical lines included, exactly as in the batch
totals, so the query is a plain streaming sum per order id over exact
decimals; each batch emits the orders whose totals changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.plans.decisions import output_root
from retainwise.sources.raw import ORDER_LINES_SCHEMA, ddl
from retainwise.sources.store import run_key
from retainwise.streaming.changelog import append_batch, compact_if_due, last_batch_id, latest_rows, stream_folders
from retainwise.streaming.state import use_scalable_state_store

TOTALS_SCHEMA = "order_id string, order_value double, order_freight double"
EXACT_COLUMNS = ("order_id", "value_dec", "freight_dec")
EXACT_SCHEMA = "order_id string, value_dec decimal(22,2), freight_dec decimal(22,2)"
COMPACT_EVERY = 64


def line_stream(spark: SparkSession, folder: str, glob: str = "order_lines*.parquet", max_files: int | None = None) -> DataFrame:
    """Order-line files arriving in `folder` (single files or folders of part files matching `glob`), read with the declared schema."""
    reader = spark.readStream.schema(ddl(ORDER_LINES_SCHEMA))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def totals_updates(lines: DataFrame) -> DataFrame:
    """Streaming exact sums of price and freight per order id."""
    return lines.groupBy("order_id").agg(
        F.sum("price").alias("value_dec"), F.sum("freight_value").alias("freight_dec")
    )


def run_totals_stream(
    spark: SparkSession,
    lines_folder: str,
    table: str,
    checkpoint: str,
    *,
    glob: str = "order_lines*.parquet",
    max_files: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Process every line file not yet seen by `checkpoint`, then stop.

    Every `compact_every` batches the current totals are written as a
    snapshot, so reads of them stay proportional to the table, not its history.
    """
    use_scalable_state_store(spark)
    query = (
        totals_updates(line_stream(spark, lines_folder, glob, max_files))
        .writeStream.outputMode("update")
        .foreachBatch(append_batch(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact_if_due(spark, table, ("order_id",), EXACT_COLUMNS, EXACT_SCHEMA, last_batch_id(query), compact_every)


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """The totals as of the last completed batch, as doubles."""
    exact = latest_rows(spark, table, ("order_id",), EXACT_COLUMNS, EXACT_SCHEMA)
    return exact.select(
        "order_id",
        F.col("value_dec").cast("double").alias("order_value"),
        F.col("freight_dec").cast("double").alias("order_freight"),
    )


def order_totals_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order-line files at `location` into the totals and return their current state."""
    table, checkpoint = stream_folders(output_root(spark), run_key(location, "order_totals"))
    run_totals_stream(spark, location, table, checkpoint)
    return current_totals(spark, table)
