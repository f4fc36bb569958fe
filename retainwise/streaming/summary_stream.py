"""The per-person delivered order summary, kept current from a stream of order files.

The stream reads order files from a landing folder in arrival order. Copies
of an order (equal order ids are copies) may arrive in any batch, and orders
may arrive out of time order; neither may change the summary. So the query
de-duplicates delivered orders by order id in the state store (no watermark:
a copy can come arbitrarily late) and folds each new order into a summary
per account (customer_id): order count, first and last delivery date, and
the set of delivery months.

Each batch then writes the persons it changed. The accounts in the batch name
them, and the current rows of all their accounts are combined: every order
belongs to exactly one account, so sums, minima, maxima and the union of month
sets per person equal the summary over the person's orders. Accounts that the
account table doesn't hold yet wait in a small table of their own; batches after
the account's arrival write its person. The month set per account is bounded by
the number of calendar months in the data, so state stays small however many
orders an account has.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.config import DEFAULT_PARAMS, DecisionParams
from retainwise.plans.decisions import output_root
from retainwise.sources.raw import SHOP_ORDERS_SCHEMA, ddl, read_table
from retainwise.sources.store import run_key
from retainwise.streaming.changelog import append_batch, compact_if_due, last_batch_id, latest_rows, stream_folders
from retainwise.streaming.state import use_scalable_state_store

PERSON = "customer_unique_id"
ACCOUNT = "customer_id"
SUMMARY_COLUMNS = (PERSON, "num_orders", "first_order_date", "last_order_date", "active_months")
ACCOUNT_COLUMNS = (ACCOUNT, "num_orders", "first_order_date", "last_order_date", "months")
ACCOUNT_SCHEMA = (
    "customer_id string, num_orders bigint, first_order_date date, "
    "last_order_date date, months array<date>"
)
SUMMARY_SCHEMA = (
    "customer_unique_id string, num_orders bigint, first_order_date date, last_order_date date, active_months bigint"
)
COMPACT_EVERY = 64


def order_stream(spark: SparkSession, folder: str, glob: str = "shop_orders*.parquet", max_files: int | None = None) -> DataFrame:
    """Order files arriving in `folder` (single files or folders of part files matching `glob`), read with the declared schema."""
    reader = spark.readStream.schema(ddl(SHOP_ORDERS_SCHEMA))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{glob}")


def account_updates(orders: DataFrame, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    """Streaming per-account summary; in update mode each batch emits the accounts it changed."""
    delivered = (
        orders.where(F.col("order_status") == params.status)
        .select("order_id", ACCOUNT, F.to_date("order_delivered_customer_date").alias("order_date"))
        .dropDuplicates(["order_id"])
    )
    return delivered.groupBy(ACCOUNT).agg(
        F.count(F.lit(1)).alias("num_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.collect_set(F.trunc("order_date", "month")).alias("months"),
    )


def persons_table(table: str) -> str:
    """The table of person rows kept beside the per-account table."""
    return f"{table.rstrip('/')}-persons"


def write_batch(
    spark: SparkSession,
    table: str,
    accounts: DataFrame,
    columns: tuple[str, ...],
    schema: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing the accounts that a batch changed, then the new rows of their persons.

    `combine` makes the persons' rows from those of their accounts, given the person of each account.
    """
    people = accounts.select(ACCOUNT, PERSON)
    waiting = f"{table.rstrip('/')}-waiting"

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = spark.read.schema(schema).parquet(append_batch(table)(batch, batch_id)).select(ACCOUNT)
        try:
            touched = changed.unionByName(spark.read.parquet(waiting).select(ACCOUNT))
        except AnalysisException:  # no account has had to wait yet
            touched = changed
        persons = people.join(touched, ACCOUNT, "left_semi").select(PERSON).distinct()
        theirs = people.join(persons, PERSON, "left_semi")
        rows = latest_rows(spark, table, (ACCOUNT,), columns, schema).join(theirs.select(ACCOUNT), ACCOUNT, "left_semi")
        append_batch(persons_table(table))(combine(rows, theirs), batch_id)
        append_batch(waiting)(changed.join(people, ACCOUNT, "left_anti"), batch_id)

    return write


def run_summary_stream(
    spark: SparkSession,
    orders_folder: str,
    table: str,
    checkpoint: str,
    accounts: DataFrame,
    *,
    glob: str = "shop_orders*.parquet",
    max_files: int | None = None,
    params: DecisionParams = DEFAULT_PARAMS,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Process every order file not yet seen by `checkpoint`, then stop.

    Every `compact_every` batches the current tables of accounts and persons are
    written as snapshots, so reads stay proportional to the table, not its history.
    """
    use_scalable_state_store(spark)
    query = (
        account_updates(order_stream(spark, orders_folder, glob, max_files), params)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch(spark, table, accounts, ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, by_person))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = last_batch_id(query)
    compact_if_due(spark, table, (ACCOUNT,), ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, last, compact_every)
    compact_if_due(spark, persons_table(table), (PERSON,), SUMMARY_COLUMNS, SUMMARY_SCHEMA, last, compact_every)


def current_accounts(spark: SparkSession, table: str) -> DataFrame:
    """The per-account summary as of the last completed batch."""
    return latest_rows(spark, table, (ACCOUNT,), ACCOUNT_COLUMNS, ACCOUNT_SCHEMA)


def current_summary(spark: SparkSession, table: str) -> DataFrame:
    """The per-person summary as of the last completed batch."""
    return latest_rows(spark, persons_table(table), (PERSON,), SUMMARY_COLUMNS, SUMMARY_SCHEMA)


def by_person(per_account: DataFrame, people: DataFrame) -> DataFrame:
    """The per-account rows combined per person; `people` has the person of each account.

    Each account's month set is exploded, with the account's order count on
    its first month row only, then pre-aggregated per (person, month) and
    aggregated per person: the same two-level shape as the batch summary. A
    person with many accounts or a long history is pre-combined on the map
    side rather than gathered into one task. Accounts without delivered
    orders and orders without an account drop, as in the batch summary.
    """
    rows = per_account.join(people, ACCOUNT).select(
        PERSON, "num_orders", "first_order_date", "last_order_date", F.posexplode_outer("months").alias("_pos", "month")
    )
    # An account with no dated order has no months and gives one row with a NULL position.
    once = F.col("_pos").isNull() | (F.col("_pos") == 0)
    by_month = rows.groupBy(PERSON, "month").agg(
        F.sum(F.when(once, F.col("num_orders"))).alias("n"),
        F.min("first_order_date").alias("first_d"),
        F.max("last_order_date").alias("last_d"),
    )
    return by_month.groupBy(PERSON).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("num_orders"),
        F.min("first_d").alias("first_order_date"),
        F.max("last_d").alias("last_order_date"),
        F.count("month").cast("long").alias("active_months"),
    )


def customer_summary_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order files at `location` into the summary and return its current state.

    Progress and the change tables live under the output root, keyed by the
    location, so calling this again picks up only files that arrived since.
    """
    table, checkpoint = stream_folders(output_root(spark), run_key(location, "customer_summary_by_person"))
    run_summary_stream(spark, location, table, checkpoint, read_table(spark, location, "buyer_accounts"))
    return current_summary(spark, table)
