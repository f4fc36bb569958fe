"""Customers who fell silent for longer than the churn limit, kept current from a stream of order files.

The stream keeps the set of delivery days of each account, so copies of an
order change nothing, and a late order splits or ends a silence wherever it
falls. The days of an account are bounded by the calendar, however many orders
it has.

Each batch writes the persons it changed: for each of their delivery days that
begins a long silence, the day they came back. A person's last day stays without
one. Whether that last silence is long depends on the latest delivery of all
customers, which moves with every batch; so the table is read against that date,
and a batch need not write again all customers who did nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.config import DEFAULT_PARAMS, DecisionParams
from retainwise.operators.history import PERSON
from retainwise.plans.decisions import output_root
from retainwise.sources.raw import read_table
from retainwise.sources.store import run_key
from retainwise.streaming.changelog import compact_if_due, last_batch_id, latest_rows, stream_folders
from retainwise.streaming.state import use_scalable_state_store
from retainwise.streaming.summary_stream import ACCOUNT, COMPACT_EVERY, order_stream, persons_table, write_batch

ACCOUNT_COLUMNS = (ACCOUNT, "last_day", "days")
ACCOUNT_SCHEMA = "customer_id string, last_day date, days array<date>"
PERSON_COLUMNS = (PERSON, "silences")
PERSON_SCHEMA = "customer_unique_id string, silences array<struct<silent_since:date,returned_on:date>>"


def delivery_days(orders: DataFrame, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    """Streaming delivery days per account; in update mode each batch emits the accounts it saw."""
    delivered = orders.where(F.col("order_status") == params.status)
    day = F.to_date("order_delivered_customer_date")
    return delivered.groupBy(ACCOUNT).agg(F.max(day).alias("last_day"), F.collect_set(day).alias("days"))


def person_silences(accounts: DataFrame, people: DataFrame, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    """Per person: the long silences that ended, and the one since the last delivery day.

    Days are made distinct per person before they are gathered, so a person with
    very many accounts still comes to a task as at most one row per calendar day.
    """
    days = accounts.join(people, ACCOUNT).select(PERSON, F.explode_outer("days").alias("day")).distinct()
    days = days.groupBy(PERSON).agg(F.sort_array(F.collect_set("day")).alias("days"))
    spans = F.transform("days", lambda day, i: F.struct(day.alias("silent_since"), F.get("days", i + 1).alias("returned_on")))
    long = F.filter(spans, lambda s: s["returned_on"].isNull() | (F.datediff(s["returned_on"], s["silent_since"]) > params.churn_days))
    return days.select(PERSON, long.alias("silences"))


def run_silence_stream(
    spark: SparkSession,
    orders_folder: str,
    table: str,
    checkpoint: str,
    accounts: DataFrame,
    *,
    max_files: int | None = None,
    params: DecisionParams = DEFAULT_PARAMS,
    compact_every: int = COMPACT_EVERY,
) -> None:
    """Process every order file not yet seen by `checkpoint`, then stop."""
    use_scalable_state_store(spark)
    combine = lambda rows, people: person_silences(rows, people, params)
    query = (
        delivery_days(order_stream(spark, orders_folder, max_files=max_files), params)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch(spark, table, accounts, ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, combine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = last_batch_id(query)
    compact_if_due(spark, table, (ACCOUNT,), ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, last, compact_every)
    compact_if_due(spark, persons_table(table), (PERSON,), PERSON_COLUMNS, PERSON_SCHEMA, last, compact_every)


def current_silences(spark: SparkSession, table: str, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per silence of more than the churn limit, as of the last completed batch."""
    accounts = latest_rows(spark, table, (ACCOUNT,), ACCOUNT_COLUMNS, ACCOUNT_SCHEMA)
    latest = accounts.agg(F.max("last_day")).scalar()
    persons = latest_rows(spark, persons_table(table), (PERSON,), PERSON_COLUMNS, PERSON_SCHEMA)
    silences = persons.select(PERSON, F.inline("silences"))
    days = F.datediff(F.coalesce("returned_on", latest), F.col("silent_since"))
    return silences.select("*", days.alias("days_silent")).where(F.col("days_silent") > params.churn_days)


def silent_customers_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the order files at `location` and return who fell silent, and who of them came back."""
    table, checkpoint = stream_folders(output_root(spark), run_key(location, "silences_by_person"))
    run_silence_stream(spark, location, table, checkpoint, read_table(spark, location, "buyer_accounts"))
    return current_silences(spark, table)
