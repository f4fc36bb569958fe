"""Customer history: delivered orders, per-person facts, churn labels, the order spine.

A person is `buyer_accounts.customer_unique_id`; one person may own many
accounts (`customer_id`), and every order names one account. Repeated export
rows are exact copies, so delivered orders are de-duplicated once, early, on
the few columns the history needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainwise.config import CUSTOMER_ONE_TIME, CUSTOMER_REPEAT, DEFAULT_PARAMS, DecisionParams
from retainwise.functions.expressions import exact_mean, freight_band, recency_band

PERSON = "customer_unique_id"


def delivered_orders(orders: DataFrame, params: DecisionParams) -> DataFrame:
    """Distinct raw rows whose status equals the delivered status exactly."""
    return orders.where(F.col("order_status") == params.status).distinct()


def delivered_keys(orders: DataFrame, params: DecisionParams) -> DataFrame:
    """order_id, customer_id and delivery date of each distinct delivered order.

    The status filter and the projection reach the Parquet scan; the
    de-duplication is a map-side combined aggregate, so even one row copied
    into a third of the table costs one partial-aggregate entry per task.
    """
    return (
        orders.where(F.col("order_status") == params.status)
        .select(
            "order_id",
            "customer_id",
            F.to_date("order_delivered_customer_date").alias("order_date"),
        )
        .distinct()
    )


def orders_with_person(delivered: DataFrame, accounts: DataFrame) -> DataFrame:
    """Delivered orders joined to their account's person; orders without an account drop."""
    people = accounts.select("customer_id", PERSON)
    return delivered.join(people, "customer_id").select("order_id", PERSON, "order_date")


def customer_order_summary(orders_person: DataFrame) -> DataFrame:
    """Per person: delivered order count, first and last dates, active months.

    Order ids are unique among delivered rows (copies are removed and equal ids
    are copies), so counting rows counts distinct orders. Months are counted by
    a first aggregate on (person, month), pre-combined on the map side, so a
    person with a huge history never lands whole in one task.
    """
    by_month = orders_person.groupBy(PERSON, F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("order_date").alias("first_d"),
        F.max("order_date").alias("last_d"),
    )
    return by_month.groupBy(PERSON).agg(
        F.sum("n").alias("num_orders"),
        F.min("first_d").alias("first_order_date"),
        F.max("last_d").alias("last_order_date"),
        F.count("month").alias("active_months"),
    )


def latest_delivery(delivered: DataFrame):
    """Scalar subquery: the latest non-null delivery date over all delivered orders."""
    return delivered.agg(F.max("order_date")).scalar()


def customer_facts(summary: DataFrame, delivered: DataFrame) -> DataFrame:
    """Persons with a dated order and their recency against the data's latest delivery."""
    return summary.where(F.col("last_order_date").isNotNull()).select(
        PERSON,
        "num_orders",
        "first_order_date",
        "last_order_date",
        F.datediff(latest_delivery(delivered), F.col("last_order_date")).alias("recency_days"),
    )


def recency_buckets(facts: DataFrame, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    return facts.select(
        PERSON, "num_orders", "recency_days", recency_band(F.col("recency_days"), params).alias("recency_bucket")
    )


def churn_labels(facts: DataFrame, params: DecisionParams) -> DataFrame:
    """Churned after more than `churn_days` silent days; one-time versus repeat buyer."""
    return facts.select(
        PERSON,
        "num_orders",
        "recency_days",
        F.when(F.col("recency_days") > params.churn_days, 1).otherwise(0).alias("churn_flag"),
        F.when(F.col("num_orders") == 1, F.lit(CUSTOMER_ONE_TIME))
        .otherwise(F.lit(CUSTOMER_REPEAT))
        .alias("customer_type"),
    )


def order_totals_exact(lines: DataFrame) -> DataFrame:
    """Per order id: exact decimal sums of item price and freight (every line counts)."""
    return lines.groupBy("order_id").agg(
        F.sum("price").alias("value_dec"), F.sum("freight_value").alias("freight_dec")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    return order_totals_exact(lines).select(
        "order_id",
        F.col("value_dec").cast("double").alias("order_value"),
        F.col("freight_dec").cast("double").alias("order_freight"),
    )


HOT_SHARE_DIVISOR = 1000


def attach_labels(orders: DataFrame, labels: DataFrame, hot_divisor: int = HOT_SHARE_DIVISOR) -> DataFrame:
    """Add each person's churn flag and customer type to order-level rows.

    A plain join on the person would send all orders of a reseller holding a
    third of the data to one task. The summary already counts every person's
    orders, so the join is split: persons holding more than 1/`hot_divisor`
    of all orders (at most `hot_divisor` of them, so the table's size is
    bounded) are broadcast to the order rows; all other persons join through
    an ordinary shuffle, where no single key is large.
    """
    total = labels.agg(F.sum("num_orders")).scalar()
    is_hot = F.col("num_orders") * F.lit(hot_divisor) > total
    wanted = [PERSON, "churn_flag", "customer_type"]
    hot = labels.where(is_hot).select(*wanted)
    cold = labels.where(~is_hot).select(*wanted)
    hot_rows = orders.join(F.broadcast(hot), PERSON)
    cold_rows = orders.join(F.broadcast(hot.select(PERSON)), PERSON, "left_anti").join(cold, PERSON)
    return hot_rows.unionByName(cold_rows)


def spine_base(orders_person: DataFrame, totals: DataFrame, labels: DataFrame) -> DataFrame:
    """Delivered, itemised orders of dated customers with exact money and labels.

    Columns: order_id, order_date, customer_unique_id, value_dec, freight_dec,
    churn_flag, customer_type. This is the stage later work reuses; it keeps
    decimal money so every later mean is exact.
    """
    itemised = orders_person.join(totals, "order_id")
    return attach_labels(itemised, labels).select(
        "order_id", "order_date", PERSON, "value_dec", "freight_dec", "churn_flag", "customer_type"
    )


#: Stands for the day of undated orders: after every date.
NO_DAY = 2**31 - 1


def order_spine(spine: DataFrame) -> DataFrame:
    """The spine with `order_sequence`: 1, 2, ... per person by date (NULLs last), then order id.

    Orders are numbered within the person's day, and the orders of that person's
    earlier days are added. The second part has at most one row per person and
    calendar day, so a person holding a large share of all orders is spread over
    as many tasks as there are days.
    """
    rows = spine.withColumn("_day", F.coalesce(F.unix_date("order_date"), F.lit(NO_DAY)))
    by_day = Window.partitionBy(PERSON).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(PERSON, "_day").agg(F.count(F.lit(1)).alias("_n")).select(
        PERSON, "_day", F.coalesce(F.sum("_n").over(by_day), F.lit(0)).alias("_before")
    )
    in_day = F.row_number().over(Window.partitionBy(PERSON, "_day").orderBy("order_id"))
    ranked = rows.withColumn("_in_day", in_day).join(before, [PERSON, "_day"]).withColumn("order_sequence", F.col("_before") + F.col("_in_day"))
    return ranked.select(
        "order_id",
        F.col("order_date").alias("order_delivered_customer_date"),
        F.col("value_dec").cast("double").alias("order_value"),
        F.col("freight_dec").cast("double").alias("order_freight"),
        PERSON,
        "churn_flag",
        "customer_type",
        "order_sequence",
    )


def avg_order_value(spine: DataFrame) -> DataFrame:
    """Mean order value per customer type over spine orders."""
    return spine.groupBy("customer_type").agg(
        exact_mean(F.sum("value_dec"), F.count(F.lit(1))).alias("avg_order_value")
    )


def second_orders(spine: DataFrame) -> DataFrame:
    """Each person's second spine order (ascending date, NULLs last, then order id).

    A row-number filter at 2: Spark applies the limit per task before the
    shuffle, so at most two rows per person and task are exchanged.
    """
    w = Window.partitionBy(PERSON).orderBy(F.col("order_date").asc_nulls_last(), F.col("order_id").asc())
    return spine.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 2).drop("_rn")


def next_order_value(spine: DataFrame) -> DataFrame:
    return second_orders(spine).select(
        PERSON, "customer_type", "churn_flag", F.col("value_dec").cast("double").alias("next_order_value")
    )


def avg_next_order_value(spine: DataFrame) -> DataFrame:
    """Mean second-order value per customer type: the fallback expected value."""
    return (
        second_orders(spine)
        .groupBy("customer_type")
        .agg(exact_mean(F.sum("value_dec"), F.count(F.lit(1))).alias("avg_next_order_value"))
    )


def order_freight_buckets(spine: DataFrame, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    """Spine orders with the freight band of each order; a NULL freight counts to the highest."""
    freight = F.col("freight_dec").cast("double")
    return spine.select(
        PERSON,
        "customer_type",
        "churn_flag",
        freight.alias("order_freight"),
        freight_band(freight, None, params).alias("freight_bucket"),
    )
