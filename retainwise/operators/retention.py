"""How customers come back: by first month, by category, by waiting time and after free shipping.

All four tables start from one row per person and day (`visits`), so a person
with a large share of all orders brings at most one row per calendar day into
the windows and joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retainwise.config import FREE_SHIPPING, UNKNOWN_BAND, DecisionParams
from retainwise.functions.expressions import exact_mean, freight_band, ratio
from retainwise.operators.history import PERSON
from retainwise.operators.offers import offer_lift

NO_CATEGORY = "unknown"


def visits(spine: DataFrame) -> DataFrame:
    """Per person and day with orders: counts, freight of earlier days and the date of the next visit."""
    days = spine.where(F.col("order_date").isNotNull()).groupBy(PERSON, "order_date").agg(
        F.min("order_id").alias("order_id"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("freight_dec") == 0).alias("n_free"),
        F.count_if(F.col("freight_dec") > 0).alias("n_paid"),
        F.sum("freight_dec").alias("freight"),
        F.count("freight_dec").alias("freight_n"),
    )
    by_day = Window.partitionBy(PERSON).orderBy("order_date")
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "*",
        F.row_number().over(by_day).alias("visit"),
        F.lead("order_date").over(by_day).alias("next_date"),
        exact_mean(F.sum("freight").over(before), F.sum("freight_n").over(before)).alias("freight_before"),
    )


def _returned(days: int):
    """Whether the next visit comes within `days`; false if there is none."""
    return F.coalesce(F.datediff("next_date", "order_date") <= days, F.lit(False))


def _observed(spine: DataFrame, days: int):
    """Whether `days` of data follow the visit."""
    return F.col("order_date") <= F.date_sub(spine.agg(F.max("order_date")).scalar(), days)


def cohort_retention(spine: DataFrame) -> DataFrame:
    """Per month of the first order and month since: active customers, their share and revenue.

    Months without orders have rows too. The tables after the second grouping
    have one row per pair of calendar months.
    """
    month = F.trunc("order_date", "month")
    monthly = spine.where(F.col("order_date").isNotNull()).groupBy(PERSON, month.alias("month")).agg(
        F.sum("value_dec").alias("value")
    )
    monthly = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON)))
    cells = monthly.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("value").alias("value"))
    cohorts = cells.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "value")))).alias("months")
    )
    last = F.max(F.array_max(F.map_keys("months"))).over(Window.partitionBy())
    rows = cohorts.withColumn("last", last).select(
        "cohort_month",
        F.col("months")[F.col("cohort_month")]["active"].alias("cohort_size"),
        "months",
        F.explode(F.sequence("cohort_month", "last", F.expr("interval 1 month"))).alias("month"),
    )
    cell = F.try_element_at("months", F.col("month"))
    active = F.coalesce(cell["active"], F.lit(0))
    return rows.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        active.alias("active_customers"),
        ratio(active, F.col("cohort_size")).alias("retention"),
        F.coalesce(cell["value"].cast("double"), F.lit(0.0)).alias("revenue"),
    )


def category_retention(
    spine: DataFrame, lines: DataFrame, products: DataFrame, names: DataFrame, params: DecisionParams
) -> DataFrame:
    """Per category of first orders: customers and how many return within the horizon."""
    firsts = visits(spine).where((F.col("visit") == 1) & _observed(spine, params.horizon_days))
    firsts = firsts.select("order_id", PERSON, _returned(params.horizon_days).alias("returned"))
    bought = lines.select("order_id", "product_id").join(firsts, "order_id").select(PERSON, "returned", "product_id").distinct()
    labels = names.select("product_category_name", "product_category_name_english")
    labelled = bought.join(products.select("product_id", "product_category_name"), "product_id", "left").join(
        labels, "product_category_name", "left"
    )
    label = F.lower(F.trim(F.coalesce("product_category_name_english", "product_category_name")))
    once = labelled.select(PERSON, "returned", F.coalesce(label, F.lit(NO_CATEGORY)).alias("category")).distinct()
    counts = once.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_customers"), F.count_if("returned").alias("n_returned")
    )
    return counts.select("*", ratio(F.col("n_returned"), F.col("n_customers")).alias("return_rate"))


def reorder_curve(spine: DataFrame) -> DataFrame:
    """Probability of another order within any number of days, with waits that are still open (Kaplan-Meier).

    All but one order of a day are followed by another on the same day. The
    table that the windows run over has one row per length of a wait in days.
    """
    latest = spine.agg(F.max("order_date")).scalar()
    again = F.col("next_date").isNotNull()
    wait = F.datediff(F.coalesce(F.col("next_date"), latest), "order_date")
    waits = F.array(
        F.struct(F.lit(0).alias("days"), (F.col("n_orders") - 1).alias("n"), (F.col("n_orders") - 1).alias("reorders")),
        F.struct(wait.alias("days"), F.lit(1).cast("long").alias("n"), again.cast("long").alias("reorders")),
    )
    lengths = visits(spine).select(F.inline(waits)).groupBy("days").agg(
        F.sum("n").alias("n"), F.sum("reorders").alias("n_reorders")
    )
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = lengths.withColumn("n_waiting", F.sum("n").over(longer)).where("n_reorders > 0")
    still = F.product(1 - F.col("n_reorders") / F.col("n_waiting")).over(shorter)
    return rows.select("days", "n_waiting", "n_reorders", (1 - still).alias("reorder_probability"))


def shipping_lift_evidence(spine: DataFrame, params: DecisionParams) -> DataFrame:
    """Per freight band: how often customers return after free and after paid shipping, beside the assumed lift.

    The comparison is observational: customers with free shipping may differ in other ways.
    """
    band = freight_band(F.col("freight_before"), UNKNOWN_BAND, params)
    back = _returned(params.horizon_days)
    orders = visits(spine).where(_observed(spine, params.horizon_days) & (F.col("n_free") + F.col("n_paid") > 0))
    counts = orders.groupBy(band.alias("avg_freight_bucket")).agg(
        F.sum("n_free").alias("n_free"),
        F.sum("n_paid").alias("n_paid"),
        F.sum(F.when(back, F.col("n_free")).otherwise(0)).alias("free_back"),
        F.sum(F.when(back, F.col("n_paid")).otherwise(0)).alias("paid_back"),
    )
    rates = counts.select(
        "avg_freight_bucket",
        "n_free",
        "n_paid",
        ratio(F.col("free_back"), F.col("n_free")).alias("free_rate"),
        ratio(F.col("paid_back"), F.col("n_paid")).alias("paid_rate"),
    )

    def variance(rate: str, n: str):
        return F.try_divide(F.col(rate) * (1 - F.col(rate)), F.col(n))

    free = next((o for o in params.offers if o.offer_type == FREE_SHIPPING), None)
    assumed = offer_lift(free, F.col("avg_freight_bucket")) if free else F.lit(None)
    return rates.select(
        "*",
        (F.col("free_rate") - F.col("paid_rate")).alias("observed_lift"),
        F.sqrt(variance("free_rate", "n_free") + variance("paid_rate", "n_paid")).alias("std_error"),
        assumed.cast("double").alias("assumed_lift"),
    )
