"""Spend a budget on the best mix of offers: at most one option per anchor, greatest total value.

At a price per unit of cost, each anchor takes the option that is worth most
after paying that price for its cost. As the price falls, anchors move up from no
option to dearer ones; each such step has the price at which it pays off. The
budget goes to the steps of highest price. The lowest price that it still pays
for is found by repeated sums over ranges of prices, so rows are neither sorted
nor collected: the driver sees a bounded table of sums, and keeps a price.

The total misses the greatest possible one by less than the value of one option,
because only the first step that no longer fits separates it from a solution that
may split options. What is left of the budget goes to the cheapest options of
anchors that have none, until no such option fits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainwise.config import NO_OFFER
from retainwise.functions.expressions import to_micro
from retainwise.operators.features import KEY
from retainwise.sources.store import stored

#: Ranges of keys that one pass over the rows tells apart.
RANGES = 1000

CHOICE = (*KEY, "offer_type", "offer_cost", "expected_value")


def last_paid(rows: DataFrame, key: Column, cost: Column, limit: int) -> tuple[float | None, int]:
    """The highest key whose rows `limit` no longer pays for after all rows of higher keys, and what these leave of it.

    None if the limit pays for all rows. Costs must be positive.
    """
    rows = rows.select(key.cast("double").alias("key"), cost.alias("cost"))
    low, high = rows.agg(F.min("key"), F.max("key")).first()
    if low is None:
        return None, limit
    while True:
        step = (high - low) / RANGES
        part = F.least(F.floor((F.col("key") - low) / step), F.lit(RANGES - 1)) if step > 0 else F.lit(0)
        sums = rows.where(F.col("key").between(low, high)).groupBy(part.alias("part"))
        # At most RANGES rows.
        for row in sums.agg(F.sum("cost").alias("cost"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy(F.desc("low")).collect():
            if row["cost"] > limit:
                break
            limit -= row["cost"]
        else:
            return None, limit
        low, high = row["low"], row["high"]
        if low == high:
            return low, limit


def paid_first(rows: DataFrame, keys: list[Column], cost: Column, limit: int) -> tuple[Column, int]:
    """A condition for the rows that `limit` pays for, highest keys first, and what they leave of it.

    Rows of equal first keys go by the second, and so on; those of equal keys are paid for together or not at all.
    """
    taken, equal = F.lit(False), F.lit(True)
    for key in keys:
        last, limit = last_paid(rows.where(equal), key, cost, limit)
        if last is None:
            return taken | equal, limit
        taken, equal = taken | (equal & (key.cast("double") > last)), equal & (key.cast("double") == last)
    return taken, limit


def anchor_order() -> Column:
    """A fixed random order of anchors, exact as a double."""
    return F.pmod(F.xxhash64(*KEY), F.lit(1 << 52)).cast("double")


def price_steps(options: DataFrame) -> DataFrame:
    """Per anchor the options that are best at some price, cheapest first, with the price and the cost of moving up to each.

    Options that cost nothing, or less, have no price: they are worth taking at any.
    An anchor has at most as many options as there are kinds of offers.
    """
    option = F.struct(
        F.col("micro").alias("micro"), (-F.col("expected_value")).alias("loss"), F.col("offer_type").alias("offer_type"), F.col("offer_cost").alias("offer_cost")
    )
    rows = options.groupBy(*KEY).agg(F.array_sort(F.collect_list(option)).alias("all"))
    nothing = F.struct(
        F.lit(0).cast("long").alias("micro"), F.lit(0.0).alias("loss"), F.lit(None).cast("string").alias("offer_type"), F.lit(0.0).alias("offer_cost")
    )
    rows = rows.withColumn("all", F.when(F.col("all")[0]["micro"] <= 0, F.col("all")).otherwise(F.concat(F.array(nothing), "all")))

    def price(a: Column, b: Column) -> Column:
        return (a["loss"] - b["loss"]) / (b["micro"] - a["micro"])

    def is_best_somewhere(x: Column, i: Column) -> Column:
        into = F.array_min(F.transform(F.filter("all", lambda y: y["micro"] < x["micro"]), lambda y: price(y, x)))
        onward = F.array_max(F.transform(F.filter("all", lambda y: y["micro"] > x["micro"]), lambda y: price(x, y)))
        twin = F.exists(F.slice("all", 1, i), lambda y: y["micro"] == x["micro"])
        return (i == 0) | (~twin & (into > F.greatest(F.coalesce(onward, F.lit(0.0)), F.lit(0.0))))

    rows = rows.withColumn("all", F.filter("all", is_best_somewhere))
    rows = rows.withColumn("prices", F.transform("all", lambda x, i: F.when(i > 0, price(F.col("all")[F.greatest(i - 1, F.lit(0))], x))))
    rows = rows.select(*KEY, "all", "prices", F.posexplode("all").alias("step", "to"))
    before = F.when(F.col("step") > 0, F.col("all")[F.greatest(F.col("step") - 1, F.lit(0))]["micro"]).otherwise(0)
    # Rounding must not make a later step pay off before an earlier one.
    own_price = F.when(F.col("step") > 0, F.array_min(F.slice("prices", 2, F.greatest(F.col("step"), F.lit(1)))))
    return rows.where("to.offer_type is not null").select(
        *KEY, "step", own_price.alias("price"), (F.col("to.micro") - before).alias("more"),
        "to.offer_type", "to.offer_cost", (-F.col("to.loss")).alias("expected_value"),
    )


def totals(chosen: DataFrame) -> tuple[int, float]:
    """Cost in millionths and value of chosen options."""
    row = chosen.agg(F.sum(to_micro(F.col("offer_cost"))), F.sum("expected_value")).first()
    return row[0] or 0, row[1] or 0.0


def optimal_allocation(ev: DataFrame, best: DataFrame, ranked: DataFrame, budget: float) -> DataFrame:
    """The chosen options: the anchor's key, offer_type, offer_cost and expected_value.

    `best` has each anchor's best option; if the budget pays for all of them, they are the result.
    `ranked` has the options that a plain ranking selects; the result is never worth less.
    """
    limit = int(budget * 1_000_000 + 0.5)
    best, ranked = best.select(*CHOICE), ranked.select(*CHOICE)
    if totals(best)[0] <= limit:
        return best
    options = ev.where((F.col("expected_value") > 0) & (F.col("offer_type") != NO_OFFER)).select(*CHOICE)
    options = options.withColumn("micro", to_micro(F.col("offer_cost"))).where(F.col("micro") <= limit)
    steps = stored(price_steps(options), "price_steps")
    always, priced = steps.where("price is null"), steps.where("price is not null")
    left = limit - (always.agg(F.sum("more")).first()[0] or 0)
    taken, _ = paid_first(priced, [F.col("price"), anchor_order()], F.col("more"), left)
    last = F.max_by(F.struct("offer_type", "offer_cost", "expected_value"), "step").alias("last")
    chosen = always.unionByName(priced.where(taken)).groupBy(*KEY).agg(last).select(*KEY, "last.*")
    chosen = stored(chosen, "chosen_offers")
    spent, value = totals(chosen)
    ranked_spent, ranked_value = totals(ranked)
    if ranked_value > value:
        chosen, spent = ranked, ranked_spent
    # The rest of the budget: few options are as cheap as that.
    cheapest = F.min(F.struct("micro", (-F.col("expected_value")).alias("loss"), "offer_type", "offer_cost")).alias("own")
    rest = options.where(F.col("micro") <= limit - spent).join(chosen.select(*KEY), list(KEY), "left_anti").groupBy(*KEY).agg(cheapest)
    rest = stored(rest.select(*KEY, "own.*", (-F.col("own.loss")).alias("expected_value")), "cheapest_offers")
    free, costly = rest.where("micro <= 0"), rest.where("micro > 0")
    left = limit - spent - (free.agg(F.sum("micro")).first()[0] or 0)
    taken, _ = paid_first(costly, [-F.col("micro"), anchor_order()], F.col("micro"), left)
    return chosen.unionByName(free.unionByName(costly.where(taken)).select(*CHOICE))
