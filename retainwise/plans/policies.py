"""Jobs that decide otherwise than the standard run, or look back at how it would have done.

`optimal_allocation` spends the budget on the best mix of offers,
`current_decisions` decides for everyone as of the latest delivery,
`campaign_holdout` withholds some of those offers to measure their effect, and
`decision_backtest` repeats the decisions of past quarters and compares them
with what customers bought afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.config import DEFAULT_PARAMS, DecisionParams
from retainwise.operators import allocation as al
from retainwise.operators import campaign, knapsack, replay
from retainwise.operators import offers as of
from retainwise.operators.history import PERSON
from retainwise.plans.decisions import DecisionRun, shared_run
from retainwise.sources.store import stored


def optimal_allocation(spark: SparkSession, location: str) -> DataFrame:
    """The mix of offers that earns most within the budget, at most one per anchor."""
    run = shared_run(spark, location)
    return knapsack.optimal_allocation(run.ev, run.best, run.allocation.where(F.col("is_selected")), run.params.budget)


def decided_today(run: DecisionRun) -> tuple[DataFrame, DataFrame]:
    """The features of every customer as of the latest delivery, and their best offers in allocation order."""
    features = stored(replay.current_features(run.spine, run.baseline, run.fallback_values, run.params), "current_features")
    return features, al.allocation(al.best_offers(of.option_table(features, run.params)), run.params.budget, n_rows=features.count())


def current_decisions(spark: SparkSession, location: str) -> DataFrame:
    """The stored decision table for every customer as of the latest delivery, one-time buyers included."""
    features, ranked = decided_today(shared_run(spark, location))
    labels = features.select(PERSON, "customer_type", "churn_flag")
    decisions = ranked.join(labels, PERSON).select(
        PERSON, "anchor_date", "customer_type", "churn_flag", "offer_type", "expected_value", "ev_per_cost", "offer_cost", "cumulative_cost", "is_selected"
    )
    return stored(decisions, "current_decisions")


def campaign_groups(run: DecisionRun, control_share: float, seed: int) -> DataFrame:
    """The stored test groups of the customers chosen as of the latest delivery."""
    features, ranked = decided_today(run)
    lifts = of.lift_assumptions(features, run.params)
    chosen = ranked.where("is_selected").select(PERSON, "offer_type").join(features.select(PERSON, "avg_freight_bucket"), PERSON)
    # The lifts have one row per band and offer.
    chosen = stored(chosen.join(F.broadcast(lifts), ["avg_freight_bucket", "offer_type"]), "campaign_customers")
    groups = campaign.holdout(chosen, control_share, seed)
    return stored(groups.select(PERSON, "offer_type", "avg_freight_bucket", "assumed_lift", "test_group"), "campaign_groups")


def campaign_holdout(spark: SparkSession, location: str) -> DataFrame:
    """Who of the customers chosen today gets no offer, a fifth of each offer and freight band."""
    return campaign_groups(shared_run(spark, location), control_share=0.2, seed=1)


def backtest(spark: SparkSession, location: str, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    """The decisions of each past quarter end under `params`, against what customers bought in the days after."""
    return replay.backtest(shared_run(spark, location, params).spine, params)


def decision_backtest(spark: SparkSession, location: str) -> DataFrame:
    """The standard decisions of each past quarter end, against what customers bought in the 60 days after."""
    return backtest(spark, location)
