"""Keep stored decisions up to date: each run reworks only customers whose orders changed since the run before."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from retainwise.config import DEFAULT_PARAMS, DecisionParams
from retainwise.operators import history as hi
from retainwise.operators import refresh as rf
from retainwise.plans.decisions import output_root
from retainwise.sources.raw import RawInputs
from retainwise.sources.store import StageStore


def refresh(spark: SparkSession, inputs: RawInputs, earlier: StageStore | None = None, params: DecisionParams = DEFAULT_PARAMS) -> StageStore:
    """Store the histories, features and decisions of `inputs` in a new folder, and return it.

    With the folder of an `earlier` run (`StageStore(spark, root)`), histories are
    taken from there wherever a customer's orders are the same.
    """
    store = StageStore(spark, f"{output_root(spark)}/refreshes/{uuid.uuid4().hex}", owned=True)
    orders = store.write("orders", rf.order_rows(inputs, params))
    people = rf.histories(orders) if earlier is None else rf.refreshed(earlier.read("histories"), orders)
    people = store.write("histories", people)
    features = store.write("features", rf.anchor_features(people, hi.delivered_keys(inputs.orders, params), params))
    store.write("decisions", rf.decisions(features, params))
    return store


def decision_changes(earlier: StageStore, current: StageStore) -> DataFrame:
    """Customers whose selected offer is new, changed or withdrawn since the earlier run."""
    return rf.decision_changes(earlier.read("decisions"), current.read("decisions"))
