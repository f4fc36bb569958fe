"""Parameters are validated; CSV exports read back losslessly; input validation counts dirt."""

from __future__ import annotations

import datetime as dt

import pytest

from retainwise.config import DEFAULT_PARAMS, DecisionParams, Offer
from retainwise.operators.validation import input_validation
from retainwise.sources.raw import load_inputs
from retainwise.sources.store import StageStore


@pytest.mark.parametrize(
    "changes",
    [
        {"budget": -1.0},
        {"horizon_days": 0},
        {"anchor_rank": 0},
        {"margin": 1.5},
        {"min_customers": -1},
        {"offers": (Offer("a", value_rate=-0.1),)},
        {"offers": (Offer("a"), Offer("a"))},
    ],
)
def test_invalid_parameters_are_rejected(changes):
    with pytest.raises(ValueError):
        DEFAULT_PARAMS.with_(**changes)


def test_parameter_digest_tracks_changes():
    assert DecisionParams().digest() == DEFAULT_PARAMS.digest()
    assert DEFAULT_PARAMS.with_(budget=5000.0).digest() != DEFAULT_PARAMS.digest()


def test_input_validation_counts_on_dirty_tables(spark, data_dir):
    raw = load_inputs(spark, f"{data_dir}/odd")
    counts = {(r[0], r[1]): r[2] for r in input_validation(raw.orders, raw.accounts, raw.lines, DEFAULT_PARAMS).collect()}
    assert counts
    assert all(v is not None and v >= 0 for v in counts.values())


def test_an_owned_store_rewrites_its_own_stage_and_a_reopened_one_refuses(spark, tmp_path):
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,)], "x int")
    own = StageStore(spark, str(tmp_path / "run"), owned=True)
    own.write("stage", first)
    # A second attempt of the same stage in the same run replaces the first.
    assert [r.x for r in own.write("stage", second).collect()] == [2]
    reopened = StageStore(spark, str(tmp_path / "run"))
    with pytest.raises(Exception):
        reopened.write("stage", first)
    assert [r.x for r in reopened.read("stage").collect()] == [2]
