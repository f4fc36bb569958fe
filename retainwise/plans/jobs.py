"""The named jobs of the library: each takes (spark, location) and returns a DataFrame.

`location` is the folder holding the raw tables as `<name>.parquet`. Jobs
that only read build a lazy plan (the spine and per-anchor features are
stored in the run's folder on the way, see `DecisionRun`). Jobs that publish
(the decision run, exports, re-allocation) write their outputs under the
output root before returning the stored result.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.config import DEFAULT_PARAMS, DecisionParams
from retainwise.operators import allocation as al
from retainwise.operators import checks as ck
from retainwise.operators import features as fe
from retainwise.operators import history as hi
from retainwise.operators import offers as of
from retainwise.operators import periods
from retainwise.operators import reports as rp
from retainwise.operators import retention as rt
from retainwise.operators import scenarios as sc
from retainwise.operators.validation import input_validation as _input_validation
from retainwise.plans.decisions import DecisionRun, latest_run_id, output_root, publish_pointer, shared_run
from retainwise.sources.csv_io import export_csv, read_csv
from retainwise.sources.raw import load_inputs, read_table
from retainwise.sources.store import StageStore


def _run(spark: SparkSession, location: str, params: DecisionParams = DEFAULT_PARAMS) -> DecisionRun:
    return shared_run(spark, location, params)


# ---- customer history ---------------------------------------------------------


def delivered_orders(spark: SparkSession, location: str) -> DataFrame:
    """Distinct orders whose status is exactly 'delivered', with all raw columns."""
    return _run(spark, location).delivered_rows


def customer_order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per person: delivered order count, first and last delivery dates, active months."""
    return _run(spark, location).summary


def customer_facts(spark: SparkSession, location: str) -> DataFrame:
    """Dated persons with recency against the latest delivery in the data."""
    return _run(spark, location).facts


def recency_buckets(spark: SparkSession, location: str) -> DataFrame:
    """Dated persons labelled by days since their last delivery."""
    return hi.recency_buckets(_run(spark, location).facts)


def churn_labels(spark: SparkSession, location: str) -> DataFrame:
    """Churn flag after 120 silent days and one-time versus repeat type."""
    return _run(spark, location).labels


def order_totals(spark: SparkSession, location: str) -> DataFrame:
    """Per order id of the line table: total price and total freight."""
    return hi.order_totals(load_inputs(spark, location).lines)


def order_spine(spark: SparkSession, location: str) -> DataFrame:
    """Delivered, itemised orders of dated persons with value, freight, labels and sequence."""
    return _run(spark, location).order_spine


def avg_order_value(spark: SparkSession, location: str) -> DataFrame:
    """Mean order value per customer type over the spine."""
    return hi.avg_order_value(_run(spark, location).spine)


def next_order_value(spark: SparkSession, location: str) -> DataFrame:
    """Each person's second spine order value."""
    return hi.next_order_value(_run(spark, location).spine)


def avg_next_order_value(spark: SparkSession, location: str) -> DataFrame:
    """Mean second-order value per customer type (the fallback expected value)."""
    return _run(spark, location).fallback_values


def order_freight_buckets(spark: SparkSession, location: str) -> DataFrame:
    """Spine orders labelled by their freight band."""
    return hi.order_freight_buckets(_run(spark, location).spine)


# ---- anchors, features, baseline ------------------------------------------------


def anchors(spark: SparkSession, location: str) -> DataFrame:
    """One decision date per repeat customer."""
    return _run(spark, location).anchors


def freight_at_anchor(spark: SparkSession, location: str) -> DataFrame:
    """Mean order freight up to the anchor and its band."""
    return _run(spark, location).freight_at_anchor()


def outcomes_60d(spark: SparkSession, location: str) -> DataFrame:
    """What each anchored customer bought in the horizon after the anchor."""
    return _run(spark, location).outcomes()


def bucket_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Baseline repurchase rate per freight band with the sparse-band fallback."""
    return _run(spark, location).baseline


def customer_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Each anchor's final baseline probability."""
    return _run(spark, location).customer_baseline()


def value_at_anchor(spark: SparkSession, location: str) -> DataFrame:
    """Expected order value at the anchor, own history or type fallback."""
    return _run(spark, location).value_at_anchor()


def anchor_features(spark: SparkSession, location: str) -> DataFrame:
    """The stored per-anchor feature table (written to the run's folder for reuse)."""
    run = _run(spark, location)
    return run.features.select(
        *fe.KEY,
        "customer_type",
        "churn_flag",
        "avg_freight",
        "avg_freight_bucket",
        "p0_60d_final",
        "used_fallback",
        "n_orders_pre_anchor",
        "expected_order_value_at_anchor",
        "used_value_fallback",
        "repurchased_60d",
        "orders_60d",
        "revenue_60d",
        "days_to_next_order",
    )


# ---- offers -------------------------------------------------------------------------


def offer_costs(spark: SparkSession, location: str) -> DataFrame:
    """Four costed options per anchor."""
    return of.offer_costs_view(_run(spark, location).options)


def lift_assumptions(spark: SparkSession, location: str) -> DataFrame:
    """Assumed lift for every observed band and offer."""
    run = _run(spark, location)
    return of.lift_assumptions(run.features, run.params)


def offer_probabilities(spark: SparkSession, location: str) -> DataFrame:
    """Baseline and offered probability per anchor and offer."""
    return of.offer_probabilities(_run(spark, location).options)


def expected_value(spark: SparkSession, location: str) -> DataFrame:
    """Incremental revenue and expected value per anchor and offer."""
    return _run(spark, location).ev


# ---- allocation ---------------------------------------------------------------------


def best_offers(spark: SparkSession, location: str) -> DataFrame:
    """Per anchor, the best real offer with positive expected value."""
    return _run(spark, location).best


def allocate_budget(spark: SparkSession, location: str) -> DataFrame:
    """Best offers in allocation order with running cost and the budget cut."""
    return al.allocate_budget(_run(spark, location).allocation)


def budget_curve(spark: SparkSession, location: str) -> DataFrame:
    """Allocation rows with running cost and running net value."""
    return al.budget_curve(_run(spark, location).allocation)


def budget_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Selections, spend and value of the allocation at budgets from 1000 to 50000."""
    return al.budget_sweep(_run(spark, location).allocation)


def lift_sensitivity(spark: SparkSession, location: str) -> DataFrame:
    """The allocation's candidates, selections, spend and value with every assumed lift scaled by 0.5 to 3."""
    run = _run(spark, location)
    return sc.lift_sensitivity(run.options, run.params.budget, n_rows=run.anchor_count)


def budget_landscape(spark: SparkSession, location: str) -> DataFrame:
    """Every anchor's best real offer ranked by value with running totals."""
    return _run(spark, location).landscape


# ---- decision run, exports and re-allocation -----------------------------------


def _fresh(folder: str) -> str:
    """A new, unused sub-folder of `folder`; writers never replace earlier output."""
    return f"{folder}/{uuid.uuid4().hex[:12]}"


def run_decisions(spark: SparkSession, location: str, params: DecisionParams = DEFAULT_PARAMS) -> DataFrame:
    """The whole decision run: store stages, register views, write and export the decisions.

    A run publishes once; asking again for the same inputs and parameters
    returns the stored decision table.
    """
    run = shared_run(spark, location, params)
    if run.published is not None:
        return run.published
    run.store.write("offer_costs", of.offer_costs_view(run.options))
    run.ev = run.store.write("expected_value", run.ev)
    decisions = run.allocation
    export_csv(
        decisions,
        f"{run.folder}/exports/budget_decisions",
        order=[F.col("allocation_rank")],
        columns=al.DECISION_COLUMNS,
        replace=run.store.owned,
    )
    run.publish_views()
    publish_pointer(run)
    run.published = decisions.select(*al.DECISION_COLUMNS)
    return run.published


def budget_decisions(spark: SparkSession, location: str) -> DataFrame:
    """Entry job: raw tables to the stored and exported budget decision table."""
    return run_decisions(spark, location)


DECISIONS_WITH_PARAMETERS = DEFAULT_PARAMS.with_(min_customers=150, horizon_days=45, budget=5000.0)


def decisions_with_parameters(spark: SparkSession, location: str) -> DataFrame:
    """The decision run with a higher band threshold, a 45-day horizon and a 5000 budget."""
    return run_decisions(spark, location, DECISIONS_WITH_PARAMETERS)


def reallocate(
    spark: SparkSession, location: str, budget: float, params: DecisionParams = DEFAULT_PARAMS
) -> DataFrame:
    """Re-run only the allocation with a new budget from the stored expected-value stage."""
    new_params = params.with_(budget=budget)
    run_id = latest_run_id(spark, location, params)
    stored = None
    if run_id is not None:
        stored = DecisionRun(spark, location, params, run_id=run_id).store.read("expected_value")
    if stored is None:
        run_decisions(spark, location, params)
        run_id = latest_run_id(spark, location, params)
        stored = DecisionRun(spark, location, params, run_id=run_id).store.read("expected_value")
    alloc = al.allocation(al.best_offers(stored), new_params.budget)
    folder = DecisionRun(spark, location, params, run_id=run_id).folder
    target = StageStore(spark, _fresh(f"{folder}/reallocations"), owned=True)
    return target.write(f"budget_{int(round(budget * 100))}", alloc.select(*al.ALLOCATE_COLUMNS))


def reallocate_budget(spark: SparkSession, location: str) -> DataFrame:
    """Allocation with a budget of 5000 from the stored stages of the last decision run."""
    return reallocate(spark, location, 5000.0)


EXPORT_THREADS = 4

EXPORTS = (
    "baseline_anchors",
    "freight_baseline",
    "offer_economics",
    "budget_decisions",
    "budget_curve",
    "budget_landscape",
    "offer_mix_by_bucket",
    "budget_summary",
)


def decision_exports(spark: SparkSession, location: str) -> DataFrame:
    """Write every report as a CSV folder (sorted, with header) and report its row count."""
    run = _run(spark, location)
    root = _fresh(f"{run.folder}/report_exports")
    alloc = run.allocation
    real = of.real_offers(run.ev)
    tables = {
        "baseline_anchors": (rp.baseline_anchors(run.features), [F.col("customer_unique_id"), F.col("anchor_date")], None),
        "freight_baseline": (rp.freight_baseline(run.baseline), [F.col("n_customers").desc(), F.col("avg_freight_bucket")], None),
        "offer_economics": (rp.offer_economics(real), [F.col("customer_unique_id"), F.col("anchor_date"), F.col("offer_type")], None),
        "budget_decisions": (alloc, [F.col("allocation_rank")], al.DECISION_COLUMNS),
        "budget_curve": (
            al.budget_curve(alloc, keep_rank=True),
            [*al.curve_display_order(), F.col("allocation_rank")],
            al.budget_curve(alloc).columns,
        ),
        "budget_landscape": (run.landscape, [F.col("decision_rank")], None),
        "offer_mix_by_bucket": (
            rp.offer_mix_by_bucket(alloc, run.features),
            [F.col("offer_type"), F.col("avg_freight_bucket")],
            None,
        ),
        "budget_summary": (rp.budget_summary(alloc), [], None),
    }

    def export(name: str) -> tuple[str, int]:
        df, order, columns = tables[name]
        path = f"{root}/{name}"
        export_csv(df, path, order=order, columns=columns)
        # Counted from the exported table, which reads the stored stages with
        # almost no columns, rather than by parsing the written text again.
        return name, df.count()

    # Every stage the exports read is planned above, on this thread; the
    # exports are independent jobs, submitted side by side.
    with ThreadPoolExecutor(max_workers=EXPORT_THREADS) as pool:
        counts = list(pool.map(export, EXPORTS))
    return spark.createDataFrame(counts, "export_name string, n_rows bigint")


DECISIONS_SCHEMA = (
    "customer_unique_id string, anchor_date date, offer_type string, expected_value double, "
    "offer_cost double, ev_per_cost double, cumulative_cost double, is_selected boolean"
)


def decisions_csv_roundtrip(spark: SparkSession, location: str) -> DataFrame:
    """Export the decision table to CSV and read it back with its declared schema."""
    run = _run(spark, location)
    path = _fresh(f"{run.folder}/decisions_csv")
    export_csv(run.allocation, path, order=[F.col("allocation_rank")], columns=al.DECISION_COLUMNS)
    return read_csv(spark, path, DECISIONS_SCHEMA)


# ---- reports --------------------------------------------------------------------------


def baseline_anchors(spark: SparkSession, location: str) -> DataFrame:
    """Distinct anchors with their baseline probability."""
    return rp.baseline_anchors(_run(spark, location).features)


def freight_baseline(spark: SparkSession, location: str) -> DataFrame:
    """Band size, fallback flag and final probability."""
    return rp.freight_baseline(_run(spark, location).baseline)


def offer_economics(spark: SparkSession, location: str) -> DataFrame:
    """Real offers per anchor with cost, gain and net value."""
    return rp.offer_economics(of.real_offers(_run(spark, location).ev))


def offer_mix_by_bucket(spark: SparkSession, location: str) -> DataFrame:
    """Selected offers per offer type and freight band."""
    run = _run(spark, location)
    return rp.offer_mix_by_bucket(run.allocation, run.features)


def budget_summary(spark: SparkSession, location: str) -> DataFrame:
    """Selected count, total value, total cost and return per unit cost."""
    return rp.budget_summary(_run(spark, location).allocation)


def bucket_p0_profile(spark: SparkSession, location: str) -> DataFrame:
    """Number and range of distinct band probabilities."""
    return rp.bucket_p0_profile(_run(spark, location).baseline)


def population_counts(spark: SparkSession, location: str) -> DataFrame:
    """Option rows, distinct anchors and distinct customers."""
    return rp.population_counts(_run(spark, location).ev)


def population_counts_approx(spark: SparkSession, location: str) -> DataFrame:
    """Option rows with approximate distinct anchors and customers."""
    return rp.population_counts_approx(_run(spark, location).ev)


def dead_anchors(spark: SparkSession, location: str) -> DataFrame:
    """Share of anchors with a zero baseline probability."""
    return rp.dead_anchors(rp.baseline_anchors(_run(spark, location).features))


def baseline_probability_bands(spark: SparkSession, location: str) -> DataFrame:
    """Anchor counts per baseline probability band."""
    return rp.baseline_probability_bands(rp.baseline_anchors(_run(spark, location).features))


def ev_by_offer(spark: SparkSession, location: str) -> DataFrame:
    """Expected value profile per offer type."""
    return rp.ev_by_offer(_run(spark, location).ev)


def selection_roi(spark: SparkSession, location: str) -> DataFrame:
    """The budget summary under audit names."""
    return rp.selection_roi(_run(spark, location).allocation)


def budget_utilization(spark: SparkSession, location: str) -> DataFrame:
    """Budget spent and remaining."""
    run = _run(spark, location)
    return rp.budget_utilization(run.allocation, run.params.budget)


def top_selected(spark: SparkSession, location: str) -> DataFrame:
    """The first ten selected decisions with probabilities and expected value."""
    run = _run(spark, location)
    return rp.top_selected(run.allocation, run.ev, run.value_at_anchor())


def top_unselected(spark: SparkSession, location: str) -> DataFrame:
    """The ten best decisions that missed the budget."""
    return rp.top_unselected(_run(spark, location).allocation)


def selection_rate(spark: SparkSession, location: str) -> DataFrame:
    """Share of positive-value candidates selected."""
    return rp.selection_rate(_run(spark, location).allocation)


def selected_offer_profile(spark: SparkSession, location: str) -> DataFrame:
    """Count, mean cost and mean value per selected offer type."""
    return rp.selected_offer_profile(_run(spark, location).allocation)


def ev_by_selection(spark: SparkSession, location: str) -> DataFrame:
    """Expected value spread for selected versus unselected decisions."""
    return rp.by_selection(_run(spark, location).allocation, "expected_value", "ev")


def cost_by_selection(spark: SparkSession, location: str) -> DataFrame:
    """Offer cost spread for selected versus unselected decisions."""
    return rp.by_selection(_run(spark, location).allocation, "offer_cost", "cost")


def efficiency_by_selection(spark: SparkSession, location: str) -> DataFrame:
    """Value per unit cost spread for selected versus unselected decisions."""
    return rp.by_selection(_run(spark, location).allocation, "ev_per_cost", "eff")


def selection_medians_approx(spark: SparkSession, location: str) -> DataFrame:
    """Value, cost and efficiency spreads with approximate medians."""
    return rp.selection_medians_approx(_run(spark, location).allocation)


def audit_sample(spark: SparkSession, location: str) -> DataFrame:
    """The first twenty selected decisions."""
    return rp.audit_sample(_run(spark, location).allocation)


def baseline_probability_frequencies(spark: SparkSession, location: str) -> DataFrame:
    """The twenty most frequent baseline probabilities across option rows."""
    return rp.baseline_probability_frequencies(_run(spark, location).ev)


def baseline_probabilities_per_customer(spark: SparkSession, location: str) -> DataFrame:
    """Customers with the most distinct baseline probabilities."""
    return rp.baseline_probabilities_per_customer(_run(spark, location).ev)


def baseline_probability_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Anchor counts per 0.005-wide baseline probability bin."""
    return rp.baseline_probability_histogram(rp.baseline_anchors(_run(spark, location).features))


def net_ev_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Option counts per 5-unit net value bin and offer type."""
    return rp.net_ev_histogram(rp.offer_economics(of.real_offers(_run(spark, location).ev)))


def break_even(spark: SparkSession, location: str) -> DataFrame:
    """Per customer: mean cost, mean gain, gap and label."""
    return rp.break_even(rp.offer_economics(of.real_offers(_run(spark, location).ev)))


def positive_ev_count(spark: SparkSession, location: str) -> DataFrame:
    """Number of options with positive net value."""
    return rp.positive_ev_count(rp.offer_economics(of.real_offers(_run(spark, location).ev)))


def positive_ev_option_percent(spark: SparkSession, location: str) -> DataFrame:
    """Percentage of options with positive net value."""
    return rp.positive_ev_option_percent(rp.offer_economics(of.real_offers(_run(spark, location).ev)))


def positive_ev_customer_share(spark: SparkSession, location: str) -> DataFrame:
    """Share of customers with at least one positive-value option."""
    return rp.positive_ev_customer_share(rp.offer_economics(of.real_offers(_run(spark, location).ev)))


def scaled_budget_curve(spark: SparkSession, location: str) -> DataFrame:
    """The landscape curve in units of ten thousand."""
    return rp.scaled_budget_curve(_run(spark, location).landscape)


def curve_progress(spark: SparkSession, location: str) -> DataFrame:
    """Each landscape point's rank as a fraction of the largest rank."""
    return rp.curve_progress(_run(spark, location).landscape)


def budget_cut_flag(spark: SparkSession, location: str) -> DataFrame:
    """Per landscape point, whether the running cost is within the budget."""
    return rp.budget_cut_flag(_run(spark, location).landscape)


def bucket_volume(spark: SparkSession, location: str) -> DataFrame:
    """Anchors and fallback flag per freight band."""
    return rp.bucket_volume(rp.freight_baseline(_run(spark, location).baseline))


def offer_mix(spark: SparkSession, location: str) -> DataFrame:
    """Selected customers per offer type and their share."""
    run = _run(spark, location)
    return rp.offer_mix(rp.offer_mix_by_bucket(run.allocation, run.features))


def offer_bucket_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Selected customers by offer type and freight band."""
    run = _run(spark, location)
    return rp.offer_bucket_matrix(rp.offer_mix_by_bucket(run.allocation, run.features), run.params)


def order_value_calibration(spark: SparkSession, location: str) -> DataFrame:
    """Expected against actual order values, per tenth of anchors by expected value."""
    run = _run(spark, location)
    return rp.order_value_calibration(run.features, n_rows=run.anchor_count)


# ---- retention ------------------------------------------------------------------------


def buyers_by_period(spark: SparkSession, location: str) -> DataFrame:
    """Orders, customers and the median order value of every range of months, from stored monthly summaries."""
    run = _run(spark, location)
    return periods.buyers_by_period(periods.stored_summaries(run.spine, f"{output_root(spark)}/buyer_months/{run.key}"))


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Customers by month of their first order: how many buy in each later month, and for how much."""
    return rt.cohort_retention(_run(spark, location).spine)


def category_retention(spark: SparkSession, location: str) -> DataFrame:
    """Per product category of first orders: customers and the share that returns within the horizon."""
    run = _run(spark, location)
    products, names = (read_table(spark, location, t) for t in ("products", "category_names"))
    return rt.category_retention(run.spine, run.inputs.lines, products, names, run.params)


def reorder_curve(spark: SparkSession, location: str) -> DataFrame:
    """Probability that a customer orders again within any number of days."""
    return rt.reorder_curve(_run(spark, location).spine)


def shipping_lift_evidence(spark: SparkSession, location: str) -> DataFrame:
    """Return rates after free and paid shipping per freight band, beside the assumed lift."""
    run = _run(spark, location)
    return rt.shipping_lift_evidence(run.spine, run.params)


# ---- checks ----------------------------------------------------------------------------


def lift_grid_checks(spark: SparkSession, location: str) -> DataFrame:
    """Size, uniqueness and ranges of the lift grid."""
    run = _run(spark, location)
    return ck.lift_grid_checks(of.lift_assumptions(run.features, run.params))


def probability_checks(spark: SparkSession, location: str) -> DataFrame:
    """Parity, nulls, bounds and neutral no-offer of offered probabilities."""
    run = _run(spark, location)
    return ck.probability_checks(
        of.offer_probabilities(run.options), of.expected_options(run.features, run.params), run.params.max_lift, run.params.tolerance
    )


def ev_checks(spark: SparkSession, location: str) -> DataFrame:
    """Parity, nulls, neutral no-offer and spread of expected value."""
    run = _run(spark, location)
    return ck.ev_checks(run.ev, of.expected_options(run.features, run.params), run.params.tolerance)


def allocation_checks(spark: SparkSession, location: str) -> DataFrame:
    """Invariants of the budget allocation."""
    run = _run(spark, location)
    return ck.allocation_checks(run.allocation, run.params.budget)


def input_validation(spark: SparkSession, location: str) -> DataFrame:
    """Counts of dirty situations in the raw tables."""
    raw = load_inputs(spark, location)
    return _input_validation(raw.orders, raw.accounts, raw.lines, DEFAULT_PARAMS)
