"""Reference SQL for the jobs, as standalone DuckDB queries over the raw tables.

Each stage's SQL lives in `sql/st_<stage>.sql` and reads the raw tables
(`shop_orders`, `buyer_accounts`, `order_lines`) or earlier stages by their
`st_` names. `compose` chains a stage with everything it reads into one
WITH query, with the run parameters filled in. These queries state what each
job returns in plain SQL; the tests compare the Spark jobs against them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

from retainwise.config import DEFAULT_PARAMS, DecisionParams
from retainwise.functions.expressions import MICRO

_STAGE_REF = re.compile(r"\bst_[a-z0-9_]+\b")


@lru_cache(maxsize=None)
def stage_sql(stage: str) -> str:
    text = resources.files("retainwise.plans").joinpath(f"sql/{stage}.sql").read_text(encoding="utf-8")
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def _dependencies(stage: str, seen: list[str]) -> None:
    for ref in sorted(set(_STAGE_REF.findall(stage_sql(stage)))):
        if ref != stage and ref not in seen:
            _dependencies(ref, seen)
    if stage not in seen:
        seen.append(stage)


def _fill(sql: str, params: DecisionParams) -> str:
    values = {
        "status": params.status,
        "churn_days": params.churn_days,
        "anchor_rank": params.anchor_rank,
        "horizon_days": params.horizon_days,
        "margin": repr(float(params.margin)),
        "min_customers": params.min_customers,
        "min_orders": params.min_orders,
        "budget": repr(float(params.budget)),
        "budget_micro": int(params.budget * MICRO + 0.5),
        "tolerance": repr(float(params.tolerance)),
        "max_lift": repr(float(params.max_lift)),
    }
    return sql.format(**values)


def compose(stage: str, params: DecisionParams = DEFAULT_PARAMS) -> str:
    """One standalone query returning `stage`, with its dependencies as CTEs."""
    order: list[str] = []
    _dependencies(stage, order)
    ctes = ",\n".join(f"{name} AS (\n{_fill(stage_sql(name), params)}\n)" for name in order)
    return f"WITH {ctes}\nSELECT * FROM {stage}"


# Job name -> (stage, parameters). Jobs whose result is approximate, learned
# or a stream's intermediate state have no entry.
REFERENCE_JOBS: dict[str, str] = {
    "delivered_orders": "st_delivered_orders",
    "customer_order_summary": "st_customer_order_summary",
    "customer_facts": "st_customer_facts",
    "order_totals": "st_order_totals",
    "order_spine": "st_order_spine",
    "avg_order_value": "st_avg_order_value",
    "next_order_value": "st_next_order_value",
    "avg_next_order_value": "st_avg_next_order_value",
    "anchors": "st_anchors",
    "freight_at_anchor": "st_freight_at_anchor",
    "outcomes_60d": "st_outcomes_60d",
    "bucket_baseline": "st_bucket_baseline",
    "customer_baseline": "st_customer_baseline",
    "value_at_anchor": "st_value_at_anchor",
    "anchor_features": "st_anchor_features",
    "offer_costs": "st_anchor_options",
    "lift_assumptions": "st_lift_assumptions",
    "offer_probabilities": "st_option_chances",
    "expected_value": "st_expected_value",
    "best_offers": "st_best_offers",
    "allocate_budget": "st_allocate_budget",
    "budget_decisions": "st_budget_decisions",
    "budget_curve": "st_budget_curve",
    "budget_landscape": "st_budget_landscape",
    "budget_sweep": "st_budget_sweep",
    "lift_sensitivity": "st_lift_sensitivity",
    "baseline_anchors": "st_baseline_anchors",
    "freight_baseline": "st_freight_baseline",
    "offer_economics": "st_offer_economics",
    "offer_mix_by_bucket": "st_offer_mix_by_bucket",
    "budget_summary": "st_budget_summary",
    "bucket_p0_profile": "st_bucket_p0_profile",
    "population_counts": "st_population_counts",
    "dead_anchors": "st_dead_anchors",
    "baseline_probability_bands": "st_baseline_probability_bands",
    "ev_by_offer": "st_ev_by_offer",
    "selection_roi": "st_selection_roi",
    "budget_utilization": "st_budget_utilization",
    "top_selected": "st_top_selected",
    "top_unselected": "st_top_unselected",
    "selection_rate": "st_selection_rate",
    "selected_offer_profile": "st_selected_offer_profile",
    "ev_by_selection": "st_ev_by_selection",
    "cost_by_selection": "st_cost_by_selection",
    "efficiency_by_selection": "st_efficiency_by_selection",
    "audit_sample": "st_audit_sample",
    "baseline_probability_frequencies": "st_baseline_probability_frequencies",
    "baseline_probabilities_per_customer": "st_baseline_probabilities_per_customer",
    "baseline_probability_histogram": "st_baseline_probability_histogram",
    "net_ev_histogram": "st_net_ev_histogram",
    "break_even": "st_break_even",
    "positive_ev_count": "st_positive_ev_count",
    "positive_ev_option_percent": "st_positive_ev_option_percent",
    "positive_ev_customer_share": "st_positive_ev_customer_share",
    "scaled_budget_curve": "st_scaled_budget_curve",
    "curve_progress": "st_curve_progress",
    "budget_cut_flag": "st_budget_cut_flag",
    "bucket_volume": "st_bucket_volume",
    "offer_mix": "st_offer_mix",
    "offer_bucket_matrix": "st_offer_bucket_matrix",
    "order_value_calibration": "st_order_value_calibration",
    "lift_grid_checks": "st_lift_grid_checks",
    "probability_checks": "st_probability_checks",
    "ev_checks": "st_ev_checks",
    "allocation_checks": "st_allocation_checks",
    "input_validation": "st_input_validation",
    "decision_exports": "st_decision_exports",
    "decisions_csv_roundtrip": "st_budget_decisions",
    "customer_summary_stream": "st_customer_order_summary",
    "order_totals_stream": "st_order_totals",
    "silent_customers_stream": "st_silences",
}

# Jobs that run the stage with other parameters than the defaults.
PARAMETERISED_JOBS: dict[str, tuple[str, dict]] = {
    "reallocate_budget": ("st_allocate_budget", {"budget": 5000.0}),
    "decisions_with_parameters": (
        "st_budget_decisions",
        {"min_customers": 150, "horizon_days": 45, "budget": 5000.0},
    ),
}


def reference_queries() -> dict[str, str]:
    out = {name: compose(stage) for name, stage in REFERENCE_JOBS.items()}
    for name, (stage, changes) in PARAMETERISED_JOBS.items():
        out[name] = compose(stage, DEFAULT_PARAMS.with_(**changes))
    return out
