"""One decision run: every stage of the decision, built lazily from the raw tables.

Stages are cached properties, so each is planned once per run and reused by
the stages that depend on it. Stages that several later stages read are
written as Parquet tables to the run's folder in the shared checkpoint
location: delivered orders by person, the per-person summary, the order
spine, the per-anchor aggregates and features, the allocation, the landscape
ranking and (for a published run) the option table. Writing cuts the
lineage there, so a lost executor re-reads a stored table instead of
recomputing the history, and it gives exact row counts from file metadata
for sizing the range-split ranking.
"""

from __future__ import annotations

import time
import uuid
from collections import OrderedDict
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.config import DEFAULT_PARAMS, DecisionParams
from retainwise.operators import allocation as al
from retainwise.operators import features as fe
from retainwise.operators import history as hi
from retainwise.operators import offers as of
from retainwise.sources.raw import SCHEMAS, RawInputs, load_inputs
from retainwise.sources.store import StageStore, run_key, shared_folder

OUTPUT_DIR_CONF = "spark.retainwise.outputDir"


def output_root(spark: SparkSession) -> str:
    """Where runs keep stored stages and exports: `spark.retainwise.outputDir`, else the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (configured or shared_folder(spark) + "/retainwise").rstrip("/")


class DecisionRun:
    """All stages of one run over the raw tables at `location` with `params`."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        params: DecisionParams = DEFAULT_PARAMS,
        *,
        inputs: RawInputs | None = None,
        run_id: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.params = params
        self.inputs = inputs or load_inputs(spark, location)
        self.run_id = run_id or uuid.uuid4().hex[:16]
        self.key = run_key(location, params.digest())
        self.folder = f"{output_root(spark)}/runs/{self.key}/{self.run_id}"
        # A new run id names a new folder, which this run owns.
        self.store = StageStore(spark, self.folder, owned=run_id is None)
        self.published: DataFrame | None = None
        self.derived: dict[str, DataFrame] = {}

    # ---- customer history -------------------------------------------------

    @cached_property
    def inputs_digest(self) -> str:
        return inputs_digest(self.spark, self.location)

    @cached_property
    def delivered_rows(self) -> DataFrame:
        return hi.delivered_orders(self.inputs.orders, self.params)

    @cached_property
    def delivered(self) -> DataFrame:
        return hi.delivered_keys(self.inputs.orders, self.params)

    @cached_property
    def orders_person(self) -> DataFrame:
        """Stored delivered orders with their person (three narrow columns).

        The summary and the spine both start from this join of the two
        largest inputs; storing it means the orders are shuffled once.
        """
        return self.store.write("delivered_by_person", hi.orders_with_person(self.delivered, self.inputs.accounts))

    @cached_property
    def summary(self) -> DataFrame:
        """Stored per-person summary: facts, labels and the label split all read it."""
        return self.store.write("customer_order_summary", hi.customer_order_summary(self.orders_person))

    @cached_property
    def facts(self) -> DataFrame:
        return hi.customer_facts(self.summary, self.delivered)

    @cached_property
    def labels(self) -> DataFrame:
        return hi.churn_labels(self.facts, self.params)

    @cached_property
    def totals(self) -> DataFrame:
        return hi.order_totals_exact(self.inputs.lines)

    @cached_property
    def spine(self) -> DataFrame:
        """Stored spine base (exact money, no sequence numbers)."""
        return self.store.write("order_spine", hi.spine_base(self.orders_person, self.totals, self.labels))

    @cached_property
    def order_spine(self) -> DataFrame:
        return hi.order_spine(self.spine)

    @cached_property
    def fallback_values(self) -> DataFrame:
        return hi.avg_next_order_value(self.spine)

    # ---- anchors and features --------------------------------------------

    @cached_property
    def anchors(self) -> DataFrame:
        return fe.anchors(self.spine, self.params)

    @cached_property
    def stats(self) -> DataFrame:
        """Stored per-anchor aggregates: the anchor-to-spine join runs once.

        Both the band baseline and the features read this table; without it
        the join and its aggregate would be planned twice in one job.
        """
        return self.store.write(
            "anchor_stats", fe.anchor_stats(fe.anchor_history(self.anchors, self.spine, self.params), self.params)
        )

    @cached_property
    def features(self) -> DataFrame:
        """Stored per-anchor features; every per-anchor view is a projection of it."""
        baseline = fe.bucket_baseline(self.stats, self.params)
        return self.store.write(
            "anchor_features", fe.anchor_features(self.stats, baseline, self.fallback_values, self.params)
        )

    @cached_property
    def baseline(self) -> DataFrame:
        """Band baseline recomputed from the stored features (same anchors, same outcomes)."""
        return fe.bucket_baseline(self.features, self.params)

    def freight_at_anchor(self) -> DataFrame:
        return fe.freight_at_anchor(self.features)

    def outcomes(self) -> DataFrame:
        return fe.outcomes(self.features)

    def customer_baseline(self) -> DataFrame:
        return self.features.select(*fe.KEY, "avg_freight_bucket", "p0_60d_final", "used_fallback")

    def value_at_anchor(self) -> DataFrame:
        return self.features.select(
            *fe.KEY,
            "customer_type",
            "n_orders_pre_anchor",
            "avg_order_value_pre_anchor",
            "avg_next_order_value",
            "expected_order_value_at_anchor",
            "used_value_fallback",
            "expected_profit_at_anchor",
        )

    # ---- offers and allocation -------------------------------------------

    @cached_property
    def options(self) -> DataFrame:
        return of.option_table(self.features, self.params)

    @cached_property
    def ev(self) -> DataFrame:
        return of.expected_value(self.options)

    @cached_property
    def best(self) -> DataFrame:
        return al.best_offers(self.ev)

    @cached_property
    def anchor_count(self) -> int:
        """Rows of the stored feature table (from file metadata): a bound on per-anchor stages."""
        return self.features.count()

    @cached_property
    def allocation(self) -> DataFrame:
        """Stored allocation: the global ranking and the budget cut run once per run.

        About twenty report, chart and check jobs read the allocation; without
        storing it each would sort every anchor's best offer again.
        """
        return self.store.write("allocation", al.allocation(self.best, self.params.budget, n_rows=self.anchor_count))

    @cached_property
    def landscape(self) -> DataFrame:
        """Stored landscape ranking, read by its curve, progress, cut-flag and export jobs."""
        return self.store.write(
            "budget_landscape", al.budget_landscape(self.ev, self.params.budget, n_rows=self.anchor_count)
        )

    # ---- publishing --------------------------------------------------------

    def publish_views(self) -> list[str]:
        """Register every stage as a temporary view named after it."""
        views = {
            "delivered_orders": self.delivered_rows,
            "customer_order_summary": self.summary,
            "customer_facts": self.facts,
            "customer_recency_buckets": hi.recency_buckets(self.facts, self.params),
            "customer_churn_labels": self.labels,
            "order_totals": hi.order_totals(self.inputs.lines),
            "order_spine": self.order_spine,
            "avg_order_value": hi.avg_order_value(self.spine),
            "next_order_value": hi.next_order_value(self.spine),
            "avg_next_order_value": self.fallback_values,
            "order_freight_buckets": hi.order_freight_buckets(self.spine, self.params),
            "anchors": self.anchors,
            "anchor_features": self.features,
            "freight_at_anchor": self.freight_at_anchor(),
            "outcomes_60d": self.outcomes(),
            "bucket_baseline": self.baseline,
            "customer_baseline": self.customer_baseline(),
            "value_at_anchor": self.value_at_anchor(),
            "offer_costs": of.offer_costs_view(self.options),
            "lift_assumptions": of.lift_assumptions(self.features, self.params),
            "offer_probabilities": of.offer_probabilities(self.options),
            "expected_value": self.ev,
            "best_offers": self.best,
            "allocate_budget": al.allocate_budget(self.allocation),
            "budget_decisions": al.budget_decisions(self.allocation),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)


# Runs of this process by (session, output root, location, parameters, input files).
_RUNS: OrderedDict[tuple, DecisionRun] = OrderedDict()
_MAX_RUNS = 8


def inputs_digest(spark: SparkSession, location: str) -> str:
    """A digest of the path, size and modification time of every file behind the raw tables.

    Spark lists the files and sums them up to one row; their contents are not read.
    """
    paths = [f"{location.rstrip('/')}/{name}.parquet" for name in SCHEMAS]
    files = spark.read.format("binaryFile").load(paths)
    row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{(row[1] or 0) % 2**64:016x}"


def shared_run(spark: SparkSession, location: str, params: DecisionParams = DEFAULT_PARAMS) -> DecisionRun:
    """The run for (location, params) in this session, reused while its input files are the same.

    Jobs that read the same tables with the same parameters share one run, so
    the spine, the per-anchor aggregates and the features are written once
    per session instead of once per job. An input file that is added, removed
    or replaced gives a new run.
    """
    digest = inputs_digest(spark, location)
    key = (
        spark.sparkContext.applicationId,
        output_root(spark),
        location.rstrip("/"),
        params.digest(),
        digest,
    )
    run = _RUNS.get(key)
    if run is None:
        run = DecisionRun(spark, location, params)
        run.inputs_digest = digest
        _RUNS[key] = run
        while len(_RUNS) > _MAX_RUNS:
            _RUNS.popitem(last=False)
    else:
        _RUNS.move_to_end(key)
    return run


def latest_pointer_path(spark: SparkSession, location: str, params: DecisionParams, digest: str) -> str:
    return f"{output_root(spark)}/runs/{run_key(location, params.digest())}/published/inputs-{digest}"


def publish_pointer(run: DecisionRun) -> None:
    """Record that this run's stages are complete for its location, parameters and input files.

    Records are appended, never replaced: each published run adds one small
    file, and the latest record names the run to read.
    """
    pointer = run.spark.range(1).select(
        F.lit(run.run_id).alias("run_id"), F.lit(time.time_ns()).cast("long").alias("published_ns")
    )
    pointer.write.mode("append").json(latest_pointer_path(run.spark, run.location, run.params, run.inputs_digest))


def latest_run_id(spark: SparkSession, location: str, params: DecisionParams) -> str | None:
    """The run id of the last published run over the present input files, read eagerly (one row)."""
    path = latest_pointer_path(spark, location, params, inputs_digest(spark, location))
    try:
        records = spark.read.schema("run_id string, published_ns bigint").json(path)
        rows = records.orderBy(F.col("published_ns").desc(), F.col("run_id").desc()).take(1)
    except AnalysisException:
        return None
    return rows[0]["run_id"] if rows else None
