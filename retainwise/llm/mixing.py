"""Mix the sources of a corpus to target weights by hash thresholds.

Every document has a fixed hash. A source that should give `target` words takes
all its documents as often as they fit whole, and once more those whose hash
lies below a threshold. The threshold comes from histograms of words by hash
bucket: the bucket in which the budget ends is split again, and only that one,
until it holds a single document. Nothing is sorted, and the plan has one row
per source, so applying it to the documents moves no text.

Weights go round by the order of the source names. No source gives more than
`max_repeats` times its words; what it can't give is shared among the others by
their weights.

Nulls and odd rows: a null text has no words; documents without a source form a
source of their own, last in the order; rows with the same id are taken or left
together; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm.text import WORD, ring_hash, table, text_of
from retainwise.sources.store import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

#: Bits of the hash that each round of buckets reads.
BITS = 9


def word_count(text: Column) -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Per source: its words and its target. One row per source, so one task can order them."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("most", max_repeats * F.col("source_size").cast("double"))
    # Words per unit of weight once the sources that are full sooner have stopped; its peak is what all others get.
    order = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    waiting = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", left / waiting)
    target = F.least(F.col("most"), F.max("level").over(everything) * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def mixing_plan(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source: source_size, target, whole rounds, and the hash below which documents are taken once more.

    `sizes` has source, size and hash per document and is read once per round of buckets.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    plan = source_targets(sizes, weights, max_repeats).withColumn("whole", whole)
    plan = plan.withColumns({"left": F.col("target") - F.col("whole") * F.col("source_size"), "low": F.lit(0).cast("long")})
    plan = stored(plan, "mixing_plan")
    shift = 63
    while shift > 0:
        span, shift = shift, max(shift - BITS, 0)
        in_bucket = F.shiftright("hash", span) == F.shiftright("low", span) if span < 63 else F.lit(True)
        cells = (
            sizes.where(F.col("size") > 0)
            .join(plan.select(F.col("source").alias("of"), "low"), F.col("source").eqNullSafe(F.col("of")))
            .where(in_bucket)
            .groupBy("of", F.shiftright("hash", shift).alias("cell"))
            .agg(F.sum("size").alias("words"), (F.max("hash") > F.min("hash")).alias("several"))
        )
        below = F.sum("words").over(Window.partitionBy("of").orderBy("cell")) - F.col("words")
        cells = cells.withColumn("below", below).join(plan.select(F.col("source").alias("s"), "left"), F.col("of").eqNullSafe(F.col("s")))
        ends = cells.where(F.col("below") + F.col("words") > F.col("left")).groupBy("of").agg(
            F.min(F.struct("cell", "below", "words", "several")).alias("end")
        )
        plan = plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "whole",
            (F.col("left") - F.coalesce("end.below", F.lit(0))).alias("left"),
            F.coalesce(F.shiftleft("end.cell", shift), "low").alias("low"),
            F.coalesce("end.words", F.lit(0)).alias("words"), F.coalesce("end.several", F.lit(False)).alias("several"),
        )
        plan = stored(plan, "mixing_plan")
        if plan.where("several").isEmpty():
            break
    # The document in which the budget ends is taken if that comes closer to the target.
    taken = (F.col("words") > 0) & (2 * F.col("left") >= F.col("words"))
    edge = F.shiftright("low", shift) + taken.cast("long")
    return plan.select(
        F.col("source").alias("of_source"), "source_size", "target", "whole", edge.alias("edge"), F.lit(shift).alias("shift")
    )


def copies(hash_: Column) -> Column:
    """How often the plan takes a document of this hash."""
    below = F.call_function("shiftright", hash_, F.col("shift")) < F.col("edge")
    return F.col("whole") + below.cast("long")


def document_sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"), ring_hash(F.col(id_col)).alias("hash"),
    )
    return stored(rows, "document_sizes")


def mixed_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: size, source_size, target and the words the mix takes of it, repeats counted."""
    sizes = document_sizes(docs, id_col, text_col, source_col)
    plan = stored(mixing_plan(sizes), "mixing_plan")
    rows = sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    taken = F.col("size") * copies(F.col("hash"))
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the rows of `docs` with all their columns, each as often as the plan takes it."""
    plan = stored(mixing_plan(document_sizes(docs, id_col, text_col, source_col)), "mixing_plan")
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), ring_hash(F.col(id_col)).alias("hash"))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("of_source")))
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.nullif(copies(F.col("hash")), F.lit(0))))).select("row.*")


def documents_mix(spark: SparkSession, location: str) -> DataFrame:
    """Size and taken words of every document in the mix of all sources."""
    return mixed_sizes(table(spark, location, "documents"))
