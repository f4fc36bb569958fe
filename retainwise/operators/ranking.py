"""Row positions and running totals in a total order, without a global window.

A window with no PARTITION BY moves every row into one task, and a window
partitioned by customer puts a customer that holds a third of the data into
one task. This helper splits the sorted key space into ranges instead:

1. Every row gets a sort key: one ascending struct of the partition columns
   and the order columns (NULL flags made explicit, descending numbers
   negated), so one comparison orders rows exactly as the requested sort.
2. Split points are drawn from a bounded, seeded sample of the keys and
   frozen as literals; a row's range is found by a balanced comparison tree.
   A hot partition value spans several ranges and is spread over tasks.
3. A window partitioned by (range, partition columns) gives local positions
   and local running sums; it shuffles on that pair, which is balanced.
4. Each range reports its first partition value and the totals of its last
   one (from a pre-aggregate per range and partition value): one row per
   range. Running sums over that small table give the offsets of partition
   values that began in earlier ranges, and are broadcast back.

Sums are over long integers, so results are exact and do not depend on the
split points. The number of ranges grows with the rows, without a cap. The range size defaults to the session setting
`spark.retainwise.rowsPerRange` (one million rows if unset), so a cluster can
size ranges to its executors without code changes.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_RANGE_CONF = "spark.retainwise.rowsPerRange"
DEFAULT_ROWS_PER_RANGE = 1_000_000

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class SortKey:
    """One sort column with its direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_last: bool = True


def asc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> SortKey:
    return SortKey(column, True, nulls_last)


def sort_columns(keys: Sequence[SortKey]) -> list[Column]:
    """The same order as ordinary DataFrame sort expressions."""
    out = []
    for k in keys:
        c = F.col(k.column)
        if k.descending:
            out.append(c.desc_nulls_last() if k.nulls_last else c.desc_nulls_first())
        else:
            out.append(c.asc_nulls_last() if k.nulls_last else c.asc_nulls_first())
    return out


def _neutral(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _sort_struct(df: DataFrame, partition_by: Sequence[str], keys: Sequence[SortKey]) -> Column:
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    fields = []
    all_keys = [asc(c, nulls_last=False) for c in partition_by] + list(keys)
    for i, k in enumerate(all_keys):
        c = F.col(k.column)
        dtype = types[k.column]
        null_rank = 1 if k.nulls_last else 0
        fields.append(F.when(c.isNull(), null_rank).otherwise(1 - null_rank).alias(f"n{i}"))
        value = c
        if k.descending:
            if not isinstance(dtype, _NUMERIC):
                raise ValueError(f"descending order on non-numeric column {k.column!r}")
            value = -c
        fields.append(F.coalesce(value, _neutral(dtype)).alias(f"v{i}"))
    return F.struct(*fields)


def _literal_struct(point: tuple, schema: T.StructType) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(point, schema.fields)])


def _range_expr(key: Column, splits: list[tuple], schema: T.StructType) -> Column:
    """Number of split points not above `key`, by binary search over one array literal.

    The split points form a single sorted array literal and each row takes
    ceil(log2(n + 1)) comparison steps, so the expression stays small for
    thousands of ranges.
    """
    points = F.array(*[_literal_struct(p, schema) for p in splits])
    n = len(splits)
    steps = max(1, math.ceil(math.log2(n + 1)))

    def step(acc: Column, _: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = ((lo + hi) / 2).cast("int")
        right = F.element_at(points, mid + 1) <= key
        moved = F.when(right, F.struct((mid + 1).alias("lo"), hi.alias("hi"))).otherwise(
            F.struct(lo.alias("lo"), mid.alias("hi"))
        )
        return F.when(lo < hi, moved).otherwise(acc)

    start = F.struct(F.lit(0).alias("lo"), F.lit(n).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def _split_points(keyed: DataFrame, n_rows: int, n_ranges: int, seed: int) -> list[tuple]:
    target = 64 * n_ranges
    fraction = min(1.0, 1.5 * target / max(n_rows, 1))
    sample = keyed.select("_key").sample(False, fraction, seed).collect()
    points = sorted(tuple(r["_key"]) for r in sample)
    if not points:
        return []
    splits = []
    for i in range(1, n_ranges):
        p = points[min(len(points) - 1, (i * len(points)) // n_ranges)]
        if not splits or p > splits[-1]:
            splits.append(p)
    return splits


def running_totals(
    df: DataFrame,
    order: Sequence[SortKey],
    sums: Mapping[str, Column] | None = None,
    *,
    partition_by: Sequence[str] = (),
    position: str = "position",
    n_rows: int | None = None,
    n_ranges: int | None = None,
    rows_per_range: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add a 1-based `position` and running sums in the given order.

    `sums` maps output names to long-valued columns; each output is the sum
    of its column over the rows of the same `partition_by` values up to and
    including the current row. `order` must make the order total (end it
    with unique columns), otherwise ties are ordered arbitrarily.
    """
    sums = dict(sums or {})
    if rows_per_range is None:
        rows_per_range = int(df.sparkSession.conf.get(ROWS_PER_RANGE_CONF, str(DEFAULT_ROWS_PER_RANGE)))
    if rows_per_range < 1:
        raise ValueError(f"{ROWS_PER_RANGE_CONF} must be at least 1, got {rows_per_range}")
    base = df.select("*", *[col.cast("long").alias(f"_s_{name}") for name, col in sums.items()])
    base = base.withColumn("_key", _sort_struct(base, partition_by, order))
    if partition_by:
        base = base.withColumn("_pk", F.struct(*[F.col(c) for c in partition_by]))
    else:
        base = base.withColumn("_pk", F.struct(F.lit(0).alias("p")))

    if n_ranges is None:
        if n_rows is None:
            n_rows = df.count()
        n_ranges = max(1, -(-n_rows // rows_per_range))
    splits: list[tuple] = []
    if n_ranges > 1:
        if n_rows is None:
            n_rows = df.count()
        key_schema = base.select("_key").schema.fields[0].dataType
        splits = _split_points(base, n_rows, n_ranges, seed)
    if splits:
        base = base.withColumn("_range", _range_expr(F.col("_key"), splits, key_schema))
    else:
        base = base.withColumn("_range", F.lit(0))

    w = Window.partitionBy("_range", "_pk").orderBy("_key")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select(
        "*",
        F.row_number().over(w).cast("long").alias("_lpos"),
        *[F.sum(f"_s_{name}").over(running).alias(f"_l_{name}") for name in sums],
    )

    names = list(sums)
    if not splits:
        out = local.select(
            "*",
            F.col("_lpos").alias(position),
            *[F.col(f"_l_{n}").alias(n) for n in names],
        )
    else:
        # Totals per (range, partition value), pre-aggregated before the shuffle,
        # then one row per range: its first partition value and its last one's totals.
        per_pk = base.groupBy("_range", "_pk").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(f"_s_{n}").alias(n) for n in names]
        )
        tail_fields = [F.col("_pk").alias("pk"), F.col("n")] + [F.col(n) for n in names]
        ranges = per_pk.groupBy("_range").agg(
            F.min("_pk").alias("_first"), F.max(F.struct(*tail_fields)).alias("_tail")
        )
        # Ranges are in key order: if a partition value began earlier, the range before ends with it.
        same_tail = Window.partitionBy("_tail.pk").orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        so_far = ranges.select(
            "_range", "_first", F.col("_tail.pk").alias("_last"), *[F.sum(f"_tail.{n}").over(same_tail).alias(f"_off_{n}") for n in ("n", *names)]
        )
        before = Window.orderBy("_range")
        offsets = so_far.select(
            F.col("_range").alias("_orange"),
            F.col("_first").alias("_opk"),
            F.lag("_last").over(before).alias("_before"),
            *[F.lag(f"_off_{n}").over(before).alias(f"_off_{n}") for n in ("n", *names)],
        ).where(F.col("_before") == F.col("_opk"))
        joined = local.join(
            F.broadcast(offsets),
            (F.col("_range") == F.col("_orange")) & (F.col("_pk") == F.col("_opk")),
            "left",
        )
        out = joined.select(
            *local.columns,
            (F.col("_lpos") + F.coalesce(F.col("_off_n"), F.lit(0))).alias(position),
            *[(F.col(f"_l_{n}") + F.coalesce(F.col(f"_off_{n}"), F.lit(0))).alias(n) for n in names],
        )
    internal = {"_key", "_pk", "_range", "_lpos"} | {f"_s_{n}" for n in names} | {f"_l_{n}" for n in names}
    return out.select(*[c for c in out.columns if c not in internal])


def group_medians(
    df: DataFrame, group: str, column: str, name: str, n_rows: int | None = None, n_ranges: int | None = None
) -> DataFrame:
    """Exact median of `column` per `group` value, NULLs skipped, as columns (group, name).

    No group is buffered in one task: positions within each group come from
    `running_totals` (range-split, so a group holding most rows spans many
    tasks), group sizes from a grouped count, and only the one or two middle
    rows of each group are kept. For an even count the median is
    lo + (hi - lo) / 2 of the two middle values. The size table has one row
    per group and is broadcast, so `group` must have few values.
    """
    values = df.where(F.col(column).isNotNull()).select(group, column)
    ranked = running_totals(
        values, (asc(column),), partition_by=(group,), position="_pos", n_rows=n_rows, n_ranges=n_ranges
    )
    sizes = values.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    lower = F.floor((n + 1) / 2)
    upper = F.floor(n / 2) + 1
    middle = ranked.join(F.broadcast(sizes), group).where((F.col("_pos") == lower) | (F.col("_pos") == upper))
    lo, hi = F.col("_lo"), F.col("_hi")
    return (
        middle.groupBy(group)
        .agg(F.min(column).alias("_lo"), F.max(column).alias("_hi"))
        .select(group, (lo + (hi - lo) * F.lit(0.5)).alias(name))
    )
