"""Exact top-k search by inner product over a bit-sliced index of quantised vectors.

Every component x of a vector becomes the integer floor(scale * x). The index
holds blocks of vectors. For each component a block has bitmaps over its rows,
one per leading bit of the component's value (its slices). A query adds the
slices, weighted by its own components, with bitmap arithmetic; the sums are
again slices. Read from the most significant slice down, they tell the k-th
largest sum and the rows whose score may still reach the top k, as the bits that
were left out can change a score by a known amount only. These boundary rows are
then scored exactly.

Queries come in blocks as well, and each block of queries meets each block of
the index once. Only the k best rows per query and block of the index go on.

Nulls and odd rows: vectors that are null or hold a null, NaN or infinite
component take no part, nor do rows without an id. Short vectors, empty ones
included, count as zero beyond their end. A query isn't compared with rows of
its own id; each row of a repeated query has results of its own. Equal scores
go by the smaller id. Scores beyond 64 bits become the nearest 64-bit integer.
Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm.text import table
from retainwise.sources.store import stored

SCALE = 1024
TOP = 10
EVERY = 100

#: Components (rows x dimensions) in a block of the index and in a block of queries.
INDEX_BLOCK = 1 << 20
QUERY_BLOCK = 1 << 16

#: Leading bits of the vectors' and the queries' components that the slices use.
SLICES = 7
WEIGHT_BITS = 6

#: Doubles hold integers up to here exactly.
EXACT = float(1 << 53)

BLOCK = "numbers binary, ids binary, vectors binary, dims int, shift int, low binary, slices binary"
FOUND = "number long, query_id long, vec_id long, score long"


def usable(vector: Column) -> Column:
    """Whether the vector has finite numbers only."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def matrix(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Quantised vectors as rows of one matrix, short ones filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    return out


def bitmaps(marks: np.ndarray) -> np.ndarray:
    """Marks along the last axis as bits of 64-bit words."""
    packed = np.packbits(marks, axis=-1, bitorder="little")
    whole = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8) * 8), np.uint8)
    whole[..., : packed.shape[-1]] = packed
    return whole.view(np.uint64)


def sliced(values: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """(shift, low, slices): component d of a row is low[d] + x * 2^shift and less than 2^shift more, with the bits of x in slices[d]."""
    low = values.min(0)
    above = values - low
    shift = max(int(above.max(initial=0)).bit_length() - SLICES, 0)
    x = np.minimum(above // 2.0**shift, (1 << SLICES) - 1).astype(np.uint8).T
    return shift, low, bitmaps((x[:, None, :] >> np.arange(SLICES, dtype=np.uint8)[:, None]) & 1)


def added(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Slices, lowest first, of the sum of all components weighted by `weights`.

    For a negative weight the component's complement is added with the weight's amount.
    """
    flipped = np.where(weights < 0, ~np.uint64(0), np.uint64(0))[:, None, None]
    amount = np.abs(weights)
    columns: list[list[np.ndarray]] = [[] for _ in range(SLICES + WEIGHT_BITS - 1)]
    for bit in range(WEIGHT_BITS):
        uses = (amount >> bit) & 1 == 1
        which = slices[uses] ^ flipped[uses]
        for s in range(SLICES):
            columns[bit + s].append(which[:, s])
    sums, at = [], 0
    while at < len(columns):
        stack = np.concatenate(columns[at])
        carries = []
        # Three bitmaps of one value become one of that value and one of twice the value.
        while len(stack) > 1:
            n = max(len(stack) // 3, 1)
            a, b = stack[:n], stack[n : 2 * n]
            c = stack[2 * n : 3 * n] if len(stack) > 2 else np.zeros_like(a)
            either = a ^ b
            carries.append((a & b) | (either & c))
            stack = np.concatenate([either ^ c, stack[3 * n :]])
        sums.append(stack[0] if len(stack) else np.zeros(slices.shape[-1], np.uint64))
        if carries:
            if at + 1 == len(columns):
                columns.append([])
            columns[at + 1] += carries
        at += 1
    return sums


def kth_largest(sums: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest sum among `rows`, a bitmap; 0 if there are fewer."""
    value = larger = 0
    for s in range(len(sums) - 1, -1, -1):
        ones = rows & sums[s]
        n = int(np.bitwise_count(ones).sum())
        if larger + n >= k:
            rows, value = ones, value | 1 << s
        else:
            rows, larger = rows & ~sums[s], larger + n
    return value


def at_least(sums: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Those of `rows` with a sum of `value` or more."""
    if value <= 0:
        return rows
    more, equal = np.zeros_like(rows), rows
    for s in range(len(sums) - 1, -1, -1):
        if value >> s & 1:
            equal = equal & sums[s]
        else:
            more |= equal & sums[s]
            equal = equal & ~sums[s]
    return more | equal


def rounded(query: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """(shift, weights, rest): the query is weights * 2^shift + rest."""
    shift = max(int(np.abs(query).max(initial=0)).bit_length() - WEIGHT_BITS, 0)
    most = (1 << WEIGHT_BITS) - 1
    weights = np.clip(np.rint(query / 2.0**shift), -most, most)
    return shift, weights.astype(np.int64), query - weights * 2.0**shift


class Block:
    """A block of the index, as its row of the stored table."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"]).reshape(len(self.ids), row["dims"])
        self.shift, self.low = row["shift"], np.frombuffer(row["low"])
        self.slices = np.frombuffer(row["slices"], np.uint64).reshape(row["dims"], SLICES, -1)
        high = self.vectors.max(0)
        self.size = np.maximum(np.abs(self.low), np.abs(high))
        # How far rows lie from the middle of the block: by component, and as a whole.
        self.reach = (high - self.low) / 2
        self.radius = np.linalg.norm(self.vectors - self.low - self.reach, axis=1).max(initial=0)

    def candidates(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """Numbers of the rows whose score may be among the k highest of `rows`."""
        shift, weights, rest = rounded(query)
        sums = added(self.slices, weights)
        # The sums leave out the low bits of the rows and those of the query. Both together change a score by `off` at most.
        used, half = np.abs(query - rest), (2.0**self.shift - 1) / 2
        off = min(used.sum() * half, np.linalg.norm(used) * half * len(query) ** 0.5)
        off += min((np.abs(rest) * self.reach).sum(), np.linalg.norm(rest) * self.radius)
        least = kth_largest(sums, rows, k) - int(2 * off // 2.0 ** (shift + self.shift)) - 1
        bits = np.unpackbits(at_least(sums, rows, least).view(np.uint8), bitorder="little")
        return np.flatnonzero(bits)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows for a query."""
        dims = min(len(query), len(self.low))
        others = self.ids != query_id
        full = np.zeros(len(self.low))
        full[:dims] = query[:dims]
        if (self.size * np.abs(full)).sum() < EXACT and self.size.max(initial=0) < EXACT / 4:
            which = self.candidates(full, bitmaps(others), k) if dims else np.flatnonzero(others)
            scores = (self.vectors[which] @ full).astype(np.int64)
        else:
            which, whole = np.flatnonzero(others), [int(x) for x in full]
            exact = [sum(int(a) * b for a, b in zip(row, whole)) for row in self.vectors[which]]
            scores = np.array([min(max(x, -(1 << 63)), (1 << 63) - 1) for x in exact], np.int64)
        ids = self.ids[which]
        # Complementing reverses the order without overflow.
        best = np.lexsort((ids, ~scores))[:k]
        return ids[best], scores[best]


def blocks(vectors: DataFrame, id_col: str, vector_col: str, scale: int, cells: int, name: str) -> DataFrame:
    """The usable vectors in stored blocks of about `cells` components, with their slices."""
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    n, components = rows.agg(F.count("*"), F.sum(F.size("vector").cast("long"))).first()
    rows = rows.withColumn("number", F.monotonically_increasing_id()).repartition(max(1, -(-max(n, components or 0) // cells)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = matrix(batch.column("vector"), scale)
            shift, low, slices = sliced(values)
            own = {"numbers": batch.column("number").to_numpy(), "ids": batch.column("id").to_numpy(), "vectors": values, "low": low, "slices": slices}
            own = {k: x.tobytes() for k, x in own.items()} | {"dims": values.shape[1], "shift": shift}
            yield pa.RecordBatch.from_pylist([own], schema)

    schema = pa.schema([
        (k, pa.int32() if kind == "int" else pa.binary()) for k, kind in (column.split() for column in BLOCK.split(", "))
    ])
    return stored(rows.mapInArrow(pack, BLOCK), name)


def top_matches(
    vectors: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = SCALE
) -> DataFrame:
    """Per row of `queries` its k best rows of `vectors`: query_id, rank (from 1), vec_id and score."""
    index = blocks(vectors, id_col, vector_col, scale, INDEX_BLOCK, "vector_index")
    asked = blocks(queries, id_col, vector_col, scale, QUERY_BLOCK, "vector_queries")
    asked = asked.select("numbers", F.struct("ids", "vectors", "dims").alias("asked"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            block, ids = Block(row), np.frombuffer(row["asked"]["ids"], np.int64)
            wanted = np.frombuffer(row["asked"]["vectors"]).reshape(len(ids), row["asked"]["dims"])
            found = [block.top(i, query, k) for i, query in zip(ids, wanted)]
            sizes = [len(x) for x, _ in found]
            columns = [
                np.repeat(np.frombuffer(row["numbers"], np.int64), sizes), np.repeat(ids, sizes),
                np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["number", "query_id", "vec_id", "score"])

    # Both sides are whole blocks, so few rows meet; Spark broadcasts the smaller side only if it is small.
    found = index.drop("numbers").crossJoin(asked).mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embeddings_matches(spark: SparkSession, location: str) -> DataFrame:
    """The 10 best matches among all embeddings for each one whose id is divisible by 100."""
    vectors = table(spark, location, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
