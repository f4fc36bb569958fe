"""Link documents whose word n-grams overlap by Jaccard similarity, exactly, and group them.

A text is the set of its distinct shingles of `size` words, four by default. Two sets this similar
must share a shingle among the first few of each (the prefix), when all sets are
put in one order. Shingles that many documents share come last in that order,
so they hardly ever make candidates.

1. Each task reports the shingles that are common within it. One that is common
   in the corpus is common in some task. The `MOST_COMMON` most frequent of them
   are sent to all tasks; the choice affects only the number of candidates.
2. Each document gives its set's size, a key of the set and the prefix. Documents
   with equal sets are one node from here on.
3. Nodes that share a size and prefix, or one of their smallest hashes, are
   compared with one leader each, a few times with other leaders. This joins large
   groups of near copies in a few comparisons for each member.
4. Nodes of one group and one component so far share an entry in the lists of
   documents by prefix shingle. In each list, entries outside its main component
   meet all others; pairs that sizes or positions rule out go; the groups left
   are expanded to their members and verified by their texts.

Only pairs that are already connected are skipped, so the components are those
of all links.

Nulls and odd rows: texts without words link with nothing, not even each other;
rows without an id are grouped but can't name a group, and always stay; shorter texts are one shingle of all their words; repeated rows are equal sets;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm import word_hashes as wh
from retainwise.llm.components import components
from retainwise.llm.text import table, text_of
from retainwise.sources.store import stored

SHINGLE = 4
MIN_PERCENT = 85

#: Shingles that can be called common, and those that a task counts at once.
MOST_COMMON = 1 << 21
COUNTED = 1 << 22

#: Keys are sent to every task up to this many (8 bytes each); beyond it both sides are shuffled.
BROADCAST_ROWS = 1_000_000

SMALLEST = 4

#: How often nodes are compared with leaders before all remaining pairs are.
TURNS = 2

#: Bytes of a shingle's hash that prefixes keep.
STORED_BYTES = 6


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Per text: the sorted hashes of its distinct shingles."""
    texts = wh.filled(texts)
    for begin, end in wh.pieces(texts):
        w = wh.words(texts.slice(begin, end - begin), wh.not_spaces())
        runs = wh.sequences(w.hashes, size)
        for a, b in zip(w.first.tolist(), w.first[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            else:
                yield wh.sequences(w.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def common_shingles(rows: DataFrame, size: int) -> np.ndarray:
    """Hashes of the most frequent shingles, at most MOST_COMMON, sorted."""

    @wh.releasing
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, used = np.empty(COUNTED, np.uint64), 0

        def counts(shingles: np.ndarray) -> pa.RecordBatch:
            shingles.sort()
            least = max(2, len(shingles) // MOST_COMMON)
            # Equal shingles are neighbours: one counts if as many as `least` follow from its first place on.
            repeated = shingles[least - 1 :] == shingles[: len(shingles) - least + 1]
            repeated[1:] &= shingles[1 : len(repeated)] != shingles[: len(repeated) - 1]
            often = shingles[: len(repeated)][repeated]
            n = np.searchsorted(shingles, often, "right") - np.searchsorted(shingles, often)
            return pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(n)], ["shingle", "n"])

        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), size):
                if used and used + len(shingles) > COUNTED:
                    yield counts(every[:used])
                    used = 0
                if len(shingles) <= COUNTED:
                    every[used : used + len(shingles)] = shingles
                    used += len(shingles)
                # A longer set has no repeats, so it alone makes no shingle common.
        if used:
            yield counts(every[:used])

    counts = stored(rows.select("text").mapInArrow(local, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")), "common_shingles")
    # The lowest count from which on they are few enough; a count has one row here, however many shingles have it.
    least, held = 2, 0
    for row in counts.groupBy("n").agg(F.count("*").alias("shingles")).orderBy(F.desc("n")).toLocalIterator():
        held += row["shingles"]
        if held > MOST_COMMON:
            least = row["n"] + 1
            break
    often = counts.where(F.col("n") >= least)
    return np.sort(often.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))


def signatures(rows: DataFrame, common: np.ndarray, size: int, percent: int) -> DataFrame:
    """Per row (id, text_hash, text): the number of shingles, a key of the set, its prefix, its smallest hashes,
    how many it has by last byte and how many aren't common."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    @wh.releasing
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        for batch in batches:
            n, keys, prefixes, smallest, counts, n_rare = [], [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                n.append(len(shingles))
                keys.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1)
                if len(last):
                    rare = last[np.minimum(np.searchsorted(last, shingles), len(last) - 1)] != shingles
                    ordered = np.concatenate([shingles[rare], shingles[~rare]])
                    n_rare.append(int(rare.sum()))
                else:
                    ordered = shingles
                    n_rare.append(len(shingles))
                least = -(-percent * len(shingles) // 100)
                first = ordered[: len(shingles) - least + 1] >> np.uint64(16)
                prefixes.append(first.view(np.uint8).reshape(-1, 8)[:, :STORED_BYTES].tobytes())
                smallest.append(shingles[:SMALLEST].view(np.int64))
                counts.append(np.minimum(np.bincount(shingles.view(np.uint8)[::8], minlength=256), 255).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(keys, pa.int64()), pa.array(prefixes, pa.binary()), pa.array(smallest, pa.list_(pa.int64())), pa.array(counts, pa.binary()), pa.array(n_rare, pa.int64())],
                ["id", "text_hash", "n", "key", "prefix", "smallest", "counts", "rare"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"id {kind}, text_hash long, n long, key long, prefix binary, smallest array<long>, counts binary, rare long")


def postings(entries: DataFrame) -> DataFrame:
    """A row for each shingle of each entry's prefix: the entry's group and component, its size and how many shingles are left."""

    @wh.releasing
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            prefixes = batch.column("prefix").to_pylist()
            sizes = np.array([len(x) // STORED_BYTES for x in prefixes])
            shingles = np.zeros((sizes.sum(), 8), np.uint8)
            shingles[:, :STORED_BYTES] = np.frombuffer(b"".join(prefixes), np.uint8).reshape(-1, STORED_BYTES)
            of = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            position = np.concatenate([np.arange(x) for x in sizes])
            n = batch.column("n").take(of)
            columns = [pa.array(shingles.view(np.int64)[:, 0]), batch.column("grp").take(of), batch.column("component").take(of), n.cast(pa.int32()), pa.array((n.to_numpy() - position).astype(np.int32))]
            yield from pa.Table.from_arrays(columns, ["shingle", "grp", "component", "n", "left"]).to_batches(100_000)

    return entries.select("prefix", "grp", "component", "n").mapInArrow(spread, "shingle long, grp long, component long, n int, left int")


def sendable(rows: DataFrame) -> DataFrame:
    """The stored `rows`, marked for broadcast if they are few enough."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that may be similar by how many shingles their sets have of each last byte."""
    counts = nodes.select("key", "counts")
    both = pairs.join(counts.toDF("a", "counts_a"), "a").join(counts.toDF("b", "counts_b"), "b").select("a", "b", "counts_a", "counts_b")

    @wh.releasing
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 256) for c in ("counts_a", "counts_b"))
            most, every = np.minimum(a, b).sum(1, np.int64), a.sum(1, np.int64) + b.sum(1, np.int64)
            # Counts stop at 255, which says nothing about such sets.
            full = (a == 255).any(1) | (b == 255).any(1)
            may = pa.array(full | ((100 + percent) * most >= percent * every))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(may)

    return stored(both.mapInArrow(compare, "a long, b long"), "possible_pairs")


def linked(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of node keys whose texts are similar enough. `nodes` has the text_hash of each key."""
    pairs = possible(pairs, nodes, percent)
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    wanted = stored(nodes.select("key", "text_hash").join(wanted, "key"), "wanted_texts")
    found = texts.join(sendable(wanted), "text_hash").groupBy("key").agg(F.first("text").alias("text"))
    found = stored(found, "candidate_texts")
    both = pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")

    @wh.releasing
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"), "links")


def leader_pairs(nodes: DataFrame, percent: int, turn: int) -> DataFrame:
    """Each node with a leader that shares its size and prefix or one of its smallest hashes, if not yet connected.

    The first leaders are those with the fewest rare shingles: the text that near copies come from has none of
    their changes. Every further turn has other leaders.
    """
    buckets = F.array_append("smallest", F.xxhash64("grp"))
    rows = nodes.select("key", "component", "n", "rare", F.explode(buckets).alias("bucket"))
    rank = F.xxhash64("key", F.lit(turn)) if turn else F.col("rare")
    leader = F.min(F.struct(rank.alias("rank"), "key", "component", "n")).alias("first")
    leaders = rows.groupBy("bucket").agg(leader, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    pairs = rows.join(leaders, "bucket").where(F.col("component") != F.col("first.component"))
    pairs = pairs.where(100 * F.least("n", "first.n") >= percent * F.greatest("n", "first.n"))
    pairs = pairs.select(F.greatest("key", "first.key").alias("a"), F.least("key", "first.key").alias("b"))
    return stored(pairs.distinct(), "leader_pairs")


def remaining_pairs(signed: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different components that may be similar, by the prefixes of their groups."""
    groups = nodes.groupBy("grp", "component").agg(F.min(F.struct("key", "id")).alias("first"))
    groups = stored(groups.select("component", F.col("first.key").alias("of_key"), F.col("first.id").alias("of_id")), "prefix_groups")
    entries = signed.join(sendable(groups), (F.col("key") == F.col("of_key")) & F.col("id").eqNullSafe(F.col("of_id")))
    # Dealt out once, for counting and for the join. Lists within one component have no pairs left.
    lists = postings(entries).repartition("shingle")
    shared = lists.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    lists = stored(lists.join(shared.select("shingle"), "shingle"), "shared_shingles")
    sizes = lists.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("size", "component"))["component"].alias("main"))
    lists = lists.join(main, "shingle")
    names = ("grp", "component", "n", "left")
    one = lists.where("component <> main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in names])
    two = lists.select("shingle", "main", *[F.col(c).alias(f"{c}_b") for c in names])
    # A pair outside the main component would come twice; its smaller component comes first.
    once = (F.col("component_b") == F.col("main")) | (F.col("component_a") < F.col("component_b"))
    enough = (100 + percent) * F.least("left_a", "left_b").cast("long") >= percent * (F.col("n_a").cast("long") + F.col("n_b"))
    pairs = one.join(two, "shingle").where((F.col("component_a") != F.col("component_b")) & once & enough)
    pairs = pairs.select("grp_a", "component_a", "grp_b", "component_b").distinct()
    members = nodes.select("grp", "component", "key")
    for side in ("a", "b"):
        pairs = pairs.join(members.toDF(f"grp_{side}", f"component_{side}", side), [f"grp_{side}", f"component_{side}"])
    return stored(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "remaining_pairs")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, percent: int = MIN_PERCENT) -> DataFrame:
    """Per document: id, text_hash, n_shingles and component_id, the smallest id that links lead to."""
    rows = docs.select(F.col(id_col).alias("id"), text_of(F.col(text_col)).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    signed = signatures(rows, common_shingles(rows, size), size, percent)
    signed = stored(signed.withColumn("grp", F.xxhash64("n", "prefix")), "shingle_sets")
    nodes = signed.where("n > 0").groupBy("key").agg(
        F.min(F.struct("id", "text_hash")).alias("row"), *[F.first(c).alias(c) for c in ("n", "grp", "smallest", "counts", "rare")]
    )
    nodes = stored(nodes.select("key", "row.*", "n", "grp", "smallest", "counts", "rare"), "distinct_sets")
    texts = rows.select("text_hash", "text")
    grown, joined = nodes.withColumn("component", F.col("key")), None
    for turn in range(TURNS + 1):
        pairs = leader_pairs(grown, percent, turn) if turn < TURNS else remaining_pairs(signed, grown, percent)
        links = linked(pairs, nodes, texts, size, percent)
        if joined is None or not links.isEmpty():
            edges = links if joined is None else links.union(joined.toDF("a", "b"))
            joined = stored(components(edges), "components")
            grown = nodes.join(joined.withColumnRenamed("node", "key"), "key", "left")
            grown = stored(grown.select("key", "id", "n", "grp", "smallest", "rare", F.coalesce("component", "key").alias("component")), "grown_sets")
    named = signed.select("id", "text_hash", "n", "key").join(joined.withColumnRenamed("node", "key"), "key", "left")
    named = stored(named.withColumn("component", F.coalesce("component", "key")), "named_components")
    first = named.where("n > 0").groupBy("component").agg(F.min("id").alias("first"))
    named = named.join(first, "component", "left")
    component_id = F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("id"))
    return named.select("id", "text_hash", F.col("n").alias("n_shingles"), component_id.alias("component_id"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE, percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of `docs` with the smallest id of their group, with all their columns.

    Rows that repeat both an id and a text stay or go together.
    """
    groups = similar_groups(docs, id_col, text_col, size, percent)
    others = stored(groups.where("id <> component_id").select("id", "text_hash").distinct(), "similar_rows")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_of(F.col(text_col))).alias("text_hash"))
    return rows.join(sendable(others), ["id", "text_hash"], "left_anti").select("row.*")


def documents_similar_groups(spark: SparkSession, location: str) -> DataFrame:
    """Shingles and group of near copies of every document."""
    return similar_groups(table(spark, location, "documents")).select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
