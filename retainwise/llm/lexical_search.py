"""Rank documents for text queries by the words they share, best first and exact.

The corpus becomes an index of blocks of documents. A block has the posting list
of each of its terms: the documents with the term, and how often it occurs. A
query takes the posting lists of its terms and lays a sparse table over them,
which gives the greatest impact of a term in any range of documents at once.
The sum of these over the query's terms bounds the score of every document in
the range. The search starts with the whole block, takes the ranges of highest
bound, scores the document of greatest impact in each and goes on with the
ranges before and after it, until no bound reaches the k-th best score.

Rare terms weigh more than common ones, and long documents need more occurrences
than short ones. Scores are whole numbers, so results don't depend on the order
of additions.

Each block of queries meets each block of the index once, and only the k best
documents of both go on, so nothing grows with the posting lists but the index.

Nulls and odd rows: null texts and texts without a term have no score; documents
without an id take no part; every row is a document of its own, also where ids
or texts repeat; equal scores go by the smaller id. Queries that repeat an id, or
have none, are ranked one by one. Queries without terms, or whose terms no
document has, get no rows, like all queries of an empty corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm import word_hashes as wh
from retainwise.llm.text import table
from retainwise.sources.store import stored

TOP = 10

#: UTF-8 bytes of text in a block of the index, and queries in a block.
BLOCK_BYTES = 1 << 24
QUERY_BLOCK = 1000

#: Low bits of a sparse table's entries, which hold the place in the posting lists.
PLACE = 31

INDEX = "documents long, words long, ids binary, sizes binary, terms array<long>, counts array<int>, docs binary, times binary"
FOUND = "number long, doc_id long, score long"


def text_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts of blocks of about BLOCK_BYTES, in the order of the ids."""
    texts = wh.filled(batch.column("text"))
    ids = batch.column("id").to_numpy()
    sizes = np.array([len(x) for x in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)], np.int64)
    which = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    for block in np.unique(which):
        rows = np.flatnonzero(which == block)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        yield ids[rows], texts.take(pa.array(rows))


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of the texts, one after the other, and the number of terms of each text."""
    hashes, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin, end in wh.pieces(texts):
        w = wh.words(texts.slice(begin, end - begin), wh.letters_and_digits())
        hashes.append(w.hashes.view(np.int64))
        sizes.append(np.diff(w.first))
    return np.concatenate(hashes), np.concatenate(sizes)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all documents: one row per block."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in (block for batch in batches if batch.num_rows for block in text_blocks(batch)):
            hashes, sizes = term_hashes(texts)
            order = np.argsort(hashes, kind="stable")
            hashes, doc = hashes[order], np.repeat(np.arange(len(ids), dtype=np.int32), sizes)[order]
            new_term = np.diff(hashes, prepend=hashes[:1] - 1) != 0
            posting = np.flatnonzero(new_term | (np.diff(doc, prepend=-1) != 0))
            begins = np.flatnonzero(new_term[posting])
            row = {
                "documents": int((sizes > 0).sum()), "words": len(hashes), "ids": ids.astype(np.int64).tobytes(), "sizes": sizes.tobytes(),
                "docs": doc[posting].tobytes(), "times": np.diff(posting, append=len(hashes)).astype(np.int32).tobytes(),
                "terms": hashes[posting[begins]], "counts": np.diff(begins, append=len(posting)).astype(np.int32),
            }
            yield pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in kinds.items()], list(kinds))

    kinds = {"documents": pa.int64(), "words": pa.int64(), "ids": pa.binary(), "sizes": pa.binary()}
    kinds |= {"terms": pa.list_(pa.int64()), "counts": pa.list_(pa.int32()), "docs": pa.binary(), "times": pa.binary()}
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    return stored(rows.mapInArrow(index, INDEX), "lexical_index")


class PostingLists:
    """The posting lists of a block, with the impact of each posting."""

    def __init__(self, row: dict, documents: int, words: int):
        self.ids, sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
        self.terms = row["terms"]
        self.begins = np.concatenate([[0], np.cumsum(row["counts"], dtype=np.int64)])
        self.docs = np.frombuffer(row["docs"], np.int32)
        times = np.frombuffer(row["times"], np.int32).astype(np.int64)
        length = 25 + 75 * sizes * documents // max(words, 1)
        self.impacts = 1_000_000_000 * times // (1000 * times + 8 * length[self.docs])

    def top(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents for weighted terms, of those that score `least` or more."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        known &= weights > 0
        if not known.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return Search(self, at[known], weights[known]).best(k, least)


class Search:
    """Best-first search over one block for one query."""

    def __init__(self, block: PostingLists, lists: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = block.ids, weights
        sizes = block.begins[lists + 1] - block.begins[lists]
        self.ends = np.cumsum(sizes)
        places = np.arange(self.ends[-1])
        which = np.repeat(block.begins[lists] - (self.ends - sizes), sizes) + places
        self.docs, self.impacts = block.docs[which], block.impacts[which]
        # Ascending over all lists, so one search finds documents in each of them.
        self.first_key = np.arange(len(lists)) * len(self.ids)
        self.keys = np.repeat(self.first_key, sizes) + self.docs
        # Of equal impacts the first place is the greatest, so documents of smaller id come first.
        levels = int(sizes.max()).bit_length()
        self.greatest = np.zeros((levels, len(places)), np.int64)
        self.greatest[0] = self.impacts << PLACE | ((1 << PLACE) - 1 - places)
        for level in range(1, levels):
            below, half = self.greatest[level - 1], 1 << (level - 1)
            np.maximum(below[: len(places) - half], below[half:], out=self.greatest[level, : len(places) - half])

    def bounds(self, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For ranges of all lists: the sum of greatest weighted impacts, and the document of the greatest one."""
        sizes = ends - begins
        level = np.maximum(np.frexp(sizes)[1] - 1, 0)
        some = sizes > 0
        entry = np.maximum(self.greatest[level, np.where(some, begins, 0)], self.greatest[level, np.where(some, ends - (1 << level), 0)])
        impacts = np.where(some, entry >> PLACE, 0) * self.weights
        most = impacts.argmax(1)
        place = (1 << PLACE) - 1 - (entry[np.arange(len(entry)), most] & ((1 << PLACE) - 1))
        return impacts.sum(1), self.docs[place]

    def best(self, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents that score `least` or more."""
        begins, ends = np.concatenate([[0], self.ends[:-1]])[None], self.ends[None]
        bound, split = self.bounds(begins, ends)
        first = np.zeros(1, np.int64)
        docs = scores = np.zeros(0, np.int64)
        at_once, last = 8, len(self.ids)
        while True:
            # A range of equal bound matters only if it has documents of smaller id than the k-th best.
            open_ = (bound > least) | ((bound == least) & (first < last))
            if not open_.any():
                return self.ids[docs], scores
            begins, ends, bound, split, first = (x[open_] for x in (begins, ends, bound, split, first))
            order = np.argpartition(-bound, at_once) if len(bound) > at_once else np.arange(len(bound))
            now, later = order[:at_once], order[at_once:]
            doc, b, e = split[now], begins[now], ends[now]
            place = np.searchsorted(self.keys, self.first_key + doc[:, None])
            here = (place < e) & (self.docs[np.minimum(place, len(self.docs) - 1)] == doc[:, None])
            score = (np.where(here, self.impacts[np.minimum(place, len(self.docs) - 1)], 0) * self.weights).sum(1)
            docs, scores = np.concatenate([docs, doc]), np.concatenate([scores, score])
            top = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[top], scores[top]
            docs, scores = docs[scores >= least], scores[scores >= least]
            if len(docs) == k:
                least, last = int(scores[-1]), int(docs[-1])
            new_begins, new_ends = np.concatenate([b, place + here]), np.concatenate([place, e])
            new_bound, new_split = self.bounds(new_begins, new_ends)
            begins, ends = np.concatenate([begins[later], new_begins]), np.concatenate([ends[later], new_ends])
            bound, split = np.concatenate([bound[later], new_bound]), np.concatenate([split[later], new_split])
            first = np.concatenate([first[later], first[now], doc + 1])
            at_once = min(2 * at_once, 256)


def weighted_terms(index: DataFrame, queries: DataFrame, documents: int) -> DataFrame:
    """Per query: its number, and its terms with their weights in this corpus, times their repeats."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sizes = term_hashes(wh.filled(batch.column("text")))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("number").to_numpy(), sizes)), pa.array(hashes)], ["number", "term"])

    terms = queries.select("number", "text").mapInArrow(cut, "number long, term long").groupBy("number", "term").agg(F.count("*").alias("repeats"))
    terms = stored(terms, "query_terms")
    entries = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("entry")).select(F.col("entry.terms").alias("term"), "entry.counts")
    holding = entries.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("counts").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    terms = terms.join(holding, "term").withColumn("weight", weight * F.col("repeats"))
    return terms.groupBy("number").agg(F.collect_list(F.struct("term", "weight")).alias("terms"))


def ranked(
    index: DataFrame, queries: DataFrame, k: int = TOP, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Per row of `queries` its k best documents of the index: the query's id, rank (from 1), doc_id and score."""
    documents, words = (x or 0 for x in index.agg(F.sum("documents"), F.sum("words")).first())
    queries = queries.select(F.monotonically_increasing_id().alias("number"), F.col(id_col).alias("asked"), F.col(text_col).cast("string").alias("text"))
    queries = stored(queries, "queries")
    weighted = weighted_terms(index, queries, documents)
    n_blocks = 1 + queries.count() // QUERY_BLOCK
    # Queries are texts of a few words; a block of them is one row.
    asked = weighted.groupBy(F.pmod(F.xxhash64("number"), F.lit(n_blocks)).alias("block")).agg(F.collect_list(F.struct("number", "terms")).alias("asked"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        so_far: dict[int, np.ndarray] = {}
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            lists = {name: row.column(name)[0].as_py() for name in ("ids", "sizes", "docs", "times")}
            lists |= {name: row.column(name).flatten().to_numpy() for name in ("terms", "counts")}
            block = PostingLists(lists, documents, words)
            found = []
            for query in row.column("asked")[0].as_py():
                terms, weights = (np.array([x[name] for x in query["terms"]], np.int64) for name in ("term", "weight"))
                # The k-th best score of the blocks before is a limit for this one.
                best = so_far.get(query["number"], np.zeros(0, np.int64))
                ids, scores = block.top(terms, weights, k, int(best[-1]) if len(best) == k else 1)
                so_far[query["number"]] = -np.sort(-np.concatenate([best, scores]))[:k]
                found.append((np.full(len(ids), query["number"]), ids, scores))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], ["number", "doc_id", "score"])

    # Both sides are whole blocks, so few rows meet; Spark broadcasts the smaller side only if it is small.
    found = index.drop("documents", "words").crossJoin(stored(asked, "query_blocks").select("asked")).mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return found.join(queries.select("number", "asked"), "number").select(F.col("asked").alias(id_col), "rank", "doc_id", "score")


def documents_ranked(spark: SparkSession, location: str) -> DataFrame:
    """The 10 documents that share most with each benchmark item, weighted by how rare the shared words are."""
    return ranked(build_index(table(spark, location, "documents")), table(spark, location, "benchmark"))
