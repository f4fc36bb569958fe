"""Find and remove passages of benchmark items in training documents.

The items' words form a generalised suffix automaton. Streaming a document's
words through it gives, at every word, the longest passage ending there that
some item contains. Where that reaches a whole window (13 words, or all of a
shorter item), the window's words are hits. The automaton says which items
contain the window. A document is contaminated when hits cover a share of its
words.

Short sequences of words that no item has end every passage. So one pass over the
documents keeps the runs made of known sequences, found with filters of a fixed
size, and writes them beside the rows. Equal runs of different documents are
searched once. Benchmarks of any size are cut into blocks of a bounded size; tasks build an
automaton for each and stream a bounded share of the runs through it.

Nulls and odd rows: texts without words hold nothing, and items without words
match nothing; items that repeat an id count once, and those
without an id hit words but are not named; an empty documents table gives an
empty result, and without items all documents are clean.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from retainwise.llm import word_hashes as wh
from retainwise.llm.text import table, total
from retainwise.sources.store import stored

WINDOW = 13
MIN_PERCENT = 5

#: UTF-8 bytes of benchmark text per automaton.
BLOCK_BYTES = 1_000_000

#: Words of a run that one task streams through an automaton.
RUN_WORDS = 2_000_000

#: Most words of a sequence in the filters, and bits of the filter for each length (8 MB).
GRAM = 5
FILTER_BITS = 1 << 26

SPANS = "array<struct<first:long,last:long,from:long,to:long>>"
RUNS = pa.list_(pa.struct([
    ("key", pa.binary()), ("first", pa.int64()), ("words", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
]))


class PassageAutomaton:
    """Generalised suffix automaton over word hashes, with the windows of each item."""

    def __init__(self, items: dict[str, list[list[int]]], window: int):
        self.next, self.link, self.length = [{}], [-1], [0]
        texts = [(item, text) for item, texts in items.items() for text in texts if text]
        for _, text in texts:
            self._insert(text)
        #: Per state: the windows that end there, as window length -> items; and the next state up its links that has some.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, text in texts:
            self._mark(item, text, min(window, len(text)))
        self.above = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[state]
            self.above[state] = up if up in self.windows else self.above[up]

    def _new(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for `state`'s longest passage plus `word`, which already has an edge; split off where too long."""
        to = self.next[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._new(self.length[state] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = copy
        while state >= 0 and self.next[state].get(word) == to:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _insert(self, text: list[int]) -> None:
        last = 0
        for word in text:
            if word in self.next[last]:
                last = self._split(last, word)
                continue
            state, up = self._new(self.length[last] + 1, 0, {}), last
            while up >= 0 and word not in self.next[up]:
                self.next[up][word] = state
                up = self.link[up]
            if up >= 0:
                self.link[state] = self._split(up, word)
            last = state

    def _mark(self, item: str, text: list[int], size: int) -> None:
        state = 0
        for i, word in enumerate(text):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i + 1 >= size:
                self.windows.setdefault(state, {}).setdefault(size, set()).add(item)

    def stream(self, text: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """(position, window length, items) of each window that ends at a position of `text`."""
        state, matched = 0, 0
        for i, word in enumerate(text):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word not in self.next[state]:
                continue
            state, matched = self.next[state][word], matched + 1
            at = state if state in self.windows else self.above[state]
            while at > 0:
                for size, items in self.windows[at].items():
                    if size <= matched:
                        yield i, size, items
                at = self.above[at]


@dataclass(frozen=True)
class Filters:
    """Which sequences of words the items have, by their length, and the shortest window of items with whole sequences."""

    bits: dict[int, np.ndarray]
    shortest: int

    def has(self, w: wh.Words, size: int) -> np.ndarray:
        """Whether some item may have the sequence of `size` words that starts at each word, within one text."""
        at = places(w.hashes, size)
        return ((self.bits[size][at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(bool) & (left_of(w)[: len(at)] >= size)


def places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The filter's bit for each sequence of `size` words."""
    return (wh.sequences(hashes, size) % np.uint64(FILTER_BITS)).astype(np.int64)


def left_of(w: wh.Words) -> np.ndarray:
    """The number of words from each word to the end of its text."""
    return np.repeat(w.first[1:], np.diff(w.first)) - np.arange(len(w.hashes))


def filters(items: DataFrame, window: int) -> Filters:
    """The filters of all items: at most GRAM of them, each of a fixed size."""
    most = min(GRAM, window)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = wh.words(wh.filled(batch.column("text")), wh.letters_and_digits())
            left, sizes = left_of(w), np.repeat(np.diff(w.first), np.diff(w.first))
            for size in range(1, most + 1):
                # Items of fewer words than a whole sequence are one of their own length.
                own = (left >= size) & ((sizes == size) | (size == most))
                at = places(w.hashes, size)[own[: max(len(own) - size + 1, 0)]]
                shortest = np.minimum(sizes[own], window)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size)), pa.array(at >> 15), pa.array(at & 32767), pa.array(shortest)], ["size", "part", "at", "shortest"])

    rows = items.select("text").mapInArrow(sequences, "size long, part long, at long, shortest long")
    bits: dict[int, np.ndarray] = {}
    shortest = window
    for row in rows.groupBy("size", "part").agg(F.bitmap_construct_agg("at").alias("bits"), F.min("shortest").alias("shortest")).toLocalIterator():
        part = bits.setdefault(row["size"], np.zeros(FILTER_BITS // 8, np.uint8))[row["part"] * 4096 :]
        part[:4096] = np.frombuffer(row["bits"], np.uint8)
        shortest = min(shortest, row["shortest"]) if row["size"] == most else shortest
    return Filters(bits, shortest)


def runs(w: wh.Words, known: Filters) -> Iterator[tuple[int, int]]:
    """Word ranges outside which no window lies, each within one text."""
    n = len(w.hashes)
    inside, whole, goes_on = np.zeros(n, bool), np.zeros(n + 1, np.int64), np.zeros(n + 1, bool)
    for size in known.bits:
        has = known.has(w, size) if size <= n else np.zeros(0, bool)
        for k in range(size if len(has) else 0):
            inside[k : k + len(has)] |= has
            if k:
                goes_on[k : k + len(has)] |= has
        if size < GRAM:
            whole[1 : len(has) + 1] += has
    begins, ends = np.flatnonzero(inside & ~goes_on[:-1]), np.flatnonzero(inside & ~goes_on[1:]) + 1
    short_items = np.cumsum(whole)
    keep = (ends - begins >= known.shortest) | (short_items[ends] > short_items[begins])
    yield from zip(begins[keep].tolist(), ends[keep].tolist())


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of (first word, word after the last) in order; those that overlap become one."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first < out[-1][1]:
            first, last = out[-1][0], max(last, out[-1][1])
            out.pop()
        out.append((first, last))
    return out


def known_runs(texts: pa.Array, known: Filters) -> tuple[np.ndarray, list[list[dict]]]:
    """Per text: its number of words, and its runs of words that items may have."""
    texts = wh.filled(texts)
    n_words = np.zeros(len(texts), np.int64)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for begin, end in wh.pieces(texts):
        w = wh.words(texts.slice(begin, end - begin), wh.letters_and_digits())
        n_words[begin:end] = np.diff(w.first)
        for a, b in runs(w, known):
            text = int(np.searchsorted(w.first, a, "right")) - 1
            words = w.hashes[a:b].view(np.int64)
            found[begin + text].append({
                "key": hashlib.blake2b(words.tobytes(), digest_size=16).digest(), "first": a - int(w.first[text]),
                "words": words, "starts": w.starts[a:b] - w.text_starts[text], "ends": w.ends[a:b] - w.text_starts[text],
            })
    return n_words, found


def searched_runs(found: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Per different run: its key, the spans of its words that are windows, and the items that have them."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    parts = 1 + (found.agg(F.sum(F.size("words"))).first()[0] or 0) // RUN_WORDS
    block = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    items = items.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "item", "text")
    found = found.select("key", "words").dropDuplicates(["key"]).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"), "key", "words"
    )

    def search(items: pa.Table, found: pa.Table) -> pa.Table:
        texts: dict[str, list[list[int]]] = {}
        for item, text in zip(items["item"].to_pylist() if len(found) else [], items["text"]):
            words = wh.words(wh.filled(pa.array([text.as_py()])), wh.letters_and_digits())
            texts.setdefault(item, []).append(words.hashes.view(np.int64).tolist())
        automaton = PassageAutomaton(texts, window)
        rows = []
        for key, words in zip(found["key"].to_pylist(), found["words"]):
            hits = list(automaton.stream(words.as_py()))
            if hits:
                spans = merged([(i - size + 1, i + 1) for i, size, _ in hits])
                rows.append({"key": key, "spans": [dict(zip(("first", "last"), x)) for x in spans], "items": sorted(set().union(*[x for _, _, x in hits]) - {None})})
        spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        return pa.Table.from_pylist(rows, pa.schema([("key", pa.binary()), ("spans", spans), ("items", pa.list_(pa.string()))]))

    hits = items.groupBy("block", "part").cogroup(found.groupBy("block", "part")).applyInArrow(
        search, "key binary, spans array<struct<first:long,last:long>>, items array<string>"
    )
    # One row for each block that knows the run.
    hits = hits.groupBy("key").agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"), F.flatten(F.collect_list("items")).alias("items"))
    return hits.withColumn("spans", united(F.col("spans")))


def united(spans: Column) -> Column:
    """Sorted spans (first, last), of which those that overlap become one."""
    def add(done: Column, x: Column) -> Column:
        top = F.get(done, F.size(done) - 1)
        both = F.struct(top["first"].alias("first"), F.greatest(top["last"], x["last"]).alias("last"))
        return F.when(x["first"] < top["last"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both))).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def searched(rows: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """`rows` (row and text) with n_words, `spans` and `items` instead of the text."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    known = rows.sparkSession.sparkContext.broadcast(filters(items, window))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = known_runs(batch.column("text"), known.value)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(n_words), pa.array(found, RUNS)], ["row", "n_words", "runs"])

    runs_type = "array<struct<key:binary,first:long,words:array<long>,starts:array<long>,ends:array<long>>>"
    kinds = rows.sparkSession.createDataFrame([], f"n_words long, runs {runs_type}").schema
    rows = rows.mapInArrow(wh.releasing(look_up), StructType([StructField("row", rows.schema["row"].dataType), *kinds]))
    rows = stored(rows.withColumn("number", F.monotonically_increasing_id()), "benchmark_runs")
    found = rows.select("number", F.inline("runs"))
    place = lambda x: F.struct(
        (F.col("first") + x["first"]).alias("first"), (F.col("first") + x["last"]).alias("last"),
        F.get("starts", x["first"]).alias("from"), F.get("ends", x["last"] - 1).alias("to"),
    )
    hits = found.join(searched_runs(found, items, window), "key").select("number", F.transform("spans", place).alias("spans"), "items")
    hits = hits.groupBy("number").agg(
        F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    # Only rows with runs are shuffled; most have none.
    without = rows.where(F.size("runs") == 0).select("row", "n_words", F.expr(f"cast(array() as {SPANS})").alias("spans"), F.expr("cast(array() as array<string>)").alias("items"))
    others = rows.where(F.size("runs") > 0).select("number", "row", "n_words").join(hits, "number", "left")
    others = others.select("row", "n_words", *[F.coalesce(c, F.array().cast(without.schema[c].dataType)).alias(c) for c in ("spans", "items")])
    rows = without.unionByName(others)
    n_hit = total(F.transform("spans", lambda x: x["last"] - x["first"]))
    return rows.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= MIN_PERCENT * F.col("n_words"))
    )


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Per document: its id, n_words, n_hit, contaminated, the hit `spans` (word and byte ranges) and the `items` found."""
    rows = docs.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(text_col).cast("string").alias("text"))
    rows = searched(rows, benchmark, item_id_col, item_text_col, window)
    return rows.select(F.col("row.id").alias(id_col), "n_words", "n_hit", "contaminated", "spans", "items")


def without_spans(text: Column, spans: Column) -> Column:
    """The text with the spans' bytes cut out."""
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("kept"))
    part = lambda a, b: F.call_function("substring", text.cast("binary"), (a + 1).cast("int"), (b - a).cast("int")).cast("string")
    step = lambda acc, x: F.struct(x["to"].alias("at"), F.concat(acc["kept"], part(acc["at"], x["from"])).alias("kept"))
    return F.aggregate(spans, begin, step, lambda acc: F.concat(acc["kept"], part(acc["at"], F.octet_length(text).cast("long"))))


def decontaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, max_span: int | None = None,
) -> DataFrame:
    """The rows of `docs` that aren't contaminated, with all their columns.

    With `max_span`, passages of more hit words than that are also cut from the texts that stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("text"))
    rows = searched(rows, benchmark, item_id_col, item_text_col, window).where(~F.col("contaminated"))
    if max_span is not None:
        long = F.filter("spans", lambda x: x["last"] - x["first"] > max_span)
        text = F.when(F.size(long) > 0, without_spans(F.col(f"row.{text_col}"), long)).otherwise(F.col(f"row.{text_col}"))
        rows = rows.withColumn("row", F.col("row").withField(text_col, text))
    return rows.select("row.*")


def documents_contamination(spark: SparkSession, location: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found and the verdict."""
    rows = benchmark_hits(table(spark, location, "documents"), table(spark, location, "benchmark"))
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
