"""Align two tokenizers' ids over a corpus, to carry token scores or embeddings from one vocabulary to the other.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model. Both cut the
same bytes, so each token is an interval of bytes. Sorted by start, intervals
belong together until one starts where all before it have ended: there both
tokenizers cut, and a new group begins. Within a group every A token is linked
with every B token. Over the corpus, each linked pair of ids is counted by the
documents that hold it, which tells the usual partner of an id from rare ones.

Where both tokenizers cut at single spaces anyway, texts are cut there first, and
equal pieces are encoded and aligned once while a task remembers them. A task
writes blocks of documents, each with a list of its pairs. Only these lists are
counted and joined, never single links.

Nulls and odd rows: null and empty texts have no tokens. So do texts that the
tokens don't spell byte for byte, such as those with U+2581, which B can't tell
from a space. Special tokens' names inside texts are plain text. Every row counts
as a document of its own, also without an id or with a repeated one. A group of
any length is counted by its distinct ids. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainwise.llm.text import table, text_of
from retainwise.llm.word_hashes import releasing
from retainwise.sources.store import stored

TOKENIZER_A = "byte_bpe_50k.json"
TOKENIZER_B = "piece_bpe_32k.model"

#: Bytes of text in a block, and pieces that a task remembers before it starts anew.
BLOCK_BYTES = 1 << 21
REMEMBERED = 150_000

#: A single space between two other characters; neither tokenizer has a token across it.
CUT = re.compile(r"(?<=\S) (?=\S)")

TOTALS = ("n_a", "n_b", "n_groups", "n_links")
BLOCK = {
    "block": pa.int64(), "ids": pa.list_(pa.int64()), "totals": pa.binary(), "groups_sha256": pa.list_(pa.string()),
    "sizes": pa.binary(), "words": pa.binary(), "word_sizes": pa.binary(), "word_pairs": pa.binary(), "times": pa.binary(),
    "pairs": pa.list_(pa.int64()), "holding": pa.list_(pa.int32()),
}
BLOCK_DDL = (
    "block long, ids array<long>, totals binary, groups_sha256 array<string>, sizes binary, words binary, word_sizes binary, "
    "word_pairs binary, times binary, pairs array<long>, holding array<int>"
)
RESULT = {"id": pa.int64(), **dict.fromkeys((*TOTALS, "n_best", "count_sum"), pa.int64()), "groups_sha256": pa.string()}


def coalesced(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of each A and each B token, for tokens that follow each other and end at these bytes."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([a_ends[:0], [0], a_ends[:-1], [0], b_ends[:-1]]) if len(ends) else ends
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reach[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens) - 1
    return group[: len(a_ends)], group[len(a_ends) :]


def ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers begin .. begin + size - 1 of every range, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(begins - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def counted(group: np.ndarray, ids: np.ndarray, n_groups: int, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group in order, how often each occurs, and how many there are per group."""
    order = np.lexsort((ids, group))
    group, ids = group[order], ids[order]
    new = np.ones(len(ids), bool)
    new[1:] = (group[1:] != group[:-1]) | (ids[1:] != ids[:-1])
    first = np.flatnonzero(new)
    n = np.add.reduceat(np.ones(len(ids), np.int64) if times is None else times[order], first) if len(first) else np.zeros(0, np.int64)
    return ids[first], n, np.bincount(group[first], minlength=n_groups)


def packed(numbers: np.ndarray) -> bytes:
    """Numbers from 0 on with as few bytes each as the greatest needs, after a byte that tells how many."""
    numbers = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return bytes([numbers.itemsize]) + numbers.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def joined(strings: pa.Array, sizes: np.ndarray, mark: str) -> pa.Array:
    """Neighbouring strings, so many at a time, joined by a mark."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int64())
    return pc.binary_join(pa.LargeListArray.from_arrays(offsets, strings), pa.scalar(mark, pa.large_string()))


def cuts_at_spaces(tokenizer: dict, pieces: list[str]) -> bool:
    """Whether pieces between single spaces have the same tokens on their own."""
    before = tokenizer.get("pre_tokenizer") or {}
    by_words = before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
    return by_words and not tokenizer.get("normalizer") and not any(re.search("[^▁]▁", piece) for piece in pieces)


class Aligner:
    """Aligned pieces of text, each distinct one once."""

    def __init__(self, tokenizer_json: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        # A byte-level token has one character per byte: itself if it can be printed, else one from U+0100 on, in order.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [i for i in range(256) if i not in plain]
        byte = {chr(i): i for i in plain} | {chr(0x100 + n): i for n, i in enumerate(other)}
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(byte[c] for c in name) if all(c in byte for c in name) else b"" for name in names]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)
        ]
        self.by_words = cuts_at_spaces(json.loads(tokenizer_json), pieces)
        self.forget()

    def forget(self) -> None:
        none = np.zeros(0, np.int64)
        self.number: dict[str, int] = {}
        self.totals, self.spelled = np.zeros((0, len(TOTALS)), np.int64), np.zeros(0, bool)
        self.groups = pa.array([], pa.large_string())
        self.begins, self.pairs, self.times = np.zeros(1, np.int64), none, none

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts, by number, and how many each text has."""
        if len(self.number) > REMEMBERED:
            self.forget()
        pieces = [(CUT.split(text) if self.by_words else [text]) if text else [] for text in texts]
        new = list(dict.fromkeys(p for own in pieces for p in own if p not in self.number))
        for begin in range(0, len(new), 40_000):
            self.learn(new[begin : begin + 40_000])
        number = self.number
        return np.array([number[p] for own in pieces for p in own], np.int64), np.array([len(own) for own in pieces], np.int64)

    def learn(self, new: list[str]) -> None:
        """Encode and align new pieces, all at once as if they followed each other."""
        # A few at a time, as the tokenizer's results take far more memory than the ids.
        parts = ([" " + piece for piece in new[i : i + 2000]] for i in range(0, len(new), 2000))
        a = [x.ids for part in parts for x in self.a.encode_batch_fast(part, add_special_tokens=False)]
        b = self.b.encode(new, num_threads=1)
        a_bytes, b_bytes = self.a_bytes, self.b_bytes
        raw = [b" " + piece.encode() for piece in new]
        spelled = np.array([
            b"".join([a_bytes[i] for i in x]) == r == b"".join([b_bytes[i] for i in y]) for x, y, r in zip(a, b, raw)
        ])
        good = np.flatnonzero(spelled).tolist()
        a_sizes, b_sizes = (np.array([len(ids[i]) for i in good], np.int64) for ids in (a, b))
        a_ids, b_ids = (np.array([t for i in good for t in ids[i]], np.int64) for ids in (a, b))
        a_ends, b_ends = (np.cumsum([len(own[t]) for t in ids.tolist()], dtype=np.int64) for own, ids in ((a_bytes, a_ids), (b_bytes, b_ids)))
        a_group, b_group = coalesced(a_ends, b_ends)
        n = int(a_group[-1]) + 1 if len(a_group) else 0
        in_a, in_b = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
        piece = np.empty(n, np.int64)  # of each group
        piece[a_group] = np.repeat(np.arange(len(good)), a_sizes)

        totals = np.zeros((len(new), len(TOTALS)), np.int64)
        n_groups = np.bincount(piece, minlength=len(good))
        n_links = np.bincount(piece, in_a * in_b, len(good)).astype(np.int64)
        totals[good] = np.stack([a_sizes, b_sizes, n_groups, n_links], 1)
        sides = [joined(pc.cast(pa.array(ids), pa.large_string()), sizes, ",") for ids, sizes in ((a_ids, in_a), (b_ids, in_b))]
        sizes = np.zeros(len(new), np.int64)
        sizes[good] = n_groups
        names = joined(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), sizes, ";")

        # Per group, each distinct A id with each distinct B id; then equal pairs of a piece together.
        a_ids, a_times, a_kinds = counted(a_group, a_ids, n)
        b_ids, b_times, b_kinds = counted(b_group, b_ids, n)
        group = np.repeat(np.arange(n), a_kinds)
        partners = ranges((np.cumsum(b_kinds) - b_kinds)[group], b_kinds[group])
        each = np.repeat(np.arange(len(a_ids)), b_kinds[group])
        pairs, times, sizes = counted(
            np.array(good, np.int64)[piece[group[each]]], a_ids[each] << 32 | b_ids[partners], len(new), a_times[each] * b_times[partners]
        )
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.totals, self.spelled = np.concatenate([self.totals, totals]), np.concatenate([self.spelled, spelled])
        self.groups = pa.concat_arrays([self.groups, names])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])

    def aligned(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The pieces of all texts that the tokens spell, how many each text has, and each text's groups as `a1,a2|b1;a3|b2`."""
        which, sizes = self.numbers(texts)
        text = np.repeat(np.arange(len(texts)), sizes)
        bad = np.bincount(text, ~self.spelled[which], len(texts)) > 0
        which, sizes = which[~bad[text]], np.where(bad, 0, sizes)
        return which, sizes, joined(self.groups.take(pa.array(which)), sizes, ";")


_aligners: dict[int, Aligner] = {}


def aligner(tokenizer_json: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, kept from task to task."""
    key = zlib.crc32(model, zlib.crc32(tokenizer_json.encode()))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(tokenizer_json, model)
    return _aligners[key]


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts of about BLOCK_BYTES at once."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(int(np.searchsorted(ends, before + BLOCK_BYTES, "right")), begin + 1)
            own = batch.slice(begin, end - begin)
            yield own.column("id"), own.column("text").to_pylist()
            begin = end


def block_row(own: Aligner, block: int, ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
    """A block of documents: what each holds, the pairs of the block, and how many of its documents hold each pair."""
    which, sizes, groups = own.aligned(texts)
    text = np.repeat(np.arange(len(texts)), sizes)
    totals = np.zeros((len(texts), len(TOTALS)), np.int64)
    for i in range(len(TOTALS)):
        totals[:, i] = np.bincount(text, own.totals[which, i], len(texts))
    used, words = np.unique(which, return_inverse=True)
    word_sizes = own.begins[used + 1] - own.begins[used]
    places = ranges(own.begins[used], word_sizes)
    times = own.times[places]
    pairs, word_pairs = np.unique(own.pairs[places], return_inverse=True)
    # Each pair once per document: first each word once, then the pairs of these words.
    once = distinct(text * max(len(used), 1) + words)
    doc, word = np.divmod(once, max(len(used), 1))
    held = word_pairs[ranges((np.cumsum(word_sizes) - word_sizes)[word], word_sizes[word])]
    held = distinct(np.repeat(doc, word_sizes[word]) * max(len(pairs), 1) + held) % max(len(pairs), 1)
    hashes = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups.to_pylist()]
    row = {
        "block": block, "ids": ids, "totals": packed(totals), "groups_sha256": hashes, "sizes": packed(sizes),
        "words": packed(words), "word_sizes": packed(word_sizes), "word_pairs": packed(word_pairs), "times": packed(times),
        "pairs": pairs, "holding": np.bincount(held, minlength=len(pairs)).astype(np.int32),
    }
    return pa.RecordBatch.from_arrays([pa.array([row[name]], kind) for name, kind in BLOCK.items()], list(BLOCK))


@releasing
def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of the blocks: its totals, and the sums over its links of their pairs' counts."""
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        get = lambda name: unpacked(row.column(name)[0].as_py())
        counts, best = (row.column(name).flatten().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("counts", "best"))
        word_pairs, times, words = get("word_pairs"), get("times"), get("words")
        ends, doc_ends = np.cumsum(get("word_sizes")), np.cumsum(get("sizes"))
        found = []
        for value in (best, counts):
            running = np.concatenate([[0], np.cumsum(times * value[word_pairs])])
            of_word = np.diff(running[ends], prepend=0)
            found.append(np.diff(np.concatenate([[0], np.cumsum(of_word[words])])[doc_ends], prepend=0))
        totals = get("totals").reshape(-1, len(TOTALS)).T
        columns = [row.column("ids").flatten(), *totals, *found, row.column("groups_sha256").flatten()]
        yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], list(RESULT))


def prepared(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), text_of(F.col(text_col)).alias("text"))


def shared_tokenizers(spark: SparkSession, tokenizer_path: str, model_path: str):
    return spark.sparkContext.broadcast((Path(tokenizer_path).read_text(encoding="utf-8"), Path(model_path).read_bytes()))


def token_groups(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its groups as `a1,a2|b1;a3|b2,b3`, with ids of A and B in order."""
    tokenizers = shared_tokenizers(docs.sparkSession, tokenizer_path, model_path)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            groups = aligner(*tokenizers.value).aligned(texts)[2]
            yield pa.RecordBatch.from_arrays([ids, groups.cast(pa.string())], ["id", "groups"])

    return prepared(docs, id_col, text_col).mapInArrow(align, "id long, groups string").withColumnRenamed("id", id_col)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Per linked pair of ids: how many documents hold it, and whether that is the most of all pairs with its A id."""
    held = blocks.select(F.explode(F.arrays_zip("pairs", "holding")).alias("held"))
    counts = stored(held.groupBy(F.col("held.pairs").alias("pair")).agg(F.sum("held.holding").alias("n")), "pair_counts")
    a_id = F.shiftright("pair", 32)
    # One row per id of A's vocabulary.
    most = counts.groupBy(a_id.alias("a")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), a_id == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).cast("int").alias("is_best"))


def alignment_totals(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: tokens of both kinds, groups, links, how many links are their A id's most frequent, and the sum of the links' counts."""
    tokenizers = shared_tokenizers(docs.sparkSession, tokenizer_path, model_path)

    @releasing
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for n, (ids, texts) in enumerate(text_blocks(batches)):
            yield block_row(aligner(*tokenizers.value), first + n, ids, texts)

    blocks = stored(prepared(docs, id_col, text_col).mapInArrow(align, BLOCK_DDL), "aligned_blocks")
    entries = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).join(pair_counts(blocks), "pair")
    found = entries.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "n", "is_best"))).alias("found"))
    found = found.select("block", F.col("found.n").alias("counts"), F.col("found.is_best").alias("best"))
    schema = ", ".join(f"{name} {'string' if kind == pa.string() else 'long'}" for name, kind in RESULT.items())
    return blocks.drop("pairs", "holding").join(found, "block", "left").mapInArrow(scored, schema).withColumnRenamed("id", id_col)


def documents_alignment(spark: SparkSession, location: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the sentencepiece vocabulary line up in every document."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return alignment_totals(table(spark, location, "documents"), str(folder / TOKENIZER_A), str(folder / TOKENIZER_B))
