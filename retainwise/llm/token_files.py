"""Write a corpus as token-id files that training jobs can map into memory, and read them back.

A folder holds, for each part of the id range, `part-N.bin` with the token ids
of all its documents as unsigned little-endian integers (16 bits if the
vocabulary allows, else 32), `part-N.idx` with the 64-bit offset of each
document in it and the end of the last, and `part-N.ids` with the 64-bit
document ids. Parts follow each other in ascending document id, and a table of
the parts has each part's first position in the corpus, a prefix sum.

Each task writes its part under a name of its own and renames it when it is
whole, so a task that is run again leaves the same files. The folder must be
mounted at the same path on every machine.

Where the tokenizer ignores case, drops white space and never joins letters with
punctuation, as the word-level BPE does that is the default, texts are cut at ASCII
white space, and each distinct word of some thousand texts is handled once. Words are
cut before punctuation, and equal pieces are encoded once while a task remembers them.
Other tokenizers encode whole texts.

Nulls and odd rows: a null or empty text is a document of the end id alone; rows
without an id come first; rows that repeat an id are ordered by their text; an
empty table gives no files and an empty result.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retainwise.llm.text import table, text_of
from retainwise.sources.store import shared_folder, stored

TOKENIZER = "word_bpe_49k.json"
END_ID = 1

#: Distinct pieces that a task remembers before it starts anew.
REMEMBERED = 1_500_000

NO_ID = np.iinfo(np.int64).min
PARTS = "part int, path string, documents long, tokens long, width int"


ONE_SPACE = bytes(0x20 if i in range(0x09, 0x0E) else i for i in range(256))
LOWER_CASE = ONE_SPACE.lower()
LETTER, MARK = "[A-Za-z0-9]", "[.,!?;:]"
MARKS = re.compile(f"(?<={LETTER})(?={MARK})".encode())


def cut(text: str) -> list[bytes]:
    """Pieces of the text that have the same ids on their own: cut at white space and before marks that follow a letter."""
    raw = text.encode()
    # In lower case, a text might spell a special token that it doesn't have.
    raw = raw.translate(ONE_SPACE if b"<|" in raw else LOWER_CASE)
    return MARKS.sub(b" ", raw).split()


def ignores_spaces_and_case(tokenizer: dict) -> bool:
    """Whether the tokenizer lower-cases all text and then encodes runs of letters, and of marks, each on its own without white space."""
    flat = lambda part, key: [x for own in part[key] for x in flat(own, key)] if key in (part or {}) else [part or {}]
    lower = any(x.get("type") == "Lowercase" for x in flat(tokenizer.get("normalizer"), "normalizers"))
    splits = [x for x in flat(tokenizer.get("pre_tokenizer"), "pretokenizers") if x.get("type") == "Split"]
    return lower and any(
        x["behavior"] == "Removed" and x["invert"] and x["pattern"].get("Regex", "").endswith(r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+") for x in splits
    )


def strung(ids: np.ndarray, begins: np.ndarray, which: np.ndarray, step: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the items `which` one after the other, and where each begins and the last ends; item i has ids[begins[i] : begins[i + 1]]."""
    begin, sizes = begins[which], np.diff(begins)[which]
    at = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(at[-1], ids.dtype)
    # In steps, so that the positions stay in the processor's cache.
    for i in range(0, len(which), step):
        a, b = at[i], at[min(i + step, len(which))]
        # Position k of the output lies as far into its item's ids as it lies behind the item's begin in the output.
        out[a:b] = ids[np.repeat(begin[i : i + step] - at[:-1][i : i + step], sizes[i : i + step]) + np.arange(a, b)]
    return out, at


def ended(ids: np.ndarray, at: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids with the end id after each text, and the number of ids of each text; text i has ids[at[i] : at[i + 1]]."""
    return np.insert(ids, at[1:], end_id), np.diff(at) + 1


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.by_word = ignores_spaces_and_case(json.loads(tokenizer_json))
        self.cut = cut if self.by_word else lambda text: [text.encode()] if text else []
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.forget()

    def forget(self) -> None:
        # A new piece gets the next number when it is looked up.
        self.number: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def ids_of(self, pieces: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces, and where each piece begins and the last ends."""
        if len(self.number) > REMEMBERED:
            self.forget()
        known = len(self.number)
        which = np.fromiter(map(self.number.__getitem__, pieces), np.int64)
        if new := [*islice(reversed(self.number), len(self.number) - known)][::-1]:
            new_ids = [e.ids for e in self.tokenizer.encode_batch_fast([p.decode() for p in new], add_special_tokens=False)]
            ends = self.begins[-1] + np.cumsum([len(x) for x in new_ids])
            self.begins = np.concatenate([self.begins, ends])
            self.ids = np.concatenate([self.ids, np.array([i for x in new_ids for i in x], np.uint32)])
        return strung(self.ids, self.begins, which)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and the number of ids of each text."""
        pieces = [self.cut(text) for text in texts]
        ids, at = self.ids_of(chain.from_iterable(pieces))
        return ended(ids, at[np.cumsum([0, *map(len, pieces)])], end_id)

    def encode_column(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for a column of texts, of which each distinct word is cut and looked up once."""
        if not self.by_word:
            return self.encode(texts.to_pylist(), end_id)
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        own = distinct.dictionary
        ids, at = self.ids_of(self.cut(" ".join(own.to_numpy(zero_copy_only=False))))
        # White space at either end of a text gives an empty word, which has no piece.
        pieces = np.where(pc.binary_length(own).to_numpy(), pc.count_substring_regex(own, LETTER + MARK).to_numpy() + 1, 0)
        ids, at = strung(ids, at[np.concatenate([[0], np.cumsum(pieces)])], distinct.indices.to_numpy())
        return ended(ids, at[words.offsets.to_numpy()], end_id)


_encoders: dict[int, PieceEncoder] = {}


def encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json)
    return _encoders[key]


def mounted(folder: str) -> Path:
    """The local path of a folder that every machine has mounted."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are mapped into memory, so they need a mounted folder, not {folder}")
    return Path(unquote(url.path))


def in_steps(texts: pa.Array, most: int = 1 << 22) -> Iterator[pa.Array]:
    """The texts in runs of about `most` bytes."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    begin = 0
    while begin < len(texts):
        held = ends[begin - 1] if begin else 0
        end = max(int(np.searchsorted(ends, held + most, "right")), begin + 1)
        yield texts[begin:end]
        begin = end


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID
) -> DataFrame:
    """Write `docs` to `folder` and return the stored table of parts, with each part's first position as `base`."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    target = str(mounted(folder))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encode = encoder(tokenizer.value)
        names = {kind: f"{target}/part-{task.partitionId():06d}.{kind}" for kind in ("bin", "idx", "ids")}
        own = {kind: f"{name}.{uuid.uuid4().hex}" for kind, name in names.items()}
        documents = tokens = 0
        files: dict = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            if not files:
                os.makedirs(target, exist_ok=True)
                files = {kind: open(name, "wb") for kind, name in own.items()}
                files["idx"].write(np.zeros(1, "<u8").tobytes())
            for texts in in_steps(batch.column("text")):
                ids, sizes = encode.encode_column(texts, end_id)
                files["bin"].write(ids.astype(f"<u{encode.width}").tobytes())
                files["idx"].write((tokens + np.cumsum(sizes)).astype("<u8").tobytes())
                tokens += len(ids)
            files["ids"].write(batch.column("id").fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
            documents += batch.num_rows
        if files:
            for kind, file in files.items():
                file.close()
                os.replace(own[kind], names[kind])
            row = [[task.partitionId()], [names["bin"][:-4]], [documents], [tokens], [encode.width]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, (pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int32()))],
                ["part", "path", "documents", "tokens", "width"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_of(F.col(text_col)).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    parts = stored(rows.mapInArrow(write, PARTS), "token_parts")
    # One row per part, so one task can sum them up.
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return stored(parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))), "token_parts")


def read_token_files(parts: DataFrame) -> DataFrame:
    """Per document of the files: id, start in the corpus, n_tokens and ids_crc32 (of its ids as 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids = np.memmap(f"{part['path']}.bin", f"<u{part['width']}", "r")
            offsets = np.fromfile(f"{part['path']}.idx", "<u8").astype(np.int64)
            names = np.fromfile(f"{part['path']}.ids", "<i8")
            for a in range(0, len(names), 10_000):
                at = offsets[a : a + 10_001]
                crc = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(at, at[1:])]
                name = names[a : a + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name, mask=name == NO_ID), pa.array(at[:-1] + part["base"]), pa.array(np.diff(at)), pa.array(crc, pa.int64())],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    n = max(parts.count(), 1)
    return parts.repartitionByRange(n, "part").mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")


def documents_token_files(spark: SparkSession, location: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and return what the files hold of each."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    folder = f"{shared_folder(spark)}/token_files-{uuid.uuid4().hex}"
    parts = write_token_files(table(spark, location, "documents"), folder, tokenizer_path)
    return read_token_files(parts).withColumnRenamed("id", "doc_id")
