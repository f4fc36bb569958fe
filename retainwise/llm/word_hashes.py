"""Hash the words of whole columns of texts at once with numpy.

A word is a run of bytes that a 256-entry table marks; such tables can tell
ASCII white space or punctuation from all else, as every byte of a longer UTF-8
character is above 127. A-Z count as a-z. A word's hash is a polynomial of its
bytes modulo 2^64, read from running sums over all texts, and then mixed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa

SPACES = bytes([0x20, *range(0x09, 0x0E)])
LETTERS_AND_DIGITS = b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"

#: Texts are hashed in pieces of about this many bytes; a longer text is a piece of its own.
PIECE = 1 << 19

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(task: Task) -> Task:
    """The task, which at its end returns the memory that Arrow would keep for later ones of the same worker."""

    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return run


def not_spaces() -> np.ndarray:
    """Marks every byte but ASCII white space."""
    marks = np.ones(256, bool)
    marks[list(SPACES)] = False
    return marks


def letters_and_digits() -> np.ndarray:
    """Marks ASCII letters and digits and every byte above 127."""
    marks = np.zeros(256, bool)
    marks[list(LETTERS_AND_DIGITS)] = True
    marks[128:] = True
    return marks


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


BYTE_VALUES = _byte_values()
_powers = {b: np.ones(1, np.uint64) for b in (BASE, BASE_INVERSE)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, kept for texts to come unless very long."""
    if len(_powers[base]) <= n:
        steps = np.full(max(n + 1, PIECE // 2), base, np.uint64)
        steps[0] = 1
        powers = np.cumprod(steps)
        if n > 2 * PIECE:
            return powers
        _powers[base] = powers
    return _powers[base][: n + 1]


@dataclass
class Words:
    """Words of several texts: hash and byte range of each, and where each text and its words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than texts: words of text i are first[i] .. first[i + 1]
    text_starts: np.ndarray


def pieces(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are hashed together."""
    sizes = np.diff(np.asarray(_offsets(texts)))
    begin, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > PIECE:
            yield begin, i
            begin, held = i, 0
        held += int(size)
    if begin < len(sizes):
        yield begin, len(sizes)


def filled(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The texts as one array of large strings, null as the empty text."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    return texts.cast(pa.large_string()).fill_null("")


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)


def words(texts: pa.Array, marks: np.ndarray) -> Words:
    """Hash the words of `texts` (from `filled`)."""
    offsets = _offsets(texts)
    size = int(offsets[-1] - offsets[0])
    if not size:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64), np.zeros(len(offsets), np.int64))
    data = np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))
    at = offsets - offsets[0]
    inside = marks[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < size]
    begins[edges] = inside[edges]
    # A word ends before the next separator or the next text.
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * _powers_of(BASE, size)[:size], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers_of(BASE_INVERSE, size)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, at), at)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n neighbouring words."""
    out = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k in range(n):
        out = mixed(out + hashes[k : len(hashes) - n + 1 + k] + np.uint64(k + 1))
    return out
