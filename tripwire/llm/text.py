"""Words of whole Arrow text columns as numpy arrays.

A word is a run of anything but ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). Texts stay in their Arrow buffer:
words are byte positions in it, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: What separates terms: white space, ASCII punctuation and control characters.
BETWEEN_TERMS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: An odd multiplier and its inverse modulo 2**64, for hashes of byte and word runs.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def blocks(text: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of slices with about ``block_bytes`` of text each; a longer text is a slice of its own."""
    size = pc.fill_null(pc.binary_length(text), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size, dtype=np.int64) // block_bytes
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(text)]):
        if end > start:
            yield start, end - start


def prefer_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers a few MB at a time. Spark's own limit would take many times as much of an executor's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, so that memory follows neither the batch size nor the length of its texts."""
    for batch in batches:
        for start, n in blocks(batch.column(column), block_bytes):
            yield batch.slice(start, n)
        del batch
        pa.default_memory_pool().release_unused()  # workers live on, and would hold the largest batch so far


def text_udf(returns: str) -> Callable[[Callable[[pa.Array], pa.Array]], Callable[..., Column]]:
    """Make a Spark function of a text column from a function of a text array, called for each block of texts."""

    def made(of_block: Callable[[pa.Array], pa.Array]) -> Callable[..., Column]:
        def of_texts(text: pa.Array) -> pa.Array:
            if not len(text):
                return of_block(text)
            return pa.concat_arrays([of_block(text.slice(start, n)) for start, n in blocks(text)])

        def of_column(text: Column | str) -> Column:  # the type's text can be parsed only once there is a session
            return arrow_udf(of_texts, returns)(text)

        of_column.of_texts = of_texts
        return of_column

    return made


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2**64. One table for each base is kept, the longest so far."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(n + n // 16 + 1, base, np.uint64)
        known[0] = 1
        _POWERS[base] = np.multiply.accumulate(known, out=known)
    return known[:n]


def first_of_each(keys: np.ndarray) -> np.ndarray:
    """One position of each distinct key. A small table takes the place of a sort: keys that lose theirs to another try again."""
    table = np.zeros(1 << 18, np.int64)
    left, found = np.arange(len(keys)), []
    while len(left):
        at = keys[left] * 0x9E3779B1 >> 7 & len(table) - 1
        table[at] = left
        winner = table[at]
        found.append(left[winner == left])
        left = left[keys[winner] != keys[left]]
    return np.concatenate(found) if found else left


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, the same in every process."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    return mix((total[end] - total[start]) * powers(BASE_INVERSE, len(data) + 1)[start])


@dataclass
class Words:
    """Words of n texts. ``data``: bytes of all texts; ``bounds``: n + 1 positions of the texts in it."""

    data: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # n + 1 positions of the texts' words

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same in every process. lower: as if A-Z were a-z."""
        return span_hashes(LOWER[self.data] if lower else self.data, self.start, self.end)

    def joined(self, lower: bool = False) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and each word's place there (one place more than there are words)."""
        size = self.end - self.start
        place = np.append(0, np.cumsum(size + 1))
        out = np.full(place[-1], 0x20, np.uint8)
        data = LOWER[self.data] if lower else self.data
        at = np.arange(size.sum())
        before = np.repeat(np.cumsum(size) - size, size)
        out[at - before + np.repeat(place[:-1], size)] = data[at - before + np.repeat(self.start, size)]
        return out.tobytes(), place

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many of the marked words each text has."""
        return np.diff(np.append(0, np.cumsum(marked))[self.first])

    def bytes_per_text(self, marked: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marked))[self.bounds])


def words_of(text: pa.Array, between: np.ndarray = SPACE) -> Words:
    """The words of each text; a null has none. between: by byte, whether it separates words."""
    text = pc.fill_null(text, "")
    _, offsets, data = text.buffers()
    wide = np.int64 if pa.types.is_large_string(text.type) else np.int32
    bounds = np.frombuffer(offsets, wide, len(text) + 1, text.offset * wide().itemsize).astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    data, bounds = data[bounds[0] : bounds[-1]], bounds - bounds[0]
    word = ~between[data]
    starts, ends = word.copy(), word.copy()
    starts[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    filled = np.flatnonzero(np.diff(bounds))
    starts[bounds[filled]] = word[bounds[filled]]
    ends[bounds[filled + 1] - 1] = word[bounds[filled + 1] - 1]
    start = np.flatnonzero(starts)
    return Words(data, bounds, start, np.flatnonzero(ends) + 1, np.searchsorted(start, bounds))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, by its first position."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return mix((total[length:] - total[:-length]) * powers(BASE_INVERSE, n))
