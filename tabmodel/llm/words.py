"""Words of a text: column expressions, and 64-bit word hashes for Arrow batches.

A word is a run of characters other than the space and the five ASCII line and
tab characters, so a no-break space or any other Unicode blank is part of a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"

# Bytes of text that a task turns into arrays at a time; the arrays take some twenty times as much.
SLICE_BYTES = 1_000_000

_MULTIPLIER = 0x9E3779B97F4A7C15


def word_array(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    """How many words ``text`` has; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes all words of a list of UTF-8 texts with whole-array operations.

    A word's hash is a polynomial in its bytes modulo 2^64, taken as the
    difference of two running sums, so no word is handled on its own.
    """

    def __init__(self) -> None:
        self._byte = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
        self._blank = np.zeros(256, dtype=bool)
        self._blank[[9, 10, 11, 12, 13, 32]] = True
        self._power = np.ones(1, dtype=np.uint64)
        self._inverse = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._power) < n:
            base = 0x2545F4914F6CDD1D
            n = max(n, 1 << 20)
            for name, factor in (("_power", base), ("_inverse", pow(base, -1, 1 << 64))):
                steps = np.full(n, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words of all texts in order, and the offsets of each text's first word."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
        self._grow(len(data) + 1)
        blank = self._blank[data]
        edge = np.flatnonzero(np.diff(blank, prepend=True))
        starts, ends = edge[::2], edge[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._byte[data] * self._power[: len(data)], out=sums[1:])
        hashes = mix64((sums[ends] - sums[starts]) * self._inverse[starts])
        lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        return hashes, np.searchsorted(starts, bounds)


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    base = 0xD1342543DE82EF95
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total *= np.uint64(base)
        total += words[i : i + n]
    return mix64(total)


def encoded(texts: Iterable[str | None]) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [(t or "").encode() for t in texts]


def slices_by_bytes(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``limit`` bytes together; a longer text stands alone."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > limit:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def small_batches(
    batches: Iterable[pa.RecordBatch], text: Callable[[pa.RecordBatch], pa.Array] = lambda batch: batch["text"], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts hold about ``limit`` bytes together; a longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(text(batch)), 0), dtype=np.int64) + 1)
        start = 0
        while start < len(ends):
            stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + limit, side="right"))
            stop = max(stop, start + 1)
            yield batch.slice(start, stop - start)
            start = stop
