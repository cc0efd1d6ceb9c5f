"""Hashing of words and word runs, vectorised over Arrow text columns.

A word is a maximal run of bytes other than space and the control characters
9 to 13.  These bytes never occur inside a multi-byte UTF-8 character, so texts
are cut and hashed as bytes, without a Python loop over words.  All hashes are
64-bit polynomials modulo 2**64, finished by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes, which bounds the memory
# of a task.  A single longer document forms a slice of its own.
SLICE_BYTES = 2 << 20

SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15  # any odd number with well-spread bits


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]  # A-Z hash like a-z

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1 modulo 2**64; the longest table is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= SLICE_BYTES + 1:
            _powers[base] = table
    return table


class RunHasher:
    """Hashes of arbitrary runs of a sequence, from one prefix sum."""

    def __init__(self, codes: np.ndarray):
        self.inverse = pow(_BASE, -1, 1 << 64)
        self.n = len(codes)
        self.sums = np.zeros(self.n + 1, dtype=np.uint64)
        np.cumsum(codes * powers(_BASE, self.n + 1)[: self.n], out=self.sums[1:])

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``codes[start:end]`` for each run, whatever its position."""
        raw = (self.sums[ends] - self.sums[starts]) * powers(self.inverse, self.n + 1)[starts]
        return mixed(raw + (ends - starts).astype(np.uint64))

    def grams(self, n: int) -> np.ndarray:
        """Hash of every run of ``n`` items, by start."""
        if self.n < n:
            return np.zeros(0, dtype=np.uint64)
        last = self.n - n + 1
        raw = (self.sums[n:] - self.sums[:last]) * powers(self.inverse, self.n + 1)[:last]
        return mixed(raw + np.uint64(n))


class Words:
    """The words of a slice of documents: byte spans, hashes and document bounds.

    ``gaps`` marks the bytes that part words, by default white space.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False, gaps: np.ndarray = SPACES):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = raw[at[0]: at[-1]]
        self.text_bounds = at - at[0]
        letter = ~gaps[self.data]
        first, last = letter.copy(), letter.copy()
        first[1:] &= ~letter[:-1]
        last[:-1] &= ~letter[1:]
        edges = self.text_bounds[(self.text_bounds > 0) & (self.text_bounds < len(self.data))]
        first[edges] = letter[edges]
        last[edges - 1] = letter[edges - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        codes = (FOLDED_CODES if fold_case else BYTE_CODES)[self.data]
        self.hashes = RunHasher(codes).runs(self.starts, self.ends)
        #: Words of document i are bounds[i] .. bounds[i+1].
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.doc = np.repeat(np.arange(len(texts)), self.counts)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``most`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def longs(x: np.ndarray) -> pa.Array:
    """Unsigned hashes as a column of Spark longs."""
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def batch_of(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()], names=list(columns))


def by_slices(texts: pa.Array, f) -> np.ndarray:
    """Apply ``f`` (an array of texts to one value a text) in slices of bounded size."""
    batch = batch_of(text=texts)
    return np.concatenate([np.zeros(0), *[f(part.column("text")) for part in slices([batch])]])
