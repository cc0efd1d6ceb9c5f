"""Near-duplicate documents by b-bit MinHash.

A set of word shingles is summed up by the minima of many hash functions; two sets agree
in each with the probability of their Jaccard similarity.  Bands of a few minima bring
documents together, with so many bands that a pair at the threshold is missed less than
once in ten million.  Of every minimum only the low bits are kept, packed into a few
64-bit numbers.  Different minima agree in these bits by chance, which the estimate of the
similarity corrects for: differing minima, found by counting bits, are rarer by that
chance.  Pairs whose estimate is six standard deviations too low are dropped; all others
are confirmed on the full sets, after a bound on their difference has spared most of those
just below the threshold.

Defined results: a text without words, or a NULL text, has an empty set and links with
nothing; a text with fewer words than a shingle has one shingle, the whole sequence; rows
that repeat an id keep a row each.  Other columns are not looked at.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.near_links import ParitySketch, Sets, Sketch, drop_linked, link_classes
from contractlens.llm.words import mixed

BAND = 4  # minima that must all agree
BITS = 4  # kept of each minimum
HASHES = 128
DEVIATIONS = 6

_CODES = mixed(np.arange(1, 2 * HASHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
FACTORS, SHIFTS = _CODES[:HASHES] | np.uint64(1), _CODES[HASHES:]


def minima(sets: Sets, n: int) -> np.ndarray:
    """The smallest value of every hash function over each set; 0 for empty sets."""
    out = np.zeros((HASHES, n), dtype=np.uint64)
    some = np.flatnonzero(sets.sizes > 0)
    if len(some):
        starts = sets.bounds[some]
        for k in range(HASHES):
            out[k, some] = np.minimum.reduceat(sets.hashes * FACTORS[k] + SHIFTS[k], starts)
    return out


def bands(sets: Sets, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A mark for every band of every document, and the document of each."""
    some = np.flatnonzero(sets.sizes > 0)
    grouped = mixed(minima(sets, n)[:, some]).reshape(HASHES // BAND, BAND, len(some))
    marks = np.zeros((len(grouped), len(some)), dtype=np.uint64)
    for place in range(BAND):
        marks = mixed(marks + grouped[:, place])
    marks = mixed(marks + np.arange(len(grouped), dtype=np.uint64)[:, None])
    return marks.ravel(), np.tile(some, len(grouped))


class LowBits(Sketch):
    """The low bits of all minima, packed."""

    longs = HASHES * BITS // 64

    def __init__(self, least: int):
        # Different minima agree in their low bits once in 2 ** BITS.
        differ = (1 - least / 100) * (1 - 2.0 ** -BITS)
        self.most = math.floor(HASHES * differ + DEVIATIONS * math.sqrt(HASHES * differ * (1 - differ)))

    def of(self, sets: Sets, n: int) -> np.ndarray:
        low = (minima(sets, n) & np.uint64(2 ** BITS - 1)).T.reshape(n, self.longs, 64 // BITS)
        return (low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS))).sum(axis=2, dtype=np.uint64).view(np.int64)

    def folded(self, x):
        """One bit for each minimum whose kept bits differ in any place."""
        ones = sum(1 << at for at in range(0, 64, BITS))
        if isinstance(x, np.ndarray):
            any_bit = x.copy()
            for k in range(1, BITS):
                any_bit |= x >> np.uint64(k)
            return any_bit & np.uint64(ones)
        any_bit = x
        for k in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, k))
        return any_bit.bitwiseAND(F.lit(ones).cast("long"))

    def may_link(self, differ, sizes):
        return differ <= self.most


def near_duplicates(docs: DataFrame, shingle: int = 5, least: int = 80) -> DataFrame:
    """The class of every document under links of ``least`` percent similarity.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    """
    return link_classes(docs, shingle, least, bands, [LowBits(least), ParitySketch(least)], F.when(F.col("n_shingles") > 0, F.lit(HASHES // BAND)).otherwise(0))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, least: int = 80) -> DataFrame:
    """The documents without those that link to a smaller id, with all their columns."""
    return drop_linked(docs, near_duplicates(docs, shingle, least))
