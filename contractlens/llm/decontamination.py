"""Benchmark items inside documents, found despite small edits.

An item of m words may differ from its occurrence in e words.  Cut into e + 1 pieces,
at least one piece must occur unchanged, so documents are searched for exact pieces
only.  Around each hit, the edit distance in words is computed with Myers'
bit-parallel algorithm, one integer operation per word of the document.

The benchmark is read in blocks of bounded size, each compared with all documents.

Defined results: items and documents without words, or NULL, match nothing; case of
A-Z does not count; repeated rows are reported alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.llm.words import RunHasher, Words, batch_of, slices

BLOCK_ITEMS = 20_000
PIECE = 5  # words that a piece is searched by; fewer where short items have shorter pieces


def distance(item: np.ndarray, words: np.ndarray) -> int:
    """Fewest word edits that turn ``item`` into some run of ``words``."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best = score
    for word in words.tolist():
        equal = places.get(word, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        rise = (down | ~(diagonal | up)) & full
        fall = up & diagonal
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up = (fall | ~(diagonal | rise)) & full
        down = rise & diagonal
    return best


class Items:
    """Pieces of a block of benchmark items, by length."""

    def __init__(self, table: pa.Table, rate: float):
        words = Words(table["text"].combine_chunks(), fold_case=True)
        self.ids = table["item_id"].to_pylist()
        self.words = [words.hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        self.budgets = [int(rate * len(w)) for w in self.words]
        pieces: dict[int, list[tuple[int, int, int]]] = {}
        for i, (item, budget) in enumerate(zip(self.words, self.budgets)):
            length = min(PIECE, len(item) // (budget + 1))
            for k in range(budget + 1 if length else 0):
                at = k * len(item) // (budget + 1)
                hashed = int(RunHasher(item[at: at + length]).grams(length)[0])
                pieces.setdefault(length, []).append((hashed, i, at))
        self.pieces = {}
        for length, found in pieces.items():
            found.sort()
            self.pieces[length] = (np.array([f[0] for f in found], np.uint64), [f[1:] for f in found])

    def hits(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Distance of each (document, item) within the item's budget."""
        words = Words(texts, fold_case=True)
        hasher = RunHasher(words.hashes)
        found: dict[tuple[int, int], int] = {}
        for length, (hashes, places) in self.pieces.items():
            grams = hasher.grams(length)
            first = np.searchsorted(hashes, grams)
            for p in np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == grams).tolist():
                doc, at = int(words.doc[p]), int(first[p])
                while at < len(hashes) and hashes[at] == grams[p]:
                    item, offset = places[at]
                    at += 1
                    if found.get((doc, item)) == 0:
                        continue
                    budget, own = self.budgets[item], self.words[item]
                    low = max(words.bounds[doc], p - offset - budget)
                    high = min(words.bounds[doc + 1], p - offset + len(own) + budget)
                    edits = distance(own, words.hashes[low:high])
                    if edits <= budget:
                        found[doc, item] = min(edits, found.get((doc, item), edits))
        return found


def _blocks(benchmark: DataFrame, rate: float) -> Iterator[Items]:
    items = benchmark.select("item_id", "text").where("text is not null")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    for block in range(blocks):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block
        yield Items(items.where(own).toArrow(), rate)


def find_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.15) -> DataFrame:
    """Every document with a benchmark item in it: doc_id, item_id and edits.

    ``rate`` is the share of an item's words that may be edited.
    """
    def search(items: Items):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                found = items.hits(batch.column("text"))
                yield batch_of(doc_id=batch.column("doc_id").take(pa.array([d for d, _ in found], pa.int64())),
                               item_id=pa.array([items.ids[i] for _, i in found], pa.int64()),
                               edits=pa.array(list(found.values()), pa.int32()))
        return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, item_id long, edits int")

    leaks = None
    for items in _blocks(benchmark, rate):
        part = search(items)
        leaks = part if leaks is None else leaks.unionByName(part)
    return leaks


def _clean(items: Items) -> Column:
    """Whether a text holds none of the items."""
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        keep, at = np.ones(len(texts), dtype=bool), 0
        for part in slices([batch_of(text=texts)]):
            keep[[at + d for d, _ in items.hits(part.column("text"))]] = False
            at += part.num_rows
        return pa.array(keep)

    return clean("text")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = 0.15) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    for items in _blocks(benchmark, rate):
        docs = docs.where(_clean(items))
    return docs
