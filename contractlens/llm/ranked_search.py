"""The best-matching documents for every item of a query set, by the Best Position Algorithm.

Terms are runs of ASCII letters and digits and of all other non-ASCII characters.  A
document scores by the frequency of an item's terms, their rarity and its own length, in
whole numbers, so that scores do not depend on the order of summation.

Documents are searched where they lie.  A task keeps for each term an impact list: the
documents that hold it, from high to low contribution.  For an item it reads the lists of
its terms from the top; every document met is scored at once by direct access to the
other lists, which marks its positions there as seen, too.  The best position of a list is
the end of its unbroken run of seen positions.  No unseen document can score more than
the contributions that follow the best positions, and reading stops when their sum falls
strictly below the lowest kept score.  Each task returns its best documents, and these
are ranked together.

The items are read in blocks of bounded size, each compared with all documents.

Defined results: documents and items without terms, or NULL, match nothing; documents
without an id count in the statistics but are not ranked; rows that repeat an id are ranked
one by one; items that repeat both id and text count once.  Other columns are not looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.llm.words import Words, batch_of, slices

BLOCK_ITEMS = 20_000
POSTINGS = 1_000_000  # entries of the impact lists that a task holds at a time
FIRST_READ = 8  # positions read from every list at first; doubled each time

GAPS = np.zeros(256, dtype=bool)
GAPS[:128] = [not chr(c).isalnum() for c in range(128)]

DOCUMENTS, LENGTH = -1, -2  # stand in for a term in the statistics


def terms_of(texts: pa.Array) -> Words:
    return Words(texts, fold_case=True, gaps=GAPS)


class Items:
    """A block of items: the terms that occur in them, and each item's own."""

    def __init__(self, table: pa.Table):
        words = terms_of(table["text"].combine_chunks())
        self.ids = table["item_id"].to_pylist()
        self.terms, places = np.unique(words.hashes, return_inverse=True)
        self.own = [np.unique(places[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]

    def postings(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and occurrences, for every term of the block in every document."""
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[at] == words.hashes
        found, times = np.unique(words.doc[known] * len(self.terms) + at[known], return_counts=True)
        return found // len(self.terms), found % len(self.terms), times


class Weights:
    """What a term adds to the score of a document, from statistics of all documents."""

    def __init__(self, counts: dict[int, int], terms: int):
        self.documents, self.length = counts.get(DOCUMENTS, 0), max(counts.get(LENGTH, 0), 1)
        self.rarity = np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * counts.get(t, 0) + 1)))
                                for t in range(terms)], dtype=np.int64)

    def impacts(self, term: np.ndarray, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        spread = 50 + 50 * length * self.documents // self.length
        return self.rarity[term] * (1_000_000_000 * times // (1000 * times + 20 * spread))


class ImpactLists:
    """The documents of each term from high to low impact, with direct access by document."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int, documents: int):
        self.term, self.impact = term, impact
        self.rows = np.searchsorted(doc, np.arange(documents + 1))  # entries of each document
        order = np.lexsort((-impact, term))
        self.place = np.empty(len(order), dtype=np.int64)  # where an entry stands in the lists
        self.place[order] = np.arange(len(order))
        self.listed_doc, self.listed_impact = doc[order], impact[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))
        self.shift = np.full(terms, -1, dtype=np.int64)
        self.done = np.zeros(documents, dtype=bool)

    def entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All entries of the given documents, and to which of them each belongs."""
        sizes = self.rows[docs + 1] - self.rows[docs]
        owner = np.repeat(np.arange(len(docs)), sizes)
        first = np.cumsum(sizes) - sizes
        return np.arange(len(owner)) - first[owner] + self.rows[docs][owner], owner

    def search(self, own: np.ndarray, best: Best) -> None:
        """Add to ``best`` every document that may be among the best for the terms ``own``."""
        own = own[self.bounds[own + 1] > self.bounds[own]]
        if not len(own):
            return
        sizes = self.bounds[own + 1] - self.bounds[own]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        self.shift[own] = starts
        at = np.arange(ends[-1]) + np.repeat(self.bounds[own] - starts, sizes)
        docs, impacts = self.listed_doc[at], np.append(self.listed_impact[at], 0)
        positions, seen = np.arange(ends[-1]), np.zeros(ends[-1], dtype=bool)
        depth, step, met = 0, FIRST_READ, []
        while True:
            read = starts[:, None] + np.arange(depth, depth + step)
            new = np.unique(docs[read[read < ends[:, None]]])
            new = new[~self.done[new]]
            if len(new):
                self.done[new] = True
                met.append(new)
                entry, owner = self.entries(new)
                mine = self.shift[self.term[entry]] >= 0
                entry, owner = entry[mine], owner[mine]
                term = self.term[entry]
                seen[self.place[entry] - self.bounds[term] + self.shift[term]] = True
                scores = np.zeros(len(new), dtype=np.int64)
                np.add.at(scores, owner, self.impact[entry])
                best.add(scores, new)
            unseen = np.minimum.reduceat(np.where(seen, ends[-1], positions), starts)
            if (unseen == ends[-1]).all() or impacts[unseen].sum() < best.lowest:
                break
            depth, step = depth + step, step * 2
        self.shift[own] = -1
        for new in met:
            self.done[new] = False


class Best:
    """The ``k`` highest scores met so far, equal ones by ascending document id."""

    def __init__(self, k: int):
        self.k, self.lowest = k, 0
        self.scores = self.ids = np.zeros(0, dtype=np.int64)
        self.names = self.ids  # ids of the documents that are being searched

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        likely = scores >= self.lowest
        scores, ids = np.append(self.scores, scores[likely]), np.append(self.ids, self.names[docs[likely]])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.lowest = int(self.scores[-1])


def _statistics(docs: DataFrame, items: Items) -> Weights:
    """Documents of each term, documents with any term, and the length of all."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, documents, length = np.zeros(len(items.terms), dtype=np.int64), 0, 0
        for batch in slices(batches):
            words = terms_of(batch.column("text"))
            documents, length = documents + int((words.counts > 0).sum()), length + len(words.hashes)
            held += np.bincount(items.postings(words)[1], minlength=len(held))
        found = np.flatnonzero(held)
        yield batch_of(term=pa.array([DOCUMENTS, LENGTH, *found.tolist()], pa.int64()),
                       n=pa.array([documents, length, *held[found].tolist()], pa.int64()))

    # One row for each term of the block: a bounded result.
    sums = docs.select("text").mapInArrow(rows, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return Weights({r.term: r.n for r in sums.collect()}, len(items.terms))


def _search(docs: DataFrame, items: Items, weights: Weights, k: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items.ids]
        held, size = [], 0

        def search() -> None:
            ids, counts, *postings = zip(*held)
            before = np.cumsum([0, *map(len, ids)])
            doc = np.concatenate([d + b for d, b in zip(postings[0], before)])
            term, impact = map(np.concatenate, postings[1:])
            lists = ImpactLists(doc, term, impact, len(items.terms), int(before[-1]))
            names = np.concatenate(ids)
            for own, top in zip(items.own, best):
                top.names = names
                lists.search(own, top)

        for batch in slices(batches):
            words = terms_of(batch.column("text"))
            doc, term, times = items.postings(words)
            impact = weights.impacts(term, times, words.counts[doc])
            some = impact > 0
            held.append((batch.column("doc_id").to_numpy(), words.counts, doc[some], term[some], impact[some]))
            size += int(some.sum())
            if size >= POSTINGS:
                search()
                held, size = [], 0
        if held:
            search()
        yield batch_of(item=pa.array(np.repeat(np.arange(len(best)), [len(b.ids) for b in best])),
                       doc_id=pa.array(np.concatenate([b.ids for b in best])), score=pa.array(np.concatenate([b.scores for b in best])))

    first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = (docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(rows, "item long, doc_id long, score long")
             .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), "item long, item_id long")
    # At most a block of items: a bounded broadcast.
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-scoring documents (doc_id, text) for every query (item_id, text).

    Returns item_id, rank from 1, doc_id and score; only scores above 0 count, and equal
    scores are ranked by ascending doc_id.
    """
    rows = queries.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = max(1, -(-rows.count() // BLOCK_ITEMS))
    found = None
    for block in range(blocks):
        items = Items(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow())
        if len(items.terms):
            part = _search(docs, items, _statistics(docs, items), k)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found
