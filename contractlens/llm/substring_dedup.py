"""Removal of repeated passages by compaction of a De Bruijn graph of words.

Every window of ``window`` consecutive words is an edge of the graph.  Edges are
far too many to compare one by one, so they are compacted first.  Each window is
named after its anchor, the ``anchor``-word run with the smallest hash inside it;
consecutive windows with one anchor form a path.  About one path starts per seven
words, and equal windows always have equal anchors.

* An anchor whose paths all read the same is not branching: its path occurs as a
  whole or not at all, and the document with the smallest id holds the source.
* A branching anchor continues differently in different places, at the ends of a
  repeated passage.  Its windows are compared edge by edge.

A window is repeated if the same words start earlier: in a document with a smaller
id, or earlier in the same one.  All words under repeated windows are removed.
Where a repeat comes from is known by document and position, so neighbouring
repeats verify and merge into long spans.

Defined results: a NULL text has no words; repeats in rows without an id are only
found inside the row; rows that repeat an id count as the same document; texts
shorter than a window stay whole.  Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.storage import stored
from contractlens.llm.words import RunHasher, Words, batch_of, longs, mixed, slices


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` consecutive values, the first of equals."""
    least, at, reach = values, np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        later = least[step:] < least[:-step]
        at = np.where(later, at[step:], at[:-step])
        least = np.where(later, least[step:], least[:-step])
        reach += step
    return at


class Graph:
    """Windows, anchors and paths of a slice of documents."""

    def __init__(self, texts: pa.Array, window: int, anchor: int):
        self.words = words = Words(texts)
        hasher = RunHasher(words.hashes)
        self.edges = hasher.grams(window)
        n = len(self.edges)
        self.doc = words.doc[:n]
        self.valid = self.doc == words.doc[window - 1:] if n else np.zeros(0, bool)
        grams = hasher.grams(anchor)
        at = leftmost_minimum(grams, window - anchor + 1) if n else np.zeros(0, np.int64)
        first = self.valid.copy()
        first[1:] &= ~self.valid[:-1] | (at[1:] != at[:-1])
        #: Path of every window; windows across documents keep the path before them.
        self.path = np.cumsum(first) - 1
        self.starts = np.flatnonzero(first)
        lengths = np.bincount(self.path[self.valid], minlength=len(self.starts))
        self.anchors = grams[at[self.starts]]
        self.paths = hasher.runs(self.starts, self.starts + lengths + window - 1)
        self.path_doc = self.doc[self.starts]


def _own(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes made distinct per document."""
    return mixed(hashes ^ mixed(doc.astype(np.uint64) + np.uint64(1)))


def _listed(column: pa.Array, hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether each hash is in the list that its own document has in ``column``."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    listed = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    found = np.zeros(len(hashes), dtype=bool)
    if len(listed):
        keys = np.sort(_own(listed, np.repeat(np.arange(len(sizes)), sizes)))
        asked = np.flatnonzero(sizes[doc] > 0)
        mine = _own(hashes[asked], doc[asked])
        at = np.minimum(np.searchsorted(keys, mine), len(keys) - 1)
        found[asked] = keys[at] == mine
    return found



def remove_repeats(docs: DataFrame, window: int = 20, anchor: int = 8) -> DataFrame:
    """Cut every passage of ``window`` or more words that occurs earlier.

    Returns doc_id, n_words, n_removed and ``text``, the kept words joined by one space.
    """
    texts = docs.select("doc_id", "text")

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            graph = Graph(batch.column("text"), window, anchor)
            yield batch_of(anchor=longs(graph.anchors), path=longs(graph.paths),
                           doc_id=batch.column("doc_id").take(pa.array(graph.path_doc)))

    found = texts.mapInArrow(paths, "anchor long, path long, doc_id long")
    shared = (found.groupBy("anchor")
              .agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"),
                   F.min("path").alias("one"), F.max("path").alias("other"))
              .where("source < last")
              .select("anchor", "source", (F.col("one") != F.col("other")).alias("branching")))
    marks = (found.select("anchor", "doc_id").join(shared, "anchor")
             .where("branching or doc_id > source")
             .groupBy("doc_id")
             .agg(F.collect_set(F.when(~F.col("branching"), F.col("anchor"))).alias("repeated"),
                  F.collect_set(F.when(F.col("branching"), F.col("anchor"))).alias("branching")))
    marks = stored(marks, "repeated-anchors")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            batch = batch.filter(pc.fill_null(pc.greater(pc.list_value_length(batch.column("branching")), 0), False))
            if batch.num_rows:
                graph = Graph(batch.column("text"), window, anchor)
                open_paths = _listed(batch.column("branching"), graph.anchors, graph.path_doc)
                at = np.flatnonzero(graph.valid)
                at = at[open_paths[graph.path[at]]]
                yield batch_of(edge=longs(graph.edges[at]), doc_id=batch.column("doc_id").take(pa.array(graph.doc[at])))

    branches = stored(texts.join(marks.select("doc_id", "branching"), "doc_id", "left")
                      .mapInArrow(edges, "edge long, doc_id long"), "branching-edges")
    sources = (branches.groupBy("edge").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
               .where("source < last").select("edge", "source"))
    repeated = (branches.join(sources, "edge").where("doc_id > source")
                .groupBy("doc_id").agg(F.collect_set("edge").alias("edges")))
    known = marks.select("doc_id", "repeated").join(repeated, "doc_id", "full")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            graph = Graph(batch.column("text"), window, anchor)
            words = graph.words
            n = len(words.hashes)
            again = np.zeros(len(graph.edges), dtype=bool)
            at = np.flatnonzero(graph.valid)
            order = np.argsort(mine := _own(graph.edges[at], graph.doc[at]), kind="stable")
            mine = mine[order]
            again[at[order[1:][mine[1:] == mine[:-1]]]] = True
            again[at] |= _listed(batch.column("repeated"), graph.anchors, graph.path_doc)[graph.path[at]]
            again[at] |= _listed(batch.column("edges"), graph.edges[at], graph.doc[at])
            before = np.zeros(n + window, dtype=np.int64)
            np.cumsum(again, out=before[window: window + len(again)])
            before[window + len(again):] = again.sum()
            cut = before[window: window + n] > before[:n]  # a repeated window covers the word
            removed = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(cut, out=removed[1:])
            removed = removed[words.bounds[1:]] - removed[words.bounds[:-1]]
            out = []
            for i, gone in enumerate(removed):
                own = words.data[words.text_bounds[i]: words.text_bounds[i + 1]].tobytes().split()
                out.append(b" ".join(compress(own, ~cut[words.bounds[i]: words.bounds[i + 1]]) if gone else own))
            yield batch_of(doc_id=batch.column("doc_id"), n_words=pa.array(words.counts, pa.int64()),
                           n_removed=pa.array(removed, pa.int64()), text=pa.array(out, pa.binary()).cast(pa.string()))

    return (texts.join(known, "doc_id", "left")
            .mapInArrow(kept, "doc_id long, n_words long, n_removed long, text string"))
