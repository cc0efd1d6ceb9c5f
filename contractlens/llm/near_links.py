"""Classes of near-duplicate documents, given marks that linked documents share.

A method names some marks for every document so that two documents with nearly equal
shingle sets have marks in common: whole fragments of the sets, or bands of minima.
This module does the rest.  Documents with equal sets form one node and are never
compared with each other.  In a group of nodes that share a mark, one leader is compared
with all members first; what it links is one component and needs no further comparison.
After a few such rounds, the groups that are still not one component are compared in
blocks of bounded size.  Every comparison starts with short sketches; only pairs that
these cannot rule out have their sets intersected, so a link is always confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.llm.components import components
from contractlens.llm.storage import stored
from contractlens.llm.words import RunHasher, Words, batch_of, longs, mixed, slices

COUNTED_FRAGMENTS = 4  # parts of a set whose overlaps are counted separately
LEADER_ROUNDS = 2  # rounds in which one node of each group is compared with the others
BLOCK_NODES = 2_000  # nodes of one group that a task compares with as many others
HELD_MARKS = 4_000_000  # marks that a task gathers before it sends them
BUCKET_MARKS = 5_000_000  # marks that are matched in one group
LEAST_BUCKETS = 256
SKETCH_BITS = 1024


class Sets:
    """Shingle sets of a slice of documents: hashes sorted by document, then by value."""

    def __init__(self, texts: pa.Array, shingle: int):
        words = Words(texts, fold_case=True)
        hasher = RunHasher(words.hashes)
        grams = hasher.grams(shingle)
        inside = np.flatnonzero(words.doc[: len(grams)] == words.doc[shingle - 1:]) if len(grams) else np.zeros(0, int)
        short = np.flatnonzero((words.counts > 0) & (words.counts < shingle))
        hashes = np.concatenate([grams[inside], hasher.runs(words.bounds[short], words.bounds[short + 1])])
        doc = np.concatenate([words.doc[inside], short])
        order = np.argsort(hashes)
        narrow = doc[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64)
        order = order[np.argsort(narrow, kind="stable")]
        hashes, doc = hashes[order], doc[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
        self.hashes, self.doc = hashes[new], doc[new]
        self.sizes = np.bincount(self.doc, minlength=len(texts))
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])

    def nodes(self, n: int) -> np.ndarray:
        """One hash for the whole set of each document."""
        return mixed(self.sums(self.doc, n) + self.sizes.astype(np.uint64))

    def sums(self, group: np.ndarray, n: int) -> np.ndarray:
        """Order-free hash of the shingles of each group; groups are ascending."""
        total = np.zeros(n, dtype=np.uint64)
        if len(group):
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            total[group[first]] = np.add.reduceat(mixed(self.hashes + np.uint64(1)), first)
        return total


class Sketch:
    """A short summary of a set that rules out most pairs below the threshold, and no other.

    ``longs`` 64-bit numbers for each set; the exclusive-or of two sketches tells how far
    the sets differ.
    """

    longs: int

    def of(self, sets: Sets, n: int) -> np.ndarray:
        """Sketches of ``n`` documents, one row of longs each."""
        raise NotImplementedError

    def folded(self, x):
        """Differing bits (a Column or an array) such that their number is the difference."""
        return x

    def may_link(self, differ, sizes):
        """Whether sets of ``sizes`` shingles together may link, given the number of differing bits."""
        raise NotImplementedError


class ParitySketch(Sketch):
    """Bits that tell whether an odd number of shingles falls on each place.

    A shingle in only one of two sets changes one bit, so two sketches differ in no more
    bits than the sets differ in shingles.
    """

    longs = SKETCH_BITS // 64

    def __init__(self, least: int):
        self.least = least

    def of(self, sets: Sets, n: int) -> np.ndarray:
        places = sets.doc * SKETCH_BITS + (sets.hashes & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
        odd = np.bincount(places, minlength=n * SKETCH_BITS) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(n, -1)

    def may_link(self, differ, sizes):
        return differ * (100 + self.least) <= sizes * (100 - self.least)


#: Marks and the document of each, for the sets of a slice of documents.
Marks = Callable[[Sets, int], tuple[np.ndarray, np.ndarray]]


def _nodes(docs: DataFrame, shingle: int, needed: Callable[[Sets, int], np.ndarray]) -> DataFrame:
    """doc_id, size of the set, its ``node`` (a hash of the set), a hash of the text, marks needed for a link."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            sets = Sets(batch.column("text"), shingle)
            yield batch_of(doc_id=batch.column("doc_id"), content=batch.column("content"), n_shingles=pa.array(sets.sizes, pa.int64()),
                           node=longs(sets.nodes(n)), needed=pa.array(needed(sets, n), pa.int64()))

    return docs.select("doc_id", F.xxhash64("text").alias("content"), "text").mapInArrow(
        rows, "doc_id long, content long, n_shingles long, node long, needed long")


def _packed(marks: np.ndarray, nodes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Marks by bucket: 32 bits of each mark and the upper 40 bits of its node."""
    order = np.lexsort((nodes, marks))
    marks, nodes = marks[order], nodes[order]
    new = np.ones(len(marks), dtype=bool)
    new[1:] = (marks[1:] != marks[:-1]) | (nodes[1:] != nodes[:-1])
    marks, nodes = marks[new], nodes[new]
    used, first = np.unique(((marks >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), return_index=True)
    bounds = np.append(first, len(marks))
    low = marks.astype(np.uint32)
    high = np.ascontiguousarray(nodes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:])
    spans = list(zip(bounds[:-1], bounds[1:]))
    return batch_of(bucket=pa.array(used.astype(np.int64)), marks=pa.array([low[i:j].tobytes() for i, j in spans], pa.binary()),
                    nodes=pa.array([high[i:j].tobytes() for i, j in spans], pa.binary()))


def _shared_marks(docs: DataFrame, shingle: int, marks_of: Marks, buckets: int) -> DataFrame:
    """Marks of more than one node: signature, and ``short``, 40 bits of the node.

    Most marks occur once, so they travel packed, nine bytes each, and only those that
    meet another become rows.  Shortened hashes may bring strangers together, which costs
    a comparison, but never part equal marks.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in slices(batches):
            sets = Sets(batch.column("text"), shingle)
            marks, doc = marks_of(sets, batch.num_rows)
            held.append((marks, sets.nodes(batch.num_rows)[doc]))
            n += len(marks)
            if n > HELD_MARKS:
                yield _packed(*map(np.concatenate, zip(*held)), buckets)
                held, n = [], 0
        if n:
            yield _packed(*map(np.concatenate, zip(*held)), buckets)

    def meet(key: tuple, rows: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), np.uint32)
        nodes = np.zeros((len(marks), 8), np.uint8)
        nodes[:, :5] = np.frombuffer(b"".join(rows["nodes"].to_pylist()), np.uint8).reshape(-1, 5)
        nodes = nodes.view("<u8").ravel()
        order = np.argsort(marks, kind="stable")
        marks, nodes = marks[order], nodes[order]
        same = marks[1:] == marks[:-1]
        again = np.append(same, False) | np.insert(same, 0, False)
        pairs = np.unique(np.stack([marks[again].astype(np.uint64), nodes[again]], axis=1), axis=0)
        _, which, members = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
        pairs = pairs[members[which] > 1]
        return pa.table({"signature": longs(pairs[:, 0] + np.uint64(key[0].as_py() << 32)), "short": longs(pairs[:, 1])})

    return (docs.select("text").mapInArrow(pack, "bucket long, marks binary, nodes binary")
            .groupBy("bucket").applyInArrow(meet, "signature long, short long"))


def _with_members(groups: DataFrame) -> DataFrame:
    """Add the number of members of every group (signature, ...), without groups of one."""
    met = groups.groupBy("signature").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return stored(groups.join(met, "signature"), "shared-marks")


def _likely(groups: DataFrame) -> DataFrame:
    """Groups (signature, node, needed, ...) without the nodes that share too few marks with all others together.

    Strangers often share one mark, by a common phrase, and linked documents many.  What
    is left out makes other groups smaller, so this runs twice.  A node has a bounded
    number of marks, hence the window.
    """
    for _ in range(2):
        shared = F.count(F.lit(1)).over(Window.partitionBy("node"))
        groups = _with_members(groups.drop("members").withColumn("shared", shared).where("shared >= needed").drop("shared"))
    return groups


def _sets(docs: DataFrame, shingle: int, sketches: Sequence[Sketch]) -> DataFrame:
    """The set of every row (node, text) in counted fragments, the first with the sketches one after another."""
    length = sum(sketch.longs for sketch in sketches)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = batch.num_rows
            sets = Sets(batch.column("text"), shingle)
            part = (sets.hashes >> np.uint64(62)).astype(np.int64)
            sizes = np.bincount(sets.doc * COUNTED_FRAGMENTS + part, minlength=n * COUNTED_FRAGMENTS)
            first = np.tile(np.arange(COUNTED_FRAGMENTS) == 0, n)
            bounds = np.concatenate([[0], np.cumsum(first * length)])
            yield batch_of(node=batch.column("node").take(pa.array(np.repeat(np.arange(n), COUNTED_FRAGMENTS))),
                           fragment=pa.array(np.tile(np.arange(COUNTED_FRAGMENTS), n), pa.int32()),
                           shingles=pa.ListArray.from_arrays(
                               pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), longs(sets.hashes)),
                           sketch=pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.hstack([s.of(sets, n) for s in sketches]).ravel())))

    return docs.select("node", "text").mapInArrow(
        rows, "node long, fragment int, shingles array<long>, sketch array<long>")


def _possible(pairs: DataFrame, summed: DataFrame, sketches: Sequence[Sketch]) -> DataFrame:
    """Pairs (node, other, sizes) that their sketches do not rule out."""
    others = summed.select(F.col("node").alias("other"), F.col("sketch").alias("other_sketch"))
    pairs = pairs.join(summed, "node").join(others, "other")
    start = 1
    for sketch in sketches:
        own, other = (F.slice(c, start, sketch.longs) for c in ("sketch", "other_sketch"))
        bits = F.aggregate(F.zip_with(own, other, lambda a, b: F.bit_count(sketch.folded(a.bitwiseXOR(b)))),
                           F.lit(0), lambda total, n: total + n)
        pairs, start = pairs.where(sketch.may_link(bits, F.col("sizes"))), start + sketch.longs
    return pairs.select("node", "other", "sizes")


def _linked(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs (node, other) that reach the threshold, from overlaps summed over fragments."""
    pairs = stored(pairs, "possible-pairs")
    ends = pairs.select("node", "other", "sizes", F.explode(F.array("node", "other")).alias("end"))
    fragments = sets.select(F.col("node").alias("end"), "fragment", "shingles")

    def of(end: str) -> Column:
        return F.any_value(F.when(F.col("end") == F.col(end), F.col("shingles")), True)

    common = (ends.join(fragments, "end").groupBy("node", "other", "sizes", "fragment")
              .agg(F.size(F.array_intersect(of("node"), of("other"))).cast("long").alias("common")))
    return (common.groupBy("node", "other", "sizes").agg(F.sum("common").alias("common"))
            .where(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * least)
            .select("node", "other"))


def _compared_in_blocks(groups: DataFrame, summed: DataFrame, sketches: Sequence[Sketch]) -> DataFrame:
    """Pairs within groups (signature, node, component, ...) that may link different components."""
    blocks = F.ceil(F.col("members") / BLOCK_NODES)
    own = F.pmod(F.xxhash64("node"), blocks)
    rows = (groups.withColumn("own", own)
            .withColumn("mate", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("low", F.least("own", "mate")).withColumn("high", F.greatest("own", "mate"))
            .join(summed, "node")
            .select("signature", "low", "high", "own", "node", "component", "n_shingles", "sketch"))

    def compare(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("node", ignore_index=True)
        bits = np.stack(block["sketch"].to_numpy()).view(np.uint64)
        node, part, size, own = (block[c].to_numpy() for c in ("node", "component", "n_shingles", "own"))
        found = []
        for i in range(len(block) - 1):
            sizes = size[i] + size[i + 1:]
            may, start = part[i] != part[i + 1:], 0
            for sketch in sketches:
                end = start + sketch.longs
                differ = np.bitwise_count(sketch.folded(bits[i, start:end] ^ bits[i + 1:, start:end])).sum(axis=1, dtype=np.int64)
                may, start = may & sketch.may_link(differ, sizes), end
            if key[1] != key[2]:  # pairs inside a block are compared where the block meets itself
                may &= own[i] != own[i + 1:]
            at = np.flatnonzero(may)
            found.append((np.full(len(at), node[i]), node[i + 1:][at], sizes[at]))
        node, other, sizes = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
        return pd.DataFrame({"node": node, "other": other, "sizes": sizes}).astype("int64")

    return (rows.groupBy("signature", "low", "high")
            .applyInPandas(compare, "node long, other long, sizes long").distinct())


def _labelled(groups: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add the component that each node is known to be in."""
    if labels is None:
        return groups.withColumn("component", F.col("node"))
    return groups.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))


def link_classes(docs: DataFrame, shingle: int, least: int, marks_of: Marks, sketches: Sequence[Sketch], marks_each: Column,
                 needed: Callable[[Sets, int], np.ndarray] | None = None) -> DataFrame:
    """The class of every document under links of ``least`` percent similarity.

    ``marks_each`` estimates the marks of a document from ``n_shingles``, which sets how
    many groups match them; ``needed`` gives how many marks a document must share to be
    linked, by default one.  Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to.
    """
    nodes = stored(_nodes(docs, shingle, needed or (lambda sets, n: np.ones(n, dtype=np.int64))), "shingle-nodes")
    expected = nodes.agg(F.coalesce(F.sum(marks_each), F.lit(0)).cast("long")).first()[0]
    groups = _shared_marks(docs, shingle, marks_of, LEAST_BUCKETS + expected // BUCKET_MARKS)
    known = nodes.where("n_shingles > 0").select("node", "n_shingles", "needed", F.shiftrightunsigned("node", 24).alias("short")).distinct()
    groups = stored(groups.join(known, "short").drop("short"), "shared-marks")
    groups = _likely(groups) if needed else _with_members(groups)

    # A set is read from one row that has it, found by id and text, since ids may repeat.
    readers = (nodes.join(groups.select("node").distinct(), "node", "left_semi")
               .groupBy("node").agg(F.min(F.struct("doc_id", "content")).alias("row")).select("node", "row.*"))
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    texts = texts.join(readers, F.col("id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("content")))
    sets = stored(_sets(texts, shingle, sketches), "shingle-sets")
    summed = sets.where("fragment = 0").select("node", "sketch")

    links, labels = None, None
    for turn in range(LEADER_ROUNDS + 1):
        groups = _labelled(groups, labels)
        if turn < LEADER_ROUNDS:
            # Nodes are hashes: the smallest is a random member, and the same one in many groups.
            leaders = (groups.groupBy("signature").agg(F.min(F.struct("node", "component", "n_shingles")).alias("leader"))
                       .select("signature", "leader.*").withColumnsRenamed(
                           {"node": "leader", "component": "leader_component", "n_shingles": "leader_size"}))
            groups = groups.join(leaders, "signature").where("node <> leader")
            sizes = F.col("n_shingles") + F.col("leader_size")
            alike = F.least("n_shingles", "leader_size") * 100 >= F.greatest("n_shingles", "leader_size") * least
            pairs = _possible(groups.where("component <> leader_component").where(alike)
                              .select(F.col("leader").alias("node"), F.col("node").alias("other"), sizes.alias("sizes"))
                              .distinct(), summed, sketches)
        else:
            pairs = _compared_in_blocks(groups, summed, sketches)
        found = stored(_linked(pairs, sets, least), "near-duplicate-links")
        links = found if links is None else links.unionByName(found)
        labels = stored(components(links), "near-duplicate-components")
        groups = groups.select("signature", "node", "n_shingles", "members")
        if turn < LEADER_ROUNDS:
            unfinished = (_labelled(groups, labels).groupBy("signature")
                          .agg(F.min("component").alias("low"), F.max("component").alias("high"))
                          .where("low <> high").select("signature"))
            groups = stored(groups.join(unfinished, "signature", "left_semi"), "shared-marks")

    rows = nodes.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node"))
    rows = rows.join(labels, "node", "left").withColumn("node", F.coalesce("component", "node"))
    firsts = (rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("node", "first"))
    return (rows.select("doc_id", "n_shingles", "node").join(firsts, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")))


def drop_linked(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents without those that link to a smaller id, with all their columns.

    Where rows repeat an id, they stay if any of them would.
    """
    stays = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    gone = (classes.groupBy("doc_id").agg(F.bool_or(stays).alias("stays")).where("not stays")
            .select(F.col("doc_id").alias("_gone")))
    return docs.join(stored(gone, "near-duplicates"), F.col("doc_id") == F.col("_gone"), "left_anti")
