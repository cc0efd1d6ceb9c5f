"""The trie of conversation prefixes, with figures summed over every subtree.

Conversations that begin with the same turns share those turns as nodes, so the trie
shows how much text a cache of prefixes saves.  Only hashes of turns are shuffled, never
texts: a node is the combined 128-bit hash of (position, role, text) of its turns.

Subtree figures come from a centroid decomposition of the forest of parent edges.  The
weight of a node is the number of conversations that pass through it.  In a component,
the nodes of the same power of two as its top form one path, from the top down to the
centroid; taking that path away leaves components of a smaller power.  A component's
total is added where it hangs on the path, and a running sum up the path does the rest.
The path that a node is on follows from its own conversation, so all components are
split at once, and a node's figures are added to one path for each power above it: at
most the logarithm of the number of conversations, however deep the trie is.

The turns of one conversation pass through one task in order, as rows of fixed size; the
same holds for the nodes of a path and for the ids of conversations that end at one node.
None of these is held in memory.

Defined results: turns are ordered by ``turn``, NULL first, ties by a hash of the turn; a
NULL role or text counts as empty; rows without a conv_id are left out; repeated rows are
turns of their own.  No conversation gives no node.  Other columns are not looked at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.llm.storage import stored
from contractlens.llm.words import batch_of
from contractlens.operators.common import skew_split_join

NOBODY = hashlib.sha256(b"").hexdigest()


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every prefix of every conversation, the empty one included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    tops = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit(0).cast("long").alias("a"),
        F.lit(0).cast("long").alias("b"), F.lit(0).alias("chars")).distinct()
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(text, role, F.lit("b")).alias("b"), F.length(text).alias("chars"))
    in_order = Window.partitionBy("conv_id").orderBy("kind", "turn", "a", "b")
    placed = tops.unionByName(rows).withColumn("depth", F.row_number().over(in_order) - 1)

    def so_far(*parts: str):
        own = F.when(F.col("kind") == 1, F.xxhash64(*parts)).otherwise(F.lit(0).cast("long"))
        return F.bit_xor(own).over(in_order)

    return placed.select("conv_id", "depth", "chars", F.struct(so_far("depth", "a", "b").alias("x"), so_far("b", "a", "depth").alias("y")).alias("node"),
                         F.lead("kind").over(in_order).isNull().alias("last"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of all conversations that end at a node, ascending and joined by commas."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            x, y = (batch.column(c).to_numpy() for c in "xy")
            ids = pc.cast(batch.column("conv_id"), pa.string()).to_pylist()
            bounds = np.flatnonzero((x[1:] != x[:-1]) | (y[1:] != y[:-1])) + 1
            done = []
            for start, end in zip([0, *bounds.tolist()], [*bounds.tolist(), len(ids)]):
                if start == end:
                    continue
                joined = ",".join(ids[start:end]).encode()
                if node == (x[start], y[start]):
                    digest.update(b"," + joined)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x[start], y[start]), hashlib.sha256(joined)
            if done:
                yield _table(done)
        if node:
            yield _table([(*node, digest.hexdigest())])

    def _table(done: list) -> pa.RecordBatch:
        x, y, digest = zip(*done)
        return batch_of(x=pa.array(x, pa.int64()), y=pa.array(y, pa.int64()), ends_sha256=pa.array(digest))

    return (ends.select("node.x", "node.y", "conv_id").repartition("x", "y").sortWithinPartitions("x", "y", "conv_id")
            .mapInArrow(rows, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct prefix of the conversations (conv_id, turn, role, text), from the empty one.

    ``conversations`` may name ids that have no turns.  Returns for each node: conv_id, the
    smallest of its conversations; depth; parent_conv_id; n_convs; n_children; n_leaves,
    nodes without children in its subtree; saved_chars, the characters that the subtree's
    conversations share, each node's last text counted once less than it occurs; and
    ends_sha256, a digest of the conversations that end there.
    """
    prefixes = stored(_prefixes(turns, turns if conversations is None else conversations), "conversation-prefixes")
    nodes = stored(prefixes.groupBy("node").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("first"),
                                                F.bool_and("last").alias("leaf")).withColumnRenamed("node", "_node"), "trie-nodes")
    # A common first turn is on very many rows: frequent nodes skip the shuffle.
    known = skew_split_join(prefixes, nodes, "node", "_node", "inner", broadcast_rows=0).drop("_node")
    down = Window.partitionBy("conv_id").orderBy("depth")
    placed = (known.withColumn("power", F.length(F.bin("n_convs")))
              .withColumn("path", F.first("node").over(Window.partitionBy("conv_id", "power").orderBy("depth")))
              .withColumn("parent", F.lag("first").over(down)).withColumn("parent_path", F.lag("path").over(down))
              .withColumn("own", F.col("first") == F.col("conv_id"))
              .withColumn("leaves", F.col("leaf").cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))
    placed = stored(placed.select("conv_id", "depth", "node", "n_convs", "power", "path", "parent", "parent_path", "own", "leaves", "saved"),
                    "trie-paths")
    own = placed.where("own")

    below = Window.partitionBy("conv_id").orderBy("power").rowsBetween(Window.unboundedPreceding, -1)
    hanging = (placed.groupBy("conv_id", "power").agg(
                   F.any_value("path").alias("path"), F.max("depth").alias("depth"),
                   F.sum(F.when(F.col("own"), F.col("leaves"))).alias("leaves"), F.sum(F.when(F.col("own"), F.col("saved"))).alias("saved"))
               .select("path", "depth", F.sum("leaves").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved"))
               .where("leaves <> 0 OR saved <> 0"))
    children = own.where("depth > 0").select(F.col("parent_path").alias("path"), (F.col("depth") - 1).alias("depth"), F.lit(1).alias("children"))
    figures = (own.select("path", "depth", "node", "conv_id", "n_convs", "parent", "leaves", "saved")
               .unionByName(hanging, allowMissingColumns=True).unionByName(children, allowMissingColumns=True)
               .groupBy("path", "depth").agg(*[F.max(c).alias(c) for c in ("node", "conv_id", "n_convs", "parent")],
                                             *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("leaves", "saved", "children")]))
    up = Window.partitionBy("path").orderBy(F.desc("depth"))
    summed = figures.withColumn("leaves", F.sum("leaves").over(up)).withColumn("saved", F.sum("saved").over(up))
    return summed.join(_digests(prefixes.where("last")), "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), "n_convs",
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_chars"),
        F.coalesce("ends_sha256", F.lit(NOBODY)).alias("ends_sha256"))
