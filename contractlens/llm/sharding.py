"""Assignment of documents to shards of equal row counts by balanced label propagation.

Every document starts in the shard that its id hashes to, but the parts of a very
large group of copies start in different shards.  In a few rounds,
linked documents move towards the shard that most of their neighbours are in, as
far as that shard has room.  A last step evens the counts out exactly and moves
unlinked documents before linked ones, so that few links are cut.

All steps are joins and aggregates over narrow rows.  Only one row per shard
reaches the driver.

Defined results: a NULL text counts as empty; rows without an id are unlinked;
rows that repeat an id keep their own place in a shard; no input gives no output.
Other columns are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from contractlens.llm.storage import stored

SLOT_ROWS = 100_000  # rows that one task numbers


def copy_links(contents: DataFrame, shards: int, rows: int) -> DataFrame:
    """Links (``node``, ``other``, ``home``) between documents of equal ``content``.

    Each document is linked to the smallest id of its group.  A group larger than
    half a shard is cut into parts that fit, by a hash of the id; ``home`` deals
    these parts to different shards and is NULL for whole groups.
    """
    room = max(1, rows // (2 * shards))
    groups = (contents.groupBy("content").agg(F.count(F.lit(1)).alias("copies"))
              .where("copies > 1")
              .select("content", F.ceil(F.col("copies") / room).alias("parts")))
    members = (contents.where(F.col("doc_id").isNotNull()).join(groups, "content")
               .select("doc_id", "content", "parts", F.pmod(F.xxhash64("doc_id"), "parts").alias("part")))
    heads = members.groupBy("content", "part").agg(F.min("doc_id").alias("other"))
    home = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("content") + F.col("part"), F.lit(shards)).cast("int"))
    return (members.join(heads, ["content", "part"]).where("doc_id <> other")
            .groupBy(F.col("doc_id").alias("node"), "other").agg(F.max(home).alias("home")))


def _start(shards: int, column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(shards)).cast("int")


def _by_shard(values: dict[int, float], shards: int) -> Column:
    return F.array(*[F.lit(float(values.get(s, 0))) for s in range(shards)])


def propagate(links: DataFrame, rows: int, shards: int, rounds: int = 3, slack: float = 0.25) -> DataFrame:
    """``shard`` of every linked node after ``rounds`` of label propagation.

    ``links`` are undirected pairs (node, other) without repeats, with the shard
    (home) that both start in, if any.  Linked nodes may fill a shard's equal share
    of all ``rows``, since unlinked ones make room when the counts are evened out; where
    nearly all are linked, they may exceed their own equal share by ``slack``.  A node
    below all its neighbours stays where it is, so that two neighbours never just swap.
    """
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"), "home"))
    both = stored(both, "shard-links")
    labels = stored(both.groupBy("node").agg(F.max("home").alias("home"))
                    .select("node", F.coalesce("home", _start(shards, "node")).alias("shard")), "shard-labels")
    sizes = {r["shard"]: r["n"] for r in labels.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    most = max(rows, sum(sizes.values()) * (1 + slack)) / shards
    for turn in range(rounds):
        votes = (both.join(labels.withColumnRenamed("node", "other"), "other")
                 .groupBy("node", "shard").agg(F.count(F.lit(1)).alias("votes"), F.min("other").alias("lowest")))
        best = (votes.groupBy("node").agg(F.max(F.struct("votes", (-F.col("shard")).alias("rank"))).alias("best"),
                                          F.min("lowest").alias("lowest"))
                .where("lowest < node").select("node", (-F.col("best.rank")).alias("wish")))
        wishes = stored(labels.join(best, "node", "left")
                        .select("node", "shard", F.coalesce("wish", "shard").alias("wish")), "shard-wishes")
        flows = wishes.where("wish <> shard").groupBy("shard", "wish").agg(F.count(F.lit(1)).alias("n")).collect()
        if not flows:
            break
        asked: dict[int, int] = {}
        for flow in flows:
            asked[flow["wish"]] = asked.get(flow["wish"], 0) + flow["n"]
        share = {s: min(1.0, max(0.0, most - sizes.get(s, 0)) / n) for s, n in asked.items()}
        # The share of the wishes that fits is picked by a hash of the node, the same in every attempt.
        luck = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 20)) / float(1 << 20)
        moves = luck < F.get(_by_shard(share, shards), F.col("wish"))
        labels = stored(wishes.select("node", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")),
                        "shard-labels")
        for flow in flows:
            moved = flow["n"] * share[flow["wish"]]
            sizes[flow["shard"]] = sizes.get(flow["shard"], 0) - moved
            sizes[flow["wish"]] = sizes.get(flow["wish"], 0) + moved
    return labels


def even_out(placed: DataFrame, shards: int) -> DataFrame:
    """Make the shards' row counts differ by one at most and number the rows of each.

    ``placed`` has doc_id, shard and linked.  Rows are numbered in parts of about
    ``SLOT_ROWS``, linked documents first, so what exceeds a shard's count are
    unlinked documents where there are any; they fill the gaps of other shards.
    """
    sizes = {r["shard"]: r["n"] for r in placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    size = [sizes.get(s, 0) for s in range(shards)]
    target = [total // shards + (s < total % shards) for s in range(shards)]
    over, gaps = [0], [0]
    for s in range(shards):
        over.append(over[-1] + max(0, size[s] - target[s]))
        gaps.append(gaps[-1] + max(0, target[s] - size[s]))

    part = ["shard", "late", "part"]
    parts = max(1, total // (shards * SLOT_ROWS))
    rows = (placed.withColumn("late", ~F.col("linked"))
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))))
    before = Window.partitionBy("shard").orderBy("late", "part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy(part).agg(F.count(F.lit(1)).alias("n"))
              .select(*part, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    slot = F.row_number().over(Window.partitionBy(part).orderBy("doc_id")) - 1
    numbered = rows.withColumn("slot", slot.cast("long")).join(firsts, part).withColumn("slot", F.expr("slot + first"))

    def known(values: list[int], index: Column) -> Column:
        return F.get(F.array(*[F.lit(v).cast("long") for v in values]), index)

    excess = F.col("slot") - known(target, F.col("shard"))
    spare = known(over, F.col("shard")) + excess
    ends = F.array(*[F.lit(v).cast("long") for v in gaps[1:]])
    to = F.size(F.filter(ends, lambda end: end <= F.col("spare")))
    return (numbered.withColumn("spare", F.when(excess >= 0, spare))
            .withColumn("to", F.when(F.col("spare").isNotNull(), to))
            .withColumn("slot", F.when(F.col("to").isNotNull(),
                                       known(size, F.col("to")) + F.col("spare") - known(gaps, F.col("to")))
                        .otherwise(F.col("slot")))
            .withColumn("shard", F.coalesce("to", "shard"))
            .drop("late", "part", "first", "spare", "to", "linked"))


def shard_documents(docs: DataFrame, shards: int = 24, rounds: int = 3) -> DataFrame:
    """Put all documents into ``shards`` shards of equal row counts, copies together.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard and the
    gapless ``slot`` in it.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), F.unhex(F.md5(text)).alias("content")), "shard-rows")
    total = rows.count()
    labels = propagate(copy_links(rows, shards, total), total, shards, rounds)
    placed = (rows.drop("content").join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("linked", F.col("shard").isNotNull())
              .withColumn("shard", F.coalesce("shard", _start(shards, "doc_id"))))
    return even_out(stored(placed, "shard-placed"), shards)
