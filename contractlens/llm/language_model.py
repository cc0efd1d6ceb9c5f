"""Log probability of texts under a hashed maximum-entropy language model.

Words are counted over all training documents.  The most frequent words are dealt to
classes, and one more class holds all other words.  A word's probability is that of
its class times that within the class, each a softmax over features of the context: the
word before (a bigram) and the one before that (a skip), hashed into fixed tables.  The
other frequent words are the leaves of a tree, with such a softmax at every branch; its
last leaf holds all rare words, where smoothed counts decide.  So every text has a
probability and those of all words add up to one.

The tables are trained on all training documents, dealt to as many parts as there are
rounds.  Each round sends the current tables to the tasks, sums the gradients of its
part of the documents in Spark, and takes one step.

Counts of rare words are joined in Spark, since the vocabulary grows with the input;
only a fixed number of frequent words is sent to the tasks.

Defined results: a NULL text is empty and consists of its end alone; repeated rows
are scored alike; without training documents all words are unknown.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.storage import stored
from contractlens.llm.words import Words, batch_of, longs, mixed, slices

END = 1  # hash of the end of a text
FREQUENT = 100_000  # words whose counts every task holds
CLASSES, CLASS_WORDS = 32, 32
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
PART = 1 << 8  # table buckets whose gradients are summed together
LANES = 64  # groups of tasks whose gradients are summed apart at first
ROUNDS = 8
MOST = 20.0  # bound of every table entry, so that no exponential leaves the range of a float


class Tokens:
    """Word hashes of a slice of texts, each text followed by its end."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, fold_case=True)
        n = len(texts)
        self.hashes = np.insert(words.hashes, words.bounds[1:], np.uint64(END)).view(np.int64)
        self.doc = np.insert(words.doc, words.bounds[1:], np.arange(n))
        self.counts = words.counts + 1
        self.place = np.arange(len(self.hashes)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word (by hash) and the end occur in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, most=16 << 20):
            parts = [Tokens(part.column("text")).hashes for part in slices([batch])]
            words, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield batch_of(word=pa.array(words), n=pa.array(counts, pa.int64()))

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Model:
    """Frequent words with their counts, and the tables of all softmax layers."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, tokens: int, kinds: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.tokens, self.mass = tokens, tokens + 0.5 * (kinds + 1)
        rank = np.full(len(words), CLASSES * CLASS_WORDS)
        rank[np.argsort(-self.counts, kind="stable")] = np.arange(len(words))
        self.rank = np.minimum(rank, CLASSES * CLASS_WORDS)  # the last rank stands for all other words
        own = self.rank < CLASSES * CLASS_WORDS
        weight = np.full((CLASSES, CLASS_WORDS), 1e-9)
        weight.flat[self.rank[own]] = self.counts[own] + 0.5
        self.other = max(self.mass - float((self.counts[own] + 0.5).sum()), 0.5)
        self.class_bias = np.log(np.append(weight.sum(axis=1), self.other) / self.mass).astype(np.float32)
        self.word_bias = np.log(weight / weight.sum(axis=1, keepdims=True)).astype(np.float32)
        # The other frequent words by falling count, then one leaf for all rare words.
        self.leaf = np.maximum(rank - CLASSES * CLASS_WORDS, 0)
        self.rare = max(self.mass - float((self.counts + 0.5).sum()), 0.5)
        tail = self.counts[np.argsort(rank, kind="stable")][CLASSES * CLASS_WORDS:] + 0.5
        level, self.branch_bias = np.append(tail, self.rare), []
        self.rare_leaf = len(tail)
        while len(level) > 1:
            level = np.append(level, np.full(-len(level) % CLASS_WORDS, 1e-9)).reshape(-1, CLASS_WORDS)
            self.branch_bias.insert(0, np.log(level / level.sum(axis=1, keepdims=True)).astype(np.float32))
            level = level.sum(axis=1)
        #: One table for the classes, one for the words in them and one for each level of the tree.
        self.tables = [np.zeros((n, BUCKETS), np.float32)
                       for n in (CLASSES + 1, CLASS_WORDS, *[CLASS_WORDS] * len(self.branch_bias))]

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word is frequent, and its place among the frequent words."""
        if not len(self.words):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return self.words[at] == hashes, at

    def contexts(self, tokens: Tokens) -> list[np.ndarray]:
        """Feature hashes of every token."""
        hashes = tokens.hashes.view(np.uint64)
        before, skip = np.roll(hashes, 1), np.roll(hashes, 2)
        before, skip = np.where(tokens.place > 0, before, 2), np.where(tokens.place > 1, skip, 2)
        return [mixed(before + np.uint64(3)), mixed(skip + np.uint64(5))]

    def layers(self, contexts: list[np.ndarray], rank: np.ndarray, leaf: np.ndarray):
        """For every table: rows asked for, table buckets, probabilities and targets."""
        group = rank // CLASS_WORDS
        buckets = [(c % np.uint64(BUCKETS)).astype(np.uint16) for c in contexts]
        yield np.arange(len(rank)), buckets, _softmax(self.class_bias[:, None], self.tables[0], buckets), group
        own = np.flatnonzero(group < CLASSES)
        yield own, *self.inner(contexts, own, group[own], self.word_bias, self.tables[1]), rank[own] % CLASS_WORDS
        own = np.flatnonzero(group == CLASSES)
        for depth, (bias, table) in enumerate(zip(self.branch_bias, self.tables[2:]), 1):
            branch = leaf[own] // CLASS_WORDS ** (len(self.branch_bias) - depth)
            yield own, *self.inner(contexts, own, branch // CLASS_WORDS, bias, table), branch % CLASS_WORDS

    def inner(self, contexts: list[np.ndarray], own: np.ndarray, group: np.ndarray, bias: np.ndarray, table: np.ndarray):
        """Table buckets and probabilities within the ``group`` of each of the ``own`` rows."""
        # A second hash by group: an odd factor and the upper bits.
        spread = (group.astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        buckets = [((c[own] * spread) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16) for c in contexts]
        return buckets, _softmax(bias.T.take(group, axis=1), table, buckets)

    def chunks(self, tokens: Tokens, size: int = 1 << 15):
        found, at = self.known(tokens.hashes)
        rank = np.where(found, self.rank[at] if len(self.rank) else 0, CLASSES * CLASS_WORDS)
        leaf = np.where(found, self.leaf[at] if len(self.leaf) else 0, self.rare_leaf)
        contexts = self.contexts(tokens)
        for start in range(0, len(rank), size):
            part = slice(start, start + size)
            yield part, self.layers([c[part] for c in contexts], rank[part], leaf[part])

    def log_probabilities(self, tokens: Tokens) -> np.ndarray:
        """Natural log of each frequent word's probability, and of that of all rare words together for the others."""
        total = np.zeros(len(tokens.hashes))
        for part, layers in self.chunks(tokens):
            for rows, _, shares, target in layers:
                total[part][rows] += np.log(shares[target, np.arange(len(rows))])
        return total


def _softmax(bias: np.ndarray, table: np.ndarray, buckets: list[np.ndarray]) -> np.ndarray:
    """Probabilities with a column for each token: long rows are what numpy is fast at."""
    total = table.take(buckets[0], axis=1)
    total += table.take(buckets[1], axis=1)
    total += bias
    np.exp(total, out=total)
    total /= total.sum(axis=0)
    return total


def _gradients(model: Model, tokens: Tokens, sums: list[np.ndarray]) -> None:
    """Add the errors of all tokens, and their number, to the table buckets they used."""
    for _, layers in model.chunks(tokens):
        for total, (rows, buckets, shares, target) in zip(sums, layers):
            error = np.negative(shares, out=shares)
            error[target, np.arange(len(rows))] += 1
            for bucket in buckets if len(rows) else []:
                order = np.argsort(bucket, kind="stable")
                used = np.bincount(bucket, minlength=BUCKETS)
                own = np.flatnonzero(used)
                first = np.cumsum(used[own]) - used[own]
                total[:-1, own] += np.add.reduceat(error.take(order, axis=1), first, axis=1)
                total[-1] += used


def _summed(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Add up table parts with equal keys, one after the other, so memory stays bounded."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                key, part = (row["layer"], row["part"], row["lane"]), np.frombuffer(row["total"], np.float32)
                totals[key] = totals.get(key, 0) + part.astype(np.float64)
        if totals:
            layer, part, lane = zip(*totals)
            yield batch_of(layer=pa.array(layer, pa.int32()), part=pa.array(part, pa.int32()),
                           lane=pa.array(lane, pa.int32()),
                           total=pa.array([total.astype(np.float32).tobytes() for total in totals.values()], pa.binary()))

    return parts.repartition(*keys).mapInArrow(add, parts.schema)


def train(model: Model, docs: DataFrame, rounds: int = ROUNDS, rate: float = 1.0) -> Model:
    """Fit the tables to all ``docs`` (doc_id, text) by gradients that Spark computes and sums."""
    for turn in range(rounds):
        def gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((len(table) + 1, BUCKETS), np.float32) for table in model.tables]
            for batch in slices(batches):
                _gradients(model, Tokens(batch.column("text")), sums)
            for layer, total in enumerate(sums):
                parts = [total[:, i: i + PART].tobytes() for i in range(0, BUCKETS, PART)]
                yield batch_of(layer=pa.array([layer] * len(parts), pa.int32()),
                               part=pa.array(range(len(parts)), pa.int32()), total=pa.array(parts, pa.binary()))

        share = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        # Each task sends whole tables: no more tasks than keep all cores busy.
        share = share.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
        parts = (share.mapInArrow(gradients, "layer int, part int, total binary")
                 .select("layer", "part", (F.spark_partition_id() % LANES).alias("lane"), "total"))
        # Tasks are summed in lanes first, so no task reads what all others made.
        parts = _summed(_summed(parts, ["layer", "part", "lane"]).withColumn("lane", F.lit(0)), ["layer", "part"])
        for row in parts.collect():
            table = model.tables[row["layer"]]
            total = np.frombuffer(row["total"], np.float32).reshape(-1, PART)
            own = table[:, row["part"] * PART: (row["part"] + 1) * PART]
            # Buckets met often move by their mean error, rare ones less.
            np.clip(own + rate * total[:-1] / (total[-1] + 20) * 2, -MOST, MOST, out=own)
    return model


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every document (doc_id, text) under a model of the ``training`` documents.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score; scores are
    base-10 logarithms, ``base_score`` that of smoothed single-word counts alone.
    """
    counts = stored(word_counts(training), "word-counts")
    kinds, tokens = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    model = Model(frequent["word"].to_numpy(), frequent["n"].to_numpy(), tokens, kinds)
    train(model, training)
    shift = np.log10(model.mass / model.rare)  # from a share of all words to one of the rare words

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            tokens, n = Tokens(batch.column("text")), batch.num_rows
            found, at = model.known(tokens.hashes)
            base = np.zeros(len(found))
            base[found] = np.log10((model.counts[at[found]] + 0.5) / model.mass)
            logs = model.log_probabilities(tokens) / np.log(10)
            logs[~found] += shift
            rare = np.flatnonzero(~found)
            yield batch_of(doc_id=batch.column("doc_id"), n_tokens=pa.array(tokens.counts, pa.int64()),
                           n_frequent=pa.array(np.bincount(tokens.doc[found], minlength=n), pa.int64()),
                           base=np.bincount(tokens.doc, weights=base, minlength=n),
                           model=np.bincount(tokens.doc, weights=logs, minlength=n),
                           rare=pa.ListArray.from_arrays(
                               pa.array(np.concatenate([[0], np.cumsum(np.bincount(tokens.doc[rare], minlength=n))]), pa.int32()),
                               longs(tokens.hashes[rare])))

    rows = docs.select("doc_id", "text").mapInArrow(
        scored, "doc_id long, n_tokens long, n_frequent long, base double, model double, rare array<long>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    # What is left are rare words: their counts come from a join, since there is no bound on their number.
    share = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(float(model.mass)))
    rare = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.sum(share).alias("rare_base"), F.count("n").alias("rare_known")))
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") + rare_base).alias("base_score"),
        (F.col("model") + rare_base).alias("score"))
