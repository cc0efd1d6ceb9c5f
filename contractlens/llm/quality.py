"""Document quality from learned subword embeddings.

Every word and every three-byte run of a word has a vector in a hashed table.  A
document is the mean of its vectors, and a softmax layer turns the mean into the
probability of a good document.  Vectors and layer are trained together by
stochastic gradient descent on a bounded sample of labelled documents.

For scoring, the layer is multiplied into the table once, so each feature has one
number; this changes no result.  Case and punctuation count, since they tell junk.

Defined results: a text without words, or a NULL text, scores as the layer's bias
says; without examples of both labels every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from contractlens.llm.words import RunHasher, Words, by_slices, BYTE_CODES

BUCKETS = 1 << 17
EXAMPLES = 1_500  # training documents for each label


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every feature, and the document it belongs to."""
    words = Words(texts)
    n = len(words.data) - 2
    if n < 1 or not len(words.starts):
        return (words.hashes % np.uint64(BUCKETS)).astype(np.int64), words.doc
    lengths = words.ends - words.starts
    runs = np.maximum(lengths - 2, 0)
    starts = np.repeat(words.starts - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
    grams = RunHasher(BYTE_CODES[words.data]).grams(3)[starts]
    buckets = np.concatenate([words.hashes, grams]) % np.uint64(BUCKETS)
    return buckets.astype(np.int64), np.concatenate([words.doc, np.repeat(words.doc, runs)])


class Model:
    """Numbers per bucket, and the bias."""

    def __init__(self, table: np.ndarray, bias: float):
        self.table, self.bias = table, bias

    def score(self, texts: pa.Array) -> np.ndarray:
        buckets, doc = features(texts)
        total = np.bincount(doc, weights=self.table[buckets], minlength=len(texts))
        count = np.maximum(np.bincount(doc, minlength=len(texts)), 1)
        return 1 / (1 + np.exp(-np.clip(total / count + self.bias, -30, 30)))


def train(sample: pa.Table, size: int = 8, epochs: int = 6, rate: float = 20.0, batch: int = 16) -> Model:
    """Fit vectors and softmax layer to documents with ``label`` 0 or 1."""
    labels = sample["label"].to_numpy().astype(np.int64)
    if len(set(labels)) < 2:
        return Model(np.zeros(BUCKETS), 0.0)
    docs = []
    for text in sample["text"].combine_chunks():
        buckets, counts = np.unique(features(pa.array([text.as_py()], pa.string()))[0], return_counts=True)
        docs.append((buckets, counts / max(1, counts.sum())))
    random = np.random.default_rng(1)
    vectors = random.uniform(-1, 1, (BUCKETS, size)) / size
    layer, bias = np.zeros((size, 2)), np.zeros(2)
    weight = len(labels) / (2 * np.bincount(labels, minlength=2))  # both labels count alike
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(random.permutation(len(docs)), -(-len(docs) // batch)):
            means = np.stack([docs[i][1] @ vectors[docs[i][0]] for i in chosen])
            logits = means @ layer + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            error *= weight[labels[chosen], None] / len(chosen)
            back = error @ layer.T
            layer -= 0.1 * step * means.T @ error
            bias -= 0.01 * step * error.sum(axis=0)
            for i, gradient in zip(chosen, back):
                vectors[docs[i][0]] -= step * docs[i][1][:, None] * gradient
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def score(model: Model, text: str = "text") -> Column:
    """Probability that a document is good, as a column."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(by_slices(texts, model.score), pa.float64())

    return scored(F.col(text))
