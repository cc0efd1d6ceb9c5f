"""Toxicity of documents by a factorization machine over hashed terms.

Terms are the words of a document and their beginnings, in lower case, each counted
once.  Beside a weight, every term has a short vector; the product of two
vectors is the weight of both terms together, so an insult next to the mention of
a group can weigh more than the two alone.  Terms met in few training documents get
no weight.  Terms that tell by themselves are fitted first; all terms together then
learn, in small steps, what those leave open, so that pairs count and chance does not.

Defined results: a text without words, or a NULL text, scores as the bias says;
without examples of both labels every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from contractlens.llm.words import RunHasher, Words, by_slices, FOLDED_CODES

BUCKETS = 1 << 20
EXAMPLES = 4_000  # training documents for each label
LEAST_DOCUMENTS = 4  # training documents that a term must occur in
LEAST_CONTRAST = 4.0  # standard errors between a term's shares in toxic and other documents to be fitted first
BEGINNINGS = (4, 6, 8)  # bytes


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of each document, and the document."""
    words = Words(texts, fold_case=True)
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hasher = RunHasher(FOLDED_CODES[words.data])
    keys = [words.doc * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64)]
    for size in BEGINNINGS:
        long = words.ends - words.starts > size
        hashes = hasher.runs(words.starts[long], words.starts[long] + size) ^ np.uint64(size)
        keys.append(words.doc[long] * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys % BUCKETS, keys // BUCKETS


class Model:
    """Known buckets (sorted) with their weights and vectors, and the bias."""

    def __init__(self, known: np.ndarray, weights: np.ndarray, vectors: np.ndarray, bias: float):
        self.weights, self.vectors, self.bias = weights, vectors, bias
        self.place = np.full(BUCKETS, -1, dtype=np.int32)
        self.place[known] = np.arange(len(known))

    def margin(self, at: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
        total = np.bincount(doc, weights=self.weights[at], minlength=n) + self.bias
        for column in self.vectors.T:
            values = column[at]
            total += 0.5 * (np.bincount(doc, weights=values, minlength=n) ** 2
                            - np.bincount(doc, weights=values ** 2, minlength=n))
        return total

    def score(self, texts: pa.Array) -> np.ndarray:
        buckets, doc = terms(texts)
        at = self.place[buckets]
        margin = self.margin(at[at >= 0], doc[at >= 0], len(texts))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _tell(docs: list[np.ndarray], labels: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` terms differ clearly in their shares of toxic and of other documents."""
    shares = [np.bincount(np.concatenate([d for d, own in zip(docs, labels) if own == label]), minlength=n)
              / (labels == label).sum() for label in (0, 1)]
    both = np.clip((shares[0] + shares[1]) / 2, 1e-9, 1 - 1e-9)
    error = np.sqrt(both * (1 - both) * (1 / np.bincount(labels)).sum())
    return np.abs(shares[1] - shares[0]) > LEAST_CONTRAST * error


def _fit(model: Model, docs: list[np.ndarray], labels: np.ndarray, random: np.random.Generator, epochs: int,
         rate: float, decay: float, seen: float, seen_vectors: float) -> None:
    """Adaptive gradient steps; the larger ``seen`` and ``seen_vectors``, the smaller the steps of rare terms."""
    weight = len(labels) / (2 * np.bincount(labels, minlength=2))
    seen = np.full(model.weights.shape, seen)
    seen_vectors = np.full(model.vectors.shape, seen_vectors)
    for _ in range(epochs):
        for i in random.permutation(len(docs)):
            at = docs[i]
            vectors = model.vectors[at]
            total = vectors.sum(axis=0)
            margin = model.bias + model.weights[at].sum() + 0.5 * float((total ** 2 - (vectors ** 2).sum(axis=0)).sum())
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]) * weight[labels[i]]
            gradient = error + decay * model.weights[at]
            seen[at] += gradient ** 2
            model.weights[at] -= rate * gradient / np.sqrt(seen[at])
            pull = np.clip(error * (total - vectors), -1, 1) + decay * vectors
            seen_vectors[at] += pull ** 2
            model.vectors[at] = vectors - 0.1 * rate * pull / np.sqrt(seen_vectors[at])
            model.bias -= 0.01 * error


def train(sample: pa.Table, size: int = 4, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Fit the machine to documents with ``label`` 0 or 1."""
    labels = sample["label"].to_numpy().astype(np.int64)
    if len(set(labels)) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), np.zeros((0, size)), 0.0)
    docs = [terms(pa.array([text.as_py()], pa.string()))[0] for text in sample["text"].combine_chunks()]
    buckets, counts = np.unique(np.concatenate(docs), return_counts=True)
    known = buckets[counts >= LEAST_DOCUMENTS]
    random = np.random.default_rng(1)
    model = Model(known, np.zeros(len(known)), random.normal(0, 0.001, (len(known), size)), 0.0)
    docs = [(at := model.place[d])[at >= 0] for d in docs]
    tell = _tell(docs, labels, len(known))
    _fit(model, [d[tell[d]] for d in docs], labels, random, epochs, rate, decay, 1e-2, 1e-1)
    _fit(model, docs, labels, random, epochs, rate, decay, 100.0, 10.0)
    return model


def score(model: Model, text: str = "text") -> Column:
    """Probability that a document is toxic, as a column."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(by_slices(texts, model.score), pa.float64())

    return scored(F.col(text))
