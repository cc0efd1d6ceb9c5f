"""Language identification: known words first, then ever shorter character n-grams.

A word met in training scores by its log frequency in each language.  An unseen word
scores by its longest character n-grams that are known: four characters, else three,
two, one.  The scores of all words of a text add up, and the best language wins.

Defined results: ``und`` with score 0 for a text without letters, a NULL text, or
when nothing was learned; ties go to the language that sorts first.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from contractlens.llm.words import batch_of, slices

EXAMPLES = 250  # training documents for each language
LONGEST = 4
KNOWN_WORDS = 200_000  # unseen words whose scores a task remembers
LETTERS = regex.compile(r"\p{L}+")


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return [padded[i: i + n] for i in range(len(padded) - n + 1)]


def _log_shares(counts: list[Counter], least: int) -> tuple[dict[str, int], np.ndarray]:
    """Keys with their rows, and each row's smoothed log frequency in each language."""
    total = Counter()
    for count in counts:
        total.update(count)
    keys = [k for k, n in total.items() if n >= least]
    table = np.array([[count[k] for k in keys] for count in counts], dtype=np.float64).reshape(len(counts), -1) + 0.1
    table = np.log(table / table.sum(axis=1, keepdims=True)).T
    return {key: row for row, key in enumerate(keys)}, table


class Model:
    def __init__(self, sample: pa.Table):
        texts, labels = sample["text"].to_pylist(), sample["label"].to_pylist()
        self.languages = sorted(set(labels))
        if not self.languages:
            return
        words = [Counter() for _ in self.languages]
        for text, label in zip(texts, labels):
            words[self.languages.index(label)].update(LETTERS.findall((text or "").lower()))
        self.words, shares = _log_shares(words, 3)
        tables, self.grams = [np.zeros((1, len(words))), shares], []  # row 0 is for words without any known part
        for n in range(LONGEST, 0, -1):
            grams = [Counter() for _ in self.languages]
            for count, seen in zip(grams, words):
                for word, times in seen.items():
                    for gram in _grams(word, n):
                        count[gram] += times
            known, shares = _log_shares(grams, 3)
            self.grams.append((n, sum(map(len, tables)), known))
            tables.append(shares)
        self.table = np.concatenate(tables)
        self.seen: dict[str, int] = {}
        self.scores = np.zeros((0, len(words)))

    def _rows(self, word: str) -> list[int]:
        """Rows of the table whose mean is the score of a word."""
        if word in self.words:
            return [1 + self.words[word]]
        for n, first, known in self.grams:
            if found := [first + known[g] for g in _grams(word, n) if g in known]:
                return found
        return [0]

    def _learn(self, words: set[str]) -> None:
        new = list(words - self.seen.keys())
        if new:
            rows = [self._rows(word) for word in new]
            sizes = np.array([len(r) for r in rows])
            total = np.add.reduceat(self.table[np.fromiter(chain.from_iterable(rows), np.int64)], np.cumsum(sizes) - sizes)
            self.seen.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate([self.scores, total / sizes[:, None]])

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Best language of every text, and its probability."""
        words = [LETTERS.findall((text or "").lower()) if self.languages else [] for text in texts]
        sizes = np.array([len(w) for w in words])
        languages, scores = ["und"] * len(texts), [0.0] * len(texts)
        if some := np.flatnonzero(sizes).tolist():
            if len(self.seen) > KNOWN_WORDS:
                self.seen, self.scores = {}, self.scores[:0]
            self._learn(set().union(*words))
            at = np.fromiter(map(self.seen.__getitem__, chain.from_iterable(words)), np.int64)
            total = np.add.reduceat(self.scores[at], (np.cumsum(sizes) - sizes)[some])
            share = np.exp(total - total.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            for i, best, row in zip(some, share.argmax(axis=1).tolist(), share):
                languages[i], scores[i] = self.languages[best], float(row[best])
        return languages, scores


def identify(model: Model, text: str = "text") -> Column:
    """Language and probability (lang_pred, score) as a struct column."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for part in slices([batch_of(text=texts)]):
            found = model.predict(part.column("text").to_pylist())
            languages += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                          fields=list(kind))

    return identified(F.col(text))
