"""Packing of tokenised documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths, since attention stays inside a document).  Pieces are
placed from long to short; each goes to the open sequence that suits it best
under all three capacities, by residual norm or by weighted dot product.

Documents are tokenised where they lie.  Only ids, lengths and checksums of the
pieces are shuffled, into groups of bounded size that are packed independently;
a group leaves about one sequence partly filled, whatever the size of the input.

Defined results: a NULL text counts as empty and still yields its end token; a
document longer than a sequence is cut; rows that repeat an id are packed like
any others; no input gives no output.  Other columns are not looked at.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.storage import stored
from contractlens.llm.words import batch_of, slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 20_000  # pieces packed together by one task
TEXT_BYTES = 8 << 20  # of text tokenised at once; repeated words are looked up together
KNOWN_PARTS = 500_000  # parts of words after which a Python worker forgets those that the last texts lack


class WordTokenizer:
    """Token ids of whole texts.

    The vocabulary never joins characters across white space, nor letters with
    punctuation.  So ids are looked up for every different word at once, a word is
    cut into its letters and the punctuation behind them, and only parts that the
    worker does not remember are tokenised, many at a time.  Words and ids stay in
    Arrow arrays, which take a small part of the memory of Python objects.
    """

    # Lower-casing the letter İ adds a mark, which joins the punctuation behind it.
    WORD = r"^(?P<letters>[^\PLİ]+)(?P<rest>[[:punct:]]*)$"
    PART = r"^([^\PLİ]+|[[:punct:]]+)$"  # what the vocabulary ends with one closing token
    TOGETHER = 10_000  # parts given to the tokenizer at once

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps the cores busy; threads only take memory
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.parts, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the bounds of each text in it."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        words = split.flatten().dictionary_encode()
        ids = self._words(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[split.offsets.to_numpy()]

    def _words(self, words: pa.Array) -> pa.Array:
        """Ids of each word: those of its letters, then those of the rest."""
        words = pc.utf8_normalize(words, "NFC")  # which parts some letters from their marks
        letters, rest = pc.extract_regex(words, self.WORD).flatten()
        letters = pc.coalesce(pc.ascii_lower(letters), words)  # words of another form stay whole
        parts = pa.concat_arrays([letters, pc.fill_null(rest, "")]).dictionary_encode()
        pairs = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        ids = self._known(parts.dictionary).take(pa.array(pairs))
        return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[::2]), ids.values)

    def _known(self, parts: pa.Array) -> pa.Array:
        """Ids of each part; new ones are tokenised and remembered."""
        new = parts.filter(pc.invert(pc.is_in(parts, self.parts)))
        regular = pc.match_substring_regex(new, self.PART)
        plain, other = new.filter(regular), new.filter(pc.invert(regular))
        found = [self._joined(plain[at: at + self.TOGETHER].to_pylist()) for at in range(0, len(plain), self.TOGETHER)]
        found += [self._each(other[at: at + self.TOGETHER].to_pylist()) for at in range(0, len(other), self.TOGETHER)]
        self.parts = pa.concat_arrays([self.parts, plain, other])
        self.ids = pa.concat_arrays([self.ids, *found])
        ids = self.ids.take(pc.index_in(parts, self.parts))
        if len(self.parts) > KNOWN_PARTS:
            self.parts, self.ids = parts, ids
        return ids

    def _joined(self, parts: list[str]) -> pa.Array:
        """Ids of parts that have one closing token each, tokenised as one text."""
        ids = np.array(self._ids([" ".join(parts)])[0], dtype=np.uint32)
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != len(parts):  # the tokenizer takes a letter for something else
            return self._each(parts)
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))

    def _each(self, texts: list[str]) -> pa.Array:
        """Ids of texts that are tokenised on their own."""
        return pa.array(self._ids(texts), pa.list_(pa.uint32()))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


_tokenizers: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise every document, end it with ``end_id`` and cut what exceeds ``capacity``.

    ``tokenizer`` is the path of a ``tokenizers`` file, read once where the job is
    built and sent to the tasks (its size does not depend on the documents).
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            _tokenizers[tokenizer] = WordTokenizer(definition)
        encode = _tokenizers[tokenizer].encode
        for batch in slices(batches, most=TEXT_BYTES):
            rows = []
            tokens, bounds = encode(batch.column("text"))
            for doc, first, last in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                ids = tokens[first:last].astype("<u4").tobytes() + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            doc, piece, start, length, crc = zip(*rows)
            yield batch_of(doc_id=pa.array(doc, pa.int64()), piece=pa.array(piece, pa.int32()),
                           start=pa.array(start, pa.int64()), length=pa.array(length, pa.int64()),
                           ids_crc32=pa.array(crc, pa.int64()))
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacity: int, max_documents: int, max_cost: int,
             rule: str = "norm", weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3),
             ) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece.

    ``rule`` picks among the sequences with room in every capacity: ``norm`` takes
    the one whose weighted residual is smallest afterwards, ``dot`` the one whose
    residual best matches the shape of the piece.  Ties go to the oldest sequence.
    A piece that exceeds a capacity on its own gets a sequence to itself.
    """
    full = np.array([capacity, max_documents, max_cost], dtype=np.float64)
    weight = np.array(weights)
    bin_of = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    left = np.empty((len(lengths), 3))  # residuals of open sequences, in order of opening
    names = np.empty(len(lengths), dtype=np.int64)
    opened = used = 0
    smallest = lengths.min(initial=capacity)
    for i in order:
        size = int(lengths[i])
        need = np.array([size, 1, size * size], dtype=np.float64)
        room = left[:used]
        fits = np.flatnonzero((room >= need).all(axis=1))
        if len(fits):
            if rule == "norm":
                score = -((((room[fits] - need) / full) ** 2) @ weight)
            else:
                score = (room[fits] / full) @ (weight * need / full)
            at = fits[np.argmax(score)]
            bin_of[i], offset[i] = names[at], capacity - left[at, 0]
            left[at] -= need
        else:
            at = used
            left[at], names[at] = full - need, opened
            bin_of[i], offset[i] = opened, 0
            opened, used = opened + 1, used + 1
        if left[at, 0] < smallest or left[at, 1] < 1 or left[at, 2] < smallest * smallest:
            left[at: used - 1], names[at: used - 1] = left[at + 1: used], names[at + 1: used]
            used -= 1
    return bin_of, offset


def pack(pieces: DataFrame, capacity: int = 4096, max_documents: int | None = None,
         max_cost: int | None = None, rule: str = "norm") -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    Without ``max_documents`` and ``max_cost`` these capacities equal what a full
    sequence can hold at most, so only tokens bind.
    """
    max_documents = max_documents or capacity
    max_cost = max_cost or capacity * capacity
    pieces = stored(pieces, "token-pieces")
    groups = max(1, -(-pieces.count() // GROUP_PIECES))

    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), capacity, max_documents, max_cost, rule)
        return group.drop(columns="part").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (pieces.withColumn("part", part).groupBy("part")
            .applyInPandas(packed, PIECES + ", sequence_id long, offset long"))
