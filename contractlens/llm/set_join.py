"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The global order of all shingles is the order of their 64-bit hashes.  It is cut
into fragments, and so is every document's set.  If two sets differ in at most D
shingles, then at most D fragments differ; so documents are compared only where whole
fragments agree, and only if a document shares as many fragments as a link needs.  No
link above the threshold is lost, and a common phrase alone brings no documents together.
For the pairs that meet, overlaps are counted fragment by fragment and summed.

Bit sketches that never exceed the true difference of two sets come before that.

Defined results: a text without words, or a NULL text, has an empty set and links
with nothing; a text with fewer words than a shingle has one shingle, the whole
sequence; rows that repeat an id keep a row each.  Other columns are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.llm.near_links import ParitySketch, Sets, drop_linked, link_classes
from contractlens.llm.words import mixed


def size_classes(least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper bounds of the size classes, and the fragments that each class is cut into.

    Sets of sizes up to u with Jaccard similarity of ``least`` percent differ in at
    most (1 - s) / (1 + s) * 2u shingles.  Linked sets are in one class or in neighbours.
    There are some fragments more than needed, since a few of each set are empty.
    """
    bounds = [1]
    while bounds[-1] < most:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 3 // 2, -(-bounds[-1] * 100 // least)))
    upper = np.array(bounds, dtype=np.int64)
    differ = (100 - least) * 2 * upper // (100 + least)
    return upper, differ + 1 + (differ + 7) // 8


@dataclass
class Cut:
    """The sets of a slice of documents, cut as one size class says.

    A document is cut as its own class says, and once more as the next class says if a
    linked set can be that large.
    """

    size_class: np.ndarray  # of each document
    use: np.ndarray  # which shingles belong to a cut document
    group: np.ndarray  # fragment of each of these shingles, counted over all documents
    base: np.ndarray  # first fragment of each document
    doc: np.ndarray  # document of each fragment
    filled: np.ndarray  # whether the fragment has any shingle
    spare: np.ndarray  # filled fragments beyond those in which a linked set could differ, by document


def cuts(sets: Sets, least: int) -> Iterator[Cut]:
    upper, fragments = size_classes(least, int(sets.sizes.max(initial=1)))
    upper, fragments = np.append(upper, upper[-1] * 4), np.append(fragments, size_classes(least, int(upper[-1]) + 1)[1][-1])
    own = np.searchsorted(upper, sets.sizes)
    for step in (0, 1):
        size_class = np.minimum(own + step, len(upper) - 1)
        parts = np.where(sets.sizes > 0, fragments[size_class], 0)
        if step:
            parts[sets.sizes * 100 < least * (upper[own] + 1)] = 0
        parts[parts == 1] = 0  # no shingle may differ: equal sets are one node already
        base = np.concatenate([[0], np.cumsum(parts)])
        use = parts[sets.doc] > 0
        part = ((sets.hashes >> np.uint64(32)) * parts[sets.doc].astype(np.uint64)) >> np.uint64(32)
        group = (base[sets.doc] + part.astype(np.int64))[use]
        doc = np.repeat(np.arange(len(parts)), parts)
        filled = np.bincount(group, minlength=int(base[-1])) > 0
        largest = np.minimum(sets.sizes * 100 // least, upper[size_class])
        differ = (100 - least) * (sets.sizes + largest) // (100 + least)
        yield Cut(size_class, use, group, base, doc, filled, np.bincount(doc[filled], minlength=len(parts)) - differ)


def signatures(sets: Sets, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Fragment signatures and the document of each.

    Empty fragments are alike in many sets, so they count only where a linked set could
    differ in all the others.
    """
    out, docs = [], []
    for cut in cuts(sets, least):
        chosen = Sets.__new__(Sets)
        chosen.hashes = sets.hashes[cut.use]
        total = chosen.sums(cut.group, int(cut.base[-1]))
        place = (np.arange(cut.base[-1]) - cut.base[cut.doc]).astype(np.uint64)
        marks = mixed(total ^ mixed((cut.size_class[cut.doc].astype(np.uint64) << np.uint64(40)) + place))
        kept = cut.filled | (cut.spare <= 0)[cut.doc]
        out.append(marks[kept])
        docs.append(cut.doc[kept])
    return np.concatenate(out), np.concatenate(docs)


def fragments_needed(sets: Sets, n: int, least: int) -> np.ndarray:
    """How many fragments each document shares with any document that it links to, at least."""
    needed = np.full(n, np.iinfo(np.int64).max)
    for cut in cuts(sets, least):
        in_use = np.diff(cut.base) > 0
        needed[in_use] = np.minimum(needed, np.maximum(cut.spare, 1))[in_use]
    return needed


def near_duplicates(docs: DataFrame, shingle: int = 5, least: int = 80) -> DataFrame:
    """The class of every document under links of ``least`` percent similarity.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    """
    return link_classes(docs, shingle, least, lambda sets, n: signatures(sets, least), [ParitySketch(least)],
                        F.col("n_shingles") * ((100 - least) * 3 / (100 + least)),
                        lambda sets, n: fragments_needed(sets, n, least))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, least: int = 80) -> DataFrame:
    """The documents without those that link to a smaller id, with all their columns."""
    return drop_linked(docs, near_duplicates(docs, shingle, least))
