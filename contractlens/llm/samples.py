"""Bounded samples of labelled documents for training, the same in every run."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


MOST_BYTES = 100_000_000  # of text for each label


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int, most_bytes: int = MOST_BYTES) -> pa.Table:
    """Whole texts of up to ``per_label`` documents for each value of ``label``.

    The documents are those with the smallest hashes of their id, and no more than
    ``most_bytes`` of text for each label.  The result has text and label; its size is
    bounded by these two and the number of labels.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = known.limit(0)
    for value, in known.select("label").distinct().collect():
        # An ordered limit keeps the first rows of every partition, so no task sorts all rows of a label.
        chosen = chosen.unionByName(known.where(F.col("label") == value).orderBy(*order).limit(per_label))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    before = F.sum(F.octet_length("text")).over(Window.partitionBy("label").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (texts.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most_bytes)
            .orderBy(*order).select("text", "label").toArrow())


def fold(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds
