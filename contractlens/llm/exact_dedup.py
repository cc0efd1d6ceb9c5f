"""Exact de-duplication: equal texts found by a 128-bit hash and compared byte by byte.

Documents are grouped by the MD5 of their text *and* by the text itself, so two
texts that only share the hash never meet in one group.  Both groupings are hash
aggregates with map-side combine: however many copies a text has, each task sends
one row for it.

Defined results: a NULL text counts as empty; an empty text is a text like any
other; rows without an id never outrank rows with one; rows that repeat both id
and text are one document.  Other columns are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """For every document the copy of its text that stays.

    ``keep`` says which id of a group stays, the ``smallest`` or the ``largest``.
    Returns doc_id, keep_id, group_size, kept and text_sha256, one row per input row.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select("doc_id", _text().alias("text"))
    copies = (texts.groupBy(F.unhex(F.md5("text")).alias("content"), "text")
              .agg(pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1")
              .select("content", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"))
    rows = texts.select("doc_id", F.unhex(F.md5("text")).alias("content"),
                        F.sha2("text", 256).alias("text_sha256"))
    # Two texts with equal MD5 are different groups; the second digest tells them apart.
    same = (rows["content"] == copies["content"]) & (rows["text_sha256"] == copies["digest"])
    grouped = F.col("group_size").isNotNull()
    return rows.join(copies, same, "left").select(
        "doc_id",
        F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.when(grouped, F.col("doc_id").eqNullSafe(F.col("keep_id"))).otherwise(F.lit(True)).alias("kept"),
        "text_sha256")


def drop_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One whole row for each distinct text, with the columns of ``docs``."""
    pick = {"smallest": F.min_by, "largest": F.max_by}[keep]
    absent = F.col("doc_id").isNull() if keep == "smallest" else F.col("doc_id").isNotNull()
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return (docs.groupBy(F.md5(_text()), _text())
            .agg(pick(row, F.struct(absent, F.col("doc_id"))).alias("row"))
            .select("row.*"))
