"""One spelling for texts that a case-insensitive database treats as equal.

Two texts are equal when they differ only in letter case, accents or trailing spaces;
leading and inner blanks count.  Spark's own collation compares them, in grouping and
in joins alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contractlens.operators.common import materialize, skew_split_join

COLLATION = "UNICODE_CI_AI_RTRIM"


def alike(text: Column | str) -> Column:
    """``text`` as a key that is equal for all spellings of it."""
    return F.collate(text, COLLATION)


def standard_spelling(df: DataFrame, column: str, preferred: DataFrame | None = None) -> DataFrame:
    """Every stored value of ``column``, its rows, and the spelling that stands for it.

    Among equal values the one with the most rows wins, ties going to the smaller by
    code point.  A value of ``preferred`` (one column, such as the keys of a dimension)
    that equals them comes first.  Returns column_name, stored_value, standard_value
    and row_count.
    """
    values = materialize(df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("stored_value"))
                         .agg(F.count(F.lit(1)).alias("row_count")))
    votes = values.select(F.col("stored_value").alias("spelling"), F.lit(1).alias("place"), (-F.col("row_count")).alias("votes"))
    if preferred is not None:
        first = preferred.select(F.col(preferred.columns[0]).alias("spelling"), F.lit(0).alias("place"),
                                 F.lit(0).cast("long").alias("votes"))
        votes = votes.unionByName(first.where(F.col("spelling").isNotNull()))
    chosen = (votes.groupBy(alike("spelling").alias("_key"))
              .agg(F.min(F.struct("place", "votes", "spelling")).getField("spelling").alias("standard_value")))
    keyed = values.withColumn("_own", alike("stored_value"))
    return keyed.join(chosen, keyed["_own"] == chosen["_key"]).select(
        F.lit(column).alias("column_name"), "stored_value", "standard_value", "row_count")


def respell(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """``df`` with the standard spelling in every column that ``spellings`` covers, all else unchanged.

    Only values whose spelling changes are joined, and frequent ones skip the shuffle.
    """
    changed = spellings.where(F.col("stored_value") != F.col("standard_value"))
    columns = [r[0] for r in spellings.select("column_name").distinct().collect()]
    out = df
    for column in sorted(columns):
        map_ = materialize(changed.where(F.col("column_name") == column)
                           .select(F.col("stored_value").alias("_stored"), F.col("standard_value").alias("_standard")))
        out = skew_split_join(out, map_, column, "_stored").withColumn(column, F.coalesce("_standard", column)).drop("_stored", "_standard")
    return out.select(*df.columns)
