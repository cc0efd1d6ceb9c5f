"""Search: case-insensitive substring search with ranked matches, and whole-word keyword search.

Terms are literal text: ``%`` and ``_`` are ordinary characters, so the
matching uses ``contains``/``startswith`` rather than ``LIKE``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.functions.expressions import match_rank, term_array, word_array
from contractlens.operators.ordering import with_position


def name_search(customer: DataFrame, term: str, column: str = "c_name") -> DataFrame:
    """Distinct non-empty names containing ``term``, ranked exact, prefix, other.

    An empty term returns every name with a NULL rank, numbered by name.
    """
    names = customer.select(column).where(F.col(column) != "").distinct()
    if term == "":
        ranked = names.withColumn("match_rank", F.lit(None).cast("int"))
        return with_position(ranked, [F.col(column)])
    ranked = names.withColumn("match_rank", match_rank(column, term)).where(F.col("match_rank").isNotNull())
    return with_position(ranked, [F.col("match_rank"), F.col(column)])


def name_search_by_value(stats: DataFrame, term: str, key: str = "co_contractmanager",
                         value: str = "total_value") -> DataFrame:
    """Search ids for ``term``; ties within a rank go to the larger value, then the smaller id."""
    rows = stats.where(F.col(key).isNotNull()).select(key, value)
    if term == "":
        ranked = rows.select(key, F.lit(None).cast("int").alias("match_rank"), value)
        return with_position(ranked, [F.col(key)])
    ranked = rows.select(key, match_rank(key, term).alias("match_rank"), value).where(F.col("match_rank").isNotNull())
    return with_position(ranked, [F.col("match_rank"), F.col(value).desc(), F.col(key)])


def keyword_search(contract: DataFrame, terms: Sequence[str], n: int | None = None,
                   text: str = "co_title", key: str = "co_contractid") -> DataFrame:
    """Rows whose text contains whole-word terms, ranked by the number of distinct terms found.

    Words are maximal runs of Unicode letters and digits, compared in lower
    case.  NULL texts never match.
    """
    wanted = term_array(terms)
    found = contract.select(
        key, text, F.size(F.array_intersect(word_array(text), wanted)).cast("int").alias("matched_terms")
    ).where(F.col(text).isNotNull() & (F.col("matched_terms") > 0))
    ordered = found.orderBy(F.col("matched_terms").desc(), F.col(key).asc_nulls_first())
    return ordered.limit(n) if n is not None else ordered


def catalog_search(sources: dict[str, tuple[DataFrame, str, Sequence[str]]], terms: Sequence[str],
                   n: int | None = None) -> DataFrame:
    """Rows of several tables that contain whole-word terms in any of their searched columns.

    ``sources`` maps a name to (table, id column, text columns).  The words of a
    row are those of all its text columns together; NULL has none.  With ``n``, the
    rows with the most distinct terms, ties by source and id (NULL last).
    """
    wanted = term_array(terms)
    found = None
    for name, (table, key, texts) in sources.items():
        words = word_array(F.concat_ws(" ", *texts))
        rows = table.select(F.lit(name).alias("source"), F.col(key).cast("string").alias("record_id"),
                            F.size(F.array_intersect(words, wanted)).alias("matched_terms")).where("matched_terms > 0")
        found = rows if found is None else found.unionByName(rows)
    if n is None:
        return found
    return found.orderBy(F.col("matched_terms").desc(), "source", F.col("record_id").asc_nulls_last()).limit(n)
