"""Set operations on key tables of any size, and multiset differences of whole tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.operators.common import keep_keys


def key_set_union(a: DataFrame, b: DataFrame, name: str = "manager_id",
                  a_flag: str = "in_contracts", b_flag: str = "in_employees") -> DataFrame:
    """Every key of ``a`` or ``b`` once, flagged by membership.

    Both inputs are one-column key tables (NULLs are dropped).  The union is a
    single aggregation, so a key repeated millions of times in ``a`` collapses
    on the map side.
    """
    left = a.select(F.col(a.columns[0]).alias(name), F.lit(True).alias(a_flag), F.lit(False).alias(b_flag))
    right = b.select(F.col(b.columns[0]).alias(name), F.lit(False).alias(a_flag), F.lit(True).alias(b_flag))
    return (
        left.unionByName(right).where(F.col(name).isNotNull())
        .groupBy(name).agg(F.max(a_flag).alias(a_flag), F.max(b_flag).alias(b_flag))
    )


def key_set_intersect(a: DataFrame, b: DataFrame, name: str = "manager_id") -> DataFrame:
    """Distinct keys of ``a`` that also occur in ``b``."""
    left = a.select(F.col(a.columns[0]).alias(name)).where(F.col(name).isNotNull()).distinct()
    return keep_keys(left, name, b, b.columns[0])


def multiset_diff(a: DataFrame, b: DataFrame, columns: Sequence[str] | None = None,
                  side: str = "side") -> DataFrame:
    """Rows of ``a`` not matched in ``b`` and rows of ``b`` not matched in ``a``, with multiplicity.

    NULL equals NULL.  Rows are counted per distinct value on both sides in one
    aggregation; each surplus copy is emitted once on its side.
    """
    cols = list(columns or a.columns)
    tagged = a.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        b.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b")))
    counts = tagged.groupBy(*cols).agg(F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"))
    surplus = counts.where(F.col("_na") != F.col("_nb")).select(
        F.when(F.col("_na") > F.col("_nb"), F.lit("only_a")).otherwise(F.lit("only_b")).alias(side),
        *cols, F.abs(F.col("_na") - F.col("_nb")).alias("_copies"))
    return surplus.select(side, *cols, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")


def table_diff(a: DataFrame, b: DataFrame, keys: Sequence[str], null_keys: bool = True) -> DataFrame:
    """Cell-level differences of two tables aligned on ``keys``.

    One row per differing cell: the key values, the column name and both
    values as text; a key present on one side only is reported with
    ``column_name`` NULL.  Equal tables give no rows.  Keys should be unique
    on each side.  Without ``null_keys`` a NULL key has no match; tables that are
    already grouped by their keys are then joined without another shuffle.
    """
    keys = list(keys)
    shared = [c for c in a.columns if c in b.columns and c not in keys]
    left = a.select(*[F.col(k).alias(f"_ka_{k}") for k in keys], F.lit(True).alias("_in_a"),
                    *[F.col(c).alias(f"_a_{c}") for c in shared])
    right = b.select(*[F.col(k).alias(f"_kb_{k}") for k in keys], F.lit(True).alias("_in_b"),
                     *[F.col(c).alias(f"_b_{c}") for c in shared])
    on = [F.col(f"_ka_{k}").eqNullSafe(F.col(f"_kb_{k}")) if null_keys else F.col(f"_ka_{k}") == F.col(f"_kb_{k}")
          for k in keys]
    joined = left.join(right, on, "full_outer").select(
        *[F.coalesce(F.col(f"_ka_{k}"), F.col(f"_kb_{k}")).alias(k) for k in keys], "_in_a", "_in_b",
        *[f"_a_{c}" for c in shared], *[f"_b_{c}" for c in shared])
    both = F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull()
    cells = F.array(*[
        F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")),
               F.struct(F.lit(c).alias("column_name"), F.col(f"_a_{c}").cast("string").alias("value_a"),
                        F.col(f"_b_{c}").cast("string").alias("value_b")))
        for c in shared
    ]) if shared else F.array().cast("array<struct<column_name:string,value_a:string,value_b:string>>")
    missing = F.array(F.struct(F.lit(None).cast("string").alias("column_name"),
                               F.when(F.col("_in_a").isNotNull(), F.lit("present")).alias("value_a"),
                               F.when(F.col("_in_b").isNotNull(), F.lit("present")).alias("value_b")))
    found = F.when(both, F.filter(cells, lambda x: x.isNotNull())).otherwise(missing)
    return joined.select(*keys, F.explode(found).alias("_d")).select(*keys, "_d.*")


def field_changes(left: DataFrame, right: DataFrame, key: str, null_keys: bool = True) -> DataFrame:
    """Every field that differs between two versions of a table with unique keys.

    Keys in one version only give a single row, 'left_only' or 'right_only', with an
    empty column name and no values.  For ``null_keys`` see ``table_diff``.
    """
    cells = table_diff(left, right, [key], null_keys)
    gone = F.col("column_name").isNull()
    change = (F.when(~gone, F.lit("changed")).when(F.col("value_a").isNotNull(), F.lit("left_only"))
              .otherwise(F.lit("right_only")))
    return cells.select(key, change.alias("change"), F.coalesce("column_name", F.lit("")).alias("column_name"),
                        F.when(~gone, F.col("value_a")).alias("left_value"), F.when(~gone, F.col("value_b")).alias("right_value"))


def match_report(left: DataFrame, right: DataFrame, changes: DataFrame) -> DataFrame:
    """One row: whether the row counts, the columns and the data of two tables match."""
    rows = [df.select(F.count(F.lit(1))).scalar() for df in (left, right)]
    return changes.agg(F.count(F.lit(1)).alias("changes")).select(
        rows[0].alias("left_rows"), rows[1].alias("right_rows"), (rows[0] == rows[1]).alias("row_counts_match"),
        F.lit(left.dtypes == right.dtypes).alias("columns_match"), (F.col("changes") == 0).alias("data_match"))
