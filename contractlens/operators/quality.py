"""Data quality of whole tables: missing values, duplicates, outliers, profiles, rules and keys.

Every report is a fixed, small number of passes over the table whatever its
width: per-column figures are computed side by side in one aggregate and then
turned into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType, NumericType

from contractlens.operators.common import ntz, require
from contractlens.operators.ordering import exact_quantiles


def _missing(df: DataFrame, name: str):
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _rows(values: list) -> F.Column:
    return F.inline(F.array(*values))


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count and percentage per column (NaN counts as missing for floats)."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    return counts.select(_rows([
        F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"),
                 (F.col(f"_m{i}") * 100.0 / F.nullif(F.col("_total"), F.lit(0))).alias("missing_pct"))
        for i, c in enumerate(cols)
    ]))


def duplicate_stats(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Total, unique and duplicate rows over ``subset`` (all columns by default); NULLs are equal."""
    keys = list(subset or df.columns)
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    stats = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
                       F.count(F.lit(1)).alias("unique_rows"))
    dup = F.col("total_rows") - F.col("unique_rows")
    return stats.select(
        "total_rows", "unique_rows", dup.alias("duplicate_rows"),
        F.when(F.col("total_rows") > 0, dup * 100.0 / F.col("total_rows")).otherwise(0.0).alias("duplicate_percentage"),
    )


def iqr_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row: total non-NULL values, quartiles and the 1.5 IQR fences."""
    q = exact_quantiles(df, column, {"q25": 0.25, "q75": 0.75}, count_name="total_values")
    # A global aggregate gives one row even without values: then the count is 0.
    return q.groupBy().agg(
        F.coalesce(F.max("total_values"), F.lit(0)).cast("long").alias("total_values"),
        F.max("q25").alias("q25"), F.max("q75").alias("q75"),
    ).select(
        "total_values", "q25", "q75",
        (F.col("q25") - 1.5 * (F.col("q75") - F.col("q25"))).alias("lower_bound"),
        (F.col("q75") + 1.5 * (F.col("q75") - F.col("q25"))).alias("upper_bound"),
    )


def outliers_iqr(df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Values strictly outside the 1.5 IQR fences: (summary row, outlier rows)."""
    bounds = iqr_bounds(df, column).select(F.struct("*")).scalar()
    v = F.col(column).cast("double")
    # The fences are projected as columns first: an aggregate may not take the
    # scalar subquery (its plan numbers partitions) as a direct argument.
    fenced = df.select("*", bounds.getField("lower_bound").alias("_lo"), bounds.getField("upper_bound").alias("_hi"))
    is_out = (v < F.col("_lo")) | (v > F.col("_hi"))
    summary = fenced.agg(F.count_if(is_out).alias("outlier_count")).select(
        bounds.getField("total_values").alias("total_values"),
        bounds.getField("q25").alias("q25"), bounds.getField("q75").alias("q75"),
        bounds.getField("lower_bound").alias("lower_bound"), bounds.getField("upper_bound").alias("upper_bound"),
        "outlier_count",
    )
    total = F.col("total_values")
    summary = summary.withColumn(
        "outlier_percentage", F.when(total > 0, F.col("outlier_count") * 100.0 / total).otherwise(0.0))
    return summary, fenced.where(F.coalesce(is_out, F.lit(False))).select(*df.columns)


def outliers_zscore(df: DataFrame, column: str, threshold: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """Values more than ``threshold`` sample deviations from the mean: (summary row, outlier rows)."""
    v = F.col(column).cast("double")
    moments = df.agg(F.count(column).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"))
    m = moments.select(F.struct("n", "mean", "std")).scalar()
    std = m.getField("std")
    is_out = F.when((std > 0), F.abs(v - m.getField("mean")) / std > threshold).otherwise(F.lit(False))
    summary = df.agg(F.count_if(F.coalesce(is_out, F.lit(False))).alias("outlier_count")).select(
        m.getField("n").alias("total_values"), m.getField("mean").alias("mean"), std.alias("std"), "outlier_count")
    total = F.col("total_values")
    summary = summary.withColumn(
        "outlier_percentage", F.when(total > 0, F.col("outlier_count") * 100.0 / total).otherwise(0.0))
    return summary, df.where(F.coalesce(is_out, F.lit(False)))


def column_profile(df: DataFrame) -> DataFrame:
    """Type name, non-NULL count and NULL count per column."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    return counts.select(_rows([
        F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null_count"), (F.col("_total") - F.col(f"_c{i}")).alias("null_count"))
        for i, c in enumerate(cols)
    ]))


def completeness(df: DataFrame) -> DataFrame:
    """Rows, columns and the percentage of filled cells; 100 when there are no cells."""
    cols = df.columns
    filled = sum((F.count(F.col(c)) for c in cols), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("row_count"), filled.alias("_filled"))
    cells = F.col("row_count") * F.lit(len(cols))
    return stats.select(
        "row_count", F.lit(len(cols)).cast("int").alias("column_count"),
        F.when(cells > 0, F.col("_filled") * 100.0 / cells).otherwise(100.0).alias("completeness_pct"),
    )


def _is_measured(dtype) -> bool:
    return isinstance(dtype, (IntegralType, DecimalType))


def quality_report(df: DataFrame) -> DataFrame:
    """Per column: type, missing share and IQR outliers (integer and decimal columns); table size and duplicates.

    Numeric columns are stacked into one (column, value) table so their
    quartiles and outlier counts take one distributed pass for all of them.
    """
    numeric = [c for c in df.columns if _is_measured(df.schema[c].dataType)]
    missing = missing_values(df)
    dup = duplicate_stats(df).select(F.struct("total_rows", "duplicate_rows")).scalar()
    if numeric:
        stacked = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric
        ])))
        quart = exact_quantiles(stacked, "value", {"q25": 0.25, "q75": 0.75}, ["column_name"])
        fences = quart.select(
            "column_name",
            (F.col("q25") - 1.5 * (F.col("q75") - F.col("q25"))).alias("lo"),
            (F.col("q75") + 1.5 * (F.col("q75") - F.col("q25"))).alias("hi"),
        )
        # One row per numeric column: a bounded broadcast.
        flagged = stacked.join(F.broadcast(fences), "column_name")
        outliers = flagged.groupBy("column_name").agg(
            F.count_if((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi"))).alias("outlier_count"))
        names = df.sparkSession.createDataFrame([(c,) for c in numeric], "column_name string")
        outliers = names.join(outliers, "column_name", "left").select(
            "column_name", F.coalesce("outlier_count", F.lit(0)).cast("long").alias("outlier_count"))
        missing = missing.join(F.broadcast(outliers), "column_name", "left")
    else:
        missing = missing.withColumn("outlier_count", F.lit(None).cast("long"))
    types = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(df.schema[c].dataType.simpleString()))])
    return missing.select(
        "column_name", types[F.col("column_name")].alias("data_type"), "missing_count", "missing_pct",
        "outlier_count", dup.getField("total_rows").alias("total_rows"),
        dup.getField("duplicate_rows").alias("duplicate_rows"),
    )


REQUIRED_CONTRACT_COLUMNS = ["co_contractid", "co_contractmanager", "co_amount", "co_datesigned"]


def contract_rules(as_of, prefix: str | None = None) -> list[tuple[str, F.Column]]:
    """Named row rules; each column expression is true when the row violates the rule."""
    rules = [
        ("missing_id", F.col("co_contractid").isNull()),
        ("submitted_after_signed", F.col("co_datesubmitted") > F.col("co_datesigned")),
        ("signed_in_future", F.col("co_datesigned") > ntz(as_of)),
        ("negative_amount", F.col("co_amount") < 0),
    ]
    if prefix is not None:
        rules.append(("bad_manager_prefix", ~F.col("co_contractmanager").startswith(F.lit(prefix))))
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in rules]


def validate_rows(df: DataFrame, as_of, prefix: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Violation count per rule and the violating rows tagged with the rule name.

    Fails when a required column is missing or the table is empty.
    """
    missing = [c for c in REQUIRED_CONTRACT_COLUMNS if c not in df.columns]
    require(not missing, f"required columns missing: {missing}")
    require(not df.isEmpty(), "the table is empty")
    rules = contract_rules(as_of, prefix)
    counts = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, (_, cond) in enumerate(rules)])
    summary = counts.select(_rows([
        F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violation_count"))
        for i, (name, _) in enumerate(rules)
    ]))
    tags = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())
    violations = df.select(F.explode(tags).alias("rule"), *df.columns)
    return summary, violations


def key_audit(contract: DataFrame, customer: DataFrame, employee: DataFrame) -> DataFrame:
    """Duplicate, NULL and orphan keys that would distort joined totals.

    Contracts are counted per key before any join, so each check joins one row
    per key instead of every contract.
    """
    def finding(check: str, key, count) -> list:
        return [F.lit(check).alias("check"), key.cast("string").alias("key_value"), count.cast("long").alias("row_count")]

    ids = contract.groupBy("co_contractid").agg(F.count(F.lit(1)).alias("_n"))
    missing = F.col("co_contractid").isNull()
    bad_ids = ids.where(missing | (F.col("_n") > 1)).select(
        F.when(missing, "null_contract_id").otherwise("duplicate_contract_id").alias("check"),
        F.col("co_contractid").alias("key_value"), F.col("_n").alias("row_count"))
    cust_keys = customer.groupBy("c_custkey").agg(F.count(F.lit(1)).alias("_n"))
    dup_cust = cust_keys.where(F.col("_n") > 1).select(
        *finding("duplicate_customer_key", F.col("c_custkey"), F.col("_n")))
    managers = contract.where(F.col("co_contractmanager").isNotNull()).groupBy("co_contractmanager").agg(
        F.count(F.lit(1)).alias("_n"))
    emp = employee.select(F.col("e_empkey").alias("_k"))
    orphan_mgr = managers.join(emp, managers["co_contractmanager"] == emp["_k"], "left_anti").select(
        *finding("orphan_manager", F.col("co_contractmanager"), F.col("_n")))
    cust_refs = contract.where(F.col("co_custkey").isNotNull()).groupBy("co_custkey").agg(
        F.count(F.lit(1)).alias("_n"))
    known = cust_keys.select(F.col("c_custkey").alias("_k"))
    orphan_cust = cust_refs.join(known, cust_refs["co_custkey"] == known["_k"], "left_anti").select(
        *finding("orphan_customer", F.col("co_custkey"), F.col("_n")))
    return bad_ids.unionByName(dup_cust).unionByName(orphan_mgr).unionByName(orphan_cust)
