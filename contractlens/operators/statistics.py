"""General statistics: grouped aggregates, column reductions, date presets and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from contractlens.functions.expressions import ratio
from contractlens.operators.filters import date_preset_ranges, positive_contracts
from contractlens.operators.common import ntz
from contractlens.operators.ordering import exact_quantiles
from contractlens.sources.schemas import AMOUNT, SUM_AMOUNT


def aggregate_by_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Sum, mean, min, max, count, size, distinct count, median, std and var per group.

    Rows with a NULL key are dropped; NULL values are skipped.  The moment
    statistics are one aggregate over the rows; the distinct count and the
    exact median come from the per-(group, value) counts, which the median
    computation shares.
    """
    keys = list(keys)
    rows = df
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    moments = rows.groupBy(*keys).agg(
        F.coalesce(F.sum(value), F.lit(0)).cast(SUM_AMOUNT).alias("sum_amount"),
        ratio(F.sum(value), F.count(value)).alias("mean_amount"),
        F.min(value).alias("min_amount"),
        F.max(value).alias("max_amount"),
        F.count(value).alias("count_amount"),
        F.count(F.lit(1)).alias("size"),
        F.stddev_samp(F.col(value).cast("double")).alias("std_amount"),
        F.var_samp(F.col(value).cast("double")).alias("var_amount"),
    )
    # The exact median's ranking of distinct values also yields their number.
    median = exact_quantiles(rows, value, {"median_amount": 0.5}, keys, distinct_name="nunique")
    out = moments.join(median, keys, "left")
    return out.select(
        *keys, "sum_amount", "mean_amount", "min_amount", "max_amount", "count_amount", "size",
        F.coalesce(F.col("nunique"), F.lit(0)).cast("long").alias("nunique"),
        "median_amount", "std_amount", "var_amount",
    )


def column_reduce(df: DataFrame, column: str = "co_amount") -> DataFrame:
    """Sum, mean, max and min of a column; each 0 when there is no value."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    return df.agg(
        F.coalesce(F.sum(c), F.lit(0)).cast(SUM_AMOUNT).alias("sum_value"),
        F.coalesce(ratio(F.sum(c), F.count(c)), F.lit(0.0)).alias("mean_value"),
        F.coalesce(F.max(c), F.lit(0)).cast(dtype).alias("max_value"),
        F.coalesce(F.min(c), F.lit(0)).cast(dtype).alias("min_value"),
    )


def signed_in_presets(contract: DataFrame, as_of) -> DataFrame:
    """Contracts signed and their value in each named date preset relative to ``as_of``.

    One pass: every preset is a conditional count and sum in the same aggregate.
    """
    presets = date_preset_ranges(as_of)
    ts, amount = F.col("co_datesigned"), F.col("co_amount")
    conds = [(ts >= ntz(lo)) & (ts <= ntz(hi)) for _, lo, hi in presets]
    sums = contract.where(ts.isNotNull()).agg(
        *[F.count_if(c).alias(f"_n{i}") for i, c in enumerate(conds)],
        *[F.sum(F.when(c, amount)).cast(SUM_AMOUNT).alias(f"_v{i}") for i, c in enumerate(conds)],
    )
    rows = F.array(*[
        F.struct(F.lit(label).alias("preset"), ntz(lo).alias("range_start"), ntz(hi).alias("range_end"),
                 F.col(f"_n{i}").alias("contract_count"), F.col(f"_v{i}").alias("signed_value"))
        for i, (label, lo, hi) in enumerate(presets)
    ])
    return sums.select(F.inline(rows))


def approx_amount_quantiles(contract: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of positive amounts per status.

    ``percentile_approx`` keeps a mergeable sketch per group, so a status with
    billions of contracts needs bounded memory; the rank error is at most
    ``n / accuracy``.  Each quartile is an amount that occurs in the group.
    """
    rows = positive_contracts(contract).where(F.col("co_status").isNotNull())
    q = F.percentile_approx("co_amount", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("co_status").agg(F.count(F.lit(1)).alias("contract_count"), q.alias("_q")).select(
        "co_status", "contract_count",
        *[F.col("_q")[i].cast(AMOUNT).alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
    )


def approx_distinct_counts(contract: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct customers and statuses per manager over positive contracts.

    HyperLogLog sketches merge across partitions, so no manager's keys are gathered
    in one place.  A sketch lists its values while they are few: small counts are
    exact, and small groups take little memory.  ``precision`` is the logarithm of a
    sketch's size; 14 gives a standard error of 0.8 %.
    """
    def distinct(column: str):
        # Hashed first, because sketches skip empty strings.
        value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, precision)), F.lit(0)).cast("long")

    rows = positive_contracts(contract).where(F.col("co_contractmanager").isNotNull())
    return rows.groupBy("co_contractmanager").agg(
        F.count(F.lit(1)).alias("contract_count"),
        distinct("co_custkey").alias("approx_customers"),
        distinct("co_status").alias("approx_statuses"),
    )


# Grouped statistics by name: the value column's aggregate for each name.
AGGREGATE_FUNCTIONS = {
    "sum": lambda c: F.sum(c),
    "mean": lambda c: F.avg(F.col(c).cast("double")),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
    "count": lambda c: F.count(c),
    "size": lambda c: F.count(F.lit(1)),
    "nunique": lambda c: F.count_distinct(c),
    "std": lambda c: F.stddev_samp(F.col(c).cast("double")),
    "var": lambda c: F.var_samp(F.col(c).cast("double")),
}


def sum_by_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of every numeric column per group, 0 without a value; rows with a NULL key are dropped."""
    rows = df.dropna(subset=list(keys))
    numeric = [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in numeric])


def aggregate_by_name(df: DataFrame, keys: Sequence[str], value: str, func: str = "sum") -> DataFrame:
    """One named statistic of ``value`` per group (sum, mean, min, max, count, size,
    nunique, median, std or var); rows with a NULL key are dropped."""
    keys = list(keys)
    rows = df
    for key in keys:
        rows = rows.where(F.col(key).isNotNull())
    if func == "median":
        return exact_quantiles(rows, value, {value: 0.5}, keys)
    if func not in AGGREGATE_FUNCTIONS:
        raise ValueError(f"unknown aggregate {func!r}")
    return rows.groupBy(*keys).agg(AGGREGATE_FUNCTIONS[func](value).alias(value))
