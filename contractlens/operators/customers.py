"""Contract value by customer name and signing year, and what is derived from it.

``customer_year_value`` aggregates contracts per (customer key, year) before
joining the customer table.  A hot customer key therefore reaches the join as a
handful of pre-summed rows instead of millions of contracts, and the join runs
on one row per key and year.  Because every matching customer row counts the
contract again, pre-summing per key keeps the result exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions.expressions import ratio, round_half_even, signing_year
from contractlens.operators.common import filter_members, require, shared
from contractlens.operators.filters import filter_lookback, filter_year_range, positive_contracts
from contractlens.operators.ordering import exact_quantiles, with_position
from contractlens.sources.schemas import SUM_AMOUNT, SUM_OF_SUMS

N, Y, V = "c_name", "contract_year", "total_contract_value"


def signed_contracts(contract: DataFrame, years: tuple[int, int] | None = None, as_of=None,
                     year_mode: str = "calendar") -> DataFrame:
    """Signed contracts restricted by calendar years or by the look-back rule.

    ``calendar`` keeps signing years ``y0..y1``.  ``lookback`` keeps contracts
    signed on or after midnight of ``as_of`` minus ``y1 - y0 + 1`` years (10
    without a range) and then trims to ``y0..y1`` when given.
    """
    require(year_mode in ("calendar", "lookback"), f"unknown year mode {year_mode!r}")
    rows = contract.where(F.col("co_datesigned").isNotNull())
    if year_mode == "lookback":
        require(as_of is not None, "the look-back rule needs as_of")
        span = 10 if years is None else years[1] - years[0] + 1
        rows = filter_lookback(rows, as_of, span)
    if years is not None:
        rows = filter_year_range(rows, years[0], years[1])
    return rows


def key_year_totals(contract: DataFrame, years=None, as_of=None, year_mode: str = "calendar") -> DataFrame:
    """Per (customer key, signing year): summed amount, NULL when every amount is NULL."""
    return (
        signed_contracts(contract, years, as_of, year_mode)
        .where(F.col("co_custkey").isNotNull())
        .groupBy("co_custkey", signing_year().alias(Y))
        .agg(F.sum("co_amount").alias("_key_value"))
    )


def customer_year_value(contract: DataFrame, customer: DataFrame,
                        customers: Sequence[str] | DataFrame | None = None,
                        years: tuple[int, int] | None = None, as_of=None,
                        year_mode: str = "calendar") -> DataFrame:
    """Contract value per customer name and signing year.

    Unsigned contracts are left out; zero, negative and NULL amounts stay.
    Customers that share a name merge; a customer key stored twice counts its
    contracts twice.  ``customers`` selects names (``None`` = all, empty = none).
    """
    per_key = key_year_totals(contract, years, as_of, year_mode)
    names = filter_members(customer.select("c_custkey", N), N, customers)
    joined = per_key.join(names, per_key["co_custkey"] == names["c_custkey"])
    return joined.groupBy(N, Y).agg(F.sum("_key_value").cast(SUM_AMOUNT).alias(V))


def _named_customers_with_positive(contract: DataFrame, customer: DataFrame) -> DataFrame:
    # Distinct first: a hot customer key collapses on the map side instead of
    # sending all its contracts to one reducer of the semi-join.
    positive_keys = (positive_contracts(contract).select(F.col("co_custkey").alias("_k"))
                     .where("_k IS NOT NULL").distinct())
    named = customer.where(F.col(N) != "").select("c_custkey", N)
    return named.join(positive_keys, named["c_custkey"] == positive_keys["_k"], "left_semi")


def active_customers(contract: DataFrame, customer: DataFrame) -> DataFrame:
    """Distinct non-empty names with a positive contract, numbered in name order."""
    names = _named_customers_with_positive(contract, customer).select(N).distinct()
    return with_position(names, [F.col(N)])


def customer_name_map(contract: DataFrame, customer: DataFrame) -> DataFrame:
    """Distinct (key, name) pairs with a positive contract, numbered by name then key."""
    pairs = _named_customers_with_positive(contract, customer).select("c_custkey", N).distinct()
    return with_position(pairs, [F.col(N), F.col("c_custkey")])


def top_customers(cy: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` names with the largest total and all their yearly rows."""
    cy = shared(cy)
    totals = cy.groupBy(N).agg(F.coalesce(F.sum(V), F.lit(0)).cast(SUM_OF_SUMS).alias("customer_total"))
    order = [F.col("customer_total").desc(), F.col(N).asc()]
    top = totals.orderBy(*order).limit(n).withColumn(
        "customer_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    # At most n names: a bounded broadcast.
    return cy.join(F.broadcast(top), N).select("customer_rank", N, Y, V, "customer_total")


def annual_performance(cy: DataFrame) -> DataFrame:
    """Per year: total, mean and count of customer-year values, and distinct names."""
    return cy.groupBy(Y).agg(
        F.coalesce(F.sum(V), F.lit(0)).cast(SUM_OF_SUMS).alias("total_value"),
        round_half_even(ratio(F.sum(V), F.count(V)), 2).alias("avg_value"),
        F.count(V).alias("row_count"),
        F.count_distinct(N).alias("unique_customers"),
    )


def customer_performance(cy: DataFrame) -> DataFrame:
    """Per name: total, mean and count of yearly values, first and last year, span."""
    return cy.groupBy(N).agg(
        F.coalesce(F.sum(V), F.lit(0)).cast(SUM_OF_SUMS).alias("total_value"),
        round_half_even(ratio(F.sum(V), F.count(V)), 2).alias("avg_value"),
        F.count(V).alias("row_count"),
        F.min(Y).alias("first_year"),
        F.max(Y).alias("last_year"),
    ).withColumn("years_span", (F.col("last_year") - F.col("first_year") + 1).cast("int"))


def customer_lifecycle(cy: DataFrame) -> DataFrame:
    """Per name: active years, total, average per active year, first and last year."""
    per_name = cy.groupBy(N).agg(
        F.count_distinct(Y).alias("years_active"),
        F.coalesce(F.sum(V), F.lit(0)).cast(SUM_OF_SUMS).alias("total_value"),
        F.min(Y).alias("first_year"),
        F.max(Y).alias("last_year"),
    )
    return per_name.select(
        N, "years_active", "total_value",
        ratio("total_value", "years_active").alias("avg_annual_value"), "first_year", "last_year",
    )


# Lifecycle segments by number of active years.
SEGMENTS = [
    (1, 1, "New (1 year)"),
    (2, 3, "Growing (2-3 years)"),
    (4, 6, "Established (4-6 years)"),
    (7, None, "Long-term (7+ years)"),
]


def lifecycle_segments(lifecycle: DataFrame) -> DataFrame:
    """Customers grouped into four segments by active years."""
    years = F.col("years_active")
    segment = None
    for lo, hi, label in SEGMENTS:
        cond = (years >= lo) if hi is None else years.between(lo, hi)
        segment = F.when(cond, F.lit(label)) if segment is None else segment.when(cond, F.lit(label))
    return lifecycle.withColumn("segment", segment).where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.sum("total_value").cast(SUM_OF_SUMS).alias("total_value"),
        round_half_even(ratio(F.sum("total_value"), F.count("total_value")), 0).alias("avg_value"),
        F.count(F.lit(1)).alias("customer_count"),
    )


def customer_summary(cy: DataFrame) -> DataFrame:
    """One summary record of customer-year values.

    Per-name figures come from one aggregate by name; quartiles are exact and
    distributed; the pieces meet as scalar subqueries of one row each.
    """
    cy = shared(cy)
    per_name = cy.groupBy(N).agg(
        F.coalesce(F.sum(V), F.lit(0)).alias("_total"), F.count_distinct(Y).alias("_years")
    )
    top = per_name.orderBy(F.col("_total").desc(), F.col(N).asc()).limit(1)
    top_struct = top.select(F.struct(F.col(N).alias("name"), F.col("_total").alias("value"))).scalar()
    names = per_name.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("_years").cast("double")).alias("longevity"))
    names_struct = names.select(F.struct("n", "longevity")).scalar()
    years = cy.select(F.count_distinct(Y)).scalar()
    q = exact_quantiles(cy, V, {"median_value": 0.5, "q25": 0.25, "q75": 0.75})
    q_struct = q.select(F.struct("median_value", "q25", "q75")).scalar()
    return cy.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(V).cast(SUM_OF_SUMS).alias("total_value"),
        ratio(F.sum(V), F.count(V)).alias("avg_value"),
    ).select(
        "row_count", "total_value", "avg_value",
        q_struct.getField("median_value").alias("median_value"),
        q_struct.getField("q25").alias("q25"),
        q_struct.getField("q75").alias("q75"),
        names_struct.getField("n").alias("unique_customers"),
        years.alias("unique_years"),
        top_struct.getField("name").alias("top_customer"),
        top_struct.getField("value").cast(SUM_OF_SUMS).alias("top_customer_value"),
        names_struct.getField("longevity").alias("avg_customer_longevity"),
    )


def customer_contracts(contract: DataFrame, customer: DataFrame) -> DataFrame:
    """Contracts joined to every customer row with their key (inner join)."""
    return contract.join(customer, contract["co_custkey"] == customer["c_custkey"])
