"""Growth over observed years, compound growth, changes and movers.

Growth steps from one observed year to the next present year; gaps are not
filled.  Growth from a zero base is NULL rather than infinite, so means skip it.
The windows here run over (entity, year) rows that are already aggregated: one
row per year, or per entity and year, never per contract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.sources.schemas import SUM_AMOUNT, SUM_OF_SUMS

Y = "contract_year"


def _growth(value: str, previous) -> F.Column:
    prev = previous.cast("double")
    return F.when(prev != 0, (F.col(value).cast("double") / prev - 1.0) * 100.0)


def yearly_growth(cy: DataFrame, value: str = "total_contract_value") -> DataFrame:
    """Total per year and its percentage change against the previous present year."""
    per_year = cy.groupBy(Y).agg(F.sum(F.coalesce(F.col(value), F.lit(0))).cast(SUM_OF_SUMS).alias("total_value"))
    # One row per year: the window's single partition is small by construction.
    prev = F.lag("total_value").over(Window.orderBy(Y))
    return per_year.select(Y, "total_value", _growth("total_value", prev).alias("growth_pct"))


def trend_summary(growth: DataFrame) -> DataFrame:
    """Compound growth over observed and calendar years, mean growth, best and worst year."""
    agg = growth.agg(
        F.count(F.lit(1)).alias("years_observed"),
        F.min_by("total_value", Y).cast("double").alias("_first"),
        F.max_by("total_value", Y).cast("double").alias("_last"),
        F.min(Y).alias("_y0"), F.max(Y).alias("_y1"),
        F.avg("growth_pct").alias("avg_growth"),
        F.max_by(Y, F.struct(F.col("total_value"), (-F.col(Y)).alias("y"))).alias("best_year"),
        F.min_by(Y, F.struct(F.col("total_value"), F.col(Y).alias("y"))).alias("worst_year"),
    ).where(F.col("years_observed") > 0)
    ratio_ = F.col("_last") / F.col("_first")
    usable = (F.col("_first") != 0) & (ratio_ >= 0)

    def compound(steps):
        return (F.when(F.col("years_observed") == 1, F.lit(0.0))
                .when(usable & (steps > 0), (F.pow(ratio_, 1.0 / steps.cast("double")) - 1.0) * 100.0))

    return agg.select(
        "years_observed",
        compound(F.col("years_observed") - 1).alias("cagr"),
        compound(F.col("_y1") - F.col("_y0")).alias("cagr_calendar"),
        "avg_growth", "best_year", "worst_year",
    )


def customer_change(cy: DataFrame) -> DataFrame:
    """Value in a name's last year minus its first year, for names with two or more years."""
    v = F.coalesce(F.col("total_contract_value"), F.lit(0))
    per_name = cy.groupBy("c_name").agg(
        F.min(Y).alias("first_year"), F.max(Y).alias("last_year"),
        F.count_distinct(Y).alias("_years"),
        F.max_by(v, Y).alias("_last_value"), F.min_by(v, Y).alias("_first_value"),
    )
    return per_name.where(F.col("_years") >= 2).select(
        "c_name", "first_year", "last_year",
        (F.col("_last_value").cast(SUM_AMOUNT) - F.col("_first_value").cast(SUM_AMOUNT))
        .cast("decimal(21,0)").alias("change"),
    )


def movers(df: DataFrame, key: str, value: str, out: str, n: int) -> DataFrame:
    """The ``n`` largest rises and ``n`` largest falls; falls shown as positive amounts."""
    up_order = [F.col(value).desc(), F.col(key).asc()]
    down_order = [F.col(value).asc(), F.col(key).asc()]
    growing = df.where(F.col(value) > 0).orderBy(*up_order).limit(n).select(
        F.lit("growing").alias("direction"),
        F.row_number().over(Window.orderBy(*up_order)).cast("int").alias("rank"),
        key, F.col(value).alias(out))
    declining = df.where(F.col(value) < 0).orderBy(*down_order).limit(n).select(
        F.lit("declining").alias("direction"),
        F.row_number().over(Window.orderBy(*down_order)).cast("int").alias("rank"),
        key, (-F.col(value)).alias(out))
    return growing.unionByName(declining)


def customer_movers(change: DataFrame, n: int = 10) -> DataFrame:
    return movers(change, "c_name", "change", "amount", n).withColumn(
        "amount", F.col("amount").cast("decimal(21,0)"))


def country_growth(ny: DataFrame) -> DataFrame:
    """Per country with two or more years: value, growth and the country's mean growth."""
    filled = ny.select("country_name", Y, F.coalesce(F.col("total_contract_value"), F.lit(0))
                       .cast(SUM_AMOUNT).alias("total_value"))
    by_country = Window.partitionBy("country_name")
    prev = F.lag("total_value").over(by_country.orderBy(Y))
    steps = filled.select("*", _growth("total_value", prev).alias("growth_pct"),
                          F.count(F.lit(1)).over(by_country).alias("_years"))
    return steps.where(F.col("_years") >= 2).select(
        "country_name", Y, "total_value", "growth_pct",
        F.avg("growth_pct").over(by_country).alias("avg_growth"))


def _country_rates(growth: DataFrame) -> DataFrame:
    return growth.where(F.col("avg_growth").isNotNull()).groupBy("country_name").agg(
        F.first("avg_growth").alias("avg_growth"))


def country_movers(growth: DataFrame, n: int = 15) -> DataFrame:
    """Countries with the highest positive and steepest negative mean growth."""
    return movers(_country_rates(growth), "country_name", "avg_growth", "rate", n)


def growth_ranking(growth: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest mean growth rates of any sign and the ``n`` steepest declines."""
    rates = _country_rates(growth)
    top_order = [F.col("avg_growth").desc(), F.col("country_name").asc()]
    low_order = [F.col("avg_growth").asc(), F.col("country_name").asc()]
    top = rates.orderBy(*top_order).limit(n).select(
        F.lit("top").alias("list"), F.row_number().over(Window.orderBy(*top_order)).cast("int").alias("rank"),
        "country_name", "avg_growth")
    decline = rates.where(F.col("avg_growth") < 0).orderBy(*low_order).limit(n).select(
        F.lit("decline").alias("list"), F.row_number().over(Window.orderBy(*low_order)).cast("int").alias("rank"),
        "country_name", "avg_growth")
    return top.unionByName(decline)
