"""Contract value by customer country and region.

Contracts are summed per (customer key, year), then per (nation key, year)
after the customer join, and only then joined to the country table.  The
country and region tables are fixed and small; they are broadcast after a
row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions.expressions import parse_number, ratio
from contractlens.operators.common import bounded_broadcast, filter_members, shared
from contractlens.operators.customers import key_year_totals
from contractlens.sources.schemas import SUM_AMOUNT, SUM_OF_SUMS

C, Y, V = "country_name", "contract_year", "total_contract_value"


def country_year_value(contract: DataFrame, customer: DataFrame, country: DataFrame,
                       customers: Sequence[str] | DataFrame | None = None,
                       years: tuple[int, int] | None = None, as_of=None,
                       year_mode: str = "calendar") -> DataFrame:
    """Contract value per customer country and signing year.

    Inner joins from contract to customer to country: every matching row
    counts, and contracts whose customer or country is missing drop out.  The
    selection is of customer names.
    """
    per_key = key_year_totals(contract, years, as_of, year_mode)
    cust = filter_members(customer.select("c_custkey", "c_name", "c_nationkey"), "c_name", customers)
    per_nation = (
        per_key.join(cust, per_key["co_custkey"] == cust["c_custkey"])
        .groupBy("c_nationkey", Y)
        .agg(F.sum("_key_value").alias("_nation_value"))
    )
    nations = bounded_broadcast(country.select("n_nationkey", "n_name"))
    return (
        per_nation.join(nations, per_nation["c_nationkey"] == nations["n_nationkey"])
        .groupBy(F.col("n_name").alias(C), Y)
        .agg(F.sum("_nation_value").cast(SUM_AMOUNT).alias(V))
    )


def _filled(ny: DataFrame) -> DataFrame:
    return ny.withColumn(V, F.coalesce(F.col(V), F.lit(0)).cast(SUM_AMOUNT))


def country_totals(ny: DataFrame) -> DataFrame:
    """Total per country over all years, NULL as 0."""
    return _filled(ny).groupBy(C).agg(F.sum(V).cast(SUM_OF_SUMS).alias("total_value"))


def top_countries(ny: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` countries with the largest totals and all their yearly rows."""
    ny = shared(ny)
    order = [F.col("country_total").desc(), F.col(C).asc()]
    totals = country_totals(ny).withColumnRenamed("total_value", "country_total")
    top = totals.orderBy(*order).limit(n).withColumn(
        "country_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ny.join(F.broadcast(top), C).select("country_rank", C, Y, V, "country_total")


def _with_region(ny: DataFrame, regions: DataFrame) -> DataFrame:
    lookup = bounded_broadcast(regions.select(F.col("country_name").alias("_rc"), "region_name"))
    joined = _filled(ny).join(lookup, F.col(C) == F.col("_rc"), "left")
    return joined.withColumn("region", F.coalesce(F.col("region_name"), F.lit("Other")))


def region_totals(ny: DataFrame, regions: DataFrame) -> DataFrame:
    """Total per region; countries without a region count as Other."""
    return _with_region(ny, regions).groupBy("region").agg(F.sum(V).cast(SUM_OF_SUMS).alias("total_value"))


def region_year_value(ny: DataFrame, regions: DataFrame) -> DataFrame:
    """Value per region and year; countries without a region count as Other."""
    return _with_region(ny, regions).groupBy("region", Y).agg(F.sum(V).cast(SUM_OF_SUMS).alias("total_value"))


def country_summary(ny: DataFrame) -> DataFrame:
    """One summary record of country-year values."""
    ny = shared(ny)
    totals = country_totals(ny)
    top = totals.orderBy(F.col("total_value").desc(), F.col(C).asc()).limit(1)
    top_struct = top.select(F.struct(F.col(C).alias("name"), F.col("total_value").alias("value"))).scalar()
    countries = ny.select(F.count_distinct(C)).scalar()
    years = ny.select(F.count_distinct(Y)).scalar()
    return ny.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(V).cast(SUM_OF_SUMS).alias("total_value"),
        ratio(F.sum(V), F.count(V)).alias("avg_value"),
    ).select(
        "row_count", "total_value", "avg_value",
        countries.alias("unique_countries"), years.alias("unique_years"),
        top_struct.getField("name").alias("top_country"),
        top_struct.getField("value").cast(SUM_OF_SUMS).alias("top_country_value"),
    )


def typed_coordinates(coords: DataFrame) -> DataFrame:
    """Capital coordinates with numbers read leniently from their text."""
    return coords.select(
        C, "capital",
        parse_number("latitude", strip="").alias("latitude"),
        parse_number("longitude", strip="").alias("longitude"),
    )


def _usable_coordinates(coords: DataFrame) -> DataFrame:
    usable = typed_coordinates(coords).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return usable.withColumnRenamed(C, "_cc")


def map_points(totals: DataFrame, coords: DataFrame) -> DataFrame:
    """Country totals at every usable coordinate row; a country listed twice is two points."""
    joined = totals.join(bounded_broadcast(_usable_coordinates(coords)), F.col(C) == F.col("_cc"))
    return joined.select(C, "capital", "latitude", "longitude", "total_value")


def country_geo(totals: DataFrame, coords: DataFrame) -> DataFrame:
    """Country totals with capital and numeric coordinates; unusable rows drop out.

    A country listed more than once keeps one usable coordinate row (the
    smallest by capital, latitude, longitude), so each country is one point.
    """
    points = _usable_coordinates(coords).groupBy("_cc").agg(
        F.min(F.struct("capital", "latitude", "longitude")).alias("_p")).select("_cc", "_p.*")
    joined = totals.join(bounded_broadcast(points), F.col(C) == F.col("_cc"))
    return joined.select(C, "capital", "latitude", "longitude", "total_value")


def country_contracts(contract: DataFrame, customer: DataFrame, country: DataFrame) -> DataFrame:
    """Contracts joined to their customers and the customers' countries (inner joins)."""
    from contractlens.operators.customers import customer_contracts
    nations = bounded_broadcast(country)
    joined = customer_contracts(contract, customer)
    return joined.join(nations, joined["c_nationkey"] == nations["n_nationkey"])
