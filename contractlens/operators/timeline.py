"""The portfolio month by month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.operators.common import require, to_datetime
from contractlens.sources.schemas import SUM_AMOUNT


def _month(moment: str) -> Column:
    return F.trunc(F.col(moment).cast("date"), "month")


def portfolio_in_force(contracts: DataFrame, as_of, years: tuple[int, int] | None = None) -> DataFrame:
    """Contracts started, ended and in force in every month and region, and the value in force.

    ``contracts`` has one row per contract with its ``region``.  Unsigned ones, those
    without a region and those that end at or before their signing are left out; a
    missing end means none.  A contract counts as in force in a month if it is signed
    before the next month begins and has not ended by then.  Every contract is one
    addition and at most one subtraction; they are summed per month and region first,
    so the running totals cover a few thousand rows.
    """
    last = to_datetime(as_of).date().replace(day=1)
    first_year, last_year = years or (last.year - 10, last.year)
    require(first_year <= last_year, f"year range {first_year}..{last_year} is reversed")
    first, last = dt.date(first_year, 1, 1), min(last, dt.date(last_year, 12, 1))
    rows = contracts.where(F.col("co_datesigned").isNotNull() & F.col("region").isNotNull()
                           & (F.col("co_enddate").isNull() | (F.col("co_enddate") > F.col("co_datesigned"))))
    value = F.coalesce("co_amount", F.lit(0)).cast(SUM_AMOUNT)
    start = F.struct(_month("co_datesigned").alias("month"), F.lit(1).alias("started"), F.lit(0).alias("ended"), value.alias("value"))
    end = F.struct(_month("co_enddate").alias("month"), F.lit(0).alias("started"), F.lit(1).alias("ended"), (-value).alias("value"))
    moves = (rows.select("region", F.inline(F.array(start, end))).where(F.col("month").isNotNull())
             .groupBy("region", "month").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.sum("value").alias("value")))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))) if first <= last else F.explode(
        F.array().cast("array<date>"))
    shown = rows.select("region").distinct().select(
        "region", months.alias("month"), F.lit(0).alias("started"), F.lit(0).alias("ended"), F.lit(0).alias("value"))
    whole = moves.unionByName(shown).groupBy("region", "month").agg(
        F.sum("started").alias("started"), F.sum("ended").alias("ended"), F.sum("value").alias("value"))
    so_far = Window.partitionBy("region").orderBy("month")
    return whole.select(
        "month", "region", "started", "ended", F.sum(F.col("started") - F.col("ended")).over(so_far).alias("in_force"),
        F.sum("value").over(so_far).cast(SUM_AMOUNT).alias("in_force_value"),
    ).where(F.col("month").between(F.lit(first), F.lit(last)))
