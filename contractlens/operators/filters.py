"""Row filters over contracts and derived tables.

Time filters compare the raw signing timestamp with literal bounds rather than
computing ``year(...)`` first, so the predicates reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.operators.common import filter_members, ntz, require, shared, to_datetime

__all__ = [
    "filter_members", "positive_contracts", "filter_amount_range", "filter_key_range",
    "filter_signed_between", "filter_lookback", "filter_year_range", "filter_named",
    "filter_min_total", "drop_zero_groups", "date_preset_ranges", "lookback_cutoff",
]


def positive_contracts(contract: DataFrame, amount: str = "co_amount") -> DataFrame:
    """Contracts with an amount above zero (a NULL amount is not positive)."""
    return contract.where(F.col(amount) > 0)


def filter_amount_range(df: DataFrame, column: str, lo=None, hi=None) -> DataFrame:
    """Inclusive amount range; either end may be open."""
    cond = F.col(column).isNotNull()
    if lo is not None:
        cond = cond & (F.col(column) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(column) <= F.lit(hi))
    return df.where(cond)


def filter_key_range(df: DataFrame, column: str, lo: str, hi: str) -> DataFrame:
    """Inclusive text range compared by code point; NULL keys are never in range."""
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


def filter_signed_between(contract: DataFrame, start=None, end=None,
                          column: str = "co_datesigned") -> DataFrame:
    """Signed within ``[start, end]``; either end may be open; unsigned rows drop."""
    cond = F.col(column).isNotNull()
    if start is not None:
        cond = cond & (F.col(column) >= ntz(start))
    if end is not None:
        cond = cond & (F.col(column) <= ntz(end))
    return contract.where(cond)


def lookback_cutoff(as_of, years: int):
    """Midnight of ``as_of`` minus ``years`` calendar years (29 February becomes the 28th)."""
    day = to_datetime(as_of).date()
    try:
        return dt.datetime(day.year - years, day.month, day.day)
    except ValueError:
        return dt.datetime(day.year - years, day.month, 28)


def filter_lookback(contract: DataFrame, as_of, years: int = 10,
                    column: str = "co_datesigned") -> DataFrame:
    """Signed on or after midnight of ``as_of`` minus ``years`` years; no upper bound."""
    return contract.where(F.col(column) >= ntz(lookback_cutoff(as_of, years)))


def filter_year_range(contract: DataFrame, y0: int, y1: int,
                      column: str = "co_datesigned") -> DataFrame:
    """Calendar years ``y0..y1`` inclusive, as a half-open timestamp range.

    The bounds are literals on the raw timestamp, so Parquet row groups are
    skipped by their statistics; on a table written partitioned by
    ``signed_year`` (see ``contract_ingest``) the partitions outside the range
    are pruned as well.
    """
    require(y0 <= y1, f"year range {y0}..{y1} is reversed")
    rows = contract.where(
        (F.col(column) >= ntz(dt.datetime(y0, 1, 1))) & (F.col(column) < ntz(dt.datetime(y1 + 1, 1, 1)))
    )
    if column == "co_datesigned" and "signed_year" in contract.columns:
        rows = rows.where(F.col("signed_year").between(y0, y1))
    return rows


def filter_named(customer: DataFrame, column: str = "c_name") -> DataFrame:
    """Names that are neither NULL nor empty."""
    return customer.where(F.col(column) != "")


def filter_min_total(df: DataFrame, key: str, value: str, minimum) -> DataFrame:
    """Keep every row of the keys whose summed value (NULL skipped) is at least ``minimum``.

    Applied only when ``minimum > 0``; the totals are a grouped aggregate joined
    back, so no key's rows are gathered into one window partition.
    """
    if minimum is None or minimum <= 0:
        return df
    df = shared(df)
    totals = df.groupBy(key).agg(F.sum(value).alias("_key_total"))
    keep = totals.where(F.col("_key_total") >= F.lit(minimum)).select(key)
    return df.join(keep, key, "left_semi").select(*df.columns)


def drop_zero_groups(df: DataFrame, key: str, period: str, value: str) -> DataFrame:
    """Drop keys whose values are all zero, then periods all zero among the rest.

    NULL values count as zero and are shown as zero.  A key whose values net to
    zero but are not all zero stays.
    """
    v = F.coalesce(F.col(value), F.lit(0))
    filled = shared(df).withColumn(value, v.cast(df.schema[value].dataType))
    live_keys = filled.groupBy(key).agg(F.max(F.col(value) != 0).alias("_live")).where("_live").select(key)
    kept = filled.join(live_keys, key, "left_semi")
    live_periods = kept.groupBy(period).agg(F.max(F.col(value) != 0).alias("_live")).where("_live").select(period)
    return kept.join(live_periods, period, "left_semi").select(*df.columns)


def date_preset_ranges(as_of) -> list[tuple[str, dt.datetime, dt.datetime]]:
    """Named signing-date ranges relative to ``as_of``, inclusive at both ends."""
    now = to_datetime(as_of)
    last_year_end = dt.datetime(now.year - 1, 12, 31, 23, 59, 59, 999999)
    ranges = [(label, now - dt.timedelta(days=days), now) for label, days in (
        ("Last 7 days", 7), ("Last 30 days", 30), ("Last 90 days", 90),
        ("Last 6 months", 180), ("Last year", 365),
    )]
    ranges.append(("Year to date", dt.datetime(now.year, 1, 1), now))
    ranges.append(("Previous year", dt.datetime(now.year - 1, 1, 1), last_year_end))
    return ranges


def filter_date_preset(df: DataFrame, column: str, preset: str, as_of) -> DataFrame:
    """Rows whose ``column`` falls in a named date preset relative to ``as_of``."""
    ranges = {label: (lo, hi) for label, lo, hi in date_preset_ranges(as_of)}
    require(preset in ranges, f"unknown date preset {preset!r}; expected one of {sorted(ranges)}")
    lo, hi = ranges[preset]
    return filter_signed_between(df, lo, hi, column)


def filter_amount_preset(contract: DataFrame, preset: str) -> DataFrame:
    """Positive contracts within one of the amount presets (low, medium, high, all)."""
    from contractlens.operators.status import amount_presets
    bounds = amount_presets(contract).where(F.col("preset") == preset).select(
        F.struct("lower_bound", "upper_bound")).scalar()
    amount = F.col("co_amount")
    return positive_contracts(contract).where(
        (amount >= bounds.getField("lower_bound")) & (amount <= bounds.getField("upper_bound")))
