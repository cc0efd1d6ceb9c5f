"""Manager statistics, directory, rankings, selections and display labels."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions import expressions as X
from contractlens.operators.common import filter_members, ntz, shared, to_datetime
from contractlens.operators.filters import positive_contracts
from contractlens.operators.ordering import with_position
from contractlens.sources.schemas import SUM_AMOUNT

M = "co_contractmanager"


def months_before(as_of, months: int) -> dt.datetime:
    """``as_of`` minus calendar months at the same time of day; the day is clamped to the month's end."""
    t = to_datetime(as_of)
    total = t.year * 12 + (t.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    for day in (t.day, 30, 29, 28):
        try:
            return t.replace(year=year, month=month, day=min(t.day, day))
        except ValueError:
            continue
    raise ValueError(f"cannot step back from {as_of}")


def manager_statistics(contract: DataFrame, as_of, managers: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Per manager over positive contracts: count, total, mean, last signing and recent activity.

    ``recent_activity`` is true when the last signing is on or after ``as_of``
    minus 12 calendar months, false when there is no signing date.  Without a
    selection a NULL id forms its own row.
    """
    rows = filter_members(positive_contracts(contract), M, managers)
    cutoff = ntz(months_before(as_of, 12))
    per_manager = rows.groupBy(M).agg(
        F.count(F.lit(1)).alias("total_contracts"),
        F.sum("co_amount").cast(SUM_AMOUNT).alias("total_value"),
        F.max("co_datesigned").alias("last_contract_date"),
    )
    return per_manager.select(
        M, "total_contracts", "total_value",
        X.ratio("total_value", "total_contracts").alias("avg_value"),
        "last_contract_date",
        F.coalesce(F.col("last_contract_date") >= cutoff, F.lit(False)).alias("recent_activity"),
    )


def known_statistics(stats: DataFrame) -> DataFrame:
    """Manager statistics without the NULL-id row."""
    return stats.where(F.col(M).isNotNull())


def manager_quick_stats(contract: DataFrame, manager: str) -> DataFrame:
    """One manager's positive contract count, total, distinct statuses and last signing."""
    rows = positive_contracts(contract).where(F.col(M) == F.lit(manager))
    return rows.agg(
        F.count(F.lit(1)).alias("contract_count"),
        F.coalesce(F.sum("co_amount"), F.lit(0)).cast(SUM_AMOUNT).alias("total_value"),
        F.count_distinct("co_status").alias("status_count"),
        F.max("co_datesigned").alias("last_contract"),
    )


def manager_directory(employee: DataFrame) -> DataFrame:
    """Every employee with a display name, numbered by that name and then the id."""
    named = employee.select("e_empkey", X.display_name("e_name", "e_empkey").alias("display_name"))
    return with_position(named, [F.col("display_name"), F.col("e_empkey")])


def manager_name_map(employee: DataFrame) -> DataFrame:
    """Every employee id with the name shown for it."""
    return employee.select("e_empkey", X.display_name("e_name", "e_empkey").alias("manager_name"))


def top_managers_by_value(stats: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` by total value, then contract count, then recent activity, then id."""
    order = [F.col("total_value").desc(), F.col("total_contracts").desc(),
             F.col("recent_activity").desc(), F.col(M).asc()]
    top = known_statistics(stats).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        M, "total_value", "total_contracts", "recent_activity",
    )


def selection_summary(stats: DataFrame, selection: Sequence[str] | DataFrame) -> DataFrame:
    """Number of selected managers and their combined contracts and value.

    Selected ids without statistics add nothing; repeated ids count once.
    """
    if isinstance(selection, DataFrame):
        ids = selection.select(F.col(selection.columns[0]).alias(M)).where(F.col(M).isNotNull()).distinct()
        count = ids.select(F.count(F.lit(1))).scalar()
        chosen = stats.join(ids, M, "left_semi")
    else:
        ids = list(dict.fromkeys(s for s in selection if s is not None))
        count = F.lit(len(ids)).cast("long")
        chosen = filter_members(stats, M, ids)
    return chosen.agg(
        F.coalesce(F.sum("total_contracts"), F.lit(0)).cast("long").alias("total_contracts"),
        F.coalesce(F.sum("total_value"), F.lit(0)).cast(SUM_AMOUNT).alias("total_value"),
    ).select(count.alias("selected_count"), "total_contracts", "total_value")


def sorted_preview(stats: DataFrame, by: str, ascending: bool = True, n: int = 1000) -> DataFrame:
    """First ``n`` managers ordered by ``by`` (NULLs last either way), then id."""
    key = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    order = [key, F.col(M).asc()]
    rows = known_statistics(stats)
    top = rows.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *rows.columns)


def manager_labels(stats: DataFrame, as_of) -> DataFrame:
    """Display labels for manager statistics: money, compact money and count, share, idle time, last signing."""
    rows = known_statistics(shared(stats))
    grand = rows.select(F.sum(F.col("total_value").cast("double"))).scalar()
    v = F.col("total_value").cast("double")
    return rows.select(
        M,
        X.money_label(v).alias("money_label"),
        X.compact_money(v).alias("compact_money"),
        X.compact_count("total_contracts").alias("compact_count"),
        X.percent_label(v * 100.0 / grand).alias("share_label"),
        X.duration_label(X.seconds_between("last_contract_date", ntz(as_of))).alias("idle_label"),
        X.timestamp_label("last_contract_date").alias("last_signing_label"),
    )


def top_managers_among(stats: DataFrame, among: Sequence[str] | DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest managers by total value within a given subset of ids."""
    chosen = known_statistics(filter_members(stats, M, among))
    order = [F.col("total_value").desc(), F.col(M).asc()]
    top = chosen.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), M, "total_value")
