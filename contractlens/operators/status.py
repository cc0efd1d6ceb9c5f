"""Contract value by manager and status.

Most figures here derive from one aggregate of positive contracts per
``(manager, status)``: partial aggregation on the map side collapses the hot
managers before the shuffle, and the ranking, the totals, the shares and the
summary then work on one row per group instead of one row per contract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.functions.expressions import display_name, ratio
from contractlens.operators.common import filter_members, keep_keys, materialize, no_rows, require, shared, skew_split_join
from contractlens.operators.filters import filter_amount_range, positive_contracts
from contractlens.operators.ordering import exact_quantiles, with_position
from contractlens.sources.schemas import AMOUNT, SUM_AMOUNT

M, S, A = "co_contractmanager", "co_status", "co_amount"


def manager_status_base(contract: DataFrame) -> DataFrame:
    """Positive contracts per ``(manager, status)``; a NULL id or status is its own group."""
    return (
        positive_contracts(contract)
        .groupBy(M, S)
        .agg(F.count(F.lit(1)).alias("contract_count"), F.sum(A).cast(SUM_AMOUNT).alias("total_value"))
    )


def manager_status_totals(contract: DataFrame) -> DataFrame:
    """Positive contract count and value per manager and status, both non-NULL."""
    return manager_status_base(contract.where(F.col(M).isNotNull() & F.col(S).isNotNull()))


def _per_manager(base: DataFrame) -> DataFrame:
    return (
        base.where(F.col(M).isNotNull())
        .groupBy(M)
        .agg(F.sum("contract_count").alias("contract_count"),
             F.sum("total_value").cast(SUM_AMOUNT).alias("total_value"))
    )


def _activity_ranking(per_manager: DataFrame, employee: DataFrame, n: int) -> DataFrame:
    # Aggregate first, then keep known managers: the join sees one row per manager.
    scored = keep_keys(per_manager, M, employee, "e_empkey")
    # 3,000,000 x count + 7 x sum orders exactly as 0.3 x count + 0.7 x sum / 1e6.
    exact_key = F.col("contract_count").cast("decimal(38,0)") * F.lit(3_000_000) + F.col("total_value") * F.lit(7)
    score = F.lit(0.3) * F.col("contract_count") + F.lit(0.7) * F.col("total_value").cast("double") / F.lit(1e6)
    top = scored.withColumn("_key", exact_key).orderBy(F.col("_key").desc(), F.col(M).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("_key").desc(), F.col(M).asc()))
    return top.select(
        rank.cast("int").alias("rank"), M, F.col("contract_count").cast("long").alias("contract_count"),
        "total_value", score.alias("activity_score"),
    )


def top_managers(contract: DataFrame, employee: DataFrame, n: int = 20) -> DataFrame:
    """Known managers ranked by activity score over their positive contracts; top ``n``."""
    per_manager = (
        positive_contracts(contract).where(F.col(M).isNotNull())
        .groupBy(M)
        .agg(F.count(F.lit(1)).alias("contract_count"), F.sum(A).cast(SUM_AMOUNT).alias("total_value"))
    )
    return _activity_ranking(per_manager, employee, n)


def top_managers_named(contract: DataFrame, employee: DataFrame, n: int = 20) -> DataFrame:
    """``top_managers`` with the employee's name (else the id)."""
    top = top_managers(contract, employee, n)
    names = employee.select(F.col("e_empkey").alias(M), "e_name")
    # At most n ranked rows meet the employee table; the key is unique there.
    return (
        top.join(names, M, "left")
        .select("rank", M, display_name("e_name", M).alias("manager_name"),
                "contract_count", "total_value", "activity_score")
    )


def landing_status_totals(contract: DataFrame, employee: DataFrame, n: int = 20) -> DataFrame:
    """Value per manager and status for the ``n`` most active known managers.

    The ranking and the totals read the same (manager, status) aggregate,
    computed once and checkpointed, so the contracts are scanned and shuffled
    once.
    """
    base = materialize(manager_status_base(contract))
    top = _activity_ranking(_per_manager(base), employee, n).select(F.col(M).alias("_top"))
    totals = base.where(F.col(S).isNotNull())
    # At most n ids, broadcast; an inner join keeps the filter above the aggregate.
    return totals.join(F.broadcast(top), totals[M] == top["_top"]).select(M, S, "total_value")


def contract_records(contract: DataFrame, employee: DataFrame,
                     managers: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Positive contracts of the selected managers with a display name.

    ``managers=None`` selects every non-NULL id; an empty list selects nothing.
    Managers without an employee row are kept and named by their id.
    """
    rec = positive_contracts(contract).where(F.col(M).isNotNull())
    rec = filter_members(rec, M, managers)
    names = employee.select(F.col("e_empkey").alias("_emp"), "e_name")
    # Every contract row needs its manager's name, so this join sees raw rows:
    # the busiest managers are split off and served from a bounded broadcast.
    return (
        skew_split_join(rec, names, M, "_emp", "left")
        .select("co_contractid", M, display_name("e_name", M).alias("manager_name"), S, A)
    )


def contract_summary(contract: DataFrame) -> DataFrame:
    """Headline figures over positive contracts.

    Distinct managers and statuses are counted over the (manager, status)
    aggregate instead of over raw rows, which avoids expanding every contract
    once per distinct count.
    """
    groups = (
        positive_contracts(contract)
        .groupBy(M, S)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(A).alias("_sum"), F.min(A).alias("_min"), F.max(A).alias("_max"))
    )
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_contracts"),
        F.sum("_sum").cast(SUM_AMOUNT).alias("total_value"),
        ratio(F.sum("_sum"), F.sum("_n")).alias("avg_value"),
        F.min("_min").cast(AMOUNT).alias("min_value"),
        F.max("_max").cast(AMOUNT).alias("max_value"),
        F.count_distinct(M).alias("total_managers"),
        F.count_distinct(S).alias("total_statuses"),
    )


def amount_buckets(contract: DataFrame) -> DataFrame:
    """Count, range, mean and fixed value bands of positive amounts."""
    pos = positive_contracts(contract)
    a = F.col(A)
    return pos.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.min(A).alias("min_amount"),
        F.max(A).alias("max_amount"),
        ratio(F.sum(A), F.count(A)).alias("avg_amount"),
        F.count_if(a <= 150_000).alias("under_150k"),
        F.count_if(a.between(0, 50_000)).alias("under_50k"),
        F.count_if(a.between(50_001, 150_000)).alias("between_50k_150k"),
        F.count_if(a > 150_000).alias("over_150k"),
    )


def amount_profile(records: DataFrame) -> DataFrame:
    """Descriptive statistics and band counts of record amounts.

    Quartiles are exact with linear interpolation and computed distributed
    (see ``exact_quantiles``); they join the one-row statistics as a scalar
    subquery.
    """
    a = F.col(A)
    stats = records.agg(
        F.count(A).alias("count"),
        ratio(F.sum(A), F.count(A)).alias("mean"),
        F.stddev_samp(a.cast("double")).alias("std"),
        F.min(a).cast("double").alias("min"),
        F.max(a).cast("double").alias("max"),
        F.count_if(a < 50_000).alias("under_50k"),
        F.count_if(a.between(50_000, 150_000)).alias("from_50k_to_150k"),
        F.count_if(a > 150_000).alias("over_150k"),
    )
    q = exact_quantiles(records, A, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    quartiles = q.select(F.struct("p25", "p50", "p75")).scalar()
    return stats.withColumn("_q", quartiles).select(
        "count", "mean", "std", "min", "_q.p25", "_q.p50", "_q.p75", "max",
        "under_50k", "from_50k_to_150k", "over_150k",
    )


def distinct_statuses(contract: DataFrame) -> DataFrame:
    """Every distinct status (NULL included) with its 1-based sorted position, NULL first."""
    statuses = contract.select(S).distinct()
    return with_position(statuses, [F.col(S).asc_nulls_first()])


def record_groups(records: DataFrame) -> DataFrame:
    """Records collapsed per (manager, status): count, sum, min and max amount."""
    return records.groupBy(M, S).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(A).alias("_sum"), F.min(A).alias("_min"), F.max(A).alias("_max")
    )


def summary_of_groups(groups: DataFrame) -> DataFrame:
    """``status_summary`` from records already collapsed by ``record_groups``."""
    groups = shared(groups)
    per_manager = groups.where(F.col(M).isNotNull()).groupBy(M).agg(F.sum("_sum").alias("_msum"))
    top = per_manager.orderBy(F.col("_msum").desc(), F.col(M).asc()).limit(1)
    top_struct = top.select(F.struct(F.col(M).alias("id"), F.col("_msum").alias("value"))).scalar()
    per_status = groups.where(F.col(S).isNotNull()).groupBy(S).agg(F.sum("_n").alias("_sn"))
    common = per_status.orderBy(F.col("_sn").desc(), F.col(S).asc()).limit(1).select(S).scalar()
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_contracts"),
        F.sum("_sum").cast(SUM_AMOUNT).alias("total_value"),
        ratio(F.sum("_sum"), F.sum("_n")).alias("avg_value"),
        F.max("_max").cast(AMOUNT).alias("max_value"),
        F.min("_min").cast(AMOUNT).alias("min_value"),
        F.count_distinct(M).alias("unique_managers"),
        F.count_distinct(S).alias("unique_statuses"),
    ).select(
        "*",
        top_struct.getField("id").alias("top_manager"),
        top_struct.getField("value").cast(SUM_AMOUNT).alias("top_manager_value"),
        F.coalesce(common, F.lit("N/A")).alias("most_common_status"),
    )


def status_summary(records: DataFrame) -> DataFrame:
    """Counts, value statistics, top manager and most common status of records."""
    return summary_of_groups(record_groups(records))


def _amount_in_range(lo, hi):
    cond = F.col(A).isNotNull()
    if lo is not None:
        cond = cond & (F.col(A) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(A) <= F.lit(hi))
    return cond


def _status_chosen(statuses: Sequence[str] | None):
    if statuses is None:
        return F.lit(True)
    chosen = list(dict.fromkeys(statuses))
    return F.coalesce(F.col(S).isin(chosen), F.lit(False)) if chosen else F.lit(False)


def flagged_groups(records: DataFrame, lo, hi, statuses: Sequence[str] | None) -> DataFrame:
    """Records collapsed per (manager, status, amount-in-range, status-chosen).

    Every figure of the status analysis (funnel counts, totals, summary)
    derives from this small table, so the records are scanned once.
    """
    return records.groupBy(M, S, _amount_in_range(lo, hi).alias("_in"), _status_chosen(statuses).alias("_ok")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(A).alias("_sum"), F.min(A).alias("_min"), F.max(A).alias("_max")
    )


def funnel_of_groups(flagged: DataFrame) -> DataFrame:
    """``filter_funnel`` from ``flagged_groups``."""
    final = F.col("_in") & F.col("_ok")
    per_group = flagged.groupBy(M, S).agg(
        F.sum("_n").alias("_n"),
        F.sum(F.when(F.col("_in"), F.col("_n"))).alias("_n_in"),
        F.sum(F.when(final, F.col("_n"))).alias("_n_final"),
    )
    return per_group.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("raw_count"),
        F.coalesce(F.sum("_n_in"), F.lit(0)).cast("long").alias("after_amount_count"),
        F.coalesce(F.sum("_n_final"), F.lit(0)).cast("long").alias("after_status_count"),
        F.count_if(F.col("_n_final") > 0).cast("long").alias("group_count"),
        F.sort_array(F.collect_set(F.when(F.col("_n_in") > 0, F.col(S)))).alias("available_statuses"),
    )


def filter_funnel(records: DataFrame, lo, hi, statuses: Sequence[str] | None) -> DataFrame:
    """Row counts before filtering, after the amount filter and after the status filter.

    Records are first collapsed per (manager, status, flags); every figure is
    then a conditional sum over that small table.
    """
    return funnel_of_groups(flagged_groups(records, lo, hi, statuses))


def final_groups(flagged: DataFrame) -> DataFrame:
    """Per (manager, status) groups of the records that pass both filters."""
    return flagged.where(F.col("_in") & F.col("_ok")).groupBy(M, S).agg(
        F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.min("_min").alias("_min"), F.max("_max").alias("_max"))


def named_totals(groups: DataFrame, employee: DataFrame) -> DataFrame:
    """Per (manager, status) count and value with the manager's name; NULL status dropped."""
    totals = groups.where(F.col(S).isNotNull()).select(
        M, S, F.col("_n").cast("long").alias("contract_count"), F.col("_sum").cast(SUM_AMOUNT).alias("total_value"))
    names = employee.select(F.col("e_empkey").alias(M), "e_name")
    # One row per group meets the employee table, so the name lookup is cheap.
    return totals.join(names, M, "left").select(
        M, display_name("e_name", M).alias("manager_name"), S, "contract_count", "total_value")


def status_distribution(totals: DataFrame) -> DataFrame:
    """Per status: total, share of the grand total and managers with value in it."""
    totals = shared(totals)
    grand = totals.select(F.sum("total_value")).scalar()
    per_status = totals.groupBy(S).agg(
        F.sum("total_value").cast(SUM_AMOUNT).alias("total_value"),
        F.count_if(F.col("total_value") > 0).alias("manager_count"),
    )
    share = F.when(grand > 0, F.col("total_value").cast("double") * 100.0 / grand.cast("double")).otherwise(0.0)
    return per_status.select(S, "total_value", share.alias("percentage"), "manager_count")


def manager_performance(totals: DataFrame, n: int = 15) -> DataFrame:
    """Top ``n`` managers by total value with their largest status."""
    per_manager = totals.groupBy(M).agg(
        F.sum("total_value").cast(SUM_AMOUNT).alias("total_value"),
        F.min_by(F.struct(F.col(S), F.col("total_value")),
                 F.struct((-F.col("total_value")).alias("v"), F.col(S).alias("s"))).alias("_top"),
        F.count_if(F.col("total_value") > 0).alias("status_count"),
    )
    order = [F.col("total_value").desc(), F.col(M).asc()]
    top = per_manager.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        M, "total_value",
        F.col("_top").getField(S).alias("top_status"),
        F.col("_top").getField("total_value").cast(SUM_AMOUNT).alias("top_status_value"),
        "status_count",
    )


def amount_presets(contract: DataFrame) -> DataFrame:
    """Amount range presets from portfolio statistics, with positive contracts in each.

    Bounds are whole numbers truncated toward zero: ``lo = max(0, min)``,
    ``hi = 1.1 x max``; low ``[lo, 0.5 avg]``, medium ``[0.5 avg, 1.5 avg]``,
    high ``[2 avg, hi]`` and all ``[lo, hi]``, upper bounds capped at ``hi``.
    """
    stats = contract_summary(contract).select(
        F.col("min_value").cast("double").alias("mn"), F.col("max_value").cast("double").alias("mx"),
        F.col("avg_value").alias("av"),
    )

    def trunc(x):
        return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("long")

    bounds = stats.select(F.struct(
        F.greatest(F.lit(0).cast("long"), trunc(F.col("mn"))).alias("lo"),
        trunc(F.col("mx") * 1.1).alias("hi"),
        trunc(F.col("av") * 0.5).alias("half"),
        trunc(F.col("av") * 1.5).alias("one_half"),
        trunc(F.col("av") * 2.0).alias("double"),
    )).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    presets = [
        ("low", lo, F.least(bounds.getField("half"), hi)),
        ("medium", bounds.getField("half"), F.least(bounds.getField("one_half"), hi)),
        ("high", bounds.getField("double"), hi),
        ("all", lo, hi),
    ]
    # One pass over the positive contracts counts all four bands at once.
    a = F.col(A)
    counts = positive_contracts(contract).agg(*[
        F.count_if((a >= low) & (a <= high)).alias(f"_n_{name}") for name, low, high in presets
    ])
    rows = F.array(*[
        F.struct(F.lit(name).alias("preset"), low.alias("lower_bound"), high.alias("upper_bound"),
                 F.col(f"_n_{name}").alias("contract_count"))
        for name, low, high in presets
    ])
    return counts.select(F.inline(rows))


def manager_range_totals(contract: DataFrame, lo: str, hi: str,
                         statuses: Sequence[str] | None = None) -> DataFrame:
    """Value per manager and status for ids within ``[lo, hi]``; no amount filter."""
    rows = contract.where(F.col(M).between(F.lit(lo), F.lit(hi)))
    if statuses is not None:
        chosen = list(dict.fromkeys(statuses))
        rows = rows.where(F.col(S).isin(chosen)) if chosen else no_rows(rows)
    return rows.groupBy(M, S).agg(F.sum(A).cast(SUM_AMOUNT).alias("total_value"))


def status_records(contract: DataFrame, employee: DataFrame, managers, lo=None, hi=None,
                   statuses: Sequence[str] | None = None) -> DataFrame:
    """Records of the status analysis: selection, then amount filter, then status filter."""
    if lo is not None and hi is not None:
        require(lo < hi, f"amount range [{lo}, {hi}] is empty")
    rec = positive_contracts(contract).where(F.col(M).isNotNull())
    rec = filter_members(rec, M, managers)
    rec = filter_amount_range(rec, A, lo, hi)
    if statuses is not None:
        rec = filter_members(rec, S, statuses)
    return rec


def known_manager_contracts(contract: DataFrame, employee: DataFrame) -> DataFrame:
    """Contracts whose manager is an employee (the employee key is unique, so a semi-join)."""
    keys = employee.select(F.col("e_empkey").alias("_emp"))
    return contract.join(keys, contract[M] == keys["_emp"], "left_semi")
