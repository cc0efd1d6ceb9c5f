"""One profile per customer key, from contracts and customers laid out alike.

Both tables are stored in the same number of groups by customer key, so they are summed
and joined group by group without a shuffle.  A customer with a large share of all
contracts would make one group far larger than the others; such customers (at most
1 / HOT_KEY_SHARE) are summed from the plain table instead, where any task can read any row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.operators.common import HOT_KEY_SHARE
from contractlens.operators.maintenance import cluster_groups, write_clustered
from contractlens.operators.mart import current_customers, record_scopes, without_deleted
from contractlens.sources.schemas import SUM_AMOUNT

KEY, M, A = "co_custkey", "co_contractmanager", "co_amount"


def _figures(mart: DataFrame) -> DataFrame:
    """Contracts, value, first and last signing and largest manager per customer key."""
    worth = F.sum(F.when(F.col(A) > 0, F.col(A)))
    per_manager = mart.groupBy(KEY, M).agg(
        F.count(F.lit(1)).alias("_n"), worth.alias("_worth"),
        F.min("co_datesigned").alias("_first"), F.max("co_datesigned").alias("_last"))
    ranked = F.when(F.col("_worth").isNotNull() & F.col(M).isNotNull(), F.struct((-F.col("_worth")).alias("w"), F.col(M)))
    return per_manager.groupBy(KEY).agg(
        F.sum("_n").alias("contract_count"), F.sum("_worth").cast(SUM_AMOUNT).alias("total_value"),
        F.min("_first").alias("first_signed"), F.max("_last").alias("last_signed"),
        F.min(ranked).getField(M).alias("top_manager"))


def frequent_keys(df: DataFrame, key: str, rows: int, share: float = HOT_KEY_SHARE) -> list:
    """Keys that hold more than ``share`` of the ``rows`` of ``df``; at most 1 / ``share``."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return [r[0] for r in counts.where(F.col("_rows") > rows * share).select(key).collect()]


def customer_profile(mart: DataFrame, customer: DataFrame, country: DataFrame, metadata: DataFrame,
                     folder: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Every customer key that is not soft-deleted, with or without contracts.

    ``mart`` is the written joined table.  Both laid-out tables stay below ``folder`` for
    further jobs by customer.
    """
    rows = mart.count()
    groups = cluster_groups(rows)
    known = without_deleted(current_customers(customer, country), "c_custkey", record_scopes(metadata, "customer"))
    contracts = write_clustered(mart, f"{folder}/contracts", KEY, "co_datesigned", groups)
    customers = write_clustered(known.drop("tenant_id"), f"{folder}/customers", "c_custkey", "c_custkey", groups)
    frequent = frequent_keys(mart, KEY, rows, share)
    is_frequent = F.col("c_custkey").isin(frequent)
    profiles = _profiles(customers.where(~is_frequent), _figures(contracts.where(~F.col(KEY).isin(frequent))))
    if frequent:
        # One row for each frequent key: a bounded broadcast.
        summed = F.broadcast(_figures(mart.where(F.col(KEY).isin(frequent))))
        profiles = profiles.unionByName(_profiles(customers.where(is_frequent), summed))
    return profiles


def _profiles(customers: DataFrame, figures: DataFrame) -> DataFrame:
    return customers.join(figures, customers["c_custkey"] == figures[KEY], "left").select(
        "c_custkey", "customer_name", "country_name", F.coalesce("contract_count", F.lit(0)).alias("contract_count"),
        F.coalesce("total_value", F.lit(0)).cast(SUM_AMOUNT).alias("total_value"),
        "first_signed", "last_signed", "top_manager")
