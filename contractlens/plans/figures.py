"""The figures of a report as one long table: part, item, measure, value.

Outputs of very different shapes fit side by side this way.  All parts are computed
from the report's own rows, so the contracts are scanned once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from contractlens.operators.publishing import write_table
from contractlens.plans.reports import Report


def cells(df: DataFrame, part: str, item: str, measure: Column, value: str) -> DataFrame:
    """One figure for each row of ``df``."""
    return df.select(F.lit(part).alias("part"), F.col(item).alias("item"), measure.cast("string").alias("measure"),
                     F.col(value).cast("double").alias("value"))


def columns(df: DataFrame, part: str, item: str | None = None, owner: tuple[str, str] | None = None) -> DataFrame:
    """One figure for each row and numeric column of ``df``, named after the column.

    ``item`` is the column that a row is about.  Without it, figures have the item '',
    but for ``owner``: a figure and the column that names whom it belongs to.
    """
    def figure(name: str) -> Column:
        about = F.lit("") if item is None else F.col(item).cast("string")
        if owner and name == owner[0]:
            about = F.coalesce(owner[1], F.lit(""))
        return F.struct(about.alias("item"), F.lit(name).alias("measure"), F.col(name).cast("double").alias("value"))

    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name != item]
    return df.select(F.lit(part).alias("part"), F.inline(F.array(*map(figure, numeric))))


def customer_figures(report: Report) -> list[DataFrame]:
    return [
        cells(report["matrix"], "matrix", "c_name", F.col("contract_year"), "total_contract_value"),
        columns(report["growth"], "trend", "contract_year"),
        columns(report["trend"], "trend"),
        cells(report["movers"], "movers", "c_name", F.col("direction"), "amount"),
        columns(report["segments"], "segments", "segment"),
        columns(report["summary"], "summary", owner=("top_customer_value", "top_customer")),
    ]


def country_figures(report: Report) -> list[DataFrame]:
    ranked = report["ranking"].select("country_name", F.col("country_total").alias("total_value")).distinct()
    growth = report["growth"]
    return [
        columns(ranked, "ranking", "country_name"),
        cells(report["matrix"], "matrix", "country_name", F.col("contract_year"), "total_value"),
        columns(report["regions"], "regions", "region"),
        cells(growth, "growth", "country_name", F.col("contract_year"), "growth_pct"),
        columns(growth.groupBy("country_name").agg(F.first("avg_growth").alias("avg_growth")), "growth", "country_name"),
        cells(report["movers"], "movers", "country_name", F.col("direction"), "rate"),
        columns(report["points"], "map", "country_name"),
        columns(report["summary"], "summary", owner=("top_country_value", "top_country")),
    ]


def status_figures(report: Report) -> list[DataFrame]:
    """Without any record only the counts of the filter steps remain."""
    manager, status = "co_contractmanager", "co_status"
    ranking = report["ranking"]
    groups = report["totals"].agg(F.count(F.lit(1)).alias("group_count"))
    return [
        cells(report["matrix"], "matrix", manager, F.col(status), "total_value"),
        columns(report["shares"], "shares", status),
        columns(ranking, "ranking", manager),
        cells(ranking, "top_status", manager, F.col("top_status"), "top_status_value"),
        columns(report["summary"].where("total_contracts > 0"), "summary", owner=("top_manager_value", "top_manager")),
        columns(report["funnel"].drop("group_count"), "funnel"),
        columns(groups, "funnel"),
    ]


def write_figures(report: Report, parts: Callable[[Report], list[DataFrame]], path: str) -> DataFrame:
    """Write the figures of a report as one table, drop what the report holds in the cache, return the table."""
    try:
        return write_table(reduce(DataFrame.unionByName, parts(report)), path)
    finally:
        report.release()


def columns_sql(part: str, sql: str, names: str, item: str = "''") -> str:
    """The same as ``columns`` in SQL: the named columns of a query, ``item`` being an expression over it."""
    return "\nUNION ALL\n".join(
        f"SELECT '{part}' AS part, CAST({item} AS VARCHAR) AS item, '{name}' AS measure, CAST({name} AS DOUBLE) AS value "
        f"FROM ({sql})" for name in names.split())


def cells_sql(part: str, sql: str, item: str, measure: str, value: str) -> str:
    return (f"SELECT '{part}' AS part, {item} AS item, CAST({measure} AS VARCHAR) AS measure, CAST({value} AS DOUBLE) AS value "
            f"FROM ({sql})")
