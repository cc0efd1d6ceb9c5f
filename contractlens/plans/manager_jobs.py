"""Manager jobs: statistics, quick figures, directory, rankings, search, selections and labels.

Each ``run_*`` function reads the snapshot under ``root`` and returns a lazy
DataFrame; the ``*_SQL`` constants restate the results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import managers as mg
from contractlens.operators import search, sets
from contractlens.plans.defaults import AS_OF
from contractlens.sources.tables import load_tables

QUICK_MANAGER = "Contract_Manager#000000001"
SEARCH_TERM = "Manager#00000000"
SELECTION = ["Contract_Manager#000000001", "Contract_Manager#000000002",
             "Contract_Manager#000000002", "Contract_Manager#999999999"]
PREVIEW_BY, PREVIEW_ASCENDING, PREVIEW_N = "avg_value", False, 50


def manager_stats(spark: SparkSession, root: str) -> DataFrame:
    """Manager statistics of every manager as of the reporting date."""
    return mg.manager_statistics(load_tables(spark, root).contract, AS_OF)


def run_manager_statistics(spark: SparkSession, root: str) -> DataFrame:
    return manager_stats(spark, root)


def run_manager_quick_stats(spark: SparkSession, root: str) -> DataFrame:
    return mg.manager_quick_stats(load_tables(spark, root).contract, QUICK_MANAGER)


def run_manager_directory(spark: SparkSession, root: str) -> DataFrame:
    return mg.manager_directory(load_tables(spark, root).employee)


def run_manager_name_map(spark: SparkSession, root: str) -> DataFrame:
    return mg.manager_name_map(load_tables(spark, root).employee)


def run_top_managers_by_value(spark: SparkSession, root: str) -> DataFrame:
    return mg.top_managers_by_value(manager_stats(spark, root), 20)


def run_name_search_by_value(spark: SparkSession, root: str) -> DataFrame:
    return search.name_search_by_value(mg.known_statistics(manager_stats(spark, root)), SEARCH_TERM)


def run_selection_summary(spark: SparkSession, root: str) -> DataFrame:
    return mg.selection_summary(manager_stats(spark, root), SELECTION)


def run_sorted_preview(spark: SparkSession, root: str) -> DataFrame:
    return mg.sorted_preview(manager_stats(spark, root), PREVIEW_BY, PREVIEW_ASCENDING, PREVIEW_N)


def run_label_columns(spark: SparkSession, root: str) -> DataFrame:
    return mg.manager_labels(manager_stats(spark, root), AS_OF)


def run_key_set_union(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return sets.key_set_union(t.contract.select("co_contractmanager"), t.employee.select("e_empkey"))


def run_key_set_intersect(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return sets.key_set_intersect(t.contract.select("co_contractmanager"), t.employee.select("e_empkey"))


_CUTOFF = mg.months_before(AS_OF, 12).strftime("%Y-%m-%d %H:%M:%S")
_AS_OF = AS_OF.strftime("%Y-%m-%d %H:%M:%S")

_STATS = f"""st AS (
  SELECT co_contractmanager, count(*) AS total_contracts,
         CAST(sum(co_amount) AS DECIMAL(20,0)) AS total_value,
         CAST(sum(co_amount) AS DOUBLE) / count(*) AS avg_value,
         max(co_datesigned) AS last_contract_date,
         coalesce(max(co_datesigned) >= TIMESTAMP '{_CUTOFF}', false) AS recent_activity
  FROM contract WHERE co_amount > 0 GROUP BY co_contractmanager)"""

MANAGER_STATISTICS_SQL = f"WITH {_STATS} SELECT * FROM st"

MANAGER_QUICK_STATS_SQL = f"""
SELECT count(*) AS contract_count, CAST(coalesce(sum(co_amount), 0) AS DECIMAL(20,0)) AS total_value,
       count(DISTINCT co_status) AS status_count, max(co_datesigned) AS last_contract
FROM contract WHERE co_amount > 0 AND co_contractmanager = '{QUICK_MANAGER}'
"""

MANAGER_DIRECTORY_SQL = """
SELECT e_empkey, coalesce(e_name, e_empkey) AS display_name,
       CAST(row_number() OVER (ORDER BY coalesce(e_name, e_empkey), e_empkey) AS INTEGER) AS position
FROM employee
"""

MANAGER_NAME_MAP_SQL = "SELECT e_empkey, coalesce(e_name, e_empkey) AS manager_name FROM employee"

TOP_MANAGERS_BY_VALUE_SQL = f"""
WITH {_STATS}
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, total_contracts DESC, recent_activity DESC,
                                      co_contractmanager) AS INTEGER) AS rank,
       co_contractmanager, total_value, total_contracts, recent_activity
FROM st WHERE co_contractmanager IS NOT NULL
ORDER BY rank LIMIT 20
"""

NAME_SEARCH_BY_VALUE_SQL = f"""
WITH {_STATS},
m AS (SELECT co_contractmanager, total_value,
             CASE WHEN lower(co_contractmanager) = lower('{SEARCH_TERM}') THEN 0
                  WHEN starts_with(lower(co_contractmanager), lower('{SEARCH_TERM}')) THEN 1 ELSE 2 END AS match_rank
      FROM st WHERE co_contractmanager IS NOT NULL
        AND contains(lower(co_contractmanager), lower('{SEARCH_TERM}')))
SELECT co_contractmanager, CAST(match_rank AS INTEGER) AS match_rank, total_value,
       CAST(row_number() OVER (ORDER BY match_rank, total_value DESC, co_contractmanager) AS INTEGER) AS position
FROM m
"""

SELECTION_SUMMARY_SQL = f"""
WITH {_STATS}
SELECT CAST({len(set(SELECTION))} AS BIGINT) AS selected_count,
       CAST(coalesce(sum(total_contracts), 0) AS BIGINT) AS total_contracts,
       CAST(coalesce(sum(total_value), 0) AS DECIMAL(20,0)) AS total_value
FROM st WHERE co_contractmanager IN ({", ".join(repr(s) for s in sorted(set(SELECTION)))})
"""

SORTED_PREVIEW_SQL = f"""
WITH {_STATS}
SELECT CAST(row_number() OVER (ORDER BY {PREVIEW_BY} {"ASC" if PREVIEW_ASCENDING else "DESC"} NULLS LAST,
                                      co_contractmanager) AS INTEGER) AS position, *
FROM st WHERE co_contractmanager IS NOT NULL
ORDER BY position LIMIT {PREVIEW_N}
"""

LABEL_COLUMNS_SQL = f"""
WITH {_STATS},
k AS (SELECT *, CAST(total_value AS DOUBLE) AS v,
             (epoch_us(TIMESTAMP '{_AS_OF}') - epoch_us(last_contract_date)) / 1e6 AS s
      FROM st WHERE co_contractmanager IS NOT NULL)
SELECT co_contractmanager,
       '$' || format('{{:,.2f}}', v) AS money_label,
       CASE WHEN v >= 1e9 THEN '$' || format('{{:.1f}}', v / 1e9) || 'B'
            WHEN v >= 1e6 THEN '$' || format('{{:.1f}}', v / 1e6) || 'M'
            WHEN v >= 1e3 THEN '$' || format('{{:.0f}}', v / 1e3) || 'K'
            ELSE '$' || format('{{:,.0f}}', v) END AS compact_money,
       CASE WHEN total_contracts >= 1e6 THEN format('{{:.1f}}', total_contracts / 1e6) || 'M'
            WHEN total_contracts >= 1e3 THEN format('{{:.1f}}', total_contracts / 1e3) || 'K'
            ELSE format('{{:,}}', total_contracts) END AS compact_count,
       format('{{:.1f}}', v * 100.0 / sum(v) OVER ()) || '%' AS share_label,
       CASE WHEN s IS NULL THEN NULL
            WHEN s < 60 THEN format('{{:.1f}}', s) || 's'
            WHEN s < 3600 THEN format('{{:.1f}}', s / 60.0) || 'm'
            ELSE format('{{:.1f}}', s / 3600.0) || 'h' END AS idle_label,
       strftime(last_contract_date, '%Y-%m-%d %H:%M:%S') AS last_signing_label
FROM k
"""

KEY_SET_UNION_SQL = """
WITH a AS (SELECT DISTINCT co_contractmanager AS id FROM contract WHERE co_contractmanager IS NOT NULL),
b AS (SELECT DISTINCT e_empkey AS id FROM employee)
SELECT coalesce(a.id, b.id) AS manager_id, a.id IS NOT NULL AS in_contracts, b.id IS NOT NULL AS in_employees
FROM a FULL OUTER JOIN b ON a.id = b.id
"""

KEY_SET_INTERSECT_SQL = """
SELECT DISTINCT co_contractmanager AS manager_id FROM contract
WHERE co_contractmanager IN (SELECT e_empkey FROM employee)
"""

JSON_EXPORT_SQL = MANAGER_STATISTICS_SQL

