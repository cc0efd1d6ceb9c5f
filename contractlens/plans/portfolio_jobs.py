"""Jobs that build tables for other jobs: the joined contract table, histories, standard spellings, order lines.

Each ``run_*`` function reads the snapshot under ``root``, writes its tables below the
session's checkpoint folder and returns the main one.  The ``*_SQL`` constants restate
the results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import maintenance as mt
from contractlens.operators import sets
from contractlens.operators.history import status_history
from contractlens.operators.mart import Dimensions, latest_rows, write_mart
from contractlens.operators.orders import order_lines
from contractlens.operators.profiles import customer_profile
from contractlens.operators.publishing import write_table
from contractlens.operators.purge import purge_deleted
from contractlens.operators.spelling import respell, standard_spelling
from contractlens.operators.timeline import portfolio_in_force
from contractlens.plans.defaults import AS_OF
from contractlens.plans.nightly import nightly_build
from contractlens.plans.table_jobs import CONTRACT_UPSERT_SQL
from contractlens.session import scratch_path
from contractlens.sources.schemas import CONTRACT_COLUMNS, ORDER_SCHEMAS
from contractlens.sources.tables import load_tables, table_scan
from contractlens.sources.typed import declared_rows


def dimensions(spark: SparkSession, root: str) -> Dimensions:
    t = load_tables(spark, root)
    return Dimensions(t.customer_master, t.employee, t.country, t.region_lookup, t.record_metadata)


def merged_contracts(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The contract table after its change feed, written below ``folder``."""
    t = load_tables(spark, root)
    return mt.write_snapshot(mt.contract_upsert(t.contract, t.contract_changes, AS_OF), f"{folder}/snapshot")


def run_contract_mart(spark: SparkSession, root: str) -> DataFrame:
    """Current contracts with manager, customer, country, region and tenant."""
    folder = scratch_path(spark, "contract_mart")
    return write_mart(merged_contracts(spark, root, folder), dimensions(spark, root), folder)


def run_contract_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken period of a contract in one status."""
    t = load_tables(spark, root)
    return status_history(t.contract, t.contract_changes)


def run_standard_spelling(spark: SparkSession, root: str) -> DataFrame:
    """Standard spellings of statuses and manager ids; also writes the contracts with them."""
    t = load_tables(spark, root)
    folder = scratch_path(spark, "standard_spelling")
    found = standard_spelling(t.contract, "co_status").unionByName(
        standard_spelling(t.contract, "co_contractmanager", t.employee.select("e_empkey")))
    spellings = write_table(found.select("column_name", "stored_value", "standard_value", "row_count"), f"{folder}/spellings")
    write_table(respell(t.contract, spellings), f"{folder}/contract")
    return spellings


def run_order_lines_load(spark: SparkSession, root: str) -> DataFrame:
    """Order lines in their declared types with order and part; rejected rows are written with a reason."""
    folder, rows = scratch_path(spark, "order_lines"), {}
    for name in ("orders", "lineitem", "part", "region"):
        rows[name], rejected = declared_rows(table_scan(spark, name, root), ORDER_SCHEMAS[name])
        write_table(rejected, f"{folder}/quarantine/{name}")
    write_table(rows["region"], f"{folder}/region")
    return write_table(order_lines(rows["lineitem"], rows["orders"], rows["part"]), f"{folder}/lines")


def _mart(spark: SparkSession, root: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """The joined table and the chosen contract rows behind it, both written below ``folder``."""
    mart = write_mart(merged_contracts(spark, root, folder), dimensions(spark, root), folder)
    return mart, spark.read.parquet(f"{folder}/current")


def run_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Contracts, value and main manager of every customer key."""
    folder = scratch_path(spark, "customer_profile")
    mart, _ = _mart(spark, root, folder)
    t = load_tables(spark, root)
    return customer_profile(mart, t.customer_master, t.country, t.record_metadata, folder)


def run_portfolio_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Contracts started, ended and in force by month and region, over the last ten years."""
    mart, current = _mart(spark, root, scratch_path(spark, "portfolio"))
    return portfolio_in_force(mart.join(current.select("co_contractid", "co_enddate"), "co_contractid"), AS_OF)


def run_table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Every contract field that the change feed alters; also writes whether the tables match."""
    t = load_tables(spark, root)
    folder = scratch_path(spark, "table_diff")
    after = merged_contracts(spark, root, folder)
    ties = [c for c in CONTRACT_COLUMNS if c != "co_contractid"]
    left, right = (latest_rows(df, "co_contractid", ties) for df in (t.contract, after))
    fields = write_table(sets.field_changes(left, right, "co_contractid", null_keys=False), f"{folder}/fields")
    write_table(sets.match_report(t.contract, after, fields), f"{folder}/report")
    return fields


def run_purge_deleted(spark: SparkSession, root: str) -> DataFrame:
    """Remove soft-deleted contracts, customers and employees and log what went."""
    t = load_tables(spark, root)
    tables = {"contract": t.contract, "customer": t.customer_master, "employee": t.employee}
    return purge_deleted(tables, t.contract_changes, t.record_metadata, scratch_path(spark, "purge"))


def run_nightly_build(spark: SparkSession, root: str) -> DataFrame:
    """Ingest, merge, join and sum the contracts, published as one run."""
    t = load_tables(spark, root)
    return nightly_build(t.contract, t.contract_changes, dimensions(spark, root), AS_OF, scratch_path(spark, "nightly"))


# -- SQL restatements ------------------------------------------------------------

_FIRST = ", ".join(f"{c} NULLS LAST" for c in CONTRACT_COLUMNS)

CURRENT = f"""snap AS ({CONTRACT_UPSERT_SQL}),
current AS (
  SELECT s.*, m.tenant_id
  FROM (SELECT *, row_number() OVER (PARTITION BY co_contractid ORDER BY updated_at DESC NULLS LAST, {_FIRST}) AS rn
        FROM snap WHERE co_contractid IS NOT NULL) s
  LEFT JOIN record_metadata m ON m.record_id = s.co_contractid AND m.table_name = 'contract'
  WHERE s.rn = 1 AND m.deleted_at IS NULL),
places AS (
  SELECT c.c_custkey, c.c_name AS customer_name, n.n_name AS country_name,
         CASE WHEN n.n_name IS NOT NULL THEN coalesce(r.region_name, 'Other') END AS region
  FROM (SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY updated_at DESC NULLS LAST, c_name, c_nationkey) AS rn
        FROM customer_master) c
  LEFT JOIN (SELECT n_nationkey, min(n_name) AS n_name FROM country GROUP BY n_nationkey) n ON n.n_nationkey = c.c_nationkey
  LEFT JOIN region_lookup r ON r.country_name = n.n_name
  WHERE c.rn = 1)"""

MART = f"""{CURRENT},
mart AS (
  SELECT k.co_contractid, k.co_status, k.co_amount, k.co_datesigned, CAST(year(k.co_datesigned) AS INTEGER) AS signed_year,
         k.co_contractmanager, coalesce(e.e_name, k.co_contractmanager) AS manager_name, k.co_custkey,
         p.customer_name, p.country_name, p.region, k.tenant_id
  FROM current k LEFT JOIN employee e ON e.e_empkey = k.co_contractmanager LEFT JOIN places p ON p.c_custkey = k.co_custkey)"""

CONTRACT_MART_SQL = f"WITH {MART} SELECT * FROM mart"

CONTRACT_STATUS_HISTORY_SQL = """
WITH events AS (
  SELECT co_contractid, 0 AS later, CAST(NULL AS TIMESTAMP) AS moment, CAST(NULL AS BIGINT) AS seq, TRUE AS open, co_status
  FROM (SELECT *, row_number() OVER (PARTITION BY co_contractid ORDER BY updated_at DESC NULLS LAST, co_status NULLS LAST) AS rn
        FROM contract WHERE co_contractid IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT DISTINCT co_contractid, 1, received_at, change_seq, op = 'upsert', CASE WHEN op = 'upsert' THEN co_status END
  FROM contract_changes WHERE co_contractid IS NOT NULL),
marked AS (
  SELECT *, lag(open, 1, FALSE) OVER w AS was_open, lag(co_status) OVER w AS old
  FROM events WINDOW w AS (PARTITION BY co_contractid ORDER BY later, moment, seq)),
turns AS (
  SELECT *, lead(moment) OVER (PARTITION BY co_contractid ORDER BY later, moment, seq) AS valid_to
  FROM marked WHERE open <> was_open OR (open AND co_status IS DISTINCT FROM old))
SELECT co_contractid, CAST(row_number() OVER (PARTITION BY co_contractid ORDER BY later, moment, seq) AS INTEGER) AS period,
       co_status, moment AS valid_from, valid_to
FROM turns WHERE open
"""


def _spelling_sql(column: str, preferred: str) -> str:
    key = "rtrim(lower(strip_accents({})), ' ')".format
    return f"""
SELECT '{column}' AS column_name, v.stored_value,
       first_value(v.stored_value) OVER (PARTITION BY {key("v.stored_value")} ORDER BY v.row_count DESC, v.stored_value) AS common,
       {preferred} AS preferred, v.row_count
FROM (SELECT {column} AS stored_value, count(*) AS row_count FROM contract WHERE {column} IS NOT NULL GROUP BY 1) v"""


STANDARD_SPELLING_SQL = f"""
SELECT column_name, stored_value, coalesce(preferred, common) AS standard_value, row_count FROM (
{_spelling_sql("co_status", "CAST(NULL AS VARCHAR)")}
UNION ALL
{_spelling_sql("co_contractmanager", '''(SELECT min(e_empkey) FROM employee
  WHERE rtrim(lower(strip_accents(e_empkey)), ' ') = rtrim(lower(strip_accents(v.stored_value)), ' '))''')})
"""

_MONEY, _DAY = ("l_quantity", "l_extendedprice", "l_discount", "l_tax"), "CAST({0} AS DATE) AS {0}".format
_PRESENT = " AND ".join
ORDER_LINES_LOAD_SQL = f"""
WITH lines AS (
  SELECT CAST(l_orderkey AS VARCHAR) AS l_orderkey, CAST(l_linenumber AS VARCHAR) AS l_linenumber,
         CAST(l_partkey AS VARCHAR) AS l_partkey, CAST(l_suppkey AS VARCHAR) AS l_suppkey,
         {", ".join(f"TRY_CAST({c} AS DECIMAL(15,2)) AS {c}" for c in _MONEY)},
         l_returnflag, l_linestatus, {_DAY("l_shipdate")} FROM lineitem),
heads AS (
  SELECT CAST(o_orderkey AS VARCHAR) AS o_orderkey, CAST(o_custkey AS VARCHAR) AS o_custkey, o_orderstatus, {_DAY("o_orderdate")}
  FROM orders WHERE {_PRESENT(f"{c} IS NOT NULL" for c in ("o_custkey", "o_orderstatus", "o_orderdate", "o_orderpriority"))}
    AND TRY_CAST(o_totalprice AS DECIMAL(15,2)) IS NOT NULL),
parts AS (
  SELECT CAST(p_partkey AS VARCHAR) AS p_partkey, p_name, p_brand
  FROM part WHERE {_PRESENT(f"{c} IS NOT NULL" for c in ("p_name", "p_brand", "p_type", "p_size"))}
    AND TRY_CAST(p_retailprice AS DECIMAL(15,2)) IS NOT NULL)
SELECT lines.*, o_custkey, o_orderstatus, o_orderdate, p_name, p_brand
FROM lines LEFT JOIN heads ON o_orderkey = l_orderkey LEFT JOIN parts ON p_partkey = l_partkey
WHERE {_PRESENT(f"{c} IS NOT NULL" for c in (
    "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", *_MONEY, "l_returnflag", "l_linestatus", "l_shipdate"))}
"""

CUSTOMER_PROFILE_SQL = f"""
WITH {MART},
per AS (SELECT co_custkey, co_contractmanager, sum(co_amount) FILTER (WHERE co_amount > 0) AS v FROM mart GROUP BY 1, 2),
top AS (SELECT co_custkey, co_contractmanager FROM (
  SELECT *, row_number() OVER (PARTITION BY co_custkey ORDER BY v DESC, co_contractmanager) AS rn
  FROM per WHERE v IS NOT NULL AND co_contractmanager IS NOT NULL) WHERE rn = 1)
SELECT p.c_custkey, p.customer_name, p.country_name, count(m.co_contractid) AS contract_count,
       CAST(coalesce(sum(m.co_amount) FILTER (WHERE m.co_amount > 0), 0) AS DECIMAL(20,0)) AS total_value,
       min(m.co_datesigned) AS first_signed, max(m.co_datesigned) AS last_signed, any_value(t.co_contractmanager) AS top_manager
FROM places p LEFT JOIN mart m ON m.co_custkey = p.c_custkey LEFT JOIN top t ON t.co_custkey = p.c_custkey
WHERE p.c_custkey NOT IN (SELECT record_id FROM record_metadata WHERE table_name = 'customer' AND deleted_at IS NOT NULL)
GROUP BY 1, 2, 3
"""

PORTFOLIO_IN_FORCE_SQL = f"""
WITH {MART},
held AS (SELECT m.region, m.co_amount, m.co_datesigned AS s, c.co_enddate AS e FROM mart m JOIN current c USING (co_contractid)
         WHERE m.region IS NOT NULL AND m.co_datesigned IS NOT NULL AND (c.co_enddate IS NULL OR c.co_enddate > m.co_datesigned)),
months AS (SELECT CAST(unnest(generate_series(DATE '{AS_OF.year - 10}-01-01', DATE '{AS_OF:%Y-%m}-01', INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (SELECT month, month + INTERVAL 1 MONTH AS next, region FROM months, (SELECT DISTINCT region FROM held))
SELECT month, grid.region, count(*) FILTER (WHERE s >= month AND s < next) AS started,
       count(*) FILTER (WHERE e >= month AND e < next) AS ended,
       count(*) FILTER (WHERE s < next AND (e IS NULL OR e >= next)) AS in_force,
       CAST(coalesce(sum(co_amount) FILTER (WHERE s < next AND (e IS NULL OR e >= next)), 0) AS DECIMAL(20,0)) AS in_force_value
FROM grid JOIN held ON held.region = grid.region GROUP BY 1, 2
"""

_CHOSEN = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY co_contractid ORDER BY updated_at DESC NULLS LAST, {_FIRST}) AS rn
  FROM {{0}} WHERE co_contractid IS NOT NULL) WHERE rn = 1"""


TABLE_DIFF_SQL = f"""
WITH snap AS ({CONTRACT_UPSERT_SQL}), l AS ({_CHOSEN.format("contract")}), r AS ({_CHOSEN.format("snap")})
{" UNION ALL ".join(f"""SELECT l.co_contractid, 'changed' AS change, '{c}' AS column_name, CAST(l.{c} AS VARCHAR) AS left_value,
  CAST(r.{c} AS VARCHAR) AS right_value FROM l JOIN r USING (co_contractid) WHERE l.{c} IS DISTINCT FROM r.{c}"""
                    for c in CONTRACT_COLUMNS if c != "co_contractid")}
UNION ALL SELECT co_contractid, 'left_only', '', NULL, NULL FROM l WHERE co_contractid NOT IN (SELECT co_contractid FROM r)
UNION ALL SELECT co_contractid, 'right_only', '', NULL, NULL FROM r WHERE co_contractid NOT IN (SELECT co_contractid FROM l)
"""

PURGE_DELETED_SQL = """
WITH held AS (
  SELECT 'contract' AS table_name, co_contractid AS record_id FROM contract
  UNION ALL SELECT 'customer', c_custkey FROM customer_master UNION ALL SELECT 'employee', e_empkey FROM employee)
SELECT m.table_name, m.record_id, m.deleted_at, m.deleted_by,
       (SELECT count(*) FROM held h WHERE h.table_name = m.table_name AND h.record_id = m.record_id) AS rows_removed,
       (SELECT count(*) FROM contract_changes c WHERE m.table_name = 'contract' AND c.co_contractid = m.record_id) AS changes_removed
FROM record_metadata m WHERE m.deleted_at IS NOT NULL AND m.table_name IN ('contract', 'customer', 'employee')
"""

NIGHTLY_BUILD_SQL = f"""
WITH clean AS (SELECT DISTINCT * FROM contract WHERE co_contractid IS NOT NULL),
{MART.replace("FROM contract c LEFT JOIN", "FROM clean c LEFT JOIN").replace("FROM contract WHERE", "FROM clean WHERE")},
sums AS (
  SELECT 'status_totals' AS table_name, sum(co_amount) AS v FROM mart
  WHERE co_amount > 0 AND co_contractmanager IS NOT NULL AND co_status IS NOT NULL GROUP BY co_contractmanager, co_status
  UNION ALL SELECT 'customer_years', sum(co_amount) FROM mart
  WHERE customer_name IS NOT NULL AND signed_year IS NOT NULL GROUP BY customer_name, signed_year
  UNION ALL SELECT 'country_years', sum(co_amount) FROM mart
  WHERE country_name IS NOT NULL AND signed_year IS NOT NULL GROUP BY country_name, signed_year
  UNION ALL SELECT 'quarantine', co_amount FROM contract WHERE co_contractid IS NULL
  UNION ALL SELECT 'clean', co_amount FROM clean UNION ALL SELECT 'snapshot', co_amount FROM snap
  UNION ALL SELECT 'mart', co_amount FROM mart)
SELECT table_name, count(*) AS row_count, CAST(coalesce(sum(v), 0) AS DECIMAL(30,0)) AS total_amount FROM sums GROUP BY 1
"""
