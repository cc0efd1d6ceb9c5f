"""Table-level jobs: quality reports, statistics, column jobs, search, exports and maintenance.

Each ``run_*`` function reads the snapshot under ``root`` and returns a lazy
DataFrame (jobs that write first write under the session's checkpoint folder
and return what they wrote, read back).  The ``*_SQL`` constants restate the
results over the raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import columns as co
from contractlens.operators import maintenance as mt
from contractlens.operators import quality as qa
from contractlens.operators import reshape, search, sets
from contractlens.operators import statistics as sx
from contractlens.operators import status as st
from contractlens.operators.filters import filter_signed_between
from contractlens.operators.ordering import sorted_table
from contractlens.plans.defaults import AS_OF
from contractlens.plans.manager_jobs import manager_stats
from contractlens.session import scratch_path
from contractlens.sources import files
from contractlens.sources.schemas import CONTRACT, CONTRACT_BUSINESS_COLUMNS, CONTRACT_COLUMNS, CUSTOMER_MASTER
from contractlens.sources.tables import load_tables, table_path, table_scan

SIGNED_START, SIGNED_END = dt.datetime(2024, 1, 1), dt.datetime(2025, 6, 30, 23, 59, 59)
KEYWORDS = ["security", "Cloud", "facilities", "naïve", "security"]
MANAGER_PREFIX = "Contract_Manager#"
REFRESHED_MANAGERS = ["Contract_Manager#000000001", "Contract_Manager#000000002"]
SQL_RUNNER_TEXT = ("SELECT co_status, count(*) AS contracts, sum(co_amount) AS total_value "
                   "FROM contract WHERE co_amount > ? AND co_datesigned >= ? GROUP BY co_status")
SQL_RUNNER_ARGS = [0, dt.datetime(2020, 1, 1)]


# -- quality ---------------------------------------------------------------

def run_missing_values(spark: SparkSession, root: str) -> DataFrame:
    return qa.missing_values(load_tables(spark, root).contract)


def run_duplicate_stats(spark: SparkSession, root: str) -> DataFrame:
    return qa.duplicate_stats(load_tables(spark, root).contract)


def run_outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    summary, rows = qa.outliers_iqr(load_tables(spark, root).contract, "co_amount")
    rows.write.parquet(scratch_path(spark, "outliers_iqr"))
    return summary


def run_outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    summary, rows = qa.outliers_zscore(load_tables(spark, root).contract, "co_amount")
    rows.write.parquet(scratch_path(spark, "outliers_zscore"))
    return summary


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return qa.column_profile(load_tables(spark, root).customer_master)


def run_completeness(spark: SparkSession, root: str) -> DataFrame:
    return qa.completeness(load_tables(spark, root).contract)


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return qa.quality_report(load_tables(spark, root).contract)


def run_validate_contracts(spark: SparkSession, root: str) -> DataFrame:
    summary, violations = qa.validate_rows(load_tables(spark, root).contract, AS_OF, MANAGER_PREFIX)
    violations.write.parquet(scratch_path(spark, "contract_violations"))
    return summary


def run_key_audit(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return qa.key_audit(t.contract, t.customer_master, t.employee)


# -- statistics and column jobs ----------------------------------------------

def run_grouped_aggregate(spark: SparkSession, root: str) -> DataFrame:
    return sx.aggregate_by_group(load_tables(spark, root).contract, ["co_contracttype", "co_renewaltype"], "co_amount")


def run_column_reduce(spark: SparkSession, root: str) -> DataFrame:
    return sx.column_reduce(load_tables(spark, root).contract, "co_amount")


def run_generic_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reshape.generic_pivot(load_tables(spark, root).contract)


def run_contracts_date_preset(spark: SparkSession, root: str) -> DataFrame:
    return sx.signed_in_presets(load_tables(spark, root).contract, AS_OF)


def run_contracts_signed_between(spark: SparkSession, root: str) -> DataFrame:
    return filter_signed_between(load_tables(spark, root).contract, SIGNED_START, SIGNED_END)


def run_approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sx.approx_amount_quantiles(load_tables(spark, root).contract)


def run_approx_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    return sx.approx_distinct_counts(load_tables(spark, root).contract)


def run_calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    return co.calendar_columns(load_tables(spark, root).contract)


def run_clean_columns(spark: SparkSession, root: str) -> DataFrame:
    return co.clean_columns(load_tables(spark, root).country_coords)


def run_mask_columns(spark: SparkSession, root: str) -> DataFrame:
    return co.mask_columns(load_tables(spark, root).employee)


def run_keyword_search(spark: SparkSession, root: str) -> DataFrame:
    return search.keyword_search(load_tables(spark, root).contract, KEYWORDS)


def run_scope_records(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return mt.scope_records(t.contract, t.record_metadata)


# -- exports, SQL and maintenance ----------------------------------------------

def run_csv_export(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    records = st.contract_records(t.contract, t.employee, None)
    path = scratch_path(spark, "contract_records_csv")
    files.csv_sink(records, path)
    return files.csv_scan(spark, path, records.schema)


def run_json_export(spark: SparkSession, root: str) -> DataFrame:
    stats = manager_stats(spark, root)
    path = scratch_path(spark, "manager_statistics_json")
    files.json_sink(stats, path)
    return files.json_scan(spark, path, stats.schema)


def run_sql_runner(spark: SparkSession, root: str) -> DataFrame:
    load_tables(spark, root).register_views(["contract", "customer_master", "employee", "country"])
    return files.sql_query(spark, SQL_RUNNER_TEXT, SQL_RUNNER_ARGS)


def run_clustered_contract_layout(spark: SparkSession, root: str) -> DataFrame:
    contract = load_tables(spark, root).contract
    return mt.write_clustered(contract, scratch_path(spark, "contract_clustered")).select(*CONTRACT_COLUMNS)


def run_contract_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "contract_ingest")
    return mt.contract_ingest(spark, table_path(root, "contract"), f"{out}/clean", f"{out}/quarantine")


def run_contract_upsert(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    snapshot = mt.contract_upsert(t.contract, t.contract_changes, AS_OF)
    return mt.write_snapshot(snapshot, scratch_path(spark, "contract_snapshot"))


def run_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Contract rows that the change feed alters; rows whose id it does not name cannot differ."""
    t = load_tables(spark, root)
    named = t.contract_changes.select("co_contractid").distinct()
    before = t.contract.join(named, "co_contractid", "left_semi").select(*CONTRACT_COLUMNS)
    return sets.multiset_diff(before, mt.contract_upsert(before, t.contract_changes, AS_OF), CONTRACT_COLUMNS)


def run_summary_refresh(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    store = scratch_path(spark, "summaries")
    mt.refresh_summaries(t.contract, t.employee, store)
    return mt.refresh_summaries(t.contract, t.employee, store, REFRESHED_MANAGERS)


def run_sorted_table(spark: SparkSession, root: str) -> DataFrame:
    """All contracts numbered by signing time, for paging."""
    return sorted_table(load_tables(spark, root).contract, ["co_datesigned"])


def run_grouped_sums(spark: SparkSession, root: str) -> DataFrame:
    """Every numeric contract column summed by contract and renewal type."""
    return sx.sum_by_group(load_tables(spark, root).contract, ["co_contracttype", "co_renewaltype"])


CATALOG_TERMS = ("logistics", "services", "gear", "énergie")


def run_catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """Contracts, customers and parts whose title or name holds a search term."""
    t = load_tables(spark, root)
    return search.catalog_search({
        "contract": (t.contract, "co_contractid", ["co_title"]),
        "customer": (t.customer_master, "c_custkey", ["c_name"]),
        "part": (table_scan(spark, "part", root), "p_partkey", ["p_name"]),
    }, CATALOG_TERMS)


# -- SQL restatements ------------------------------------------------------------

_AS_OF = AS_OF.strftime("%Y-%m-%d %H:%M:%S")


def _lit_ts(value: dt.datetime) -> str:
    return "TIMESTAMP '" + value.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"


MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS missing_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) * 100.0 / nullif(count(*), 0) AS missing_pct FROM contract"
    for c in CONTRACT_COLUMNS
)

DUPLICATE_STATS_SQL = """
WITH t AS (SELECT count(*) AS total_rows FROM contract),
u AS (SELECT count(*) AS unique_rows FROM (SELECT DISTINCT * FROM contract))
SELECT total_rows, unique_rows, total_rows - unique_rows AS duplicate_rows,
       CASE WHEN total_rows > 0 THEN (total_rows - unique_rows) * 100.0 / total_rows ELSE 0.0 END
         AS duplicate_percentage
FROM t, u
"""

OUTLIERS_IQR_SQL = """
WITH v AS (SELECT CAST(co_amount AS DOUBLE) AS x FROM contract WHERE co_amount IS NOT NULL),
q AS (SELECT count(*) AS n, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.75) AS q75 FROM v),
b AS (SELECT n, q25, q75, q25 - 1.5 * (q75 - q25) AS lo, q75 + 1.5 * (q75 - q25) AS hi FROM q)
SELECT n AS total_values, q25, q75, lo AS lower_bound, hi AS upper_bound,
       (SELECT count(*) FROM v WHERE x < lo OR x > hi) AS outlier_count,
       CASE WHEN n > 0 THEN (SELECT count(*) FROM v WHERE x < lo OR x > hi) * 100.0 / n ELSE 0.0 END
         AS outlier_percentage
FROM b
"""

OUTLIERS_ZSCORE_SQL = """
WITH v AS (SELECT CAST(co_amount AS DOUBLE) AS x FROM contract WHERE co_amount IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std FROM v),
o AS (SELECT count(*) AS k FROM v, m WHERE m.std > 0 AND abs(v.x - m.mean) / m.std > 3)
SELECT n AS total_values, mean, std, k AS outlier_count,
       CASE WHEN n > 0 THEN k * 100.0 / n ELSE 0.0 END AS outlier_percentage
FROM m, o
"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null_count, count(*) - count({f.name}) AS null_count FROM customer_master"
    for f in CUSTOMER_MASTER.fields
)

COMPLETENESS_SQL = f"""
SELECT count(*) AS row_count, CAST({len(CONTRACT_COLUMNS)} AS INTEGER) AS column_count,
       CASE WHEN count(*) > 0
            THEN ({" + ".join(f"count({c})" for c in CONTRACT_COLUMNS)}) * 100.0 / (count(*) * {len(CONTRACT_COLUMNS)})
            ELSE 100.0 END AS completeness_pct
FROM contract
"""


def _outlier_count_sql(column: str) -> str:
    return f"""(SELECT count(*) FROM contract, (
        SELECT quantile_cont(CAST({column} AS DOUBLE), 0.25) AS a, quantile_cont(CAST({column} AS DOUBLE), 0.75) AS b
        FROM contract) q
      WHERE CAST({column} AS DOUBLE) < q.a - 1.5 * (q.b - q.a) OR CAST({column} AS DOUBLE) > q.b + 1.5 * (q.b - q.a))"""


_MEASURED = ["co_amount", "co_term"]

QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT count(*) AS total_rows,
                  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract)) AS duplicate_rows
           FROM contract),
m AS ({MISSING_VALUES_SQL}),
o AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, {_outlier_count_sql(c)} AS outlier_count" for c in _MEASURED)}),
t AS ({" UNION ALL ".join(f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type"
                          for f in CONTRACT.fields)})
SELECT m.column_name, t.data_type, m.missing_count, m.missing_pct, o.outlier_count, d.total_rows, d.duplicate_rows
FROM m JOIN t ON t.column_name = m.column_name LEFT JOIN o ON o.column_name = m.column_name, d
"""

VALIDATE_CONTRACTS_SQL = f"""
SELECT 'missing_id' AS rule, count(*) FILTER (WHERE co_contractid IS NULL) AS violation_count FROM contract
UNION ALL SELECT 'submitted_after_signed', count(*) FILTER (WHERE co_datesubmitted > co_datesigned) FROM contract
UNION ALL SELECT 'signed_in_future', count(*) FILTER (WHERE co_datesigned > TIMESTAMP '{_AS_OF}') FROM contract
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE co_amount < 0) FROM contract
UNION ALL SELECT 'bad_manager_prefix',
  count(*) FILTER (WHERE NOT starts_with(co_contractmanager, '{MANAGER_PREFIX}')) FROM contract
"""

KEY_AUDIT_SQL = """
SELECT 'null_contract_id' AS "check", CAST(NULL AS VARCHAR) AS key_value, count(*) AS row_count
FROM contract WHERE co_contractid IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_contract_id', co_contractid, count(*) FROM contract
WHERE co_contractid IS NOT NULL GROUP BY co_contractid HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_customer_key', c_custkey, count(*) FROM customer_master GROUP BY c_custkey HAVING count(*) > 1
UNION ALL
SELECT 'orphan_manager', co_contractmanager, count(*) FROM contract
WHERE co_contractmanager IS NOT NULL AND co_contractmanager NOT IN (SELECT e_empkey FROM employee WHERE e_empkey IS NOT NULL)
GROUP BY co_contractmanager
UNION ALL
SELECT 'orphan_customer', co_custkey, count(*) FROM contract
WHERE co_custkey IS NOT NULL AND co_custkey NOT IN (SELECT c_custkey FROM customer_master WHERE c_custkey IS NOT NULL)
GROUP BY co_custkey
"""

GROUPED_AGGREGATE_SQL = """
SELECT co_contracttype, co_renewaltype,
       CAST(coalesce(sum(co_amount), 0) AS DECIMAL(20,0)) AS sum_amount,
       CAST(sum(co_amount) AS DOUBLE) / nullif(count(co_amount), 0) AS mean_amount,
       min(co_amount) AS min_amount, max(co_amount) AS max_amount,
       count(co_amount) AS count_amount, count(*) AS size, count(DISTINCT co_amount) AS nunique,
       quantile_cont(CAST(co_amount AS DOUBLE), 0.5) AS median_amount,
       stddev_samp(CAST(co_amount AS DOUBLE)) AS std_amount, var_samp(CAST(co_amount AS DOUBLE)) AS var_amount
FROM contract WHERE co_contracttype IS NOT NULL AND co_renewaltype IS NOT NULL
GROUP BY co_contracttype, co_renewaltype
"""

COLUMN_REDUCE_SQL = """
SELECT CAST(coalesce(sum(co_amount), 0) AS DECIMAL(20,0)) AS sum_value,
       coalesce(CAST(sum(co_amount) AS DOUBLE) / nullif(count(co_amount), 0), 0.0) AS mean_value,
       coalesce(max(co_amount), 0) AS max_value, coalesce(min(co_amount), 0) AS min_value
FROM contract
"""

GENERIC_PIVOT_SQL = """
SELECT co_contracttype,
       CAST(coalesce(sum(co_amount) FILTER (WHERE co_renewaltype = 'Auto'), 0) AS DECIMAL(20,0)) AS "Auto",
       CAST(coalesce(sum(co_amount) FILTER (WHERE co_renewaltype = 'Manual'), 0) AS DECIMAL(20,0)) AS "Manual",
       CAST(coalesce(sum(co_amount) FILTER (WHERE co_renewaltype = 'Evergreen'), 0) AS DECIMAL(20,0)) AS "Evergreen",
       CAST(coalesce(sum(co_amount) FILTER (WHERE co_renewaltype = 'None'), 0) AS DECIMAL(20,0)) AS "None"
FROM contract WHERE co_contracttype IS NOT NULL AND co_renewaltype IS NOT NULL
GROUP BY co_contracttype
"""


def _preset_sql() -> str:
    from contractlens.operators.filters import date_preset_ranges
    parts = []
    for label, lo, hi in date_preset_ranges(AS_OF):
        parts.append(
            f"SELECT '{label}' AS preset, {_lit_ts(lo)} AS range_start, {_lit_ts(hi)} AS range_end, "
            f"count(*) AS contract_count, CAST(sum(co_amount) AS DECIMAL(20,0)) AS signed_value FROM contract "
            f"WHERE co_datesigned BETWEEN {_lit_ts(lo)} AND {_lit_ts(hi)}")
    return "\nUNION ALL\n".join(parts)


CONTRACTS_DATE_PRESET_SQL = _preset_sql()

CONTRACTS_SIGNED_BETWEEN_SQL = f"""
SELECT * FROM contract WHERE co_datesigned >= {_lit_ts(SIGNED_START)} AND co_datesigned <= {_lit_ts(SIGNED_END)}
"""

_WEEKDAYS = "(floor({d} / 7) * 5 + least((({d} % 7) + 7) % 7, 5))"
_DAYNO = "date_diff('day', DATE '1970-01-05', CAST({t} AS DATE))"

CALENDAR_COLUMNS_SQL = f"""
SELECT co_contractid, co_datesubmitted, co_datesigned,
       CAST(date_diff('day', CAST(co_datesubmitted AS DATE), CAST(co_datesigned AS DATE)) AS INTEGER) AS days_between,
       CAST(CASE WHEN co_datesubmitted IS NOT NULL AND co_datesigned IS NOT NULL THEN greatest(0,
         {_WEEKDAYS.format(d="(" + _DAYNO.format(t="co_datesigned") + " + 1)")}
         - {_WEEKDAYS.format(d=_DAYNO.format(t="co_datesubmitted"))}) END AS INTEGER) AS business_days
FROM contract
"""

_NUMBER = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"


def _parse_sql(column: str) -> str:
    cleaned = f"regexp_replace(trim({column}), '[$,]', '', 'g')"
    return f"CASE WHEN regexp_full_match({cleaned}, {_NUMBER}) THEN CAST({cleaned} AS DOUBLE) END"


CLEAN_COLUMNS_SQL = f"""
WITH t AS (SELECT country_name, capital, {_parse_sql("latitude")} AS latitude_num,
                  {_parse_sql("longitude")} AS longitude_num FROM country_coords)
SELECT *, CASE WHEN longitude_num = 0 THEN 0.0 ELSE latitude_num / longitude_num END AS lat_lon_ratio FROM t
"""


def _mask_sql(column: str, char: str = "*", visible: int = 4) -> str:
    return (f"CASE WHEN length({column}) <= {2 * visible} THEN repeat('{char}', length({column})) "
            f"ELSE substring({column}, 1, {visible}) || repeat('{char}', length({column}) - {2 * visible}) "
            f"|| substring({column}, length({column}) - {visible - 1}, {visible}) END")


MASK_COLUMNS_SQL = f"""
SELECT e_empkey, {_mask_sql("e_email")} AS masked_email, {_mask_sql("e_name")} AS masked_name FROM employee
"""

KEYWORD_SEARCH_SQL = f"""
WITH w AS (SELECT co_contractid, co_title,
                  list_distinct(list_filter(regexp_split_to_array(lower(co_title), '[^\\p{{L}}\\p{{N}}]+'),
                                            lambda x: x <> '')) AS words
           FROM contract WHERE co_title IS NOT NULL),
m AS (SELECT co_contractid, co_title,
             CAST(len(list_filter(words, lambda x: list_contains(
               list_distinct([{", ".join("lower('" + t + "')" for t in KEYWORDS)}]), x))) AS INTEGER) AS matched_terms
      FROM w)
SELECT * FROM m WHERE matched_terms > 0
"""

SCOPE_RECORDS_SQL = """
WITH md AS (SELECT record_id, deleted_at, tenant_id, record_owner,
                   CASE WHEN json_valid(metadata) THEN metadata END AS js
            FROM record_metadata WHERE table_name = 'contract')
SELECT c.co_contractid, c.co_contractmanager, c.co_amount, md.tenant_id, md.record_owner,
       json_extract_string(md.js, '$.source') AS meta_source,
       TRY_CAST(trim(json_extract_string(md.js, '$.priority')) AS INTEGER) AS meta_priority,
       json_extract_string(md.js, '$.region.code') AS meta_region_code
FROM contract c LEFT JOIN md ON md.record_id = c.co_contractid
WHERE md.deleted_at IS NULL
"""

CSV_EXPORT_SQL = """
SELECT c.co_contractid, c.co_contractmanager,
       coalesce(e.e_name, c.co_contractmanager) AS manager_name, c.co_status, c.co_amount
FROM contract c LEFT JOIN employee e ON e.e_empkey = c.co_contractmanager
WHERE c.co_amount > 0 AND c.co_contractmanager IS NOT NULL
"""

SQL_RUNNER_SQL = """
SELECT co_status, count(*) AS contracts, sum(co_amount) AS total_value
FROM contract WHERE co_amount > 0 AND co_datesigned >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY co_status
"""

CLUSTERED_CONTRACT_LAYOUT_SQL = "SELECT * FROM contract"

CONTRACT_INGEST_SQL = """
SELECT DISTINCT *, CAST(year(co_datesigned) AS INTEGER) AS signed_year FROM contract WHERE co_contractid IS NOT NULL
"""

_LATEST = """lt AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY co_contractid ORDER BY received_at DESC, change_seq DESC) AS rn
    FROM contract_changes WHERE co_contractid IS NOT NULL)
  WHERE rn = 1)"""

CONTRACT_UPSERT_SQL = f"""
WITH {_LATEST},
upd AS (
  SELECT c.co_contractid,
         {", ".join(f"CASE WHEN l.op = 'upsert' THEN l.{x} ELSE c.{x} END AS {x}" for x in CONTRACT_BUSINESS_COLUMNS)},
         c.created_at,
         CASE WHEN l.op = 'upsert' AND ({" OR ".join(f"c.{x} IS DISTINCT FROM l.{x}" for x in CONTRACT_BUSINESS_COLUMNS)})
              THEN TIMESTAMP '{_AS_OF}' ELSE c.updated_at END AS updated_at
  FROM contract c LEFT JOIN lt l ON c.co_contractid = l.co_contractid
  WHERE c.co_contractid IS NOT NULL AND (l.op IS NULL OR l.op <> 'delete')),
new AS (
  SELECT co_contractid, {", ".join(CONTRACT_BUSINESS_COLUMNS)},
         TIMESTAMP '{_AS_OF}' AS created_at, TIMESTAMP '{_AS_OF}' AS updated_at
  FROM lt WHERE op = 'upsert'
    AND co_contractid NOT IN (SELECT co_contractid FROM contract WHERE co_contractid IS NOT NULL))
SELECT * FROM upd UNION ALL SELECT * FROM new
UNION ALL SELECT * FROM contract WHERE co_contractid IS NULL
"""

SNAPSHOT_DIFF_SQL = f"""
WITH snap AS ({CONTRACT_UPSERT_SQL})
SELECT 'only_a' AS side, * FROM (SELECT * FROM contract EXCEPT ALL SELECT * FROM snap)
UNION ALL
SELECT 'only_b' AS side, * FROM (SELECT * FROM snap EXCEPT ALL SELECT * FROM contract)
"""

SUMMARY_REFRESH_SQL = """
SELECT co_contractmanager, co_status, count(*) AS contract_count,
       CAST(sum(co_amount) AS DECIMAL(20,0)) AS total_value
FROM contract WHERE co_amount > 0 GROUP BY co_contractmanager, co_status
"""

SORTED_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY co_datesigned NULLS LAST, {", ".join(
    f"{c} NULLS LAST" for c in CONTRACT_COLUMNS if c != "co_datesigned")}) AS position, * FROM contract"""

GROUPED_SUMS_SQL = """
SELECT co_contracttype, co_renewaltype, CAST(coalesce(sum(co_amount), 0) AS DECIMAL(20,0)) AS co_amount,
       CAST(coalesce(sum(co_term), 0) AS BIGINT) AS co_term
FROM contract WHERE co_contracttype IS NOT NULL AND co_renewaltype IS NOT NULL GROUP BY 1, 2"""

CATALOG_SEARCH_SQL = f"""
WITH texts AS (
  SELECT 'contract' AS source, co_contractid AS record_id, co_title AS text FROM contract
  UNION ALL SELECT 'customer', c_custkey, c_name FROM customer_master
  UNION ALL SELECT 'part', CAST(p_partkey AS VARCHAR), p_name FROM part),
found AS (
  SELECT source, record_id, CAST(len(list_intersect(
    list_transform(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}]+'), lambda w: lower(w)),
    {list(CATALOG_TERMS)})) AS INTEGER) AS matched_terms FROM texts WHERE text IS NOT NULL)
SELECT * FROM found WHERE matched_terms > 0"""
