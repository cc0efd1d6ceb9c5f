"""Status analysis jobs over a portfolio snapshot.

Each ``run_*`` function takes a session and the folder holding the snapshot's
tables and returns a lazy DataFrame.  The ``*_SQL`` constants state the same
results in plain SQL over the raw tables; the test suite runs them in DuckDB
and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import status as st
from contractlens.operators.reshape import status_matrix_wide, status_pivot
from contractlens.plans.figures import cells_sql, columns_sql, status_figures, write_figures
from contractlens.plans.reports import status_report
from contractlens.session import scratch_path
from contractlens.sources.tables import load_tables

# Parameters the jobs use when run without arguments.
FUNNEL_LO, FUNNEL_HI = 1_000, 500_000
FUNNEL_STATUSES = ["Approved", "Pending Review", "Draft"]
RANGE_LO, RANGE_HI = "Contract_Manager#000000001", "Contract_Manager#000000500"
RANGE_STATUSES = None


def run_landing_status_totals(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return st.landing_status_totals(t.contract, t.employee, 20)


def run_top_managers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return st.top_managers(t.contract, t.employee, 20)


def run_top_managers_named(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return st.top_managers_named(t.contract, t.employee, 20)


def run_contract_records(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return st.contract_records(t.contract, t.employee, None)


def run_contract_summary(spark: SparkSession, root: str) -> DataFrame:
    return st.contract_summary(load_tables(spark, root).contract)


def run_manager_status_totals(spark: SparkSession, root: str) -> DataFrame:
    return st.manager_status_totals(load_tables(spark, root).contract)


def run_amount_buckets(spark: SparkSession, root: str) -> DataFrame:
    return st.amount_buckets(load_tables(spark, root).contract)


def run_amount_profile(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    # The employee join only adds names, which the profile does not read.
    return st.amount_profile(st.status_records(t.contract, t.employee, None))


def run_distinct_statuses(spark: SparkSession, root: str) -> DataFrame:
    return st.distinct_statuses(load_tables(spark, root).contract)


def run_status_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return st.status_summary(st.status_records(t.contract, t.employee, None))


def run_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    records = st.status_records(t.contract, t.employee, None)
    return st.filter_funnel(records, FUNNEL_LO, FUNNEL_HI, FUNNEL_STATUSES)


def run_status_pivot(spark: SparkSession, root: str) -> DataFrame:
    return status_pivot(st.manager_status_totals(load_tables(spark, root).contract))


def run_status_matrix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Contract value per manager with one column per status, as a dashboard shows it."""
    return status_matrix_wide(st.manager_status_totals(load_tables(spark, root).contract))


def run_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return st.status_distribution(st.manager_status_totals(load_tables(spark, root).contract))


def run_manager_performance(spark: SparkSession, root: str) -> DataFrame:
    return st.manager_performance(st.manager_status_totals(load_tables(spark, root).contract), 15)


def run_amount_preset_contracts(spark: SparkSession, root: str) -> DataFrame:
    return st.amount_presets(load_tables(spark, root).contract)


def run_manager_range_totals(spark: SparkSession, root: str) -> DataFrame:
    return st.manager_range_totals(load_tables(spark, root).contract, RANGE_LO, RANGE_HI, RANGE_STATUSES)


def run_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all outputs of the status report and return its totals per manager and status."""
    t = load_tables(spark, root)
    return status_report(t.contract, t.employee).write(scratch_path(spark, "status_report"))["totals"]


def run_status_report_outputs(spark: SparkSession, root: str) -> DataFrame:
    """All figures of the status report in one long table."""
    t = load_tables(spark, root)
    return write_figures(status_report(t.contract, t.employee), status_figures, scratch_path(spark, "status_figures"))


_POSITIVE = "pos AS (SELECT * FROM contract WHERE co_amount > 0)"

_ACTIVITY = f"""{_POSITIVE},
per_manager AS (
  SELECT co_contractmanager, count(*) AS contract_count, sum(co_amount) AS total_value
  FROM pos WHERE co_contractmanager IN (SELECT e_empkey FROM employee)
  GROUP BY co_contractmanager),
ranked AS (
  SELECT row_number() OVER (ORDER BY 3000000 * contract_count + 7 * total_value DESC,
                                     co_contractmanager) AS rank, *
  FROM per_manager)"""

TOP_MANAGERS_SQL = f"""
WITH {_ACTIVITY}
SELECT CAST(rank AS INTEGER) AS rank, co_contractmanager, contract_count,
       CAST(total_value AS DECIMAL(20,0)) AS total_value,
       0.3 * contract_count + 0.7 * CAST(total_value AS DOUBLE) / 1000000 AS activity_score
FROM ranked WHERE rank <= 20
"""

TOP_MANAGERS_NAMED_SQL = f"""
WITH {_ACTIVITY}
SELECT CAST(rank AS INTEGER) AS rank, r.co_contractmanager,
       coalesce(e.e_name, r.co_contractmanager) AS manager_name, contract_count,
       CAST(total_value AS DECIMAL(20,0)) AS total_value,
       0.3 * contract_count + 0.7 * CAST(total_value AS DOUBLE) / 1000000 AS activity_score
FROM ranked r LEFT JOIN employee e ON e.e_empkey = r.co_contractmanager
WHERE rank <= 20
"""

LANDING_STATUS_TOTALS_SQL = f"""
WITH {_ACTIVITY}
SELECT co_contractmanager, co_status, CAST(sum(co_amount) AS DECIMAL(20,0)) AS total_value
FROM pos
WHERE co_status IS NOT NULL
  AND co_contractmanager IN (SELECT co_contractmanager FROM ranked WHERE rank <= 20)
GROUP BY co_contractmanager, co_status
"""

CONTRACT_RECORDS_SQL = """
SELECT c.co_contractid, c.co_contractmanager,
       coalesce(e.e_name, c.co_contractmanager) AS manager_name, c.co_status, c.co_amount
FROM contract c LEFT JOIN employee e ON e.e_empkey = c.co_contractmanager
WHERE c.co_amount > 0 AND c.co_contractmanager IS NOT NULL
"""

CONTRACT_SUMMARY_SQL = """
SELECT count(*) AS total_contracts, CAST(sum(co_amount) AS DECIMAL(20,0)) AS total_value,
       CAST(sum(co_amount) AS DOUBLE) / nullif(count(*), 0) AS avg_value,
       min(co_amount) AS min_value, max(co_amount) AS max_value,
       count(DISTINCT co_contractmanager) AS total_managers,
       count(DISTINCT co_status) AS total_statuses
FROM contract WHERE co_amount > 0
"""

MANAGER_STATUS_TOTALS_SQL = """
SELECT co_contractmanager, co_status, count(*) AS contract_count,
       CAST(sum(co_amount) AS DECIMAL(20,0)) AS total_value
FROM contract
WHERE co_amount > 0 AND co_contractmanager IS NOT NULL AND co_status IS NOT NULL
GROUP BY co_contractmanager, co_status
"""

AMOUNT_BUCKETS_SQL = """
SELECT count(*) AS total_records, min(co_amount) AS min_amount, max(co_amount) AS max_amount,
       CAST(sum(co_amount) AS DOUBLE) / nullif(count(co_amount), 0) AS avg_amount,
       count(*) FILTER (WHERE co_amount <= 150000) AS under_150k,
       count(*) FILTER (WHERE co_amount BETWEEN 0 AND 50000) AS under_50k,
       count(*) FILTER (WHERE co_amount BETWEEN 50001 AND 150000) AS between_50k_150k,
       count(*) FILTER (WHERE co_amount > 150000) AS over_150k
FROM contract WHERE co_amount > 0
"""

AMOUNT_PROFILE_SQL = """
WITH rec AS (SELECT co_amount FROM contract WHERE co_amount > 0 AND co_contractmanager IS NOT NULL)
SELECT count(co_amount) AS count,
       CAST(sum(co_amount) AS DOUBLE) / nullif(count(co_amount), 0) AS mean,
       stddev_samp(CAST(co_amount AS DOUBLE)) AS std,
       CAST(min(co_amount) AS DOUBLE) AS min,
       quantile_cont(CAST(co_amount AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(co_amount AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(co_amount AS DOUBLE), 0.75) AS p75,
       CAST(max(co_amount) AS DOUBLE) AS max,
       count(*) FILTER (WHERE co_amount < 50000) AS under_50k,
       count(*) FILTER (WHERE co_amount BETWEEN 50000 AND 150000) AS from_50k_to_150k,
       count(*) FILTER (WHERE co_amount > 150000) AS over_150k
FROM rec
"""

DISTINCT_STATUSES_SQL = """
SELECT co_status, CAST(row_number() OVER (ORDER BY co_status ASC NULLS FIRST) AS INTEGER) AS position
FROM (SELECT DISTINCT co_status FROM contract)
"""

STATUS_SUMMARY_SQL = """
WITH rec AS (SELECT * FROM contract WHERE co_amount > 0 AND co_contractmanager IS NOT NULL),
tm AS (SELECT co_contractmanager AS id, sum(co_amount) AS v FROM rec GROUP BY 1
       ORDER BY v DESC, id LIMIT 1),
cs AS (SELECT co_status AS s FROM rec WHERE co_status IS NOT NULL GROUP BY 1
       ORDER BY count(*) DESC, s LIMIT 1)
SELECT count(*) AS total_contracts, CAST(sum(co_amount) AS DECIMAL(20,0)) AS total_value,
       CAST(sum(co_amount) AS DOUBLE) / nullif(count(*), 0) AS avg_value,
       max(co_amount) AS max_value, min(co_amount) AS min_value,
       count(DISTINCT co_contractmanager) AS unique_managers,
       count(DISTINCT co_status) AS unique_statuses,
       (SELECT id FROM tm) AS top_manager,
       CAST((SELECT v FROM tm) AS DECIMAL(20,0)) AS top_manager_value,
       coalesce((SELECT s FROM cs), 'N/A') AS most_common_status
FROM rec
"""

FILTER_FUNNEL_SQL = f"""
WITH rec AS (SELECT * FROM contract WHERE co_amount > 0 AND co_contractmanager IS NOT NULL),
amt AS (SELECT * FROM rec WHERE co_amount BETWEEN {FUNNEL_LO} AND {FUNNEL_HI}),
fin AS (SELECT * FROM amt WHERE co_status IN ({", ".join(repr(s) for s in FUNNEL_STATUSES)}))
SELECT (SELECT count(*) FROM rec) AS raw_count,
       (SELECT count(*) FROM amt) AS after_amount_count,
       (SELECT count(*) FROM fin) AS after_status_count,
       (SELECT count(*) FROM (SELECT DISTINCT co_contractmanager, co_status FROM fin)) AS group_count,
       (SELECT coalesce(list(DISTINCT co_status ORDER BY co_status)
                        FILTER (WHERE co_status IS NOT NULL), []) FROM amt) AS available_statuses
"""

_TOTALS = """totals AS (
  SELECT co_contractmanager, co_status, sum(co_amount) AS total_value
  FROM contract
  WHERE co_amount > 0 AND co_contractmanager IS NOT NULL AND co_status IS NOT NULL
  GROUP BY co_contractmanager, co_status)"""

STATUS_PIVOT_SQL = f"""
WITH {_TOTALS},
m AS (SELECT DISTINCT co_contractmanager FROM totals),
s AS (SELECT DISTINCT co_status FROM totals)
SELECT m.co_contractmanager, s.co_status,
       CAST(coalesce(t.total_value, 0) AS DECIMAL(20,0)) AS total_value
FROM m CROSS JOIN s
LEFT JOIN totals t ON t.co_contractmanager = m.co_contractmanager AND t.co_status = s.co_status
"""

STATUS_DISTRIBUTION_SQL = f"""
WITH {_TOTALS},
g AS (SELECT sum(total_value) AS grand FROM totals)
SELECT co_status, CAST(sum(total_value) AS DECIMAL(20,0)) AS total_value,
       CASE WHEN (SELECT grand FROM g) > 0
            THEN CAST(sum(total_value) AS DOUBLE) * 100.0 / CAST((SELECT grand FROM g) AS DOUBLE)
            ELSE 0.0 END AS percentage,
       count(*) FILTER (WHERE total_value > 0) AS manager_count
FROM totals GROUP BY co_status
"""

MANAGER_PERFORMANCE_SQL = f"""
WITH {_TOTALS},
pm AS (SELECT co_contractmanager, sum(total_value) AS total_value,
              arg_min(co_status, (-total_value, co_status)) AS top_status,
              max(total_value) AS top_status_value,
              count(*) FILTER (WHERE total_value > 0) AS status_count
       FROM totals GROUP BY co_contractmanager)
SELECT CAST(row_number() OVER (ORDER BY total_value DESC, co_contractmanager) AS INTEGER) AS rank,
       co_contractmanager, CAST(total_value AS DECIMAL(20,0)) AS total_value, top_status,
       CAST(top_status_value AS DECIMAL(20,0)) AS top_status_value, status_count
FROM pm ORDER BY total_value DESC, co_contractmanager LIMIT 15
"""

AMOUNT_PRESET_CONTRACTS_SQL = """
WITH st AS (SELECT CAST(min(co_amount) AS DOUBLE) AS mn, CAST(max(co_amount) AS DOUBLE) AS mx,
                   CAST(sum(co_amount) AS DOUBLE) / count(*) AS av
            FROM contract WHERE co_amount > 0),
b AS (SELECT greatest(0, CAST(trunc(mn) AS BIGINT)) AS lo, CAST(trunc(mx * 1.1) AS BIGINT) AS hi,
             CAST(trunc(av * 0.5) AS BIGINT) AS half, CAST(trunc(av * 1.5) AS BIGINT) AS one_half,
             CAST(trunc(av * 2.0) AS BIGINT) AS dbl FROM st),
p AS (SELECT 'low' AS preset, lo AS lower_bound, least(half, hi) AS upper_bound FROM b
      UNION ALL SELECT 'medium', half, least(one_half, hi) FROM b
      UNION ALL SELECT 'high', dbl, hi FROM b
      UNION ALL SELECT 'all', lo, hi FROM b)
SELECT p.preset, p.lower_bound, p.upper_bound,
       (SELECT count(*) FROM contract c WHERE c.co_amount > 0
          AND c.co_amount BETWEEN p.lower_bound AND p.upper_bound) AS contract_count
FROM p
"""

MANAGER_RANGE_TOTALS_SQL = f"""
SELECT co_contractmanager, co_status, CAST(sum(co_amount) AS DECIMAL(20,0)) AS total_value
FROM contract
WHERE co_contractmanager BETWEEN '{RANGE_LO}' AND '{RANGE_HI}'
GROUP BY co_contractmanager, co_status
"""

STATUS_REPORT_SQL = f"""
WITH {_ACTIVITY},
rec AS (SELECT * FROM pos WHERE co_contractmanager IN (SELECT co_contractmanager FROM ranked WHERE rank <= 20))
SELECT r.co_contractmanager, coalesce(e.e_name, r.co_contractmanager) AS manager_name, r.co_status,
       count(*) AS contract_count, CAST(sum(r.co_amount) AS DECIMAL(20,0)) AS total_value
FROM rec r LEFT JOIN employee e ON e.e_empkey = r.co_contractmanager
WHERE r.co_status IS NOT NULL
GROUP BY r.co_contractmanager, e.e_name, r.co_status
"""


def _of_top_managers(sql: str) -> str:
    """The same query over the contracts of the most active managers alone."""
    chosen = f"SELECT * FROM contract WHERE co_contractmanager IN (SELECT co_contractmanager FROM ({TOP_MANAGERS_SQL}))"
    return sql.replace("FROM contract", f"FROM ({chosen}) contract")


_RANKING, _SUMMARY = _of_top_managers(MANAGER_PERFORMANCE_SQL), _of_top_managers(STATUS_SUMMARY_SQL)
_COUNTS = f"""
SELECT total_contracts AS raw_count, total_contracts AS after_amount_count, total_contracts AS after_status_count,
       (SELECT count(*) FROM ({STATUS_REPORT_SQL})) AS group_count FROM ({_SUMMARY})"""

STATUS_REPORT_OUTPUTS_SQL = "\nUNION ALL\n".join([
    cells_sql("matrix", _of_top_managers(STATUS_PIVOT_SQL), "co_contractmanager", "co_status", "total_value"),
    columns_sql("shares", _of_top_managers(STATUS_DISTRIBUTION_SQL), "total_value percentage manager_count", "co_status"),
    columns_sql("ranking", _RANKING, "rank total_value top_status_value status_count", "co_contractmanager"),
    cells_sql("top_status", _RANKING, "co_contractmanager", "top_status", "top_status_value"),
    columns_sql("summary", _SUMMARY, "total_contracts total_value avg_value max_value min_value unique_managers unique_statuses"),
    columns_sql("summary", _SUMMARY, "top_manager_value", "top_manager"),
    columns_sql("funnel", _COUNTS, "raw_count after_amount_count after_status_count group_count"),
])
