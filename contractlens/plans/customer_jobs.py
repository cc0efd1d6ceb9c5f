"""Customer analysis jobs: value per customer name and signing year, and its derivations.

Each ``run_*`` function reads the snapshot under ``root`` and returns a lazy
DataFrame; the ``*_SQL`` constants restate the results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import customers as cu
from contractlens.operators import reshape, search, trends
from contractlens.operators.filters import drop_zero_groups, lookback_cutoff
from contractlens.plans.defaults import AS_OF
from contractlens.plans.figures import cells_sql, columns_sql, customer_figures, write_figures
from contractlens.plans.reports import customer_report
from contractlens.session import scratch_path
from contractlens.sources.tables import load_tables

SEARCH_TERM = "venor"


def customer_values(spark: SparkSession, root: str) -> DataFrame:
    """Customer-name x year values with default parameters (all names, all years)."""
    t = load_tables(spark, root)
    return cu.customer_year_value(t.contract, t.customer_master)


def run_customer_year_value(spark: SparkSession, root: str) -> DataFrame:
    return customer_values(spark, root)


def run_active_customers(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return cu.active_customers(t.contract, t.customer_master)


def run_customer_name_map(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return cu.customer_name_map(t.contract, t.customer_master)


def run_nonzero_customer_years(spark: SparkSession, root: str) -> DataFrame:
    return drop_zero_groups(customer_values(spark, root), "c_name", "contract_year", "total_contract_value")


def run_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return cu.top_customers(customer_values(spark, root), 20)


def run_customer_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reshape.customer_year_pivot(customer_values(spark, root))


def run_annual_performance(spark: SparkSession, root: str) -> DataFrame:
    return cu.annual_performance(customer_values(spark, root))


def run_customer_performance(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_performance(customer_values(spark, root))


def run_customer_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_lifecycle(customer_values(spark, root))


def run_lifecycle_segments(spark: SparkSession, root: str) -> DataFrame:
    return cu.lifecycle_segments(cu.customer_lifecycle(customer_values(spark, root)))


def run_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_summary(customer_values(spark, root))


def run_yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.yearly_growth(customer_values(spark, root))


def run_trend_summary(spark: SparkSession, root: str) -> DataFrame:
    return trends.trend_summary(trends.yearly_growth(customer_values(spark, root)))


def run_customer_change(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_change(customer_values(spark, root))


def run_customer_movers(spark: SparkSession, root: str) -> DataFrame:
    return trends.customer_movers(trends.customer_change(customer_values(spark, root)), 10)


def run_customer_year_lookback(spark: SparkSession, root: str) -> DataFrame:
    """Customer-year values under the original look-back rule: ten years back from the reporting date."""
    t = load_tables(spark, root)
    return cu.customer_year_value(t.contract, t.customer_master, as_of=AS_OF, year_mode="lookback")


def run_customer_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all outputs of the customer report and return its values per name and year."""
    t = load_tables(spark, root)
    return customer_report(t.contract, t.customer_master).write(scratch_path(spark, "customer_report"))["values"]


def run_customer_report_outputs(spark: SparkSession, root: str) -> DataFrame:
    """All figures of the customer report in one long table."""
    t = load_tables(spark, root)
    report = customer_report(t.contract, t.customer_master)
    return write_figures(report, customer_figures, scratch_path(spark, "customer_figures"))


def run_name_search(spark: SparkSession, root: str) -> DataFrame:
    return search.name_search(load_tables(spark, root).customer_master, SEARCH_TERM)


CY = """cy AS (
  SELECT cm.c_name, CAST(year(c.co_datesigned) AS INTEGER) AS contract_year,
         CAST(sum(c.co_amount) AS DECIMAL(20,0)) AS total_contract_value
  FROM contract c JOIN customer_master cm ON c.co_custkey = cm.c_custkey
  WHERE c.co_datesigned IS NOT NULL
  GROUP BY cm.c_name, year(c.co_datesigned))"""

CUSTOMER_YEAR_VALUE_SQL = f"WITH {CY} SELECT * FROM cy"

CUSTOMER_YEAR_LOOKBACK_SQL = f"""
WITH {CY.replace("WHERE c.co_datesigned IS NOT NULL",
                 "WHERE c.co_datesigned >= TIMESTAMP '" + lookback_cutoff(AS_OF, 10).strftime("%Y-%m-%d %H:%M:%S") + "'")}
SELECT * FROM cy
"""

CUSTOMER_REPORT_SQL = CUSTOMER_YEAR_VALUE_SQL

_ACTIVE = """named AS (
  SELECT c_custkey, c_name FROM customer_master
  WHERE c_name <> '' AND c_custkey IN (SELECT co_custkey FROM contract WHERE co_amount > 0))"""

ACTIVE_CUSTOMERS_SQL = f"""
WITH {_ACTIVE}
SELECT c_name, CAST(row_number() OVER (ORDER BY c_name) AS INTEGER) AS position
FROM (SELECT DISTINCT c_name FROM named)
"""

CUSTOMER_NAME_MAP_SQL = f"""
WITH {_ACTIVE}
SELECT c_custkey, c_name, CAST(row_number() OVER (ORDER BY c_name, c_custkey) AS INTEGER) AS position
FROM (SELECT DISTINCT c_custkey, c_name FROM named)
"""

NONZERO_CUSTOMER_YEARS_SQL = f"""
WITH {CY},
f AS (SELECT c_name, contract_year, coalesce(total_contract_value, 0) AS v FROM cy),
n AS (SELECT c_name FROM f GROUP BY c_name HAVING bool_or(v <> 0)),
k AS (SELECT * FROM f WHERE c_name IN (SELECT c_name FROM n)),
y AS (SELECT contract_year FROM k GROUP BY contract_year HAVING bool_or(v <> 0))
SELECT c_name, contract_year, CAST(v AS DECIMAL(20,0)) AS total_contract_value
FROM k WHERE contract_year IN (SELECT contract_year FROM y)
"""

TOP_CUSTOMERS_SQL = f"""
WITH {CY},
t AS (SELECT c_name, coalesce(sum(total_contract_value), 0) AS customer_total FROM cy GROUP BY c_name),
r AS (SELECT c_name, customer_total,
             row_number() OVER (ORDER BY customer_total DESC, c_name) AS customer_rank FROM t)
SELECT CAST(r.customer_rank AS INTEGER) AS customer_rank, cy.c_name, cy.contract_year,
       cy.total_contract_value, CAST(r.customer_total AS DECIMAL(30,0)) AS customer_total
FROM cy JOIN r ON cy.c_name = r.c_name WHERE r.customer_rank <= 20
"""

CUSTOMER_YEAR_PIVOT_SQL = f"""
WITH {CY},
n AS (SELECT DISTINCT c_name FROM cy), y AS (SELECT DISTINCT contract_year FROM cy)
SELECT n.c_name, y.contract_year,
       CAST(coalesce(cy.total_contract_value, 0) AS DECIMAL(20,0)) AS total_contract_value
FROM n CROSS JOIN y LEFT JOIN cy ON cy.c_name = n.c_name AND cy.contract_year = y.contract_year
"""

ANNUAL_PERFORMANCE_SQL = f"""
WITH {CY}
SELECT contract_year,
       CAST(coalesce(sum(total_contract_value), 0) AS DECIMAL(30,0)) AS total_value,
       round_even(CAST(sum(total_contract_value) AS DOUBLE) / nullif(count(total_contract_value), 0), 2)
         AS avg_value,
       count(total_contract_value) AS row_count,
       count(DISTINCT c_name) AS unique_customers
FROM cy GROUP BY contract_year
"""

CUSTOMER_PERFORMANCE_SQL = f"""
WITH {CY}
SELECT c_name,
       CAST(coalesce(sum(total_contract_value), 0) AS DECIMAL(30,0)) AS total_value,
       round_even(CAST(sum(total_contract_value) AS DOUBLE) / nullif(count(total_contract_value), 0), 2)
         AS avg_value,
       count(total_contract_value) AS row_count,
       min(contract_year) AS first_year, max(contract_year) AS last_year,
       CAST(max(contract_year) - min(contract_year) + 1 AS INTEGER) AS years_span
FROM cy GROUP BY c_name
"""

_LIFECYCLE = """lc AS (
  SELECT c_name, count(DISTINCT contract_year) AS years_active,
         CAST(coalesce(sum(total_contract_value), 0) AS DECIMAL(30,0)) AS total_value,
         min(contract_year) AS first_year, max(contract_year) AS last_year
  FROM cy GROUP BY c_name)"""

CUSTOMER_LIFECYCLE_SQL = f"""
WITH {CY}, {_LIFECYCLE}
SELECT c_name, years_active, total_value,
       CAST(total_value AS DOUBLE) / years_active AS avg_annual_value, first_year, last_year
FROM lc
"""

LIFECYCLE_SEGMENTS_SQL = f"""
WITH {CY}, {_LIFECYCLE},
s AS (SELECT CASE WHEN years_active = 1 THEN 'New (1 year)'
                  WHEN years_active BETWEEN 2 AND 3 THEN 'Growing (2-3 years)'
                  WHEN years_active BETWEEN 4 AND 6 THEN 'Established (4-6 years)'
                  ELSE 'Long-term (7+ years)' END AS segment, total_value FROM lc)
SELECT segment, CAST(sum(total_value) AS DECIMAL(30,0)) AS total_value,
       round_even(CAST(sum(total_value) AS DOUBLE) / count(total_value), 0) AS avg_value,
       count(*) AS customer_count
FROM s GROUP BY segment
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH {CY},
pn AS (SELECT c_name, coalesce(sum(total_contract_value), 0) AS t, count(DISTINCT contract_year) AS yrs
       FROM cy GROUP BY c_name),
top AS (SELECT c_name, t FROM pn ORDER BY t DESC, c_name LIMIT 1)
SELECT count(*) AS row_count, CAST(sum(total_contract_value) AS DECIMAL(30,0)) AS total_value,
       CAST(sum(total_contract_value) AS DOUBLE) / nullif(count(total_contract_value), 0) AS avg_value,
       quantile_cont(CAST(total_contract_value AS DOUBLE), 0.5) AS median_value,
       quantile_cont(CAST(total_contract_value AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST(total_contract_value AS DOUBLE), 0.75) AS q75,
       (SELECT count(*) FROM pn) AS unique_customers,
       count(DISTINCT contract_year) AS unique_years,
       (SELECT c_name FROM top) AS top_customer,
       CAST((SELECT t FROM top) AS DECIMAL(30,0)) AS top_customer_value,
       (SELECT avg(CAST(yrs AS DOUBLE)) FROM pn) AS avg_customer_longevity
FROM cy
"""

_GROWTH = """g AS (
  SELECT contract_year, CAST(sum(coalesce(total_contract_value, 0)) AS DECIMAL(30,0)) AS total_value
  FROM cy GROUP BY contract_year),
gg AS (
  SELECT contract_year, total_value,
         CASE WHEN lag(total_value) OVER (ORDER BY contract_year) <> 0
              THEN (CAST(total_value AS DOUBLE)
                    / CAST(lag(total_value) OVER (ORDER BY contract_year) AS DOUBLE) - 1.0) * 100.0
         END AS growth_pct
  FROM g)"""

YEARLY_GROWTH_SQL = f"WITH {CY}, {_GROWTH} SELECT * FROM gg"

TREND_SUMMARY_SQL = f"""
WITH {CY}, {_GROWTH},
a AS (SELECT count(*) AS n, CAST(arg_min(total_value, contract_year) AS DOUBLE) AS f,
             CAST(arg_max(total_value, contract_year) AS DOUBLE) AS l,
             min(contract_year) AS y0, max(contract_year) AS y1, avg(growth_pct) AS avg_growth,
             arg_max(contract_year, (total_value, -contract_year)) AS best_year,
             arg_min(contract_year, (total_value, contract_year)) AS worst_year
      FROM gg)
SELECT n AS years_observed,
       CASE WHEN n = 1 THEN 0.0 WHEN f <> 0 AND l / f >= 0
            THEN (pow(l / f, 1.0 / (n - 1)) - 1.0) * 100.0 END AS cagr,
       CASE WHEN n = 1 THEN 0.0 WHEN f <> 0 AND l / f >= 0 AND y1 > y0
            THEN (pow(l / f, 1.0 / (y1 - y0)) - 1.0) * 100.0 END AS cagr_calendar,
       avg_growth, best_year, worst_year
FROM a WHERE n > 0
"""

_CHANGE = """ch AS (
  SELECT c_name, min(contract_year) AS first_year, max(contract_year) AS last_year,
         CAST(arg_max(coalesce(total_contract_value, 0), contract_year)
              - arg_min(coalesce(total_contract_value, 0), contract_year) AS DECIMAL(21,0)) AS change
  FROM cy GROUP BY c_name HAVING count(DISTINCT contract_year) >= 2)"""

CUSTOMER_CHANGE_SQL = f"WITH {CY}, {_CHANGE} SELECT * FROM ch"

CUSTOMER_MOVERS_SQL = f"""
WITH {CY}, {_CHANGE},
up AS (SELECT 'growing' AS direction, row_number() OVER (ORDER BY change DESC, c_name) AS rank,
              c_name, change AS amount FROM ch WHERE change > 0),
dn AS (SELECT 'declining' AS direction, row_number() OVER (ORDER BY change ASC, c_name) AS rank,
              c_name, -change AS amount FROM ch WHERE change < 0)
SELECT direction, CAST(rank AS INTEGER) AS rank, c_name, CAST(amount AS DECIMAL(21,0)) AS amount
FROM (SELECT * FROM up WHERE rank <= 10 UNION ALL SELECT * FROM dn WHERE rank <= 10)
"""

NAME_SEARCH_SQL = f"""
WITH n AS (SELECT DISTINCT c_name FROM customer_master WHERE c_name <> ''),
m AS (SELECT c_name, CASE WHEN lower(c_name) = '{SEARCH_TERM}' THEN 0
                          WHEN starts_with(lower(c_name), '{SEARCH_TERM}') THEN 1 ELSE 2 END AS match_rank
      FROM n WHERE contains(lower(c_name), '{SEARCH_TERM}'))
SELECT c_name, CAST(match_rank AS INTEGER) AS match_rank,
       CAST(row_number() OVER (ORDER BY match_rank, c_name) AS INTEGER) AS position
FROM m
"""

_TOP_MATRIX = f"""
WITH {CY},
f AS (SELECT c_name, contract_year, coalesce(total_contract_value, 0) AS v FROM cy),
k AS (SELECT * FROM f WHERE c_name IN (SELECT c_name FROM f WHERE v <> 0)),
y AS (SELECT DISTINCT contract_year FROM k WHERE v <> 0),
n AS (SELECT c_name FROM k GROUP BY c_name ORDER BY sum(v) DESC, c_name LIMIT 20)
SELECT n.c_name, y.contract_year, coalesce(k.v, 0) AS v
FROM n CROSS JOIN y LEFT JOIN k ON k.c_name = n.c_name AND k.contract_year = y.contract_year
"""

CUSTOMER_REPORT_OUTPUTS_SQL = "\nUNION ALL\n".join([
    cells_sql("matrix", _TOP_MATRIX, "c_name", "contract_year", "v"),
    columns_sql("trend", YEARLY_GROWTH_SQL, "total_value growth_pct", "contract_year"),
    columns_sql("trend", TREND_SUMMARY_SQL, "years_observed cagr cagr_calendar avg_growth best_year worst_year"),
    cells_sql("movers", CUSTOMER_MOVERS_SQL, "c_name", "direction", "amount"),
    columns_sql("segments", LIFECYCLE_SEGMENTS_SQL, "total_value avg_value customer_count", "segment"),
    columns_sql("summary", CUSTOMER_SUMMARY_SQL,
                "row_count total_value avg_value median_value q25 q75 unique_customers unique_years avg_customer_longevity"),
    columns_sql("summary", CUSTOMER_SUMMARY_SQL, "top_customer_value", "coalesce(top_customer, '')"),
])
