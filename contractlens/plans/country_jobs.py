"""Country analysis jobs: value per customer country and signing year, regions, growth and map points.

Each ``run_*`` function reads the snapshot under ``root`` and returns a lazy
DataFrame; the ``*_SQL`` constants restate the results over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contractlens.operators import geography as geo
from contractlens.operators import reshape, trends
from contractlens.plans.figures import cells_sql, columns_sql, country_figures, write_figures
from contractlens.plans.reports import Report, country_report
from contractlens.session import scratch_path
from contractlens.sources.tables import load_tables


def country_values(spark: SparkSession, root: str) -> DataFrame:
    """Country x year values with default parameters (all customers, all years)."""
    t = load_tables(spark, root)
    return geo.country_year_value(t.contract, t.customer_master, t.country)


def run_country_year_value(spark: SparkSession, root: str) -> DataFrame:
    return country_values(spark, root)


def run_country_totals(spark: SparkSession, root: str) -> DataFrame:
    return geo.country_totals(country_values(spark, root))


def run_top_countries(spark: SparkSession, root: str) -> DataFrame:
    return geo.top_countries(country_values(spark, root), 15)


def run_region_totals(spark: SparkSession, root: str) -> DataFrame:
    return geo.region_totals(country_values(spark, root), load_tables(spark, root).region_lookup)


def run_region_year_value(spark: SparkSession, root: str) -> DataFrame:
    return geo.region_year_value(country_values(spark, root), load_tables(spark, root).region_lookup)


def run_region_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    regions = geo.region_year_value(country_values(spark, root), load_tables(spark, root).region_lookup)
    return reshape.region_year_pivot(regions)


def run_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return geo.country_summary(country_values(spark, root))


def run_country_geo(spark: SparkSession, root: str) -> DataFrame:
    totals = geo.country_totals(country_values(spark, root))
    return geo.country_geo(totals, load_tables(spark, root).country_coords)


def run_country_year_pivot(spark: SparkSession, root: str) -> DataFrame:
    return reshape.country_year_pivot(country_values(spark, root))


def run_country_growth(spark: SparkSession, root: str) -> DataFrame:
    return trends.country_growth(country_values(spark, root))


def run_country_movers(spark: SparkSession, root: str) -> DataFrame:
    return trends.country_movers(trends.country_growth(country_values(spark, root)), 15)


def run_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    return trends.growth_ranking(trends.country_growth(country_values(spark, root)), 5)


def _report(spark: SparkSession, root: str) -> Report:
    t = load_tables(spark, root)
    return country_report(t.contract, t.customer_master, t.country, t.country_coords, t.region_lookup)


def run_country_report(spark: SparkSession, root: str) -> DataFrame:
    """Write all outputs of the country report and return its values per country and year."""
    return _report(spark, root).write(scratch_path(spark, "country_report"))["values"]


def run_country_report_outputs(spark: SparkSession, root: str) -> DataFrame:
    """All figures of the country report in one long table."""
    return write_figures(_report(spark, root), country_figures, scratch_path(spark, "country_figures"))


NY = """ny AS (
  SELECT n.n_name AS country_name, CAST(year(c.co_datesigned) AS INTEGER) AS contract_year,
         CAST(sum(c.co_amount) AS DECIMAL(20,0)) AS total_contract_value
  FROM contract c
  JOIN customer_master cm ON c.co_custkey = cm.c_custkey
  JOIN country n ON cm.c_nationkey = n.n_nationkey
  WHERE c.co_datesigned IS NOT NULL
  GROUP BY n.n_name, year(c.co_datesigned))"""

COUNTRY_YEAR_VALUE_SQL = f"WITH {NY} SELECT * FROM ny"

COUNTRY_REPORT_SQL = COUNTRY_YEAR_VALUE_SQL

_TOTALS = """ct AS (
  SELECT country_name, CAST(sum(coalesce(total_contract_value, 0)) AS DECIMAL(30,0)) AS total_value
  FROM ny GROUP BY country_name)"""

COUNTRY_TOTALS_SQL = f"WITH {NY}, {_TOTALS} SELECT * FROM ct"

TOP_COUNTRIES_SQL = f"""
WITH {NY}, {_TOTALS},
r AS (SELECT country_name, total_value, row_number() OVER (ORDER BY total_value DESC, country_name) AS rk
      FROM ct)
SELECT CAST(r.rk AS INTEGER) AS country_rank, ny.country_name, ny.contract_year, ny.total_contract_value,
       r.total_value AS country_total
FROM ny JOIN r ON ny.country_name = r.country_name WHERE r.rk <= 15
"""

_REGIONED = """rg AS (
  SELECT coalesce(l.region_name, 'Other') AS region, ny.contract_year,
         coalesce(ny.total_contract_value, 0) AS v
  FROM ny LEFT JOIN region_lookup l ON l.country_name = ny.country_name)"""

REGION_TOTALS_SQL = f"""
WITH {NY}, {_REGIONED}
SELECT region, CAST(sum(v) AS DECIMAL(30,0)) AS total_value FROM rg GROUP BY region
"""

REGION_YEAR_VALUE_SQL = f"""
WITH {NY}, {_REGIONED}
SELECT region, contract_year, CAST(sum(v) AS DECIMAL(30,0)) AS total_value FROM rg GROUP BY region, contract_year
"""

REGION_YEAR_PIVOT_SQL = f"""
WITH {NY}, {_REGIONED},
ry AS (SELECT region, contract_year, sum(v) AS v FROM rg GROUP BY region, contract_year),
y AS (SELECT DISTINCT contract_year FROM ry), r AS (SELECT DISTINCT region FROM ry)
SELECT y.contract_year, r.region, CAST(coalesce(ry.v, 0) AS DECIMAL(30,0)) AS total_value
FROM y CROSS JOIN r LEFT JOIN ry ON ry.contract_year = y.contract_year AND ry.region = r.region
"""

COUNTRY_SUMMARY_SQL = f"""
WITH {NY}, {_TOTALS},
top AS (SELECT country_name, total_value FROM ct ORDER BY total_value DESC, country_name LIMIT 1)
SELECT count(*) AS row_count, CAST(sum(total_contract_value) AS DECIMAL(30,0)) AS total_value,
       CAST(sum(total_contract_value) AS DOUBLE) / nullif(count(total_contract_value), 0) AS avg_value,
       count(DISTINCT country_name) AS unique_countries, count(DISTINCT contract_year) AS unique_years,
       (SELECT country_name FROM top) AS top_country,
       (SELECT total_value FROM top) AS top_country_value
FROM ny
"""

_NUMBER = r"'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'"

COUNTRY_GEO_SQL = f"""
WITH {NY}, {_TOTALS},
pts AS (SELECT country_name, capital,
               CASE WHEN regexp_full_match(trim(latitude), {_NUMBER}) THEN CAST(trim(latitude) AS DOUBLE) END
                 AS latitude,
               CASE WHEN regexp_full_match(trim(longitude), {_NUMBER}) THEN CAST(trim(longitude) AS DOUBLE) END
                 AS longitude
        FROM country_coords),
usable AS (SELECT * FROM pts WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
one AS (SELECT country_name, capital, latitude, longitude,
               row_number() OVER (PARTITION BY country_name ORDER BY capital NULLS FIRST, latitude, longitude) AS k
        FROM usable)
SELECT ct.country_name, one.capital, one.latitude, one.longitude, ct.total_value
FROM ct JOIN one ON one.country_name = ct.country_name AND one.k = 1
"""

COUNTRY_YEAR_PIVOT_SQL = f"""
WITH {NY},
y AS (SELECT DISTINCT contract_year FROM ny), c AS (SELECT DISTINCT country_name FROM ny)
SELECT y.contract_year, c.country_name,
       CAST(coalesce(ny.total_contract_value, 0) AS DECIMAL(20,0)) AS total_value
FROM y CROSS JOIN c LEFT JOIN ny ON ny.contract_year = y.contract_year AND ny.country_name = c.country_name
"""

_GROWTH = """f AS (SELECT country_name, contract_year,
                  CAST(coalesce(total_contract_value, 0) AS DECIMAL(20,0)) AS total_value FROM ny),
gr AS (SELECT country_name, contract_year, total_value,
              CASE WHEN lag(total_value) OVER w <> 0
                   THEN (CAST(total_value AS DOUBLE) / CAST(lag(total_value) OVER w AS DOUBLE) - 1.0) * 100.0
              END AS growth_pct,
              count(*) OVER (PARTITION BY country_name) AS yrs
       FROM f WINDOW w AS (PARTITION BY country_name ORDER BY contract_year)),
cg AS (SELECT country_name, contract_year, total_value, growth_pct,
              avg(growth_pct) OVER (PARTITION BY country_name) AS avg_growth
       FROM gr WHERE yrs >= 2),
rates AS (SELECT DISTINCT country_name, avg_growth FROM cg WHERE avg_growth IS NOT NULL)"""

COUNTRY_GROWTH_SQL = f"WITH {NY}, {_GROWTH} SELECT * FROM cg"

COUNTRY_MOVERS_SQL = f"""
WITH {NY}, {_GROWTH},
up AS (SELECT 'growing' AS direction, row_number() OVER (ORDER BY avg_growth DESC, country_name) AS rank,
              country_name, avg_growth AS rate FROM rates WHERE avg_growth > 0),
dn AS (SELECT 'declining' AS direction, row_number() OVER (ORDER BY avg_growth ASC, country_name) AS rank,
              country_name, -avg_growth AS rate FROM rates WHERE avg_growth < 0)
SELECT direction, CAST(rank AS INTEGER) AS rank, country_name, rate
FROM (SELECT * FROM up WHERE rank <= 15 UNION ALL SELECT * FROM dn WHERE rank <= 15)
"""

GROWTH_RANKING_SQL = f"""
WITH {NY}, {_GROWTH},
t AS (SELECT 'top' AS list, row_number() OVER (ORDER BY avg_growth DESC, country_name) AS rank,
             country_name, avg_growth FROM rates),
d AS (SELECT 'decline' AS list, row_number() OVER (ORDER BY avg_growth ASC, country_name) AS rank,
             country_name, avg_growth FROM rates WHERE avg_growth < 0)
SELECT list, CAST(rank AS INTEGER) AS rank, country_name, avg_growth
FROM (SELECT * FROM t WHERE rank <= 5 UNION ALL SELECT * FROM d WHERE rank <= 5)
"""

_TOTALS_RANKED = TOP_COUNTRIES_SQL.replace("ny.contract_year, ny.total_contract_value,", "")
_TOP_MATRIX = f"""
WITH {NY}, y AS (SELECT DISTINCT contract_year FROM ny), t AS (SELECT DISTINCT country_name FROM ({_TOTALS_RANKED}))
SELECT t.country_name, y.contract_year, coalesce(ny.total_contract_value, 0) AS v
FROM t CROSS JOIN y LEFT JOIN ny ON ny.country_name = t.country_name AND ny.contract_year = y.contract_year
"""
_POINTS = COUNTRY_GEO_SQL[:COUNTRY_GEO_SQL.index("SELECT ct.country_name")] + """
SELECT ct.country_name, latitude, longitude, total_value FROM ct JOIN usable USING (country_name)"""

COUNTRY_REPORT_OUTPUTS_SQL = "\nUNION ALL\n".join([
    cells_sql("ranking", f"SELECT DISTINCT country_name, country_total FROM ({_TOTALS_RANKED})",
              "country_name", "'total_value'", "country_total"),
    cells_sql("matrix", _TOP_MATRIX, "country_name", "contract_year", "v"),
    columns_sql("regions", REGION_TOTALS_SQL, "total_value", "region"),
    cells_sql("growth", COUNTRY_GROWTH_SQL, "country_name", "contract_year", "growth_pct"),
    columns_sql("growth", f"SELECT DISTINCT country_name, avg_growth FROM ({COUNTRY_GROWTH_SQL})", "avg_growth", "country_name"),
    cells_sql("movers", COUNTRY_MOVERS_SQL, "country_name", "direction", "rate"),
    columns_sql("map", _POINTS, "latitude longitude total_value", "country_name"),
    columns_sql("summary", COUNTRY_SUMMARY_SQL, "row_count total_value avg_value unique_countries unique_years"),
    columns_sql("summary", COUNTRY_SUMMARY_SQL, "top_country_value", "coalesce(top_country, '')"),
])
