"""Non-default parameters of the reports and operators, against SQL over the odd snapshot."""

import pytest

from contractlens.operators import customers as cu
from contractlens.operators import geography as geo
from contractlens.operators import search
from contractlens.operators import status as st
from contractlens.plans.reports import customer_report, country_report, release, status_report
from contractlens.sources.tables import load_tables
from tests.helpers import assert_matches_sql, duck

MANAGERS = ["Contract_Manager#000000001", "Contract_Manager#000000003", "contract_manager#000000003"]


def test_status_report_with_selection(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    report = status_report(t.contract, t.employee, managers=MANAGERS, statuses=["Approved", "Draft"],
                           amounts=(10_000, 2_000_000))
    sql = f"""
    SELECT c.co_contractmanager, coalesce(e.e_name, c.co_contractmanager) AS manager_name, c.co_status,
           count(*) AS contract_count, CAST(sum(c.co_amount) AS DECIMAL(20,0)) AS total_value
    FROM contract c LEFT JOIN employee e ON e.e_empkey = c.co_contractmanager
    WHERE c.co_amount > 0 AND c.co_contractmanager IN ({", ".join(repr(m) for m in MANAGERS)})
      AND c.co_amount BETWEEN 10000 AND 2000000 AND c.co_status IN ('Approved', 'Draft')
    GROUP BY 1, 2, 3"""
    assert_matches_sql(report["totals"], duck(odd_dir), sql)
    funnel = report["funnel"].first()
    assert funnel.after_status_count == report["totals"].groupBy().sum("contract_count").first()[0]
    release(report)


def test_status_report_rejects_empty_amount_range(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    with pytest.raises(ValueError):
        status_report(t.contract, t.employee, amounts=(5, 5))


def test_empty_selections_give_no_rows(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    assert status_report(t.contract, t.employee, managers=[])["totals"].count() == 0
    assert status_report(t.contract, t.employee, statuses=[])["totals"].count() == 0
    assert cu.customer_year_value(t.contract, t.customer_master, customers=[]).count() == 0
    assert st.manager_range_totals(t.contract, "A", "z", statuses=[]).count() == 0


def test_customer_report_with_names_years_and_minimum(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    con = duck(odd_dir)
    names = [n for (n,) in con.execute(
        "SELECT c_name FROM customer_master GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 6").fetchall()]
    report = customer_report(t.contract, t.customer_master, customers=names, years=(2018, 2023), minimum=500_000)
    in_list = ", ".join("'" + n.replace("'", "''") + "'" for n in names)
    sql = f"""
    WITH cy AS (
      SELECT cm.c_name, CAST(year(c.co_datesigned) AS INTEGER) AS contract_year,
             CAST(sum(c.co_amount) AS DECIMAL(20,0)) AS total_contract_value
      FROM contract c JOIN customer_master cm ON c.co_custkey = cm.c_custkey
      WHERE c.co_datesigned >= TIMESTAMP '2018-01-01' AND c.co_datesigned < TIMESTAMP '2024-01-01'
        AND cm.c_name IN ({in_list})
      GROUP BY 1, 2)
    SELECT * FROM cy WHERE c_name IN (
      SELECT c_name FROM cy GROUP BY c_name HAVING sum(total_contract_value) >= 500000)"""
    assert_matches_sql(report["values"], con, sql)
    with pytest.raises(ValueError):
        customer_report(t.contract, t.customer_master, years=(2024, 2020))
    release(report)


def test_country_values_with_years_and_lookback(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    base = """
    SELECT n.n_name AS country_name, CAST(year(c.co_datesigned) AS INTEGER) AS contract_year,
           CAST(sum(c.co_amount) AS DECIMAL(20,0)) AS total_contract_value
    FROM contract c JOIN customer_master cm ON c.co_custkey = cm.c_custkey
    JOIN country n ON cm.c_nationkey = n.n_nationkey
    WHERE {cond} GROUP BY 1, 2"""
    cal = geo.country_year_value(t.contract, t.customer_master, t.country, years=(2019, 2021))
    assert_matches_sql(cal, duck(odd_dir), base.format(
        cond="c.co_datesigned >= TIMESTAMP '2019-01-01' AND c.co_datesigned < TIMESTAMP '2022-01-01'"))
    # Two years back from 2026-06-30 starts at 2024-06-30, then the years are trimmed to 2024-2025.
    look = geo.country_year_value(t.contract, t.customer_master, t.country, years=(2024, 2025),
                                  as_of="2026-06-30", year_mode="lookback")
    assert_matches_sql(look, duck(odd_dir), base.format(
        cond="c.co_datesigned >= TIMESTAMP '2024-06-30' AND c.co_datesigned < TIMESTAMP '2026-01-01'"))
    report = country_report(t.contract, t.customer_master, t.country, t.country_coords, t.region_lookup,
                            years=(2019, 2021))
    assert_matches_sql(report["values"], duck(odd_dir), base.format(
        cond="c.co_datesigned >= TIMESTAMP '2019-01-01' AND c.co_datesigned < TIMESTAMP '2022-01-01'"))
    release(report)


def test_empty_search_terms_return_everything(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    names = search.name_search(t.customer_master, "")
    expected = duck(odd_dir).execute("SELECT count(DISTINCT c_name) FROM customer_master WHERE c_name <> ''").fetchone()[0]
    rows = names.collect()
    assert len(rows) == expected and all(r.match_rank is None for r in rows)
    assert sorted(r.position for r in rows) == list(range(1, expected + 1))
