import pytest

from contractlens.plans import customer_jobs as cj
from tests.helpers import assert_matches_sql, duck

CASES = [
    (cj.run_customer_year_value, cj.CUSTOMER_YEAR_VALUE_SQL),
    (cj.run_customer_year_lookback, cj.CUSTOMER_YEAR_LOOKBACK_SQL),
    (cj.run_active_customers, cj.ACTIVE_CUSTOMERS_SQL),
    (cj.run_customer_name_map, cj.CUSTOMER_NAME_MAP_SQL),
    (cj.run_nonzero_customer_years, cj.NONZERO_CUSTOMER_YEARS_SQL),
    (cj.run_top_customers, cj.TOP_CUSTOMERS_SQL),
    (cj.run_customer_year_pivot, cj.CUSTOMER_YEAR_PIVOT_SQL),
    (cj.run_annual_performance, cj.ANNUAL_PERFORMANCE_SQL),
    (cj.run_customer_performance, cj.CUSTOMER_PERFORMANCE_SQL),
    (cj.run_customer_lifecycle, cj.CUSTOMER_LIFECYCLE_SQL),
    (cj.run_lifecycle_segments, cj.LIFECYCLE_SEGMENTS_SQL),
    (cj.run_customer_summary, cj.CUSTOMER_SUMMARY_SQL),
    (cj.run_yearly_growth, cj.YEARLY_GROWTH_SQL),
    (cj.run_trend_summary, cj.TREND_SUMMARY_SQL),
    (cj.run_customer_change, cj.CUSTOMER_CHANGE_SQL),
    (cj.run_customer_movers, cj.CUSTOMER_MOVERS_SQL),
    (cj.run_customer_report, cj.CUSTOMER_REPORT_SQL),
    (cj.run_customer_report_outputs, cj.CUSTOMER_REPORT_OUTPUTS_SQL),
    (cj.run_name_search, cj.NAME_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_customer_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), duck(root), sql, rel=1e-9)
