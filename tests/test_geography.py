import pytest

from contractlens.plans import country_jobs as gj
from tests.helpers import assert_matches_sql, duck

CASES = [
    (gj.run_country_year_value, gj.COUNTRY_YEAR_VALUE_SQL),
    (gj.run_country_totals, gj.COUNTRY_TOTALS_SQL),
    (gj.run_top_countries, gj.TOP_COUNTRIES_SQL),
    (gj.run_region_totals, gj.REGION_TOTALS_SQL),
    (gj.run_region_year_value, gj.REGION_YEAR_VALUE_SQL),
    (gj.run_region_year_pivot, gj.REGION_YEAR_PIVOT_SQL),
    (gj.run_country_summary, gj.COUNTRY_SUMMARY_SQL),
    (gj.run_country_geo, gj.COUNTRY_GEO_SQL),
    (gj.run_country_year_pivot, gj.COUNTRY_YEAR_PIVOT_SQL),
    (gj.run_country_growth, gj.COUNTRY_GROWTH_SQL),
    (gj.run_country_movers, gj.COUNTRY_MOVERS_SQL),
    (gj.run_growth_ranking, gj.GROWTH_RANKING_SQL),
    (gj.run_country_report, gj.COUNTRY_REPORT_SQL),
    (gj.run_country_report_outputs, gj.COUNTRY_REPORT_OUTPUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_country_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), duck(root), sql, rel=1e-9)
