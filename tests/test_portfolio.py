import pytest

from contractlens.plans import portfolio_jobs as pj
from tests.helpers import assert_matches_sql, duck

CASES = [
    (pj.run_contract_mart, pj.CONTRACT_MART_SQL),
    (pj.run_contract_status_history, pj.CONTRACT_STATUS_HISTORY_SQL),
    (pj.run_standard_spelling, pj.STANDARD_SPELLING_SQL),
    (pj.run_order_lines_load, pj.ORDER_LINES_LOAD_SQL),
    (pj.run_customer_profile, pj.CUSTOMER_PROFILE_SQL),
    (pj.run_portfolio_in_force, pj.PORTFOLIO_IN_FORCE_SQL),
    (pj.run_table_diff, pj.TABLE_DIFF_SQL),
    (pj.run_purge_deleted, pj.PURGE_DELETED_SQL),
    (pj.run_nightly_build, pj.NIGHTLY_BUILD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_portfolio_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), duck(root), sql, rel=1e-9)
