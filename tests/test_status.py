import pytest

from contractlens.plans import status_jobs as sj
from tests.helpers import assert_matches_sql, duck

CASES = [
    (sj.run_landing_status_totals, sj.LANDING_STATUS_TOTALS_SQL),
    (sj.run_top_managers, sj.TOP_MANAGERS_SQL),
    (sj.run_top_managers_named, sj.TOP_MANAGERS_NAMED_SQL),
    (sj.run_contract_records, sj.CONTRACT_RECORDS_SQL),
    (sj.run_contract_summary, sj.CONTRACT_SUMMARY_SQL),
    (sj.run_manager_status_totals, sj.MANAGER_STATUS_TOTALS_SQL),
    (sj.run_amount_buckets, sj.AMOUNT_BUCKETS_SQL),
    (sj.run_amount_profile, sj.AMOUNT_PROFILE_SQL),
    (sj.run_distinct_statuses, sj.DISTINCT_STATUSES_SQL),
    (sj.run_status_summary, sj.STATUS_SUMMARY_SQL),
    (sj.run_filter_funnel, sj.FILTER_FUNNEL_SQL),
    (sj.run_status_pivot, sj.STATUS_PIVOT_SQL),
    (sj.run_status_distribution, sj.STATUS_DISTRIBUTION_SQL),
    (sj.run_manager_performance, sj.MANAGER_PERFORMANCE_SQL),
    (sj.run_amount_preset_contracts, sj.AMOUNT_PRESET_CONTRACTS_SQL),
    (sj.run_manager_range_totals, sj.MANAGER_RANGE_TOTALS_SQL),
    (sj.run_status_report, sj.STATUS_REPORT_SQL),
    (sj.run_status_report_outputs, sj.STATUS_REPORT_OUTPUTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_status_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), duck(root), sql, rel=1e-9)
