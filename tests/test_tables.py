import pytest

from contractlens.plans import manager_jobs as mj
from contractlens.plans import table_jobs as tj
from tests.helpers import assert_matches_sql, duck

CASES = [
    (tj.run_missing_values, tj.MISSING_VALUES_SQL),
    (tj.run_duplicate_stats, tj.DUPLICATE_STATS_SQL),
    (tj.run_outliers_iqr, tj.OUTLIERS_IQR_SQL),
    (tj.run_outliers_zscore, tj.OUTLIERS_ZSCORE_SQL),
    (tj.run_column_profile, tj.COLUMN_PROFILE_SQL),
    (tj.run_completeness, tj.COMPLETENESS_SQL),
    (tj.run_quality_report, tj.QUALITY_REPORT_SQL),
    (tj.run_validate_contracts, tj.VALIDATE_CONTRACTS_SQL),
    (tj.run_key_audit, tj.KEY_AUDIT_SQL),
    (tj.run_grouped_aggregate, tj.GROUPED_AGGREGATE_SQL),
    (tj.run_column_reduce, tj.COLUMN_REDUCE_SQL),
    (tj.run_generic_pivot, tj.GENERIC_PIVOT_SQL),
    (tj.run_contracts_date_preset, tj.CONTRACTS_DATE_PRESET_SQL),
    (tj.run_contracts_signed_between, tj.CONTRACTS_SIGNED_BETWEEN_SQL),
    (tj.run_calendar_columns, tj.CALENDAR_COLUMNS_SQL),
    (tj.run_clean_columns, tj.CLEAN_COLUMNS_SQL),
    (tj.run_mask_columns, tj.MASK_COLUMNS_SQL),
    (tj.run_keyword_search, tj.KEYWORD_SEARCH_SQL),
    (tj.run_scope_records, tj.SCOPE_RECORDS_SQL),
    (tj.run_csv_export, tj.CSV_EXPORT_SQL),
    (tj.run_json_export, mj.JSON_EXPORT_SQL),
    (tj.run_sql_runner, tj.SQL_RUNNER_SQL),
    (tj.run_clustered_contract_layout, tj.CLUSTERED_CONTRACT_LAYOUT_SQL),
    (tj.run_contract_ingest, tj.CONTRACT_INGEST_SQL),
    (tj.run_contract_upsert, tj.CONTRACT_UPSERT_SQL),
    (tj.run_snapshot_diff, tj.SNAPSHOT_DIFF_SQL),
    (tj.run_sorted_table, tj.SORTED_TABLE_SQL),
    (tj.run_grouped_sums, tj.GROUPED_SUMS_SQL),
    (tj.run_catalog_search, tj.CATALOG_SEARCH_SQL),
    (tj.run_summary_refresh, tj.SUMMARY_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_table_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), duck(root), sql, rel=1e-9)
