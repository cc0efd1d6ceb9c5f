import pytest

from contractlens.plans import manager_jobs as mj
from tests.helpers import assert_matches_sql, duck

CASES = [
    (mj.run_manager_statistics, mj.MANAGER_STATISTICS_SQL),
    (mj.run_manager_quick_stats, mj.MANAGER_QUICK_STATS_SQL),
    (mj.run_manager_directory, mj.MANAGER_DIRECTORY_SQL),
    (mj.run_manager_name_map, mj.MANAGER_NAME_MAP_SQL),
    (mj.run_top_managers_by_value, mj.TOP_MANAGERS_BY_VALUE_SQL),
    (mj.run_name_search_by_value, mj.NAME_SEARCH_BY_VALUE_SQL),
    (mj.run_selection_summary, mj.SELECTION_SUMMARY_SQL),
    (mj.run_sorted_preview, mj.SORTED_PREVIEW_SQL),
    (mj.run_label_columns, mj.LABEL_COLUMNS_SQL),
    (mj.run_key_set_union, mj.KEY_SET_UNION_SQL),
    (mj.run_key_set_intersect, mj.KEY_SET_INTERSECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_manager_jobs_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, root), duck(root), sql, rel=1e-9)
