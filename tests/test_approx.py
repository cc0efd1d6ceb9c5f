"""Approximate sketches checked against exact answers computed in DuckDB."""

import math

import pytest

from contractlens.plans import table_jobs as tj
from tests.helpers import duck


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_quartiles_within_rank_error(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    got = {r.co_status: r for r in tj.run_approx_amount_quantiles(spark, root).collect()}
    exact = dict(con.execute("SELECT co_status, count(*) FROM contract WHERE co_amount > 0 "
                             "AND co_status IS NOT NULL GROUP BY 1").fetchall())
    assert {k: r.contract_count for k, r in got.items()} == exact
    for status, row in got.items():
        values = [v for (v,) in con.execute(
            "SELECT co_amount FROM contract WHERE co_amount > 0 AND co_status = ? ORDER BY 1", [status]).fetchall()]
        n = len(values)
        assert row.p25 <= row.p50 <= row.p75
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert v in values
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            # Some occurrence of v has a rank within 1 % of n of the target rank.
            target = q * n
            assert min(abs(r - target) for r in (lo, hi + 1, max(lo, min(hi + 1, target)))) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_distinct_counts_within_five_percent(spark, request, folder):
    root = request.getfixturevalue(folder)
    exact = {m: (n, c, s) for m, n, c, s in duck(root).execute(
        "SELECT co_contractmanager, count(*), count(DISTINCT co_custkey), count(DISTINCT co_status) "
        "FROM contract WHERE co_amount > 0 AND co_contractmanager IS NOT NULL GROUP BY 1").fetchall()}
    got = tj.run_approx_distinct_counts(spark, root).collect()
    assert {r.co_contractmanager for r in got} == set(exact)
    for r in got:
        n, customers, statuses = exact[r.co_contractmanager]
        assert r.contract_count == n
        for estimate, true in ((r.approx_customers, customers), (r.approx_statuses, statuses)):
            if true < 10:
                assert estimate == true
            else:
                assert abs(estimate - true) <= round(0.05 * true)
