"""Smaller operators: keyed table diff, named aggregates, presets, compact labels, subset ranking."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from contractlens.functions import expressions as X
from contractlens.operators import filters, managers, sets, statistics
from contractlens.plans import manager_jobs
from tests.helpers import duck


def test_table_diff_lists_cells_and_missing_keys(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (2, "y", None), (3, "z", 3.0)], "k int, s string, v double")
    b = spark.createDataFrame([(1, "x", 1.0), (2, "Y", None), (4, "w", 4.0)], "k int, s string, v double")
    got = sorted((r.k, r.column_name, r.value_a, r.value_b) for r in sets.table_diff(a, b, ["k"]).collect())
    assert got == [(2, "s", "y", "Y"), (3, None, "present", None), (4, None, None, "present")]
    assert sets.table_diff(a, a, ["k"]).count() == 0


@pytest.mark.parametrize("func", ["sum", "mean", "min", "max", "count", "size", "nunique", "median", "std", "var"])
def test_aggregate_by_name_matches_numpy(spark, func):
    rows = [("a", 1), ("a", 4), ("a", None), ("b", 2), ("b", 2), ("b", 9), (None, 5)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: r.v for r in statistics.aggregate_by_name(df, ["g"], "v", func).collect()}
    ref = {"a": [1, 4], "b": [2, 2, 9]}
    size = {"a": 3, "b": 3}
    expect = {
        "sum": lambda v, g: sum(v), "mean": lambda v, g: np.mean(v), "min": lambda v, g: min(v),
        "max": lambda v, g: max(v), "count": lambda v, g: len(v), "size": lambda v, g: size[g],
        "nunique": lambda v, g: len(set(v)), "median": lambda v, g: np.median(v),
        "std": lambda v, g: np.std(v, ddof=1), "var": lambda v, g: np.var(v, ddof=1),
    }[func]
    assert set(got) == {"a", "b"}
    for g, v in ref.items():
        assert float(got[g]) == pytest.approx(float(expect(v, g)))


def test_date_preset_filter_counts_match_preset_table(spark, sf_mid):
    from contractlens.plans.defaults import AS_OF
    from contractlens.sources.tables import load_tables
    contract = load_tables(spark, sf_mid).contract
    table = {r.preset: r.contract_count for r in statistics.signed_in_presets(contract, AS_OF).collect()}
    for label, count in table.items():
        assert filters.filter_date_preset(contract, "co_datesigned", label, AS_OF).count() == count
    with pytest.raises(ValueError):
        filters.filter_date_preset(contract, "co_datesigned", "Last century", AS_OF)


def test_amount_preset_filter_counts_match(spark, sf_mid):
    from contractlens.operators.status import amount_presets
    from contractlens.sources.tables import load_tables
    contract = load_tables(spark, sf_mid).contract
    for r in amount_presets(contract).collect():
        assert filters.filter_amount_preset(contract, r.preset).count() == r.contract_count


def test_compact_labels(spark):
    df = spark.createDataFrame([(1_234_567_890.0,), (2_500_000.0,), (999.5,), (-1500.0,), (None,)], "v double")
    got = [r[0] for r in df.select(X.compact_number("v", 2)).collect()]
    assert got == ["1.23B", "2.50M", "999.50", "-1500.00", None]
    money = [r[0] for r in df.select(X.compact_money("v")).collect()]
    assert money == ["$1.2B", "$2.5M", "$" + f"{999.5:,.0f}", "$-1,500", None]


def test_top_managers_among(spark, sf_mid):
    stats = manager_jobs.manager_stats(spark, sf_mid)
    subset = ["Contract_Manager#000000002", "Contract_Manager#000000003", "nobody"]
    got = [(r.rank, r.co_contractmanager) for r in managers.top_managers_among(stats, subset, 5).collect()]
    rows = duck(sf_mid).execute(
        "SELECT co_contractmanager FROM contract WHERE co_amount > 0 AND co_contractmanager IN (?, ?) "
        "GROUP BY 1 ORDER BY sum(co_amount) DESC, 1", subset[:2]).fetchall()
    assert [m for _, m in sorted(got)] == [m for (m,) in rows]


def test_lookup_with_default(spark):
    df = spark.createDataFrame([("CANADA",), ("ALGERIA",), (None,)], "c string")
    got = [r[0] for r in df.select(X.lookup("c", {"CANADA": "North America"}, "Other")).collect()]
    assert got == ["North America", "Other", "Other"]
