"""Hand-made inputs with answers worked out by hand, and brute-force comparisons."""

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from contractlens.functions import expressions as X
from contractlens.operators import customers as cu
from contractlens.operators import quality as qa
from contractlens.operators import search, trends
from contractlens.operators import status as st
from contractlens.operators.ordering import exact_quantiles, with_position
from contractlens.sources.schemas import CONTRACT, EMPLOYEE, CUSTOMER_MASTER

D = Decimal


def contracts(spark, rows):
    """Contract rows from dicts; unspecified columns are NULL."""
    full = [tuple(r.get(f.name) for f in CONTRACT.fields) for r in rows]
    return spark.createDataFrame(full, CONTRACT)


def employees(spark, rows):
    return spark.createDataFrame(rows, EMPLOYEE)


def cy_frame(spark, rows):
    return spark.createDataFrame(rows, "c_name string, contract_year int, total_contract_value decimal(20,0)")


def test_growth_over_year_gap(spark):
    cy = cy_frame(spark, [("a", 2019, D(100)), ("a", 2022, D(400))])
    growth = {r.contract_year: r.growth_pct for r in trends.yearly_growth(cy).collect()}
    assert growth[2019] is None and growth[2022] == pytest.approx(300.0)
    summary = trends.trend_summary(trends.yearly_growth(cy)).first()
    assert summary.cagr == pytest.approx(300.0)
    assert summary.cagr_calendar == pytest.approx(58.74, abs=0.01)


def test_growth_from_zero_base_is_null(spark):
    cy = cy_frame(spark, [("a", 2020, D(0)), ("a", 2021, D(5)), ("a", 2022, D(10))])
    growth = {r.contract_year: r.growth_pct for r in trends.yearly_growth(cy).collect()}
    assert growth == {2020: None, 2021: None, 2022: pytest.approx(100.0)}
    assert trends.trend_summary(trends.yearly_growth(cy)).first().avg_growth == pytest.approx(100.0)


def test_single_year(spark):
    cy = cy_frame(spark, [("a", 2020, D(7))])
    assert trends.trend_summary(trends.yearly_growth(cy)).first().cagr == 0.0
    assert trends.customer_change(cy).count() == 0


def test_lookback_differs_from_calendar(spark):
    c = contracts(spark, [{"co_contractid": "1", "co_custkey": "k", "co_amount": D(5),
                           "co_datesigned": dt.datetime(2018, 5, 1)}])
    cust = spark.createDataFrame([("k", "Acme", "addr", 1, "p", D("1.00"), "s", "c", None, None)], CUSTOMER_MASTER)
    cal = cu.customer_year_value(c, cust, years=(2018, 2019))
    look = cu.customer_year_value(c, cust, years=(2018, 2019), as_of=dt.datetime(2025, 6, 30), year_mode="lookback")
    assert cal.count() == 1 and look.count() == 0


def test_bucket_edges(spark):
    c = contracts(spark, [{"co_amount": D(50_000), "co_contractmanager": "m"},
                          {"co_amount": D(150_000), "co_contractmanager": "m"}])
    b = st.amount_buckets(c).first()
    assert (b.under_50k, b.between_50k_150k, b.over_150k) == (1, 1, 0)
    p = st.amount_profile(st.status_records(c, employees(spark, []), None)).first()
    assert (p.under_50k, p.from_50k_to_150k, p.over_150k) == (0, 2, 0)


def test_orphan_manager_kept_in_records_dropped_from_ranking(spark):
    c = contracts(spark, [{"co_contractmanager": "ghost", "co_amount": D(10), "co_status": "Draft"},
                          {"co_contractmanager": "known", "co_amount": D(5), "co_status": "Draft"}])
    e = employees(spark, [("known", None, None, None)])
    rec = {r.co_contractmanager: r.manager_name for r in st.contract_records(c, e).collect()}
    assert rec == {"ghost": "ghost", "known": "known"}
    assert [r.co_contractmanager for r in st.top_managers(c, e).collect()] == ["known"]


def test_score_outranks_value(spark):
    rows = [{"co_contractmanager": "m1", "co_amount": D(1000), "co_status": "Approved"}] * 10
    rows.append({"co_contractmanager": "m2", "co_amount": D(2_000_000), "co_status": "Approved"})
    e = employees(spark, [("m1", "One", None, None), ("m2", "Two", None, None)])
    top = st.top_managers(contracts(spark, rows), e).orderBy("rank").collect()
    assert [r.co_contractmanager for r in top] == ["m1", "m2"]
    assert top[0].activity_score == pytest.approx(3.007)


def test_null_status(spark):
    c = contracts(spark, [{"co_contractmanager": "m", "co_status": None, "co_amount": D(5)},
                          {"co_contractmanager": "m", "co_status": "Draft", "co_amount": D(7)}])
    assert st.manager_status_totals(c).first().total_value == 7
    assert st.status_summary(st.status_records(c, employees(spark, []), None)).first().total_value == 12


def test_shared_name_merges(spark):
    c = contracts(spark, [{"co_custkey": "k1", "co_amount": D(10), "co_datesigned": dt.datetime(2020, 1, 1)},
                          {"co_custkey": "k2", "co_amount": D(20), "co_datesigned": dt.datetime(2020, 3, 1)}])
    cust = spark.createDataFrame([("k1", "Same", "a", 1, "p", D(1), "s", "c", None, None),
                                  ("k2", "Same", "a", 1, "p", D(1), "s", "c", None, None)], CUSTOMER_MASTER)
    rows = cu.customer_year_value(c, cust).collect()
    assert [(r.c_name, r.total_contract_value) for r in rows] == [("Same", 30)]


def test_quartiles_interpolate(spark):
    cy = cy_frame(spark, [("a", 2000 + i, D(v)) for i, v in enumerate([1, 2, 3, 10])])
    s = cu.customer_summary(cy).first()
    assert (s.q25, s.median_value, s.q75) == (1.75, 2.5, 4.75)


def test_mode_tie_goes_to_smaller(spark):
    c = contracts(spark, [{"co_contractmanager": "m", "co_status": s, "co_amount": D(1)} for s in "bbaac"])
    assert st.status_summary(c).first().most_common_status == "a"


def test_span_against_count(spark):
    cy = cy_frame(spark, [("a", 2015, D(1)), ("a", 2020, D(1))])
    assert cu.customer_performance(cy).first().years_span == 6
    assert cu.customer_lifecycle(cy).first().years_active == 2


def test_segments(spark):
    life = spark.createDataFrame([(f"n{y}", y, D(1)) for y in (1, 2, 3, 4, 6, 7)],
                                 "c_name string, years_active long, total_value decimal(30,0)")
    got = {r.segment: r.customer_count for r in cu.lifecycle_segments(life).collect()}
    assert got == {"New (1 year)": 1, "Growing (2-3 years)": 2, "Established (4-6 years)": 2,
                   "Long-term (7+ years)": 1}


def test_search_ranks(spark):
    names = spark.createDataFrame([(n,) for n in ["Joanna", "Anna", "Ann", "Bob", ""]], "c_name string")
    got = [(r.c_name, r.match_rank) for r in search.name_search(names, "ann").orderBy("position").collect()]
    assert got == [("Ann", 0), ("Anna", 1), ("Joanna", 2)]
    literal = spark.createDataFrame([("50%_off",), ("500 off",)], "c_name string")
    assert [r.c_name for r in search.name_search(literal, "0%_").collect()] == ["50%_off"]


def test_null_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, 2)], "a int, b int")
    s = qa.duplicate_stats(df).first()
    assert (s.unique_rows, s.duplicate_rows) == (2, 1)


def test_mask(spark):
    df = spark.createDataFrame([("12345678",), ("123456789",), ("",), (None,), ("ÄÖÜäöüßéèê",)], "v string")
    got = [r[0] for r in df.select(X.mask("v")).collect()]
    assert got == ["********", "1234*6789", "", None, "ÄÖÜä**ßéèê"]


def test_business_days_brute_force(spark):
    rnd = random.Random(7)
    pairs = [(dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 900)),
              dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 900))) for _ in range(400)]
    pairs.append((dt.date(2024, 5, 3), dt.date(2024, 5, 6)))  # Friday to Monday
    df = spark.createDataFrame([(dt.datetime.combine(a, dt.time(15)), dt.datetime.combine(b, dt.time(9)))
                                for a, b in pairs], "s timestamp_ntz, e timestamp_ntz")
    got = df.select(X.business_days("s", "e").alias("b"), X.days_between("s", "e").alias("d")).collect()
    for (a, b), row in zip(pairs, got):
        expected = int(np.busday_count(a, b + dt.timedelta(days=1))) if b >= a else 0
        assert row.b == expected and row.d == (b - a).days
    assert (got[-1].d, got[-1].b) == (3, 2)


def test_positions_and_quantiles_brute_force(spark):
    rnd = random.Random(11)
    values = [rnd.choice([None, rnd.randint(-50, 500), rnd.randint(0, 5)]) for _ in range(3000)]
    groups = [rnd.choice(["x", "y", "z"]) for _ in values]
    df = spark.createDataFrame(list(zip(groups, values)), "g string, v long").repartition(7)
    q = {r.g: r for r in exact_quantiles(df, "v", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, ["g"], partitions=5).collect()}
    for g in "xyz":
        vals = [v for gg, v in zip(groups, values) if gg == g and v is not None]
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert getattr(q[g], name) == pytest.approx(float(np.quantile(vals, p)))
    names = spark.createDataFrame([(f"n{i:05d}",) for i in rnd.sample(range(100000), 2000)], "n string")
    pos = with_position(names, [F.col("n")], partitions=6).collect()
    ordered = sorted(r.n for r in pos)
    assert {r.n: r.position for r in pos} == {n: i + 1 for i, n in enumerate(ordered)}


def test_keyword_whole_words(spark):
    rows = [{"co_contractid": "1", "co_title": "Database migration"},
            {"co_contractid": "2", "co_title": "  DATA and cloud\tdata "},
            {"co_contractid": "3", "co_title": None},
            {"co_contractid": "4", "co_title": "Облако data-cloud"}]
    got = {r.co_contractid: r.matched_terms for r in search.keyword_search(contracts(spark, rows), ["data", "Cloud", "data"]).collect()}
    assert got == {"2": 2, "4": 2}


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_positions_without_adaptive_execution(spark, adaptive):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        rnd = random.Random(5)
        keys = rnd.sample(range(10**6), 3000)
        df = spark.createDataFrame([(f"k{k:07d}", k % 13) for k in keys], "k string, v int").repartition(9, "v")
        got = {r.k: r.position for r in with_position(df, [F.col("k")], partitions=7).collect()}
        assert got == {k: i + 1 for i, k in enumerate(sorted(got))}
        values = [rnd.randint(0, 100) for _ in range(2001)]
        vdf = spark.createDataFrame([(v,) for v in values], "v long").repartition(5)
        q = exact_quantiles(vdf, "v", {"q": 0.37}, partitions=4).first().q
        assert q == pytest.approx(float(np.quantile(values, 0.37)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
