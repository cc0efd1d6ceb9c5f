"""Answers worked out by hand for the joined table, histories, spellings and what builds on them.

All names, ids and texts are made up for the tests.
"""

import datetime as dt
from functools import partial

import pytest
from pyspark.sql import functions as F

from contractlens.operators import maintenance as mt
from contractlens.operators import mart as mart_module
from contractlens.operators import sets
from contractlens.operators.common import skew_split_join
from contractlens.operators.history import status_history
from contractlens.operators.managers import manager_labels
from contractlens.operators.mart import Dimensions, write_mart
from contractlens.operators.orders import order_lines
from contractlens.operators.profiles import customer_profile
from contractlens.operators.purge import purge_deleted
from contractlens.operators.spelling import respell, standard_spelling
from contractlens.operators.timeline import portfolio_in_force
from contractlens.plans import nightly
from contractlens.plans.figures import country_figures, customer_figures, status_figures, write_figures
from contractlens.plans.reports import country_report, customer_report, status_report
from contractlens.sources.schemas import (
    CONTRACT, CONTRACT_CHANGES, CONTRACT_COLUMNS, COUNTRY, COUNTRY_COORDS, CUSTOMER_MASTER, EMPLOYEE, LINEITEM, PART, RECORD_METADATA, REGION_LOOKUP,
)
from contractlens.sources.typed import declared_rows
from tests.helpers import rows_of_spark
from tests.test_maintenance import AS_OF, D, T0, change_row, contract_row, fresh

T1, T2, T3 = (dt.datetime(2025, m, 1) for m in (1, 2, 3))


def rows(df, *columns):
    return sorted(rows_of_spark(df.select(*columns) if columns else df), key=str)


def frame(spark, schema, *records):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in records], schema)


@pytest.fixture(scope="module")
def dims(spark):
    def customer(key, name, nation, at):
        return dict(c_custkey=key, c_name=name, c_nationkey=nation, updated_at=at)
    return Dimensions(
        frame(spark, CUSTOMER_MASTER, customer("k1", "Old name", 2, T1), customer("k1", "Beta", 1, T2), customer("k1", "Alpha", 1, T2),
              customer("k2", "Gamma", 9, None), customer("k3", "Delta", 2, None)),
        frame(spark, EMPLOYEE, dict(e_empkey="m1", e_name="Mia"), dict(e_empkey="m2")),
        frame(spark, COUNTRY, dict(n_nationkey=1, n_name="PERU"), dict(n_nationkey=1, n_name="CHILE"), dict(n_nationkey=2, n_name="MALI")),
        frame(spark, REGION_LOOKUP, dict(country_name="CHILE", region_name="South America")),
        frame(spark, RECORD_METADATA, dict(record_id="d", table_name="contract", deleted_at=T1, deleted_by="u"),
              dict(record_id="a", table_name="contract", tenant_id="t"), dict(record_id="a", table_name="customer", deleted_at=T1),
              dict(record_id="k3", table_name="customer", deleted_at=T2)))


@pytest.fixture(scope="module")
def contracts(spark):
    def row(i, manager, customer, amount, **more):
        return contract_row(co_contractid=i, co_contractmanager=manager, co_custkey=customer, co_amount=D(amount), **more)
    return spark.createDataFrame([
        row("a", "m1", "k1", 5, co_status="Draft", updated_at=None), row("a", "m1", "k1", 7, co_status="B", updated_at=T1),
        row("a", "m1", "k1", 9, co_status=None, updated_at=T1), row("b", "m2", "k2", 1, co_datesigned=T3),
        row("c", "m9", "k9", 2), row("d", "m1", "k1", 3), row("e", None, None, 4), row("f", "m2", "k3", -4), row(None, "m1", "k1", 8)], CONTRACT)


@pytest.mark.parametrize("broadcast", [True, False])
def test_mart_counts_every_contract_once(spark, dims, contracts, broadcast, monkeypatch):
    if not broadcast:
        monkeypatch.setattr(mart_module, "skew_split_join", partial(skew_split_join, hot_share=0.3, broadcast_rows=0))
    folder = f"{fresh('mart')}/out"
    mart = write_mart(contracts, dims, folder)
    # Of two rows with the latest update, the one with a status sorts before the one without.
    assert rows(mart, "co_contractid", "co_amount", "manager_name", "customer_name", "country_name", "region", "signed_year", "tenant_id") == sorted([
        ("a", 7, "Mia", "Alpha", "CHILE", "South America", None, "t"), ("b", 1, "m2", "Gamma", None, None, 2025, None),
        ("c", 2, "m9", None, None, None, None, None), ("e", 4, None, None, None, None, None, None),
        ("f", -4, "m2", "Delta", "MALI", "Other", None, None)], key=str)
    assert rows(spark.read.parquet(f"{folder}/quarantine"), "co_amount", "reason") == [(8, "missing id")]


def test_periods_follow_the_feed_not_its_stored_order(spark):
    contract = spark.createDataFrame([contract_row(co_contractid=i, co_status=s, updated_at=u) for i, s, u in (
        ("a", "Draft", T1), ("a", "Old", T0), ("b", None, None), ("c", "Draft", None), (None, "Draft", None))], CONTRACT)
    feed = [(1, "a", "Draft", "upsert", T1), (2, "a", "Approved", "upsert", T2), (2, "a", "Approved", "upsert", T2),
            (4, "a", None, "delete", T3), (3, "a", "Expired", "upsert", T2), (5, "b", None, "upsert", T2),
            (6, "n", "Draft", "upsert", T1), (7, "n", None, "delete", T2), (8, "n", "Draft", "upsert", T3), (9, "x", None, "delete", T3)]
    changes = [change_row(change_seq=q, co_contractid=i, co_status=s, op=o, received_at=t) for q, i, s, o, t in feed]
    expected = sorted([("a", 1, "Draft", None, T2), ("a", 2, "Approved", T2, T2), ("a", 3, "Expired", T2, T3), ("b", 1, None, None, None),
                       ("c", 1, "Draft", None, None), ("n", 1, "Draft", T1, T2), ("n", 2, "Draft", T3, None)], key=str)
    for order in (changes, changes[::-1]):
        assert rows(status_history(contract, spark.createDataFrame(order, CONTRACT_CHANGES))) == expected


def test_equal_texts_get_one_spelling(spark):
    values = ["Approved"] * 2 + ["approved "] * 2 + ["APPROVÉD", " approved", "Draft", "draft", None, ""]
    df = spark.createDataFrame([contract_row(co_status=v, co_title=v) for v in values], CONTRACT)
    found = standard_spelling(df, "co_status")
    assert {r.stored_value: (r.standard_value, r.row_count) for r in found.collect()} == {
        "Approved": ("Approved", 2), "approved ": ("Approved", 2), "APPROVÉD": ("Approved", 1), " approved": (" approved", 1),
        "Draft": ("Draft", 1), "draft": ("Draft", 1), "": ("", 1)}
    known = spark.createDataFrame([("approveD",), ("Zed",), (None,)], "key string")
    assert {r.standard_value for r in standard_spelling(df, "co_status", known).where("row_count = 2").collect()} == {"approveD"}
    back = respell(df, found)
    assert back.columns == df.columns
    assert rows(back, "co_status", "co_title") == sorted(
        [("Approved" if v and v.strip(" ").lower().startswith("appro") and v[0] != " " else "Draft" if v == "draft" else v, v) for v in values], key=str)


def test_rows_that_do_not_fit_are_set_aside(spark):
    stored = "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, l_quantity double, l_extendedprice double, " \
             "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    def line(order, part=1, quantity=2.5, tax=0.1):
        return (order, part, 1, 1, quantity, 10.0, 0.0, tax, "N", "O", dt.datetime(2025, 1, 2, 13))
    raw = [line(1), line(1), line(2, part=None), line(3, quantity=float("nan")), line(4, tax=1e14), line(None), line(5, quantity=float("inf")), line(6, 7)]
    good, bad = declared_rows(spark.createDataFrame(raw, stored), LINEITEM)
    assert rows(bad, "l_orderkey", "reason") == sorted([
        (2, "l_partkey is missing"), (3, "l_quantity does not fit decimal(15,2)"), (4, "l_tax does not fit decimal(15,2)"),
        (None, "l_orderkey is missing"), (5, "l_quantity does not fit decimal(15,2)")], key=str)
    orders = spark.createDataFrame([("1", "c", "O", dt.date(2025, 1, 1)), ("1", "b", "F", dt.date(2025, 1, 1))],
                                   "o_orderkey string, o_custkey string, o_orderstatus string, o_orderdate date")
    part = frame(spark, PART.fromDDL("p_partkey string, p_name string, p_brand string"), dict(p_partkey="1", p_name="bolt", p_brand="x"))
    lines = order_lines(good, orders, part)
    assert rows(lines, "l_orderkey", "l_quantity", "o_custkey", "p_name") == [("1", 2.5, "b", "bolt")] * 2 + [("6", 2.5, None, None)]
    assert lines.first().l_shipdate == dt.date(2025, 1, 2)


@pytest.mark.parametrize("share", [0.3, 1.0])
def test_profiles_join_laid_out_tables(spark, dims, contracts, share):
    mart = write_mart(contracts, dims, f"{fresh('mart')}/out")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = customer_profile(mart, dims.customer, dims.country, dims.metadata, f"{fresh('profile')}/out", share)
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert rows(found) == [("k1", "Alpha", "CHILE", 1, 7, None, None, "m1"), ("k2", "Gamma", None, 1, 1, T3, T3, "m2")]
    if share == 1.0:  # no frequent customer: both laid-out tables are summed and joined where they lie
        assert "Exchange" not in plan and "SortMergeJoin" in plan


def test_months_add_up(spark):
    held = [("A", dt.datetime(2024, 12, 31), None, 5), ("A", dt.datetime(2025, 1, 1), dt.datetime(2025, 3, 1), 7), ("A", T2, T1, 9),
            ("B", T1, dt.datetime(2025, 1, 20), 1), (None, T1, None, 3), ("A", None, None, 3), ("A", T1, None, None)]
    df = spark.createDataFrame([(r, s, e, D(a) if a else None) for r, s, e, a in held],
                               "region string, co_datesigned timestamp_ntz, co_enddate timestamp_ntz, co_amount decimal(10,0)")
    found = {(r.month.month, r.region): (r.started, r.ended, r.in_force, r.in_force_value)
             for r in portfolio_in_force(df, dt.datetime(2025, 3, 9), (2025, 2025)).collect()}
    assert found == {(1, "A"): (2, 0, 3, 12), (2, "A"): (0, 0, 3, 12), (3, "A"): (0, 1, 2, 5),
                     (1, "B"): (1, 1, 0, 0), (2, "B"): (0, 0, 0, 0), (3, "B"): (0, 0, 0, 0)}
    with pytest.raises(ValueError):
        portfolio_in_force(df, AS_OF, (2025, 2024))


def test_field_changes_mirror_when_tables_swap(spark):
    a = spark.createDataFrame([("1", "x", T1), ("2", None, None), ("3", "z", None)], "k string, v string, t timestamp_ntz")
    b = spark.createDataFrame([("1", "x", dt.datetime(2025, 1, 1, 0, 0, 0, 500000)), ("2", "y", None), ("4", "z", None)], a.schema)
    assert rows(sets.field_changes(a, b, "k")) == sorted([
        ("1", "changed", "t", "2025-01-01 00:00:00", "2025-01-01 00:00:00.5"), ("2", "changed", "v", None, "y"),
        ("3", "left_only", "", None, None), ("4", "right_only", "", None, None)], key=str)
    swap = {"left_only": "right_only", "right_only": "left_only", "changed": "changed"}
    assert rows(sets.field_changes(b, a, "k")) == sorted(
        [(k, swap[c], n, y, x) for k, c, n, x, y in rows(sets.field_changes(a, b, "k"))], key=str)
    assert sets.match_report(a, b, sets.field_changes(a, b, "k")).first()[2:] == (True, True, False)


def test_grouped_tables_are_compared_without_another_shuffle(spark):
    a = spark.createDataFrame([("1", "x", T1), ("1", "y", T2), ("2", None, None), (None, "n", T1)],
                              "k string, v string, updated_at timestamp_ntz")
    b = spark.createDataFrame([("1", "y", T2), ("2", "z", None), (None, "m", T1)], a.schema)
    left, right = (mart_module.latest_rows(df, "k", ["v"]) for df in (a, b))
    found = sets.field_changes(left, right, "k", null_keys=False)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert rows(found) == rows(sets.field_changes(left, right, "k")) == [("2", "changed", "v", None, "z")]


def test_purged_records_stay_gone(spark, dims, contracts):
    changes = spark.createDataFrame([change_row(change_seq=1, co_contractid="d", op="upsert", received_at=T1),
                                     change_row(change_seq=2, co_contractid="a", op="upsert", received_at=T1)], CONTRACT_CHANGES)
    tables = {"contract": contracts, "customer": dims.customer, "employee": dims.employee}
    folder = f"{fresh('purge')}/out"
    log = purge_deleted(tables, changes, dims.metadata, folder)
    assert rows(log, "record_id", "table_name", "rows_removed", "changes_removed") == [
        ("a", "customer", 0, 0), ("d", "contract", 1, 1), ("k3", "customer", 1, 0)]
    left = {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
    assert left["contract"].count() == contracts.count() - 1  # rows without an id stay
    again = purge_deleted(left, spark.read.parquet(f"{folder}/contract_changes"), dims.metadata, f"{fresh('purge')}/out")
    assert again.agg(F.sum("rows_removed"), F.sum("changes_removed")).first() == (0, 0)
    assert purge_deleted(tables, changes, dims.metadata, f"{fresh('purge')}/out", before=T2).count() == 2


def test_nightly_build_restarts(spark, dims, contracts, monkeypatch):
    store = f"{fresh('nightly')}/store"
    changes = spark.createDataFrame([], CONTRACT_CHANGES)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(nightly, "_sums", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        nightly.nightly_build(contracts, changes, dims, AS_OF, store)
    found = nightly.nightly_build(contracts, changes, dims, AS_OF, store)
    assert rows(found) == sorted([("quarantine", 1, 8), ("clean", 8, 27), ("snapshot", 8, 27), ("mart", 5, 10), ("status_totals", 1, 7),
                                  ("customer_years", 1, 1), ("country_years", 0, 0)], key=str)
    assert nightly.read_nightly(spark, store, "mart").count() == 5


def test_nightly_build_deals_contracts_once(spark, dims, contracts, monkeypatch):
    changes = spark.createDataFrame([change_row(change_seq=1, co_contractid="n", op="upsert", received_at=T1),
                                     change_row(change_seq=2, co_contractid="b", op="delete", received_at=T1)], CONTRACT_CHANGES)
    written = {}

    def spy(write):
        def wrapped(df, path, *more):
            written[path.rsplit("/", 1)[1]] = df
            return write(df, path, *more)
        return wrapped
    monkeypatch.setattr(nightly, "key_groups", lambda df: 3)
    for name in ("write_grouped", "write_table"):
        monkeypatch.setattr(nightly, name, spy(getattr(nightly, name)))
    twice = contracts.unionByName(contracts)
    store = f"{fresh('nightly')}/store"
    nightly.nightly_build(twice, changes, dims, AS_OF, store)

    def shuffles(name):
        return written[name]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(co_contractid#")
    # The merge shuffles the changes only.
    assert (shuffles("snapshot"), shuffles("current")) == (1, 0)
    clean = contracts.where("co_contractid IS NOT NULL")
    merged = mt.contract_upsert(clean, changes, AS_OF)
    assert rows(nightly.read_nightly(spark, store, "clean"), *CONTRACT_COLUMNS) == rows(clean)
    assert rows(nightly.read_nightly(spark, store, "snapshot")) == rows(merged)
    current = mart_module.current_contracts(merged, dims.metadata)
    assert rows(nightly.read_nightly(spark, store, "current")) == rows(current)


def test_last_signing_drops_fractions(spark):
    stats = spark.createDataFrame([("a", 1, D(5), 5.0, dt.datetime(2026, 6, 30, 9, 5, 0, 900000), True), ("b", 1, D(5), 5.0, None, False)],
                                  "co_contractmanager string, total_contracts long, total_value decimal(20,0), avg_value double, "
                                  "last_contract_date timestamp_ntz, recent_activity boolean")
    assert rows(manager_labels(stats, AS_OF), "co_contractmanager", "last_signing_label") == [("a", "2026-06-30 09:05:00"), ("b", None)]


def test_report_figures(spark, dims):
    def signed(customer, year, amount, **more):
        return contract_row(co_contractid="i", co_custkey=customer, co_datesigned=dt.datetime(year, 5, 1), co_amount=D(amount), **more)
    contract = spark.createDataFrame([signed("k2", 2020, 10), signed("k2", 2022, 30), signed("k3", 2021, 0), signed("k3", 2022, 5)], CONTRACT)
    report = customer_report(contract, dims.customer, top_n=1)
    found = {r[:3]: r[3] for r in rows_of_spark(write_figures(report, customer_figures, f"{fresh('figures')}/customer"))}
    # 2021 has no value at all, so only the top name's row for 2020 and 2022 is left of the matrix.
    assert {k[1:]: v for k, v in found.items() if k[0] == "matrix"} == {("Gamma", "2020"): 10, ("Gamma", "2022"): 30}
    assert found["summary", "Gamma", "top_customer_value"] == 40 and found["movers", "Delta", "growing"] == 5
    assert found["trend", "2021", "growth_pct"] == -100 and found["trend", "2022", "growth_pct"] is None
    assert found["segments", "Growing (2-3 years)", "customer_count"] == 2
    coords = frame(spark, COUNTRY_COORDS, *[dict(country_name="MALI", capital=c, latitude=" 1.5", longitude=x) for c, x in (("X", "2"), ("Y", "3"), ("Z", "n/a"))])
    report = country_report(contract, dims.customer, dims.country, coords, dims.regions)
    figures = rows_of_spark(write_figures(report, country_figures, f"{fresh('figures')}/country"))
    assert sorted(v for p, _, m, v in figures if (p, m) == ("map", "longitude")) == [2, 3]
    assert ("ranking", "MALI", "total_value", 5.0) in figures and ("regions", "Other", "total_value", 5.0) in figures


def test_status_figures_of_no_records(spark, dims):
    def row(manager, status, amount):
        return contract_row(co_contractid="i", co_contractmanager=manager, co_status=status, co_amount=D(amount))
    contract = spark.createDataFrame([row("m1", "A", 3), row("m1", None, 4), row("m2", "B", 5)], CONTRACT)
    found = rows_of_spark(write_figures(status_report(contract, dims.employee), status_figures, f"{fresh('figures')}/status"))
    figures = {r[:3]: r[3] for r in found}
    assert len(figures) == len(found) and figures["matrix", "m1", "B"] == 0 and figures["summary", "m1", "top_manager_value"] == 7
    assert figures["funnel", "", "raw_count"] == 3 and figures["funnel", "", "group_count"] == 2
    none = status_report(contract, dims.employee, statuses=["C"])
    assert sorted(rows_of_spark(write_figures(none, status_figures, f"{fresh('figures')}/none"))) == sorted(
        ("funnel", "", m, n) for m, n in (("raw_count", 3), ("after_amount_count", 3), ("after_status_count", 0), ("group_count", 0)))
