"""Round trips, merges, refreshes, ingest and streams on small hand-made tables."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from contractlens.operators import maintenance as mt
from contractlens.operators import quality as qa
from contractlens.operators import sets
from contractlens.operators import status as st
from contractlens.sources import files
from contractlens.sources.schemas import CONTRACT, CONTRACT_CHANGES, CONTRACT_COLUMNS, EMPLOYEE
from contractlens.streaming import jobs
from tests.helpers import assert_rows_equal, rows_of_spark

D = Decimal
T0 = dt.datetime(2024, 1, 1)
AS_OF = dt.datetime(2026, 6, 30)


def contract_row(**values):
    return tuple(values.get(f.name) for f in CONTRACT.fields)


def change_row(**values):
    return tuple(values.get(f.name) for f in CONTRACT_CHANGES.fields)


def fresh(name):
    return tempfile.mkdtemp(prefix=f"run-{name}-")


def test_csv_round_trip_keeps_text_exactly(spark):
    # Awkward manager names made up for the test.
    names = [" lead blank", "trail blank ", "tab\there", 'quote "q"', "comma, here", "line\nbreak",
             "Ünïcödé 名前", "", None, "\\back\\slash", "#hash"]
    rows = [(str(i), f"m{i}", n, "Draft" if i % 2 else None, D(i * 1000 + 7)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "co_contractid string, co_contractmanager string, manager_name string, "
                                     "co_status string, co_amount decimal(10,0)")
    path = os.path.join(fresh("csv"), "out")
    files.csv_sink(df, path)
    back = files.csv_scan(spark, path, df.schema)
    assert back.schema == df.schema
    assert_rows_equal(rows_of_spark(back), rows_of_spark(df))


def test_json_round_trip_writes_explicit_nulls(spark):
    df = spark.createDataFrame(
        [(None, 3, D(12), 4.0, dt.datetime(2025, 1, 2, 3, 4, 5, 600000), True),
         ("m", 1, D(9999999999), None, None, False)],
        "co_contractmanager string, total_contracts long, total_value decimal(20,0), avg_value double, "
        "last_contract_date timestamp_ntz, recent_activity boolean")
    path = os.path.join(fresh("json"), "out")
    files.json_sink(df, path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"co_contractmanager":null' in text and '"last_contract_date":null' in text
    assert_rows_equal(rows_of_spark(files.json_scan(spark, path, df.schema)), rows_of_spark(df))


def test_upsert_semantics(spark):
    contract = spark.createDataFrame([
        contract_row(co_contractid="A", co_status="Draft", co_amount=D(1), created_at=T0, updated_at=T0),
        contract_row(co_contractid="A", co_status="Draft", co_amount=D(1), created_at=T0, updated_at=T0),
        contract_row(co_contractid="B", co_status="Draft", co_amount=D(2), created_at=T0, updated_at=T0),
        contract_row(co_contractid="C", co_status="Draft", co_amount=D(3), created_at=T0, updated_at=T0),
        contract_row(co_contractid=None, co_status="Draft", co_amount=D(4), created_at=T0, updated_at=T0),
    ], CONTRACT)
    t1, t2 = dt.datetime(2026, 5, 1), dt.datetime(2026, 6, 1)
    changes = spark.createDataFrame([
        change_row(change_seq=1, co_contractid="A", co_status="Draft", co_amount=D(1), op="upsert", received_at=t1),
        change_row(change_seq=2, co_contractid="B", op="delete", received_at=t1),
        change_row(change_seq=3, co_contractid="C", co_status="Approved", co_amount=D(3), op="upsert", received_at=t2),
        change_row(change_seq=3, co_contractid="C", co_status="Approved", co_amount=D(3), op="upsert", received_at=t2),
        change_row(change_seq=9, co_contractid="C", co_status="Expired", co_amount=D(3), op="upsert", received_at=t1),
        change_row(change_seq=4, co_contractid="N", co_status="Draft", co_amount=D(8), op="upsert", received_at=t1),
        change_row(change_seq=5, co_contractid=None, op="delete", received_at=t2),
    ], CONTRACT_CHANGES)
    out = mt.contract_upsert(contract, changes, AS_OF).collect()
    by_id = {}
    for r in out:
        by_id.setdefault(r.co_contractid, []).append(r)
    assert sorted(by_id, key=str) == sorted(["A", "C", "N", None], key=str)
    assert len(by_id["A"]) == 2 and all(r.updated_at == T0 for r in by_id["A"])
    assert by_id["C"][0].co_status == "Approved" and by_id["C"][0].updated_at == AS_OF
    assert by_id["C"][0].created_at == T0
    assert by_id["N"][0].created_at == AS_OF == by_id["N"][0].updated_at
    diff = sets.multiset_diff(contract, mt.contract_upsert(contract, changes, AS_OF), CONTRACT_COLUMNS)
    assert diff.where("side = 'only_a'").count() == 2 and diff.where("side = 'only_b'").count() == 2


def _contracts(spark, rows):
    return spark.createDataFrame([contract_row(co_contractid=str(i), co_contractmanager=m, co_status=s,
                                               co_amount=D(a)) for i, (m, s, a) in enumerate(rows)], CONTRACT)


def test_partial_refresh_equals_full_rebuild(spark):
    emp = spark.createDataFrame([("m1", "One", None, None), ("m2", None, None, None), ("m3", "Three", None, None)],
                                EMPLOYEE)
    before = _contracts(spark, [("m1", "Draft", 5), ("m1", "Approved", 7), ("m2", "Draft", 1), ("m3", None, 4),
                                (None, "Draft", 2)])
    after = _contracts(spark, [("m2", "Draft", 1), ("m2", "Expired", 9), ("m3", None, 4), (None, "Draft", 2),
                               ("m4", "Draft", 3)])
    store = os.path.join(fresh("summary"), "store")
    mt.refresh_summaries(before, emp, store)
    partial = mt.refresh_summaries(after, emp, store, ["m1", "m2", "m4"])
    full_store = os.path.join(fresh("summary-full"), "store")
    full = mt.refresh_summaries(after, emp, full_store)
    assert_rows_equal(rows_of_spark(partial), rows_of_spark(full))
    for name in ("top_managers", "contract_summary", "distinct_statuses", "manager_directory"):
        assert_rows_equal(rows_of_spark(mt.read_summary(spark, store, name)),
                          rows_of_spark(mt.read_summary(spark, full_store, name)))


def test_ingest_quarantines_and_deduplicates(spark):
    rows = [contract_row(co_contractid="1", co_title=" Mixed Case ", co_datesigned=T0),
            contract_row(co_contractid="1", co_title=" Mixed Case ", co_datesigned=T0),
            contract_row(co_contractid="1", co_title="other"),
            contract_row(co_contractid=None, co_title="lost")]
    src = os.path.join(fresh("ingest-src"), "contract.parquet")
    spark.createDataFrame(rows, CONTRACT).write.parquet(src)
    out = fresh("ingest")
    first = rows_of_spark(mt.contract_ingest(spark, src, f"{out}/clean", f"{out}/bad"))
    again = rows_of_spark(mt.contract_ingest(spark, src, f"{out}/clean", f"{out}/bad"))
    assert len(first) == 2 and sorted(r[-1] or 0 for r in first) == [0, 2024]
    assert_rows_equal(again, first)
    bad = mt.read_quarantined(spark, f"{out}/clean", f"{out}/bad").collect()
    assert len(bad) == 1 and bad[0].reason == "missing id"


def test_validation_fails_on_missing_columns_and_empty_tables(spark):
    with pytest.raises(ValueError):
        qa.validate_rows(spark.createDataFrame([("x",)], "co_contractid string"), AS_OF)
    with pytest.raises(ValueError):
        qa.validate_rows(spark.createDataFrame([], CONTRACT), AS_OF)


def test_status_stream_restart_matches_batch(spark):
    data = _contracts(spark, [(f"m{i % 3}", ["Draft", "Approved", None][i % 3], (i % 7) - 1) for i in range(60)])
    base = fresh("stream")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    data.where("cast(co_contractid as int) < 30").repartition(3).write.parquet(src)
    jobs.await_all(jobs.start_status_totals(spark, src, out, ckpt, max_files=1))
    data.where("cast(co_contractid as int) >= 30").repartition(3).write.mode("append").parquet(src)
    jobs.await_all(jobs.start_status_totals(spark, src, out, ckpt, max_files=1))
    jobs.await_all(jobs.start_status_totals(spark, src, out, ckpt, max_files=1))  # nothing new: no double count
    assert_rows_equal(rows_of_spark(jobs.read_status_totals(spark, out)),
                      rows_of_spark(st.manager_status_totals(data)))


def test_positions_survive_wide_rows(spark):
    df = spark.range(500).select(F.format_string("k%04d", (F.col("id") * 7919) % 500).alias("k"),
                                 F.col("id").alias("payload"))
    from contractlens.operators.ordering import with_position
    pos = with_position(df, [F.col("k")], partitions=4).collect()
    assert sorted(r.position for r in pos) == list(range(1, 501))
    assert all(r.position == int(r.k[1:]) + 1 for r in pos)


def test_skew_split_join_equals_plain_join(spark):
    from contractlens.operators.common import skew_split_join
    rows = [("hot", i) for i in range(900)] + [(f"k{i % 40}", i) for i in range(100)] + [("none", 1)]
    big = spark.createDataFrame(rows, "k string, v int")
    small = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"K{i}") for i in range(30)], "key string, name string")
    split = skew_split_join(big, small, "k", "key", "left", hot_share=0.05, broadcast_rows=0)
    plain = big.join(small, big["k"] == small["key"], "left")
    assert_rows_equal(rows_of_spark(split.select("k", "v", "name")), rows_of_spark(plain.select("k", "v", "name")))
