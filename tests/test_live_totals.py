"""Totals kept under changes, merged batches and ingest against the written table.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from contractlens.operators import maintenance as mt
from contractlens.operators import publishing as pb
from contractlens.operators import status as st
from contractlens.sources.schemas import CONTRACT, CONTRACT_CHANGES
from contractlens.streaming import jobs
from tests.helpers import assert_rows_equal, rows_of_spark
from tests.test_maintenance import D, contract_row, fresh

T0 = dt.datetime(2024, 1, 1)


def change(seq, key, op="upsert", day=0, **values):
    values |= {"change_seq": seq, "co_contractid": key, "op": op, "received_at": T0 + dt.timedelta(days=day)}
    return tuple(values.get(f.name) for f in CONTRACT_CHANGES.fields)


def amounts(manager, status, amount):
    return {"co_contractmanager": manager, "co_status": status, "co_amount": amount if amount is None else D(amount)}


def run(spark, contract, base, rows, **options):
    """Deliver ``rows`` as one more file and process it."""
    spark.createDataFrame(rows, CONTRACT_CHANGES).coalesce(1).write.mode("append").parquet(f"{base}/in")
    jobs.await_all(jobs.start_live_totals(spark, contract, f"{base}/in", f"{base}/store", f"{base}/ckpt", 1, **options))
    return rows_of_spark(jobs.read_live_totals(spark, f"{base}/store"))


def test_changes_move_figures_between_groups(spark):
    contract = spark.createDataFrame([contract_row(co_contractid=key, **amounts(*rest)) for key, *rest in [
        ("a", "m", "Draft", 5), ("a", "m", "Draft", 7), ("b", "m", "Draft", 1), ("c", "n", "Signed", 2),
        (None, "n", "Signed", 4), ("d", "n", None, 8), ("e", "n", "Signed", -3)]], CONTRACT)
    base = fresh("live")
    # Both rows of a move; c goes; f is new; a change without an id does nothing.
    first = [change(1, "a", day=2, **amounts("n", "Signed", 10)), change(2, "c", "delete", day=2),
             change(3, "f", day=1, **amounts("k", "Draft", 6)), change(4, None, **amounts("k", "Draft", 6))]
    assert_rows_equal(run(spark, contract, base, first),
                      [("m", "Draft", 1, 1), ("n", "Signed", 3, 24), ("k", "Draft", 1, 6)])
    # An older change and a repeated one alter nothing; the group of b disappears.
    second = [change(0, "a", "delete", day=1), first[0], change(5, "b", day=3, **amounts("m", "Draft", 0)),
              change(6, "f", "delete", day=3), change(7, "f", day=4, **amounts("k", "Signed", 9))]
    assert_rows_equal(run(spark, contract, base, second), [("n", "Signed", 3, 24), ("k", "Signed", 1, 9)])
    # A deleted id that comes back counts for every row it had.
    third = [change(8, "a", "delete", day=5)]
    assert_rows_equal(run(spark, contract, base, third), [("n", "Signed", 1, 4), ("k", "Signed", 1, 9)])
    fourth = [change(9, "a", day=6, **amounts("m", "Draft", 3))]
    assert_rows_equal(run(spark, contract, base, fourth),
                      [("m", "Draft", 2, 6), ("n", "Signed", 1, 4), ("k", "Signed", 1, 9)])


def test_stops_and_merges_change_no_figure(spark, monkeypatch):
    rng = random.Random(3)

    def some():
        return amounts(rng.choice("mno"), rng.choice(["Draft", "Signed", None]), rng.choice([None, 0, 1, 20, 300]))
    contract = spark.createDataFrame([contract_row(co_contractid=rng.choice("abcdefgh"), **some()) for _ in range(20)], CONTRACT)
    changes = [change(seq, rng.choice("abcdefghij"), rng.choice(["upsert", "upsert", "delete"]), rng.randrange(9), **some())
               for seq in range(30)]
    rng.shuffle(changes)
    base, record = fresh("live"), pb.record_run
    for at in range(0, 30, 6):
        stops = iter([at == 12, at == 12])

        def stop_between(spark, root, run, number):
            if "/totals" in root and next(stops, False):  # the changes are recorded, the totals are not
                raise RuntimeError("stopped")
            record(spark, root, run, number)
        if at == 12:
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
                patch.setattr(jobs, "record_run", stop_between)
                run(spark, contract, base, changes[at: at + 6], merge_after=2)
        found = run(spark, contract, base, changes[at: at + 6], merge_after=2)
        merged = mt.contract_upsert(contract, spark.createDataFrame(changes[:at + 6], CONTRACT_CHANGES), T0)
        assert_rows_equal(found, rows_of_spark(st.manager_status_totals(merged)))
    folder, last = pb.open_period(spark, f"{base}/store/totals")
    assert last >= 3 and pb.recorded_runs(spark, folder).count() <= 3


def test_merged_batches_read_the_same_while_a_reader_goes_on(spark):
    base = fresh("merge")
    rows = [contract_row(co_contractid=str(i), **amounts("mn"[i % 2], "Draft", i + 1)) for i in range(6)]
    open_reader = None
    for i, row in enumerate(rows):
        spark.createDataFrame([row], CONTRACT).write.mode("append").parquet(f"{base}/in")
        jobs.await_all(jobs.start_status_totals(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt", merge_after=2))
        if i == 1:
            open_reader = jobs.read_status_totals(spark, f"{base}/out")
    assert_rows_equal(rows_of_spark(jobs.read_status_totals(spark, f"{base}/out")), [("m", "Draft", 3, 9), ("n", "Draft", 3, 12)])
    assert_rows_equal(rows_of_spark(open_reader), [("m", "Draft", 1, 1), ("n", "Draft", 1, 2)])
    assert pb.recorded_runs(spark, f"{base}/out").count() == 2


def test_ingest_keeps_no_state_and_skips_unfinished_attempts(spark, monkeypatch):
    base = fresh("ingest")
    data = spark.createDataFrame([contract_row(co_contractid="a"), contract_row(co_contractid="a", co_datesigned=T0)], CONTRACT)

    def start():
        jobs.await_all(jobs.start_contract_ingest(spark, f"{base}/in", f"{base}/clean", f"{base}/bad", f"{base}/ckpt"))

    def stop(*args):
        raise RuntimeError("stopped")
    data.write.parquet(f"{base}/in")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(jobs, "record_run", stop)
        start()
    start()
    data.write.mode("append").parquet(f"{base}/in")
    start()
    assert jobs.read_ingested(spark, f"{base}/clean").count() == 2
    paths = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{base}/ckpt/clean").select("path")
    assert paths.where("path LIKE '%/state/%'").isEmpty()
