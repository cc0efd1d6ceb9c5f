"""Scope filters against SQL, and the ingest and change-feed streams against their batch jobs."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from contractlens.operators import maintenance as mt
from contractlens.plans import table_jobs as tj
from contractlens.sources.schemas import CONTRACT, CONTRACT_CHANGES, CONTRACT_COLUMNS
from contractlens.sources.tables import load_tables
from contractlens.streaming import jobs
from tests.helpers import assert_matches_sql, assert_rows_equal, duck, rows_of_spark

AS_OF = dt.datetime(2026, 6, 30)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_scope_by_tenant_and_owner(spark, request, folder):
    root = request.getfixturevalue(folder)
    t = load_tables(spark, root)
    con = duck(root)
    tenant, owner = con.execute(
        "SELECT tenant_id, record_owner FROM record_metadata WHERE table_name = 'contract' "
        "AND tenant_id IS NOT NULL AND record_owner IS NOT NULL GROUP BY 1, 2 ORDER BY count(*) DESC LIMIT 1"
    ).fetchone()
    scoped = tj.SCOPE_RECORDS_SQL.replace("LEFT JOIN", "JOIN") + f" AND md.tenant_id = '{tenant}'"
    assert_matches_sql(mt.scope_records(t.contract, t.record_metadata, tenant=tenant), con, scoped)
    both = scoped + f" AND md.record_owner = '{owner}'"
    assert_matches_sql(mt.scope_records(t.contract, t.record_metadata, tenant=tenant, owner=owner), con, both)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def test_ingest_stream_drops_repeats_across_batches(spark):
    rows = [_row(CONTRACT, co_contractid=str(i % 7), co_title=f"t{i % 5}", co_amount=Decimal(i % 3),
                 co_datesigned=dt.datetime(2020 + i % 4, 1, 1) if i % 6 else None) for i in range(40)]
    rows += [_row(CONTRACT, co_contractid=None, co_title="lost")] * 2
    data = spark.createDataFrame(rows, CONTRACT)
    base = tempfile.mkdtemp(prefix="run-ingest-stream-")
    src, clean, bad, ckpt = f"{base}/in", f"{base}/clean", f"{base}/bad", f"{base}/ckpt"
    data.repartition(3).write.parquet(src)
    jobs.await_all(jobs.start_contract_ingest(spark, src, clean, bad, ckpt, max_files=1))
    data.repartition(2).write.mode("append").parquet(src)  # every row arrives again later
    jobs.await_all(jobs.start_contract_ingest(spark, src, clean, bad, ckpt, max_files=1))
    expected, _ = mt.split_for_ingest(data)
    assert_rows_equal(rows_of_spark(jobs.read_ingested(spark, clean)), rows_of_spark(expected))
    assert spark.read.parquet(bad).count() == 4  # quarantine keeps every arrival of the id-less rows


def test_change_stream_matches_batch_merge(spark):
    t0 = dt.datetime(2024, 1, 1)
    contract = spark.createDataFrame(
        [_row(CONTRACT, co_contractid=k, co_status="Draft", created_at=t0, updated_at=t0) for k in "ABCD"]
        + [_row(CONTRACT, co_contractid=None, co_status="Draft")], CONTRACT)
    day = dt.timedelta(days=1)
    changes = spark.createDataFrame([
        _row(CONTRACT_CHANGES, change_seq=1, co_contractid="A", co_status="Approved", op="upsert", received_at=t0 + day),
        _row(CONTRACT_CHANGES, change_seq=2, co_contractid="A", co_status="Expired", op="upsert", received_at=t0 + 3 * day),
        _row(CONTRACT_CHANGES, change_seq=3, co_contractid="B", op="delete", received_at=t0 + 2 * day),
        _row(CONTRACT_CHANGES, change_seq=4, co_contractid="E", co_status="Draft", op="upsert", received_at=t0 + 2 * day),
        _row(CONTRACT_CHANGES, change_seq=5, co_contractid="C", co_status="Draft", op="upsert", received_at=t0 + day),
    ], CONTRACT_CHANGES)
    base = tempfile.mkdtemp(prefix="run-change-stream-")
    src, out, ckpt = f"{base}/in", f"{base}/out", f"{base}/ckpt"
    # The newest change for A arrives first; the older one, and a redelivery, later.
    changes.where("change_seq = 2").write.parquet(src)
    jobs.await_all(jobs.start_change_feed(spark, src, out, ckpt, max_files=1))
    changes.where("change_seq <> 2").coalesce(1).write.mode("append").parquet(src)
    changes.coalesce(1).write.mode("append").parquet(src)
    jobs.await_all(jobs.start_change_feed(spark, src, out, ckpt, max_files=1))
    streamed = jobs.snapshot_from_changes(spark, contract, out, AS_OF).select(*CONTRACT_COLUMNS)
    batch = mt.contract_upsert(contract, changes, AS_OF)
    assert_rows_equal(rows_of_spark(streamed), rows_of_spark(batch))
    a = [r for r in streamed.collect() if r.co_contractid == "A"][0]
    assert a.co_status == "Expired"
