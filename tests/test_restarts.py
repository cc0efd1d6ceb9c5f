"""Jobs that stop between two writes and start again on the same target."""

import pytest

from contractlens.operators import maintenance as mt
from contractlens.operators import status as st
from contractlens.sources.schemas import CONTRACT, EMPLOYEE
from contractlens.streaming import jobs
from tests.helpers import assert_rows_equal, rows_of_spark
from tests.test_maintenance import D, contract_row, fresh


def _stop(*args, **kwargs):
    raise RuntimeError("stopped")


def _contracts(spark, rows):
    return spark.createDataFrame([contract_row(co_contractid=str(i), co_contractmanager=m, co_status=s, co_amount=D(a))
                                  for i, (m, s, a) in enumerate(rows)], CONTRACT)


def test_ingest_restarts_on_the_same_target(spark, monkeypatch):
    source, out = f"{fresh('ingest')}/in", fresh("ingest")
    _contracts(spark, [("m", "Draft", 1), ("n", None, 2)]).write.parquet(source)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(mt, "record_run", _stop)
        mt.contract_ingest(spark, source, f"{out}/clean", f"{out}/bad")
    assert mt.contract_ingest(spark, source, f"{out}/clean", f"{out}/bad").count() == 2


def test_stopped_refresh_leaves_all_tables_as_they_were(spark, monkeypatch):
    employee = spark.createDataFrame([("m", "One", None, None)], EMPLOYEE)
    store = f"{fresh('summary')}/store"
    before = _contracts(spark, [("m", "Draft", 1), (None, "Draft", 2), ("n", "Draft", 4)])
    after = _contracts(spark, [("m", "Draft", 1), (None, "Draft", 52), ("n", "Draft", 4)])
    mt.refresh_summaries(before, employee, store)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(mt, "with_position", _stop)
        mt.refresh_summaries(after, employee, store, ["m", None])
    assert mt.read_summary(spark, store, "contract_summary").first().total_value == 7
    base = mt.refresh_summaries(after, employee, store, ["m", None])
    assert_rows_equal(rows_of_spark(base), [("m", "Draft", 1, 1), (None, "Draft", 1, 52), ("n", "Draft", 1, 4)])
    assert mt.read_summary(spark, store, "contract_summary").first().total_value == 57


def test_stream_ignores_an_attempt_that_was_not_finished(spark, monkeypatch):
    base = fresh("stream")
    data = _contracts(spark, [("m", "Draft", 1), ("n", "Draft", 2), ("m", "Draft", 4)])
    data.write.parquet(f"{base}/in")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(jobs, "record_run", _stop)
        jobs.await_all(jobs.start_status_totals(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt"))
    assert jobs.recorded_runs(spark, f"{base}/out").count() == 0
    jobs.await_all(jobs.start_status_totals(spark, f"{base}/in", f"{base}/out", f"{base}/ckpt"))
    assert_rows_equal(rows_of_spark(jobs.read_status_totals(spark, f"{base}/out")),
                      rows_of_spark(st.manager_status_totals(data)))
