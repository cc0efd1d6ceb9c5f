"""Physical plans: no Python evaluation, no cartesian products, filters at the scan, top-k without a full sort."""

import contextlib
import datetime as dt
import io
import inspect

import pytest

from contractlens.operators.filters import filter_signed_between, filter_year_range
from contractlens.plans import country_jobs, customer_jobs, manager_jobs, status_jobs
from contractlens.sources.tables import load_tables

JOBS = [fn for module in (status_jobs, customer_jobs, country_jobs, manager_jobs)
        for name, fn in inspect.getmembers(module, inspect.isfunction) if name.startswith("run_")]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation_or_cartesian_product(spark, sf_small, job):
    plan = plan_text(job(spark, sf_small))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_signing_filters_reach_the_scan(spark, sf_small):
    contract = load_tables(spark, sf_small).contract
    plan = plan_text(filter_signed_between(contract, dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31)))
    assert "PushedFilters: [IsNotNull(co_datesigned), GreaterThanOrEqual(co_datesigned" in plan
    plan = plan_text(filter_year_range(contract, 2020, 2021).select("co_amount"))
    assert "LessThan(co_datesigned" in plan
    assert "ReadSchema: struct<co_amount:decimal(10,0),co_datesigned:timestamp_ntz>" in plan


def test_top_managers_take_ordered(spark, sf_small):
    plan = plan_text(status_jobs.run_top_managers(spark, sf_small))
    assert "TakeOrderedAndProject" in plan


def test_customer_values_aggregate_before_the_join(spark, sf_small):
    plan = plan_text(customer_jobs.run_customer_year_value(spark, sf_small))
    head, _, tail = plan.partition("Join")
    assert "HashAggregate" in tail  # the contract side is aggregated below the join


def test_year_filter_prunes_ingested_partitions(spark, sf_small, tmp_path):
    from contractlens.operators.maintenance import contract_ingest
    from contractlens.sources.tables import table_path
    out = str(tmp_path / "ingest")
    clean = contract_ingest(spark, table_path(sf_small, "contract"), f"{out}/clean", f"{out}/bad")
    plan = plan_text(filter_year_range(clean, 2020, 2021).select("co_amount"))
    assert "PartitionFilters: [isnotnull(signed_year" in plan and "signed_year#" in plan


def test_known_manager_filter_stays_above_the_aggregate(spark, sf_small):
    plan = plan_text(status_jobs.run_top_managers(spark, sf_small))
    assert "LeftSemi" not in plan  # a semi-join would be pushed below the aggregate onto every contract
    scan_at = plan.index("Scan parquet")
    assert "HashAggregate" in plan[:scan_at]
