"""Hand-made answers for values that are easy to get slightly wrong."""

import datetime as dt

from pyspark.sql import functions as F

from contractlens.operators import maintenance as mt
from contractlens.operators import reshape
from contractlens.operators.statistics import approx_distinct_counts
from contractlens.plans.reports import customer_report
from contractlens.sources.schemas import CONTRACT, CUSTOMER_MASTER
from tests.test_maintenance import D, contract_row


def test_small_distinct_counts_are_exact(spark):
    rows = spark.range(20_000 * 9).select(
        (F.col("id") % 20_000).cast("string").alias("co_contractmanager"), F.lit(1).alias("co_amount"),
        F.when(F.col("id") >= 20_000, F.col("id").cast("string")).otherwise("").alias("co_custkey"),
        F.lit(None).cast("string").alias("co_status"))
    found = approx_distinct_counts(rows).groupBy("approx_customers", "approx_statuses").count().collect()
    assert [tuple(r) for r in found] == [(9, 0, 20_000)]


def test_fields_come_from_valid_json_objects_only(spark):
    # Broken JSON made up for the test.
    texts = {'{"source":"a"}': "a", '{"source":"a"} junk': None, "{'source':'a'}": None, '{"source":"a"},{}': None,
             '"{}"': None, "": None, ' {"source":"a", "region": {"code": "x"}} ': "a", '{"source":"a"': None}
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "metadata string")
    found = {r[0]: r[1] for r in df.select("metadata", mt.json_fields("metadata", mt.METADATA_FIELDS)["source"]).collect()}
    assert found == texts | {None: None}


def test_matrix_of_more_than_ten_thousand_statuses(spark):
    totals = spark.range(10_050).select(F.when(F.col("id") < 9, "m").otherwise("n").alias("co_contractmanager"),
                                        F.col("id").cast("string").alias("co_status"),
                                        F.lit(2).cast("decimal(20,0)").alias("total_value"))
    grid = reshape.status_pivot(totals)
    assert grid.groupBy("co_contractmanager").agg(F.count("*"), F.sum("total_value")).orderBy(
        "co_contractmanager").collect() == [("m", 10_050, 18), ("n", 10_050, 20_082)]


def test_wide_matrix_names_differ_without_case(spark):
    totals = spark.createDataFrame([("m", "Draft", D(1)), ("m", "draft", D(2)), ("n", "", D(3))],
                                   "co_contractmanager string, co_status string, total_value decimal(20,0)")
    wide = reshape.status_matrix_wide(totals)
    assert wide.columns == ["co_contractmanager", "(blank)", "Draft", "draft (2)"]
    assert sorted(map(tuple, wide.collect())) == [("m", 0, 1, 2), ("n", 3, 0, 0)]


def test_customer_matrix_keeps_years_of_other_names(spark):
    contracts = spark.createDataFrame([
        contract_row(co_contractid="1", co_custkey="a", co_amount=D(9), co_datesigned=dt.datetime(2023, 1, 1)),
        contract_row(co_contractid="2", co_custkey="b", co_amount=D(1), co_datesigned=dt.datetime(2024, 1, 1))], CONTRACT)
    customers = spark.createDataFrame([
        tuple({"c_custkey": k, "c_name": k.upper()}.get(f.name) for f in CUSTOMER_MASTER.fields) for k in "ab"],
        CUSTOMER_MASTER)
    report = customer_report(contracts, customers, top_n=1)
    matrix = report["matrix"].collect()
    report.release()
    assert sorted(map(tuple, matrix)) == [("A", 2023, 9), ("A", 2024, 0)]
    assert not spark._jsparkSession.sharedState().cacheManager().numCachedEntries()
