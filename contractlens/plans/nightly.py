"""The nightly build: load, merge, join and sum the contracts, published as one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contractlens.operators import maintenance as mt
from contractlens.operators.mart import MART_COLUMNS, Dimensions, contract_mart, current_contracts
from contractlens.operators.publishing import key_groups, latest_run, new_run, record_run, write_grouped, write_table
from contractlens.sources.schemas import CONTRACT_COLUMNS, SUM_AMOUNT, SUM_OF_SUMS

VALUE = "total_value"


def _sums(mart: DataFrame, *keys: str) -> DataFrame:
    """Summed amounts per group, without groups that lack a key."""
    rows = mart.dropna(subset=list(keys))
    return rows.groupBy(*keys).agg(F.sum("co_amount").cast(SUM_AMOUNT).alias(VALUE))


def nightly_build(contract: DataFrame, changes: DataFrame, dims: Dimensions, as_of, store: str) -> DataFrame:
    """Run all stages and return the size and summed amount of each written table.

    Every run writes into a folder of its own and is recorded once all its tables are
    complete.  Readers therefore see the tables of one finished run, and a run that was
    stopped is simply started again.  The contracts are dealt by id once; the clean
    table and the snapshot keep that grouping, so merging the changes and choosing the
    current rows do not shuffle them again.
    """
    spark = contract.sparkSession
    run, number = new_run(), latest_run(spark, store)[1] + 1
    folder = f"{store}/{run}"
    groups = key_groups(contract)
    clean, lost = mt.split_for_ingest(contract, groups)
    tables = {"quarantine": write_table(lost, f"{folder}/quarantine")}
    tables["clean"] = write_grouped(clean, f"{folder}/clean", mt.ID, groups, ("signed_year",))
    merged = mt.contract_upsert(tables["clean"].select(*CONTRACT_COLUMNS), changes, as_of, groups)
    tables["snapshot"] = write_grouped(merged, f"{folder}/snapshot", mt.ID, groups)
    current = write_table(current_contracts(tables["snapshot"], dims.metadata, groups), f"{folder}/current")
    mart = tables["mart"] = write_table(contract_mart(current, dims).select(*MART_COLUMNS), f"{folder}/mart")
    for name, rows, keys in (("status_totals", mart.where("co_amount > 0"), ("co_contractmanager", "co_status")),
                             ("customer_years", mart, ("customer_name", "signed_year")),
                             ("country_years", mart, ("country_name", "signed_year"))):
        tables[name] = write_table(_sums(rows, *keys), f"{folder}/{name}")
    report = reduce(DataFrame.unionByName, [_size(name, df) for name, df in tables.items()])
    report = write_table(report, f"{folder}/report")
    record_run(spark, store, run, number)
    return report


def _size(name: str, df: DataFrame) -> DataFrame:
    amount = VALUE if VALUE in df.columns else "co_amount"
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.sum(amount), F.lit(0)).cast(SUM_OF_SUMS).alias("total_amount")).select(
        F.lit(name).alias("table_name"), "row_count", "total_amount")


def read_nightly(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the last finished run."""
    return spark.read.parquet(f"{store}/{latest_run(spark, store)[0]}/{table}")
