"""Streaming jobs over contract files and the contract change feed.

All read files with a declared schema as they arrive and keep their
progress in a checkpoint folder, so a stopped job restarted on the same folder
neither loses nor repeats input.  Outputs are written per micro-batch attempt
into a new folder and recorded once complete (a replayed batch writes a second,
identical attempt and readers use one recorded attempt per batch), or through
Spark's file sink, whose commit log makes every batch visible exactly once.
Published batches are merged from time to time, so reading them costs what the
number of groups costs, not the number of batches.

By default a job ends when the files present at its start are processed; pass
``trigger={"processingTime": "1 minute"}`` to keep it running.

Stateful parts (running totals, latest change per id) live in
Spark's state store.  The state grows with the number of keys, so large
deployments should use the RocksDB provider (see ``session.RECOMMENDED_CONF``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

from contractlens.operators import maintenance as mt
from contractlens.operators.publishing import (
    BATCH, MERGE_AFTER, last_batch, latest_rows, latest_run, merge_batches, new_run, open_period, record_run, recorded_runs,
)
from contractlens.operators.status import A, M, S, manager_status_totals
from contractlens.sources.schemas import (
    CONTRACT, CONTRACT_BUSINESS_COLUMNS, CONTRACT_CHANGES, CONTRACT_COLUMNS, SUM_AMOUNT,
)

UNTIL_DONE = {"availableNow": True}
GROUP = [M, S]
TOTALS = StructType([CONTRACT[M], CONTRACT[S], StructField("contract_count", LongType()),
                     StructField("total_value", SUM_AMOUNT)])
LATEST_CHANGE = StructType([CONTRACT[mt.ID], StructField("change", StructType(
    [CONTRACT_CHANGES[c] for c in ["received_at", "change_seq", "op", *CONTRACT_BUSINESS_COLUMNS]]))])


def _file_stream(spark: SparkSession, schema, source: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _publish(batch: DataFrame, root: str, number: int) -> None:
    run = new_run()
    folder, _ = open_period(batch.sparkSession, root)
    batch.withColumn(BATCH, F.lit(number).cast("long")).write.parquet(f"{folder}/{run}")
    record_run(batch.sparkSession, folder, run, number)


def _publish_batches(output: str, keys: list[str], schema: StructType, merge_after: int):
    def publish(batch: DataFrame, number: int) -> None:
        merge_batches(batch.sparkSession, output, keys, schema, number, merge_after)
        _publish(batch, output, number)
    return publish


# -- running manager x status totals ---------------------------------------------

def start_status_totals(spark: SparkSession, source: str, output: str, checkpoint: str,
                        max_files: int | None = None, trigger: dict = UNTIL_DONE,
                        merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Keep positive-contract totals per (manager, status) up to date as files arrive.

    Every micro-batch publishes the groups it changed; ``read_status_totals``
    returns the latest published value per group.
    """
    rows = _file_stream(spark, CONTRACT, source, max_files)
    totals = manager_status_totals(rows)
    return (totals.writeStream.outputMode("update").foreachBatch(_publish_batches(output, GROUP, TOTALS, merge_after))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_status_totals(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, GROUP, TOTALS).drop(BATCH)


def _row_hash(columns: list[str]) -> Column:
    """SHA-256 of a row; lengths and a mark for NULL keep different rows apart."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


# -- ingest of arriving contract files ----------------------------------------------

INGESTED = StructType([*mt.INGEST_SCHEMA.fields, StructField("_row", BinaryType()), StructField("run", StringType())])


def _ingested(spark: SparkSession, target: str) -> DataFrame:
    """Rows of finished batches with their hashes."""
    finished = recorded_runs(spark, target)
    if finished.isEmpty():
        return spark.createDataFrame([], INGESTED)
    return spark.read.schema(INGESTED).parquet(f"{target}/rows").join(finished, "run", "left_semi")


def _append_new_rows(target: str):
    def append(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if number <= latest_run(spark, target)[1]:
            return  # finished before a stop
        rows = (batch.withColumn("_row", _row_hash(CONTRACT_COLUMNS)).dropDuplicates(["_row"])
                .withColumn("signed_year", F.year("co_datesigned").cast("int")))
        years = [row["y"] for row in batch.select(F.year("co_datesigned").alias("y")).distinct().collect()]
        year = F.col("signed_year")
        known = _ingested(spark, target).where(year.isin([y for y in years if y is not None]) | year.isNull())
        run = new_run()
        (rows.join(known.select("_row"), "_row", "left_anti").withColumn("run", F.lit(run))
         .write.mode("append").partitionBy("signed_year", "run").parquet(f"{target}/rows"))
        record_run(spark, target, run, number)
    return append


def start_contract_ingest(spark: SparkSession, source: str, target: str, quarantine: str,
                          checkpoint: str, max_files: int | None = None,
                          trigger: dict = UNTIL_DONE) -> list[StreamingQuery]:
    """Ingest contract files continuously.

    Rows without an id go to ``quarantine`` with a reason, through the file sink, which
    commits each batch exactly once.  The others are de-duplicated on all 17 columns and
    appended to ``target`` by signing year.  Repeats of earlier batches are found in the
    table itself, which keeps a hash of every row: only that column is read, and only in
    the years that the batch has.  The stream holds no state, however long it runs.
    """
    raw = _file_stream(spark, CONTRACT, source, max_files)
    clean = raw.where(F.col("co_contractid").isNotNull())
    bad = raw.where(F.col("co_contractid").isNull()).withColumn("reason", F.lit("missing id"))
    q_clean = (clean.writeStream.foreachBatch(_append_new_rows(target))
               .option("checkpointLocation", f"{checkpoint}/clean").trigger(**trigger).start())
    q_bad = (bad.writeStream.format("parquet").outputMode("append")
             .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
             .trigger(**trigger).start())
    return [q_clean, q_bad]


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The clean rows of all finished batches."""
    return _ingested(spark, target).select(*mt.INGEST_SCHEMA.fieldNames())


# -- change feed ------------------------------------------------------------------

def start_change_feed(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files: int | None = None, trigger: dict = UNTIL_DONE,
                      merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Track the latest change per contract id as change files arrive.

    The latest change is a maximum over (received_at, change_seq), so
    redelivered copies are harmless and a late change never overrides a newer
    one, in whatever order and batches the files come.
    """
    changes = _file_stream(spark, CONTRACT_CHANGES, source, max_files)
    latest = mt.latest_changes(changes)
    packed = latest.select(
        "co_contractid", F.struct(*[c for c in latest.columns if c != "co_contractid"]).alias("change"))
    return (packed.writeStream.outputMode("update")
            .foreachBatch(_publish_batches(output, [mt.ID], LATEST_CHANGE, merge_after))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def snapshot_from_changes(spark: SparkSession, contract: DataFrame, output: str, as_of) -> DataFrame:
    """The contract snapshot after applying the latest tracked change per id."""
    latest = latest_rows(spark, output, [mt.ID], LATEST_CHANGE)
    return mt.apply_changes(contract, latest.select(mt.ID, "change.*"), as_of)


# -- totals under changes -----------------------------------------------------------

FIGURES = [StructField("contract_count", LongType()), StructField("total_value", SUM_AMOUNT)]
# What an id counts for since its latest change.  ``copies`` is the number of contract rows
# that the change applies to; ``known`` tells whether an earlier change had been applied,
# and ``was`` what the id counted for under it.
APPLIED = StructType([
    CONTRACT[mt.ID], CONTRACT_CHANGES["received_at"], CONTRACT_CHANGES["change_seq"],
    StructField("copies", LongType()), CONTRACT[M], CONTRACT[S], *FIGURES,
    StructField("known", BooleanType()), StructField("was", StructType([CONTRACT[M], CONTRACT[S], *FIGURES])),
])


def _counted() -> Column:
    return F.coalesce((F.col(A) > 0) & F.col(M).isNotNull() & F.col(S).isNotNull(), F.lit(False))


def _first_figures(spark: SparkSession, contract: DataFrame, store: str) -> None:
    """Store, once, what every id counts for before any change, and the totals."""
    if latest_run(spark, f"{store}/contracts")[0] is not None:
        return
    run = new_run()
    value = F.when(_counted(), F.col(A))
    (contract.where(F.col(mt.ID).isNotNull()).groupBy(mt.ID, M, S)
     .agg(F.count(F.lit(1)).alias("copies"), F.count(value).alias("contract_count"),
          F.coalesce(F.sum(value), F.lit(0)).cast(SUM_AMOUNT).alias("total_value"))
     .write.parquet(f"{store}/contracts/{run}"))
    _publish(manager_status_totals(contract), f"{store}/totals", -1)
    record_run(spark, f"{store}/contracts", run, 0)


def _apply_batch(store: str, merge_after: int):
    applied, totals = f"{store}/applied", f"{store}/totals"

    def apply(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if number <= last_batch(spark, totals):
            return  # finished before a stop
        merge_batches(spark, applied, [mt.ID], APPLIED, number, merge_after)
        merge_batches(spark, totals, GROUP, TOTALS, number, merge_after)
        first = spark.read.parquet(f"{store}/contracts/{latest_run(spark, f'{store}/contracts')[0]}")

        # Changes newer than what was applied to their id before.
        before = latest_rows(spark, applied, [mt.ID], APPLIED, number).select(
            mt.ID, F.struct("received_at", "change_seq").alias("_version"), F.col("copies").alias("_copies"),
            F.struct(M, S, "contract_count", "total_value").alias("was"))
        changes = mt.latest_changes(batch).select(mt.ID, "received_at", "change_seq", "op", M, S, A)
        newer = changes.join(before, mt.ID, "left").where(
            F.col("_version").isNull() | (F.struct("received_at", "change_seq") > F.col("_version")))
        rows = first.join(changes.select(mt.ID), mt.ID).groupBy(mt.ID).agg(F.sum("copies").alias("_rows"))
        copies = F.coalesce("_copies", "_rows", F.lit(1)).cast("long")
        count = F.when((F.col("op") == "upsert") & _counted(), copies).otherwise(0)
        now = newer.join(rows, mt.ID, "left").select(
            mt.ID, "received_at", "change_seq", copies.alias("copies"), M, S, count.alias("contract_count"),
            F.when(count > 0, count * F.col(A)).otherwise(0).cast(SUM_AMOUNT).alias("total_value"),
            F.col("_version").isNotNull().alias("known"), "was")
        _publish(now, applied, number)

        # The old figures leave their groups and the new ones join theirs.
        now = latest_rows(spark, applied, [mt.ID], APPLIED).where(F.col(BATCH) == number)
        figures = [M, S, "contract_count", "total_value"]
        old = now.where("known").select("was.*").unionByName(
            first.join(now.where(~F.col("known")).select(mt.ID), mt.ID).select(*figures))
        minus = old.select(M, S, *[(-F.col(c)).alias(c) for c in figures[2:]])
        moved = (now.select(*figures).unionByName(minus).where(F.col("contract_count") != 0).groupBy(M, S)
                 .agg(F.sum("contract_count").alias("_count"), F.sum("total_value").alias("_value")))
        present = latest_rows(spark, totals, GROUP, TOTALS, number).drop(BATCH)
        changed = moved.join(present, GROUP, "left").select(
            M, S, (F.coalesce("contract_count", F.lit(0)) + F.col("_count")).alias("contract_count"),
            (F.coalesce("total_value", F.lit(0)) + F.col("_value")).cast(SUM_AMOUNT).alias("total_value"))
        _publish(changed, totals, number)
    return apply


def start_live_totals(spark: SparkSession, contract: DataFrame, source: str, store: str, checkpoint: str,
                      max_files: int | None = None, trigger: dict = UNTIL_DONE,
                      merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Keep positive-contract totals per (manager, status) right while contracts change.

    ``contract`` is read at the first start only.  From then on every batch of the change
    feed takes the old figures of the changed ids out of their groups and adds the new
    ones, by the rules of ``contract_upsert``: the latest change of an id counts, for
    every row that had the id.  Only changed groups are published, and published batches
    are merged from time to time, so ``read_live_totals`` stays quick.
    """
    _first_figures(spark, contract, store)
    changes = _file_stream(spark, CONTRACT_CHANGES, source, max_files)
    return (changes.writeStream.foreachBatch(_apply_batch(store, merge_after))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_live_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals after the last finished batch; groups without contracts are gone."""
    return latest_rows(spark, f"{store}/totals", GROUP, TOTALS).where("contract_count > 0").drop(BATCH)


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
