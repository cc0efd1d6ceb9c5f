"""Publishing of tables that a job can be stopped and restarted on.

Every run (or attempt at a micro-batch) writes a folder of its own and is recorded
last, in one small file.  Readers look at recorded runs only, so a run that stopped
halfway is never seen, and the next one needs to delete or replace nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

RUNS = "run string, number long"
BATCH = "batch_id"
MERGE_AFTER = 50  # batches published one by one before they are merged


def new_run() -> str:
    """A name that no other run has; never read as a number where it is a partition value."""
    return f"r{uuid.uuid4().hex}"


def record_run(spark: SparkSession, root: str, run: str, number: int) -> None:
    """Make a finished run visible to readers of ``root``."""
    row = spark.range(0, 1, 1, 1).select(F.lit(run).alias("run"), F.lit(number).cast("long").alias("number"))
    row.write.mode("append").parquet(f"{root}/finished")


def recorded_runs(spark: SparkSession, root: str) -> DataFrame:
    """Finished runs below ``root``; none where nothing was published yet."""
    try:
        return spark.read.schema(RUNS).parquet(f"{root}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUNS)


def latest_run(spark: SparkSession, root: str) -> tuple[str | None, int]:
    """Name and number of the last finished run, (None, -1) before the first."""
    last = recorded_runs(spark, root).agg(F.max(F.struct("number", "run")).alias("last")).first()["last"]
    return (None, -1) if last is None else (last["run"], last["number"])


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` into a new folder and return it read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


GROUP_ROWS = 200_000  # rows in a group of ``write_grouped``


def key_groups(df: DataFrame) -> int:
    """Number of groups for a table of as many rows as ``df``, so that no task handles much of it."""
    return max(1, -(-df.count() // GROUP_ROWS))


def write_grouped(df: DataFrame, path: str, key: str, groups: int, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` into a new folder in ``groups`` groups by ``key`` and return it read back.

    The table is registered in the session catalog, from which Spark knows the groups: a
    later join or aggregate by ``key`` reads them as they lie and shuffles none of the rows.
    Rows that were dealt by ``repartition(groups, key)`` give one file a group.
    """
    name = f"grouped_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("path", path).bucketBy(groups, key)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


# -- latest rows of a stream ------------------------------------------------------
#
# A stream publishes, batch by batch, the rows that changed.  Batches lie in the folder
# of a period; a merge writes the latest row of every key as the start of a new period.
# Readers open the last period only, and what they have open is never changed.

def open_period(spark: SparkSession, root: str) -> tuple[str, int]:
    """Folder of the last period and the last batch merged into its start."""
    name, number = latest_run(spark, root)
    return f"{root}/{name or 'first'}", number


def last_batch(spark: SparkSession, root: str) -> int:
    """Number of the last published batch; -1 before the first."""
    folder, merged = open_period(spark, root)
    return max(merged, latest_run(spark, folder)[1])


def latest_rows(spark: SparkSession, root: str, keys: list[str], schema: StructType,
                before: int | None = None) -> DataFrame:
    """Of every key the row of the last batch that has it, with that batch's number.

    ``schema`` is that of the published rows.  ``before`` leaves out batches from that
    number on.  An attempt repeated after a stop is identical, so one of each batch is read.
    """
    folder, merged = open_period(spark, root)
    runs = recorded_runs(spark, folder)
    if before is not None:
        runs = runs.where(F.col("number") < before)
    # At most as many names as batches since the last merge.
    names = [row["run"] for row in runs.groupBy("number").agg(F.min("run").alias("run")).collect()]
    paths = [f"{folder}/{name}" for name in names] + ([f"{folder}/start"] if merged >= 0 else [])
    schema = StructType([*schema.fields, StructField(BATCH, LongType())])
    if not paths:
        return spark.createDataFrame([], schema)
    values = [name for name in schema.fieldNames() if name not in keys]
    latest = spark.read.schema(schema).parquet(*paths).groupBy(*keys).agg(
        F.max_by(F.struct(*values), BATCH).alias("_latest"))
    return latest.select(*keys, "_latest.*")


def merge_batches(spark: SparkSession, root: str, keys: list[str], schema: StructType, before: int,
                  after: int = MERGE_AFTER) -> None:
    """Start a new period once ``after`` batches lie in the last one.

    Called by the stream itself before it publishes batch ``before``.  A merge that
    stops halfway is never seen and is done again with the next batch.
    """
    folder, merged = open_period(spark, root)
    done = recorded_runs(spark, folder).where(F.col("number").between(max(merged + 1, 0), before - 1))
    if done.select("number").distinct().count() < after:
        return
    run = new_run()
    latest_rows(spark, root, keys, schema, before).write.parquet(f"{root}/{run}/start")
    record_run(spark, root, run, before - 1)
