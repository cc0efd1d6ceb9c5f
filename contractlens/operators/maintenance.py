"""Table maintenance: scoping, change-feed merges, clustered layout, ingest and stored summaries.

These jobs write tables.  Ingested tables and summaries are published run by run
(see ``publishing``), so a job can be restarted on the same target after a stop;
the other writes need a new folder.  Nothing is overwritten or removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from contractlens.operators import status as st
from contractlens.operators.common import ntz
from contractlens.operators.managers import manager_directory, manager_name_map
from contractlens.operators.ordering import with_position
from contractlens.operators.publishing import latest_run, new_run, record_run
from contractlens.sources.schemas import (
    AMOUNT, CONTRACT, CONTRACT_BUSINESS_COLUMNS, CONTRACT_COLUMNS, SUM_AMOUNT,
)

ID = "co_contractid"

METADATA_FIELDS = StructType([
    StructField("source", StringType()),
    StructField("priority", StringType()),
    StructField("region", StructType([StructField("code", StringType())])),
])


def json_fields(text: str, fields: StructType) -> Column:
    """Fields of a JSON object; NULL unless the whole text is valid JSON.

    The parser stops at the end of the first value, so the text is also read as the
    first of two array elements: anything after the value then breaks the array.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parts = F.from_json(F.concat(F.lit("["), F.col(text), F.lit(',"end"]')), "array<string>", strict)
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "end")
    return F.when(whole, F.from_json(text, fields, strict))


def scope_records(contract: DataFrame, metadata: DataFrame, tenant: str | None = None,
                  owner: str | None = None, table: str = "contract") -> DataFrame:
    """Contracts visible to a tenant or owner, soft-deleted records removed, metadata fields exposed.

    Contracts without a metadata row survive only when no scope is given.
    Rows with a NULL id never match metadata; they are kept apart from the join
    so they do not all land in one shuffle partition.
    """
    meta = metadata.where(F.col("table_name") == table).select(
        F.col("record_id").alias("_rid"), "deleted_at", "tenant_id", "record_owner",
        json_fields("metadata", METADATA_FIELDS).alias("_m"))
    scoped = tenant is not None or owner is not None
    keyed = contract.where(F.col(ID).isNotNull())
    joined = keyed.join(meta, keyed[ID] == meta["_rid"], "inner" if scoped else "left")
    joined = joined.where(F.col("deleted_at").isNull())
    if tenant is not None:
        joined = joined.where(F.col("tenant_id") == F.lit(tenant))
    if owner is not None:
        joined = joined.where(F.col("record_owner") == F.lit(owner))
    out = joined.select(
        ID, "co_contractmanager", "co_amount", "tenant_id", "record_owner",
        F.col("_m.source").alias("meta_source"),
        F.trim(F.col("_m.priority")).try_cast("int").alias("meta_priority"),
        F.col("_m.region.code").alias("meta_region_code"),
    )
    if scoped:
        return out
    unkeyed = contract.where(F.col(ID).isNull()).select(
        ID, "co_contractmanager", "co_amount", F.lit(None).cast("string").alias("tenant_id"),
        F.lit(None).cast("string").alias("record_owner"), F.lit(None).cast("string").alias("meta_source"),
        F.lit(None).cast("int").alias("meta_priority"), F.lit(None).cast("string").alias("meta_region_code"))
    return out.unionByName(unkeyed)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change that applies per contract id: greatest ``received_at``, ties to the greater ``change_seq``.

    Redelivered copies of a change are harmless: taking a maximum is
    idempotent.  Changes without an id are ignored.
    """
    payload = F.struct("received_at", "change_seq", "op", *CONTRACT_BUSINESS_COLUMNS)
    return (
        changes.where(F.col(ID).isNotNull())
        .groupBy(ID).agg(F.max(payload).alias("_c"))
        .select(ID, "_c.*")
    )


def apply_changes(contract: DataFrame, latest: DataFrame, as_of, groups: int | None = None) -> DataFrame:
    """Apply one change per id to the contract rows; see ``contract_upsert``.

    One full outer join on the id does all of it: matched rows are updated or
    deleted, unmatched contract rows pass, and unmatched upserts become new
    rows.  Rows with a NULL id never match and are kept apart from the join.
    Contracts stored in ``groups`` groups by id stay as they lie: the changes are
    dealt to them, and the result lies in the same groups.
    """
    stamp = ntz(as_of)
    change = latest.select(F.col(ID).alias("_cid"), F.col("op").alias("_op"),
                           *[F.col(c).alias(f"_new_{c}") for c in CONTRACT_BUSINESS_COLUMNS])
    if groups:
        change = change.repartition(groups, "_cid")
    keyed = contract.where(F.col(ID).isNotNull()).withColumn("_present", F.lit(True))
    joined = keyed.join(change, keyed[ID] == change["_cid"], "full_outer").where(
        F.coalesce(F.col("_op"), F.lit("")) != "delete")
    present = F.coalesce(F.col("_present"), F.lit(False))
    upsert = F.coalesce(F.col("_op") == "upsert", F.lit(False))
    differs = F.lit(False)
    for c in CONTRACT_BUSINESS_COLUMNS:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    merged = joined.select(
        F.coalesce(F.col(ID), F.col("_cid")).alias(ID),
        *[F.when(upsert, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in CONTRACT_BUSINESS_COLUMNS],
        F.when(present, F.col("created_at")).otherwise(stamp).alias("created_at"),
        F.when(~present | (upsert & differs), stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    untouched = contract.where(F.col(ID).isNull())
    return merged.unionByName(untouched).select(*CONTRACT_COLUMNS)


def contract_upsert(contract: DataFrame, changes: DataFrame, as_of, groups: int | None = None) -> DataFrame:
    """Merge the change feed into the contract table.

    Per id only the latest change applies.  A delete removes every row with
    that id; an upsert replaces the 14 business columns, keeps ``created_at``
    and moves ``updated_at`` to ``as_of`` only when a value really changed
    (NULL equals NULL).  An upsert for an unknown id adds one row.  Rows
    without a change, NULL ids and repeated rows included, pass unchanged.
    ``groups`` is the number of groups by id that ``contract`` is stored in, if any.
    """
    return apply_changes(contract, latest_changes(changes), as_of, groups)


def write_snapshot(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a contract snapshot into a new folder and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(CONTRACT).parquet(path)


# Sizes of a clustered table: rows per group of keys, and rows per file.
BUCKET_ROWS = 50_000_000
FILE_ROWS = 2_000_000
BUCKETS = (16, 100_000)  # fewest, and the most that Spark accepts


def cluster_groups(rows: int) -> int:
    """Number of groups for a clustered table of that many rows."""
    return min(max(BUCKETS[0], -(-rows // BUCKET_ROWS)), BUCKETS[1])


def write_clustered(df: DataFrame, path: str, key: str = "co_contractmanager",
                    sort: str = "co_datesigned", buckets: int | None = None) -> DataFrame:
    """Lay a table out in groups by ``key``, sorted by ``sort`` in each group.

    The number of groups follows from the number of rows unless it is given.  Rows
    are dealt to the write tasks by ranges of group and ``sort``, so the files of a
    group follow one another in ``sort``, their number depends on the rows alone,
    and a hot key is spread over many tasks.  The table is registered in the
    session catalog; the rows read back equal the input exactly.
    """
    rows = df.count()
    buckets = buckets or cluster_groups(rows)
    # The same function of the key as Spark's own bucketing; the last column only parts ties.
    bucket = F.pmod(F.hash(key), F.lit(buckets))
    dealt = df.repartitionByRange(max(buckets, -(-rows // FILE_ROWS)), bucket, F.col(sort), F.xxhash64(*df.columns))
    name = f"clustered_{uuid.uuid4().hex[:12]}"
    (dealt.write.format("parquet").mode("errorifexists").option("path", path)
       .bucketBy(buckets, key).sortBy(sort).saveAsTable(name))
    return df.sparkSession.table(name)


INGEST_SCHEMA = StructType(list(CONTRACT.fields) + [StructField("signed_year", IntegerType())])
QUARANTINE_SCHEMA = StructType(list(CONTRACT.fields) + [StructField("reason", StringType())])


def split_for_ingest(raw: DataFrame, groups: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean rows with ``signed_year``, quarantined rows with a reason).

    Rows without an id are quarantined; exact repeats among the rest (NULL
    equal to NULL) are kept once; nothing else is judged or changed.  With ``groups``
    the clean rows are dealt by id, where repeats meet as well, to be stored so.
    """
    quarantine = raw.where(F.col(ID).isNull()).withColumn("reason", F.lit("missing id"))
    keyed = raw.where(F.col(ID).isNotNull())
    if groups:
        keyed = keyed.repartition(groups, ID)
    clean = keyed.dropDuplicates().withColumn("signed_year", F.year("co_datesigned").cast("int"))
    return clean, quarantine


def contract_ingest(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load raw contract files with the declared schema and write the clean table by signing year.

    A value that does not fit its declared type fails the read.  Each run writes
    both outputs whole and is recorded last, so running again on the same target,
    also after a stop, gives the same table.
    """
    clean, bad = split_for_ingest(spark.read.schema(CONTRACT).parquet(source))
    run, number = new_run(), latest_run(spark, target)[1] + 1
    bad.write.parquet(f"{quarantine}/{run}")
    clean.write.partitionBy("signed_year").parquet(f"{target}/{run}")
    record_run(spark, target, run, number)
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The clean table of the last finished ingest."""
    path = f"{target}/{latest_run(spark, target)[0]}"
    return spark.read.schema(INGEST_SCHEMA).parquet(path).select(*INGEST_SCHEMA.fieldNames())


def read_quarantined(spark: SparkSession, target: str, quarantine: str) -> DataFrame:
    """The rows that the last finished ingest into ``target`` set aside."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{quarantine}/{latest_run(spark, target)[0]}")


# ---------------------------------------------------------------------------
# Stored manager x status summaries with partial refresh.

def _is_one_of(managers: Sequence[str | None]) -> Column:
    """Whether a row belongs to a listed manager; None stands for the rows without one."""
    named = F.col(st.M).isin([m for m in dict.fromkeys(managers) if m is not None])
    return (F.col(st.M).isNotNull() & named) | (F.col(st.M).isNull() & F.lit(None in managers))


def summary_base(contract: DataFrame, managers: Sequence[str | None] | None = None) -> DataFrame:
    """Positive contracts per (manager, status) with count, value, min and max amount."""
    rows = st.positive_contracts(contract)
    if managers is not None:
        rows = rows.where(_is_one_of(managers))
    return rows.groupBy(st.M, st.S).agg(
        F.count(F.lit(1)).alias("contract_count"),
        F.sum(st.A).cast(SUM_AMOUNT).alias("total_value"),
        F.min(st.A).alias("min_amount"),
        F.max(st.A).alias("max_amount"),
    )


def summary_from_base(base: DataFrame) -> DataFrame:
    """``contract_summary`` computed from the stored base."""
    return base.agg(
        F.coalesce(F.sum("contract_count"), F.lit(0)).cast("long").alias("total_contracts"),
        F.sum("total_value").cast(SUM_AMOUNT).alias("total_value"),
        F.try_divide(F.sum("total_value").cast("double"), F.sum("contract_count").cast("double")).alias("avg_value"),
        F.min("min_amount").cast(AMOUNT).alias("min_value"),
        F.max("max_amount").cast(AMOUNT).alias("max_value"),
        F.count_distinct(st.M).alias("total_managers"),
        F.count_distinct(st.S).alias("total_statuses"),
    )


def refresh_summaries(contract: DataFrame, employee: DataFrame, store: str,
                      managers: Sequence[str | None] | None = None, top_n: int = 20) -> DataFrame:
    """Materialise the manager x status base and the tables derived from it.

    Without ``managers`` the base is rebuilt from all contracts.  With a list,
    only those managers' groups are recomputed from the current contracts (the
    scan prunes to them; None names the contracts without a manager); their old
    groups, emptied ones included, are replaced and every other group is carried
    over.  All tables of a run become visible together once it has finished; a
    run that fails leaves the tables before it in place.  Returns the new base.
    """
    spark = contract.sparkSession
    previous, number = latest_run(spark, store)
    if managers is None or previous is None:
        base = summary_base(contract)
    else:
        old = spark.read.parquet(f"{store}/{previous}/base")
        base = old.where(~_is_one_of(managers)).unionByName(summary_base(contract, managers))
    run = new_run()
    base.write.parquet(f"{store}/{run}/base")
    stored = spark.read.parquet(f"{store}/{run}/base")
    derived = {
        "top_managers": st._activity_ranking(st._per_manager(stored), employee, top_n),
        "manager_directory": manager_directory(employee),
        "manager_name_map": manager_name_map(employee),
        "contract_summary": summary_from_base(stored),
        "distinct_statuses": with_position(stored.select(st.S).distinct(), [F.col(st.S).asc_nulls_first()]),
    }
    for name, df in derived.items():
        df.write.parquet(f"{store}/{run}/{name}")
    record_run(spark, store, run, number + 1)
    return stored.select(st.M, st.S, "contract_count", "total_value")


def read_summary(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A stored summary table as the last finished run left it."""
    return spark.read.parquet(f"{store}/{latest_run(spark, store)[0]}/{name}")
