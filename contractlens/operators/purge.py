"""Removal of soft-deleted records for good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.operators.common import ntz
from contractlens.operators.publishing import write_table

# Which column holds the record id, by the record's table name.
RECORD_KEYS = {"contract": "co_contractid", "customer": "c_custkey", "employee": "e_empkey"}


def _counts(df: DataFrame, key: str, table: str, name: str) -> DataFrame:
    """Rows per key; each task sends one row for a key, however often it occurs."""
    return (df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("record_id")).agg(F.count(F.lit(1)).alias(name))
            .withColumn("table_name", F.lit(table)))


def purge_deleted(tables: dict[str, DataFrame], changes: DataFrame, metadata: DataFrame, folder: str,
                  before=None) -> DataFrame:
    """Write the tables without soft-deleted records and return what was removed per record.

    ``tables`` maps the names of ``RECORD_KEYS`` to tables.  Changes of a deleted
    contract go as well, so that no later merge brings it back.  Rows that only refer
    to a deleted customer or employee stay.  With ``before``, only records deleted
    earlier are removed.  The new tables and ``log`` are written below ``folder``.
    """
    deleted = metadata.where(F.col("deleted_at").isNotNull() & F.col("table_name").isin(list(RECORD_KEYS)))
    if before is not None:
        deleted = deleted.where(F.col("deleted_at") < ntz(before))
    deleted = write_table(deleted.select("table_name", "record_id", "deleted_at", "deleted_by"), f"{folder}/deleted")

    def without(df: DataFrame, table: str) -> DataFrame:
        gone = deleted.where(F.col("table_name") == table).select(F.col("record_id").alias("_gone"))
        return df.join(gone, df[RECORD_KEYS[table]] == gone["_gone"], "left_anti")

    for table, df in tables.items():
        write_table(without(df, table), f"{folder}/{table}")
    write_table(without(changes, "contract"), f"{folder}/contract_changes")
    rows = None
    for table, df in tables.items():
        counts = _counts(df, RECORD_KEYS[table], table, "rows_removed")
        rows = counts if rows is None else rows.unionByName(counts)
    log = (deleted.join(rows, ["table_name", "record_id"], "left")
           .join(_counts(changes, "co_contractid", "contract", "changes_removed"), ["table_name", "record_id"], "left")
           .na.fill(0, ["rows_removed", "changes_removed"]))
    return write_table(log, f"{folder}/log")
