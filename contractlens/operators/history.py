"""Status history of contracts, from the contract table and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contractlens.operators.mart import latest_rows

ID, S = "co_contractid", "co_status"


def status_history(contract: DataFrame, changes: DataFrame) -> DataFrame:
    """Every unbroken period that a contract spent in one status.

    The first status is that of the current contract row; the changes then follow in
    the order of ``received_at`` and ``change_seq``.  A change with another status ends
    the open period and starts the next, a delete only ends it, and a change without
    effect (a redelivered one, too) leaves no trace.  ``valid_from`` is NULL for the
    status that a contract had before its first change, ``valid_to`` for open periods.

    Every event leaves a state: a status, or none after a delete.  Periods lie between
    the events whose state differs from the one before, so two passes over the events
    of an id, sorted once, are enough.
    """
    first = latest_rows(contract.select(ID, S, "updated_at"), ID, [S]).select(
        ID, F.lit(0).alias("later"), F.lit(None).cast("timestamp_ntz").alias("at"),
        F.lit(None).cast("long").alias("seq"), F.struct(S).alias("state"))
    moves = changes.where(F.col(ID).isNotNull()).select(
        ID, F.lit(1).alias("later"), F.col("received_at").alias("at"), F.col("change_seq").alias("seq"),
        F.when(F.col("op") != "delete", F.struct(S)).alias("state"))
    in_order = Window.partitionBy(ID).orderBy("later", "at", "seq")
    turns = (first.unionByName(moves)
             .withColumn("before", F.lag("state").over(in_order))
             .where(~F.col("state").eqNullSafe(F.col("before")))
             .withColumn("valid_to", F.lead("at").over(in_order))
             .where(F.col("state").isNotNull()))
    return turns.select(ID, F.row_number().over(in_order).cast("int").alias("period"), F.col("state").getField(S).alias(S),
                        F.col("at").alias("valid_from"), "valid_to")
