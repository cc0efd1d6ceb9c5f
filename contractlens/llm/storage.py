"""Intermediate tables that several branches of one job read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from contractlens.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read of this
    table, not a recomputation of everything before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
