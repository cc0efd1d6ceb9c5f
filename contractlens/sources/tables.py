"""Typed scans of the portfolio tables.

Each table is one Parquet dataset named after the table under a root folder.
Scans are declared with the table's schema, so Catalyst prunes columns and
pushes filters into the Parquet reader, and a file whose types drift from the
declaration fails the read instead of producing silent NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from contractlens.sources.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_scan(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Scan one portfolio table under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass
class PortfolioTables:
    """Lazy handles on the tables of one portfolio snapshot."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return table_scan(self.spark, name, self.root)
        raise AttributeError(name)

    def register_views(self, names: list[str] | None = None) -> None:
        """Register the tables as temporary views under their own names."""
        for name in names or list(TABLE_SCHEMAS):
            table_scan(self.spark, name, self.root).createOrReplaceTempView(name)


def load_tables(spark: SparkSession, root: str) -> PortfolioTables:
    return PortfolioTables(spark, root)
