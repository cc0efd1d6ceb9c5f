"""File, database and SQL sources and sinks.

CSV and JSON exports are written so that reading them back with the same
schema returns the same rows: text survives byte for byte (blanks, tabs,
quotes, line breaks, non-ASCII), NULL stays distinct from the empty string,
decimals stay exact and timestamps are ISO-8601 text without a zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from contractlens.functions.expressions import parse_number
from contractlens.sources.schemas import COUNTRY_COORDS

# Options that make CSV text round-trip exactly.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "multiLine": "true",
}


NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"  # keeps microseconds


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with one header line each into a new folder ``path``."""
    df.write.mode(mode).options(**CSV_OPTIONS, timestampNTZFormat=NTZ_FORMAT).csv(path)


# Quoted empty fields are read as this marker and turned back into "" afterwards;
# unquoted empty fields are NULL.  Spark would otherwise read both as NULL.
_EMPTY_MARK = "\u0000empty\u0000"


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``csv_sink`` with a declared schema."""
    options = dict(CSV_OPTIONS, emptyValue=_EMPTY_MARK, mode="FAILFAST")
    raw = spark.read.schema(schema).options(**options).csv(path)
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def json_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write JSON Lines, one object per row, NULLs written as ``null``, into a new folder ``path``."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("timestampNTZFormat", NTZ_FORMAT).json(path)


def json_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def coordinates_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read the capital-coordinates CSV (header ``country_name,capital,latitude,longitude``).

    Names and capitals stay exactly as in the file; latitude and longitude are
    read from the field with surrounding blanks ignored, and a field that is
    empty or not a number gives NULL instead of failing the read.
    """
    raw = (spark.read.schema(COUNTRY_COORDS)
           .option("header", "true").option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    return raw.select(
        "country_name", "capital",
        parse_number("latitude", strip="").alias("latitude"),
        parse_number("longitude", strip="").alias("longitude"),
    )


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              predicates: Sequence[str] | None = None, column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Read a table of the operational database in parallel partitions.

    Either ``predicates`` (one partition per WHERE clause, for text keys such
    as UUIDs) or a numeric or date ``column`` with bounds splits the read.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions or 1, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def sql_query(spark: SparkSession, text: str, args: Sequence | None = None) -> DataFrame:
    """Run SQL with positional ``?`` parameters over the registered views."""
    return spark.sql(text, args=list(args) if args is not None else None)
