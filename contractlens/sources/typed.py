"""Loading files whose column types differ from the declared ones.

A file may hold whole-number keys where text is declared, or floating-point money.
Values are converted to the declared type; rows with a value that does not fit, or
without a required one, are set aside with a reason instead of turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StringType, StructField, StructType

REASON = "reason"


def _converted(column: str, stored: StructField, declared: StructField) -> Column:
    """The value in its declared type, NULL where it does not fit."""
    value = F.col(column)
    if isinstance(declared.dataType, StringType) and isinstance(stored.dataType, (DoubleType, FloatType)):
        value = value.try_cast(DecimalType(38, 0))  # keys are written in plain digits
    return value.try_cast(declared.dataType)


def declared_rows(df: DataFrame, declared: StructType) -> tuple[DataFrame, DataFrame]:
    """(rows in their declared types, rows set aside as stored with a ``reason``).

    Declared columns that ``df`` lacks are not judged, and columns that are not declared
    are left out of the first result.  Repeated rows and keys all stay.
    """
    fields = [f for f in declared.fields if f.name in df.columns]
    faults = []
    for f in fields:
        fits = _converted(f.name, df.schema[f.name], f).isNotNull()
        missing = F.when(F.col(f.name).isNull(), F.lit(f"{f.name} is missing")) if not f.nullable else F.when(
            F.col(f.name).isNull(), F.lit(None).cast("string"))
        faults.append(missing.when(~fits, F.lit(f"{f.name} does not fit {f.dataType.simpleString()}")))
    reason = F.concat_ws("; ", *faults)
    good = df.where(reason == "").select(*[_converted(f.name, df.schema[f.name], f).alias(f.name) for f in fields])
    return good, df.withColumn(REASON, reason).where(F.col(REASON) != "")
