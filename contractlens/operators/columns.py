"""Table-level column jobs: calendar figures, lenient cleaning, display labels and masking.

Each takes a table and returns it with derived columns; every expression is a
built-in Spark function, so the jobs stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.functions import expressions as X


def calendar_columns(contract: DataFrame, start: str = "co_datesubmitted", end: str = "co_datesigned") -> DataFrame:
    """Calendar days and Monday-to-Friday business days from ``start`` to ``end``.

    Both figures are NULL when either timestamp is NULL.
    """
    both = F.col(start).isNotNull() & F.col(end).isNotNull()
    return contract.select(
        "co_contractid", start, end,
        F.when(both, X.days_between(start, end)).alias("days_between"),
        F.when(both, X.business_days(start, end)).alias("business_days"),
    )


def clean_columns(coords: DataFrame, strict: bool = False) -> DataFrame:
    """Coordinates as numbers (blanks, ``$`` and ``,`` removed) and their safe ratio.

    Lenient by default: text that is empty or not a number becomes NULL.  In
    strict mode such text fails the job.
    """
    lat = X.parse_number("latitude", strict=strict)
    lon = X.parse_number("longitude", strict=strict)
    typed = coords.select("country_name", "capital", lat.alias("latitude_num"), lon.alias("longitude_num"))
    return typed.withColumn("lat_lon_ratio", X.safe_divide("latitude_num", "longitude_num", 0.0))


def mask_columns(employee: DataFrame, mask_char: str = "*", visible: int = 4) -> DataFrame:
    """E-mail addresses and names masked except ``visible`` characters at each end."""
    return employee.select(
        "e_empkey",
        X.mask("e_email", mask_char, visible).alias("masked_email"),
        X.mask("e_name", mask_char, visible).alias("masked_name"),
    )
