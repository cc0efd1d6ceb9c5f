"""Pivots and dense matrices.

A dense matrix has one cell for every (row key, column key) pair, in long form.
Each row key gathers its own cells and adds a zero for every column key that it
lacks; there is no limit on the number of either, and no cross join.  A pivot table
has one column per label, so its labels are gathered on the driver first.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from contractlens.operators.common import require, shared
from contractlens.sources.schemas import SUM_AMOUNT, SUM_OF_SUMS

# Spark refuses pivots wider than this many columns.
MAX_PIVOT_LABELS = 10_000

_AGGREGATES = {
    "sum": F.sum, "mean": F.avg, "avg": F.avg, "min": F.min, "max": F.max,
    "count": F.count, "median": F.median,
}


def _quoted(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def pivot_labels(df: DataFrame, column: str) -> list:
    """Sorted distinct non-NULL values of ``column``; at most ``MAX_PIVOT_LABELS``."""
    rows = (
        df.select(column).where(F.col(column).isNotNull()).distinct()
        .orderBy(column).limit(MAX_PIVOT_LABELS + 1).collect()
    )
    require(len(rows) <= MAX_PIVOT_LABELS, f"{column} has more than {MAX_PIVOT_LABELS} distinct values")
    return [r[0] for r in rows]


def _pivot_positional(rows: DataFrame, index: list[str], columns: str, values: str,
                      labels: list, func: str) -> DataFrame:
    # Pivot, then rename the label columns by position: labels that differ only
    # in case ('Approved', 'approved') would otherwise be ambiguous names.
    wide = rows.groupBy(*index).pivot(columns, labels).agg(_AGGREGATES[func](values))
    return wide.toDF(*index, *[f"_cell{i}" for i in range(len(labels))])


def pivot_table(df: DataFrame, index: str | Sequence[str], columns: str, values: str,
                labels: Sequence | None = None, func: str = "sum", fill=0) -> DataFrame:
    """General pivot: one row per index value, one column per label.

    Rows with a NULL index or column value are dropped and values outside the
    labels are ignored.  Gaps take ``fill`` (``None`` leaves them NULL).
    """
    index = [index] if isinstance(index, str) else list(index)
    rows = df
    for key in index + [columns]:
        rows = rows.where(F.col(key).isNotNull())
    if labels is None:
        labels = pivot_labels(rows, columns)
    labels = list(labels)
    wide = _pivot_positional(rows, index, columns, values, labels, func)
    cells = [F.col(f"_cell{i}") if fill is None else F.coalesce(F.col(f"_cell{i}"), F.lit(fill))
             for i in range(len(labels))]
    return wide.select(*index, *[c.alias(name) for c, name in zip(cells, _column_names(labels, index))])


def _column_names(labels: Sequence, taken: Sequence[str]) -> list[str]:
    """Names that differ even when case is ignored, as writers need; repeats get a number."""
    uses, names = Counter(name.lower() for name in taken), []
    for label in labels:
        name = str(label) or "(blank)"
        uses[name.lower()] += 1
        names.append(name if uses[name.lower()] == 1 else f"{name} ({uses[name.lower()]})")
    return names


def dense_matrix(df: DataFrame, row_key: str, col_key: str, value: str,
                 value_type: DataType = SUM_AMOUNT, columns: DataFrame | None = None) -> DataFrame:
    """Long form of the full ``row_key x col_key`` grid; absent or NULL cells are 0.

    Values are summed per cell and stay exact decimals.  The column keys are those
    of ``df``, or of ``columns`` where that has more of them.
    """
    rows = shared(df).where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
    labels = (rows if columns is None else columns).select(F.collect_set(col_key)).scalar()
    cells = rows.groupBy(row_key, col_key).agg(F.coalesce(F.sum(value), F.lit(0)).cast(value_type).alias(value))
    own = cells.groupBy(row_key).agg(F.collect_list(F.struct(col_key, value)).alias("_cells")).withColumn("_all", labels)
    gaps = F.transform(F.array_except("_all", F.col("_cells").getField(col_key)),
                       lambda label: F.struct(label.alias(col_key), F.lit(0).cast(value_type).alias(value)))
    return own.select(row_key, F.inline(F.concat("_cells", gaps)))


def unpivot_matrix(wide: DataFrame, id_col: str, category: str, value: str) -> DataFrame:
    """Wide to long: every non-id column becomes a (category, value) row."""
    cols = [c for c in wide.columns if c != id_col]
    return wide.unpivot([id_col], [_quoted(c) for c in cols], category, value)


def status_pivot(totals: DataFrame) -> DataFrame:
    """Dense manager x status matrix of value in long form, gaps 0."""
    return dense_matrix(totals, "co_contractmanager", "co_status", "total_value", SUM_AMOUNT)


def status_matrix_wide(totals: DataFrame) -> DataFrame:
    """Manager x status matrix with one column per status, gaps 0."""
    return pivot_table(totals, "co_contractmanager", "co_status", "total_value")


def customer_year_pivot(cy: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Dense customer-name x year matrix in long form, gaps and NULL values 0.

    ``years`` may name a table whose years are shown even where ``cy`` lacks them.
    """
    return dense_matrix(cy, "c_name", "contract_year", "total_contract_value", SUM_AMOUNT, years)


def country_year_pivot(ny: DataFrame, years: DataFrame | None = None) -> DataFrame:
    """Dense year x country matrix in long form, gaps and NULL values 0; ``years`` as above."""
    grid = dense_matrix(ny, "country_name", "contract_year", "total_contract_value", SUM_AMOUNT, years)
    return grid.select("contract_year", "country_name", F.col("total_contract_value").alias("total_value"))


def region_year_pivot(region_years: DataFrame) -> DataFrame:
    """Dense year x region matrix in long form, gaps 0."""
    return dense_matrix(region_years, "contract_year", "region", "total_value", SUM_OF_SUMS)


def generic_pivot(contract: DataFrame, labels: Sequence[str] = ("Auto", "Manual", "Evergreen", "None")) -> DataFrame:
    """Contract value by contract type against renewal type, one column per label."""
    rows = contract.where(F.col("co_contracttype").isNotNull() & F.col("co_renewaltype").isNotNull())
    wide = _pivot_positional(rows, ["co_contracttype"], "co_renewaltype", "co_amount", list(labels), "sum")
    return wide.select("co_contracttype", *[
        F.coalesce(F.col(f"_cell{i}"), F.lit(0)).cast(SUM_AMOUNT).alias(lab) for i, lab in enumerate(labels)])
