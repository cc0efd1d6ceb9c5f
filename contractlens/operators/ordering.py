"""Global ordering without a single-partition window.

A 1-based position over an unbounded set (every customer name, every
employee) must not funnel all rows through one task.  ``with_position`` range-
partitions the rows on the ordering, sorts each partition, stores that once
with a reliable checkpoint, counts the rows of each stored partition and adds
to every row the sizes of the partitions before it.  Only the per-partition
sizes (one row per partition) travel through a single task, and they are
broadcast back.

``exact_quantiles`` uses the same idea with weights: it ranks distinct values
with their multiplicities so that the order statistics needed for linear
interpolation are found without holding a group's values in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contractlens.operators.common import materialize

_PART = "_rank_part"
_SEQ = "_rank_seq"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _as_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                  partitions: int | None = None, dtype: str = "int") -> DataFrame:
    """Add a 1-based ``name`` column numbering the rows in ``order``.

    The ordering should be total (end it with a key); rows that tie on every
    ordering column get distinct but arbitrary numbers.
    """
    cols = list(df.columns)
    ordered = _as_cols(order)
    # Range bounds are sampled per execution, so the rows and their partition
    # sizes must come from one stored copy of the sorted partitions: a reliable
    # checkpoint in the shared folder, which also survives executor loss.
    stored = materialize(df.repartitionByRange(_partitions(df, partitions), *ordered).sortWithinPartitions(*ordered))
    ranged = stored.withColumn(_PART, F.spark_partition_id()).withColumn(_SEQ, F.monotonically_increasing_id())
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_rank_size"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rank_size").over(before), F.lit(0)).alias("_rank_offset"))
    local = F.col(_SEQ) - F.shiftleft(F.col(_PART).cast("long"), 33)
    # One row per partition: a bounded broadcast.
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .select(*cols, (F.col("_rank_offset") + local + F.lit(1)).cast(dtype).alias(name))
    )


def sorted_table(df: DataFrame, by: Sequence[str], ascending: bool = True, n: int | None = None) -> DataFrame:
    """Rows numbered in the order of the columns ``by``, missing values last either way.

    Ties are ordered by the other columns from left to right, so the numbering does
    not depend on how the rows are stored.  With ``n``, only the first ``n`` rows.
    """
    order = [F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last() for c in by]
    order += [F.col(c).asc_nulls_last() for c in df.columns if c not in by]
    rows = df if n is None else df.orderBy(*order).limit(n)
    return with_position(rows, order, dtype="long").select("position", *df.columns)


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    keys: Sequence[str] = (), partitions: int | None = None,
                    count_name: str | None = None, distinct_name: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group with linear interpolation.

    Matches the default (linear) method of NumPy and pandas: for ``n`` values
    and probability ``p`` the position is ``h = (n - 1) * p`` and the result is
    ``x[floor(h)] + (h - floor(h)) * (x[ceil(h)] - x[floor(h)])``.  NULL values
    are ignored; groups without values are absent.  Returns ``keys`` plus one
    double column per entry of ``probs``, and, when named, the group's number of
    values and of distinct values, which come with the ranking for free.
    """
    keys = list(keys)
    weights = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_q_w"))
    )
    order = [F.col(k) for k in keys] + [F.col(value)]
    # As in ``with_position``: one stored copy of the range partitions, so the
    # per-partition sums and the rows agree on the partition bounds.
    stored = materialize(weights.repartitionByRange(_partitions(df, partitions), *order))
    ranged = stored.withColumn(_PART, F.spark_partition_id())
    chunk = ranged.groupBy(_PART, *keys).agg(F.sum("_q_w").alias("_q_chunk"), F.count(F.lit(1)).alias("_q_kinds"))
    in_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    offsets = chunk.select(
        _PART, *keys,
        F.coalesce(F.sum("_q_chunk").over(in_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_q_off"),
        F.sum("_q_chunk").over(in_group).alias("_q_n"),
        F.sum("_q_kinds").over(in_group).alias("_q_d"),
    )
    running = F.sum("_q_w").over(
        Window.partitionBy(_PART, *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = (
        ranged.withColumn("_q_run", running)
        .join(offsets, [_PART, *keys])
        .withColumn("_q_start", F.col("_q_off") + F.col("_q_run") - F.col("_q_w"))
        .withColumn("_q_end", F.col("_q_start") + F.col("_q_w") - 1)
    )
    picks, finals = [], []
    for name, p in probs.items():
        h = (F.col("_q_n") - 1).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        covers_lo = (F.col("_q_start") <= lo) & (lo <= F.col("_q_end"))
        covers_hi = (F.col("_q_start") <= hi) & (hi <= F.col("_q_end"))
        picks.append(F.max(F.when(covers_lo, F.col(value).cast("double"))).alias(f"_lo_{name}"))
        picks.append(F.max(F.when(covers_hi, F.col(value).cast("double"))).alias(f"_hi_{name}"))
        picks.append(F.max(h - lo).alias(f"_fr_{name}"))
        finals.append(
            (F.col(f"_lo_{name}") + F.col(f"_fr_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name)
        )
    needed = None
    for p in probs.values():
        h = (F.col("_q_n") - 1).cast("double") * F.lit(float(p))
        hit = ((F.col("_q_start") <= F.ceil(h)) & (F.floor(h) <= F.col("_q_end")))
        needed = hit if needed is None else needed | hit
    picks += [F.max("_q_n").alias("_q_n"), F.max("_q_d").alias("_q_d")]
    if count_name:
        finals.append(F.col("_q_n").alias(count_name))
    if distinct_name:
        finals.append(F.col("_q_d").alias(distinct_name))
    picked = ranked.where(needed).groupBy(*keys).agg(*picks)
    return picked.select(*keys, *finals)
