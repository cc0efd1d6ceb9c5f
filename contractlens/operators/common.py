"""Helpers shared by the operators: literals, selections, size-checked broadcasts,
hot-key joins, join placement and computing a shared input once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables at or below this many rows are broadcast to the join; larger
# ones take a shuffle join, where adaptive execution may still broadcast them
# from measured sizes.
BROADCAST_ROW_LIMIT = 200_000


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def to_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def no_rows(df: DataFrame) -> DataFrame:
    return df.where(F.lit(False))


def filter_members(df: DataFrame, column: str, selection: Sequence | DataFrame | None) -> DataFrame:
    """Keep rows whose ``column`` is in ``selection``.

    ``None`` keeps everything; an empty list keeps nothing; NULL never matches.
    A selection given as a one-column DataFrame of any size is applied as a
    semi-join instead of a literal IN list.
    """
    if selection is None:
        return df
    if isinstance(selection, DataFrame):
        key = selection.columns[0]
        keys = selection.select(F.col(key).alias("_member")).where(F.col("_member").isNotNull())
        return df.join(keys, df[column] == keys["_member"], "left_semi")
    values = list(dict.fromkeys(selection))
    if not values:
        return no_rows(df)
    return df.where(F.col(column).isin(values))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count shows it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


# Keys holding more than this share of a join's rows count as hot.  At most
# 1 / HOT_KEY_SHARE keys can exceed it, which bounds what is broadcast.
HOT_KEY_SHARE = 0.001


def skew_split_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                    how: str = "left", hot_share: float = HOT_KEY_SHARE,
                    broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large table to a keyed dimension without funnelling hot keys through one task.

    The dimension is broadcast whole when a count shows it is small.  Otherwise
    the keys holding more than ``hot_share`` of the large side's rows are found
    with one aggregate (partial aggregation makes it cheap); their dimension
    rows, at most ``1 / hot_share`` of them, are broadcast to the hot rows,
    and only the remaining rows take a shuffle join.  ``small_key`` must be
    unique in ``small``.
    """
    if small.limit(broadcast_rows + 1).count() <= broadcast_rows:
        return big.join(F.broadcast(small), big[big_key] == small[small_key], how)
    counts = materialize(big.groupBy(big_key).agg(F.count(F.lit(1)).alias("_rows")))
    total = counts.select(F.sum("_rows")).scalar()
    hot_keys = counts.where(F.col("_rows") > total * F.lit(hot_share)).select(F.col(big_key).alias("_hot"))
    hot_keys = F.broadcast(hot_keys)
    hot_rows = big.join(hot_keys, big[big_key] == hot_keys["_hot"], "left_semi")
    cold_rows = big.join(hot_keys, big[big_key] == hot_keys["_hot"], "left_anti")
    hot_dim = F.broadcast(small.join(hot_keys, small[small_key] == hot_keys["_hot"], "left_semi"))
    joined_hot = hot_rows.join(hot_dim, hot_rows[big_key] == hot_dim[small_key], how)
    joined_cold = cold_rows.join(small, cold_rows[big_key] == small[small_key], how)
    return joined_hot.unionByName(joined_cold)


def keep_keys(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``keys[key]``.

    Written as an inner join with the distinct keys rather than a semi-join:
    Catalyst pushes a semi-join below an aggregate on its key, which would
    probe every raw row instead of one row per group.
    """
    distinct = keys.select(F.col(key).alias("_keep")).where(F.col("_keep").isNotNull()).distinct()
    return df.join(distinct, df[column] == distinct["_keep"]).drop("_keep")


def shared(df: DataFrame) -> DataFrame:
    """``df`` computed once for a plan that reads it from several branches.

    A cached input (as inside the reports) is used as it is; otherwise it is
    materialised with a reliable checkpoint.  Meant for aggregates, which are
    far smaller than the contracts behind them.
    """
    return df if df.is_cached else materialize(df)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder and read it from there.

    For small aggregates that several branches of one plan read: a reliable
    checkpoint survives executor loss and cuts the lineage, so the raw scan
    behind the aggregate runs once.
    """
    from contractlens.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
