"""Order lines with their orders and parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.operators.common import skew_split_join

LINE = ["l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_discount",
        "l_tax", "l_returnflag", "l_linestatus", "l_shipdate"]
ORDER = ["o_custkey", "o_orderstatus", "o_orderdate"]
PART = ["p_name", "p_brand"]


def _one_per_key(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Values of each key; of repeated keys, the row that sorts first."""
    return df.groupBy(key).agg(F.min(F.struct(*values)).alias("_row")).select(key, "_row.*")


def order_lines(lineitem: DataFrame, orders: DataFrame, part: DataFrame) -> DataFrame:
    """Every order line once, with NULL where its order or part is unknown.

    Orders are reduced and joined in one shuffle by order key.  Few parts may occur on
    most lines, so lines of frequent parts skip the shuffle by part key.
    """
    heads = _one_per_key(orders, "o_orderkey", ORDER)
    lines = lineitem.join(heads, lineitem["l_orderkey"] == heads["o_orderkey"], "left").select(*LINE, *ORDER)
    return skew_split_join(lines, _one_per_key(part, "p_partkey", PART), "l_partkey", "p_partkey").select(*LINE, *ORDER, *PART)
