"""Declared schemas of the portfolio tables.

Money is decimal, timestamps carry no zone (``timestamp_ntz``) so that calendar
years never depend on the session time zone, and every key is text.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(10, 0)
BALANCE = DecimalType(15, 2)
SUM_AMOUNT = DecimalType(20, 0)
SUM_OF_SUMS = DecimalType(30, 0)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# The 14 business columns that follow the id in a contract row; a change-feed
# row carries the same columns with their new values.
CONTRACT_BUSINESS_COLUMNS = [
    "co_recordtype", "co_contracttype", "co_title", "co_custkey", "co_status",
    "co_contractmanager", "co_amount", "co_enddate", "co_datesubmitted", "co_datesent",
    "co_datesigned", "co_renewaltype", "co_slastatus", "co_term",
]

CONTRACT = _schema(
    ("co_contractid", StringType(), True),
    ("co_recordtype", StringType(), True),
    ("co_contracttype", StringType(), True),
    ("co_title", StringType(), True),
    ("co_custkey", StringType(), True),
    ("co_status", StringType(), True),
    ("co_contractmanager", StringType(), True),
    ("co_amount", AMOUNT, True),
    ("co_enddate", TimestampNTZType(), True),
    ("co_datesubmitted", TimestampNTZType(), True),
    ("co_datesent", TimestampNTZType(), True),
    ("co_datesigned", TimestampNTZType(), True),
    ("co_renewaltype", StringType(), True),
    ("co_slastatus", StringType(), True),
    ("co_term", IntegerType(), True),
    ("created_at", TimestampNTZType(), True),
    ("updated_at", TimestampNTZType(), True),
)
CONTRACT_COLUMNS = CONTRACT.fieldNames()

CUSTOMER_MASTER = _schema(
    ("c_custkey", StringType(), True),
    ("c_name", StringType(), True),
    ("c_address", StringType(), True),
    ("c_nationkey", IntegerType(), True),
    ("c_phone", StringType(), True),
    ("c_acctbal", BALANCE, True),
    ("c_mktsegment", StringType(), True),
    ("c_comment", StringType(), True),
    ("created_at", TimestampNTZType(), True),
    ("updated_at", TimestampNTZType(), True),
)

EMPLOYEE = _schema(
    ("e_empkey", StringType(), True),
    ("e_name", StringType(), True),
    ("e_email", StringType(), True),
    ("e_role", StringType(), True),
)

COUNTRY = _schema(
    ("n_nationkey", IntegerType(), True),
    ("n_name", StringType(), True),
    ("n_regionkey", IntegerType(), True),
    ("n_comment", StringType(), True),
)

# Coordinates as loaded from the capital list: the numbers are still text.
COUNTRY_COORDS = _schema(
    ("country_name", StringType(), True),
    ("capital", StringType(), True),
    ("latitude", StringType(), True),
    ("longitude", StringType(), True),
)

# Coordinates after the numbers have been typed.
COORDINATES = _schema(
    ("country_name", StringType(), True),
    ("capital", StringType(), True),
    ("latitude", DoubleType(), True),
    ("longitude", DoubleType(), True),
)

REGION_LOOKUP = _schema(
    ("country_name", StringType(), True),
    ("region_name", StringType(), True),
)

RECORD_METADATA = _schema(
    ("record_id", StringType(), True),
    ("table_name", StringType(), True),
    ("created_by", StringType(), True),
    ("updated_by", StringType(), True),
    ("deleted_at", TimestampNTZType(), True),
    ("deleted_by", StringType(), True),
    ("record_owner", StringType(), True),
    ("tenant_id", StringType(), True),
    ("metadata", StringType(), True),
)

CONTRACT_CHANGES = StructType(
    [StructField("change_seq", LongType(), True), CONTRACT["co_contractid"]]
    + [CONTRACT[name] for name in CONTRACT_BUSINESS_COLUMNS]
    + [StructField("op", StringType(), True), StructField("received_at", TimestampNTZType(), True)]
)

# The order tables.  Every column but the audit times is required; files may hold
# other types (whole-number keys, floating-point money), see ``sources.typed``.
_AUDIT = [("created_at", TimestampNTZType(), True), ("updated_at", TimestampNTZType(), True)]


def _required(texts: str = "", **others) -> list[tuple]:
    """Required columns: names of text columns, then other columns by type."""
    return [(name, StringType(), False) for name in texts.split()] + [(n, t, False) for n, t in others.items()]


ORDERS = _schema(
    *_required("o_orderkey o_custkey o_orderstatus", o_totalprice=BALANCE, o_orderdate=DateType()),
    *_required("o_orderpriority o_clerk", o_shippriority=IntegerType()), *_required("o_comment"), *_AUDIT)

LINEITEM = _schema(
    *_required("l_orderkey l_partkey l_suppkey l_linenumber", l_quantity=BALANCE, l_extendedprice=BALANCE,
               l_discount=BALANCE, l_tax=BALANCE),
    *_required("l_returnflag l_linestatus", l_shipdate=DateType(), l_commitdate=DateType(), l_receiptdate=DateType()),
    *_required("l_shipinstruct l_shipmode l_comment"), *_AUDIT)

PART = _schema(
    *_required("p_partkey p_name p_mfgr p_brand p_type", p_size=IntegerType()),
    *_required("p_container", p_retailprice=BALANCE), *_required("p_comment"), *_AUDIT)

PARTSUPP = _schema(
    *_required("ps_partkey ps_suppkey", ps_availqty=IntegerType(), ps_supplycost=BALANCE), *_required("ps_comment"))

REGION = _schema(*_required(r_regionkey=IntegerType()), *_required("r_name r_comment"))

ORDER_SCHEMAS: dict[str, StructType] = {
    "orders": ORDERS,
    "lineitem": LINEITEM,
    "part": PART,
    "partsupp": PARTSUPP,
    "region": REGION,
}

TABLE_SCHEMAS: dict[str, StructType] = {
    "contract": CONTRACT,
    "customer_master": CUSTOMER_MASTER,
    "employee": EMPLOYEE,
    "country": COUNTRY,
    "country_coords": COUNTRY_COORDS,
    "region_lookup": REGION_LOOKUP,
    "record_metadata": RECORD_METADATA,
    "contract_changes": CONTRACT_CHANGES,
}
