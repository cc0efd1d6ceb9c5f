"""The joined contract table behind the status, customer and country analyses.

Every key counts once: of several contract rows with one id, and of several customer
rows with one key, a fixed rule chooses the current one, and dimensions are reduced to
one row per key before they are joined.  So no join multiplies contracts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractlens.functions.expressions import display_name, signing_year
from contractlens.operators.common import bounded_broadcast, ntz, skew_split_join
from contractlens.operators.publishing import write_table
from contractlens.sources.schemas import CONTRACT_COLUMNS

ID = "co_contractid"
MART_COLUMNS = [
    ID, "co_status", "co_amount", "co_datesigned", "signed_year", "co_contractmanager", "manager_name",
    "co_custkey", "customer_name", "country_name", "region", "tenant_id",
]


def latest_rows(df: DataFrame, key: str, ties: Sequence[str], moment: str = "updated_at") -> DataFrame:
    """One row for each value of ``key``: the latest by ``moment``, where NULL is earliest.

    Ties go to the row that sorts first by the columns ``ties``, NULL last.  The choice
    is a minimum, so each task sends at most one row per key, however often a key
    occurs.  Rows without a key are left out.
    """
    since = ntz("1970-01-01") - F.col(moment)  # smaller is later
    order = [F.col(moment).isNull().alias("_unset"), since.alias("_since")]
    for c in ties:
        order += [F.col(c).isNull().alias(f"_no_{c}"), F.col(c)]
    rest = [F.col(c) for c in df.columns if c != key and c not in ties]
    chosen = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*order, *rest)).alias("_row"))
    return chosen.select(*[F.col(key) if c == key else F.col("_row").getField(c).alias(c) for c in df.columns])


def record_scopes(metadata: DataFrame, table: str) -> DataFrame:
    """Deletion time and tenant of every record of ``table``, by ``_record``."""
    return (metadata.where(F.col("table_name") == table).groupBy(F.col("record_id").alias("_record"))
            .agg(F.max("deleted_at").alias("deleted_at"), F.min("tenant_id").alias("tenant_id")))


def without_deleted(df: DataFrame, key: str, scopes: DataFrame) -> DataFrame:
    """Rows whose record is not soft-deleted, with its ``tenant_id``."""
    joined = df.join(scopes, df[key] == scopes["_record"], "left")
    return joined.where(F.col("deleted_at").isNull()).drop("_record", "deleted_at")


def current_contracts(contract: DataFrame, metadata: DataFrame, groups: int | None = None) -> DataFrame:
    """The row that counts for each contract id that is not soft-deleted, with its tenant.

    Contracts stored in ``groups`` groups by id are not shuffled.
    """
    chosen = latest_rows(contract, ID, [c for c in CONTRACT_COLUMNS if c != ID])
    scopes = record_scopes(metadata, "contract")
    return without_deleted(chosen, ID, scopes.repartition(groups, "_record") if groups else scopes)


def current_customers(customer: DataFrame, country: DataFrame) -> DataFrame:
    """Current name and country of every customer key: c_custkey, customer_name, country_name."""
    chosen = latest_rows(customer.select("c_custkey", "c_name", "c_nationkey", "updated_at"),
                         "c_custkey", ["c_name", "c_nationkey"])
    nations = bounded_broadcast(country.groupBy(F.col("n_nationkey").alias("_nation"))
                                .agg(F.min("n_name").alias("country_name")))
    return (chosen.join(nations, chosen["c_nationkey"] == nations["_nation"], "left")
            .select("c_custkey", F.col("c_name").alias("customer_name"), "country_name"))


def with_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the region of ``country_name``: 'Other' where it has none, NULL without a country."""
    lookup = bounded_broadcast(regions.groupBy(F.col("country_name").alias("_of")).agg(F.min("region_name").alias("region")))
    joined = df.join(lookup, df["country_name"] == lookup["_of"], "left").drop("_of")
    return joined.withColumn("region", F.when(F.col("country_name").isNotNull(), F.coalesce("region", F.lit("Other"))))


@dataclass
class Dimensions:
    """The tables that contracts are joined with."""

    customer: DataFrame
    employee: DataFrame
    country: DataFrame
    regions: DataFrame
    metadata: DataFrame


def contract_mart(current: DataFrame, dims: Dimensions) -> DataFrame:
    """Current contracts with manager, customer, country, region and signing year attached.

    Keys compare as stored and a missing match gives NULL.  ``current`` is read more
    than once where a dimension is too large to broadcast, so it should be a written
    table; contracts of very frequent managers and customers then skip the shuffle.
    """
    managers = dims.employee.groupBy(F.col("e_empkey").alias("_manager")).agg(F.min("e_name").alias("_e_name"))
    places = with_region(current_customers(dims.customer, dims.country), dims.regions).withColumnRenamed("c_custkey", "_customer")
    rows = skew_split_join(current, managers, "co_contractmanager", "_manager")
    rows = skew_split_join(rows, places, "co_custkey", "_customer")
    return (rows.withColumn("manager_name", display_name("_e_name", "co_contractmanager"))
            .withColumn("signed_year", signing_year()))


def write_mart(snapshot: DataFrame, dims: Dimensions, folder: str) -> DataFrame:
    """Write the joined table of a contract snapshot below ``folder`` and return it.

    ``folder`` receives ``quarantine`` (rows without an id, with a reason), ``current``
    (the chosen contract rows with all their columns) and ``mart``.
    """
    lost = snapshot.where(F.col(ID).isNull()).withColumn("reason", F.lit("missing id"))
    write_table(lost, f"{folder}/quarantine")
    current = write_table(current_contracts(snapshot, dims.metadata), f"{folder}/current")
    return write_table(contract_mart(current, dims).select(*MART_COLUMNS), f"{folder}/mart")
