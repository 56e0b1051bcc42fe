"""Jobs over landed lines: staging, typing, derivations, filters, silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.functions import digits_only, parse_mixed_dates, remove_substrings as _remove
from sellstar.jobs._inputs import Inputs
from sellstar.operators import cleanse

# Columns and literal substrings of the example clean-up: tax-id masks.
MASK_COLUMNS = ["tier2_partnercode", "endcustomer_code", "missing_col"]
MASK_CHARACTERS = [".", "/", "-"]


def project_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view of the landed lines, published as the temp view ``staging``."""
    staged = cleanse.project_staging(Inputs(spark, tables_dir).raw)
    staged.createOrReplaceTempView("staging")
    return spark.table("staging")


def cast_silver_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line with bounded text, typed quantity and load time (no filter)."""
    return cleanse.cast_silver_types(Inputs(spark, tables_dir).raw)


def derive_distributor_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (display name, code-name) pair with the distributor name it yields."""
    return cleanse.derive_distributor_name(Inputs(spark, tables_dir).raw)


def derive_reseller_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (tier-2 code, end-customer code) pair with the reseller tax id it yields."""
    return cleanse.derive_reseller_id(Inputs(spark, tables_dir).raw)


def filter_excluded_distributor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines of real distributors: the in-house store and unnamed ones dropped."""
    return cleanse.filter_excluded_distributor(Inputs(spark, tables_dir).raw)


def filter_product_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines whose product category is one of the six in scope."""
    return cleanse.filter_product_types(Inputs(spark, tables_dir).raw)


def digits_only_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct tax-id text of either role with its digits."""
    raw = Inputs(spark, tables_dir).raw
    values = raw.select(
        F.explode(F.array("tier2_partnercode", "endcustomer_code")).alias("value")
    )
    distinct = values.where(F.col("value").isNotNull()).distinct()
    return distinct.withColumn("digits", digits_only("value"))


def parse_mixed_dates_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sales-date text with the date it parses to."""
    raw = Inputs(spark, tables_dir).raw
    dates = raw.select("salesdate").where(F.col("salesdate").isNotNull()).distinct()
    return dates.withColumn("sales_date", parse_mixed_dates("salesdate"))


def remove_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strip tax-id mask characters from the two tax-id columns of every line."""
    return _remove(Inputs(spark, tables_dir).raw, MASK_COLUMNS, MASK_CHARACTERS)


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean, typed, keyed, in-scope lines: one row per kept landed line."""
    return Inputs(spark, tables_dir).silver


def business_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct typed key-part combination of silver with its key."""
    silver = Inputs(spark, tables_dir).silver
    cols = ["sales_date", "nf_number", "distributor_name", "sku", "qty"]
    return silver.select(*cols, "business_key").dropDuplicates(cols)


def date_from_serial_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct spreadsheet-serial sales date (digits, optional fraction) with its date."""
    from sellstar.functions.dates import SERIAL_PATTERN, date_from_serial

    raw = Inputs(spark, tables_dir).raw
    serials = raw.select("salesdate").where(F.col("salesdate").rlike(SERIAL_PATTERN)).distinct()
    return serials.withColumn("sales_date", date_from_serial("salesdate"))


def silver_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean lines published as the temp view ``silver`` and read through it."""
    Inputs(spark, tables_dir).silver.createOrReplaceTempView("silver")
    return spark.table("silver")
