"""Landed report lines to clean, typed, keyed silver lines.

Every function here is a narrow transformation: no shuffle, so a silver rebuild
is one scan of the raw table, pipelined inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellstar.functions import (
    business_key,
    ci,
    cut,
    digits_only,
    parse_mixed_dates,
    parse_quantity,
)
from sellstar.functions.keys import BUSINESS_KEY_COLUMNS, key_columns
from sellstar.schemas import SILVER

# The in-house store whose lines are not distributor sell-out.
DEFAULT_EXCLUDED_DISTRIBUTOR = "OWN_BRANDSHOP"

# The six product categories in scope of the sell-out fact.
IN_SCOPE_TYPES = ("LFD", "MON", "MOBILE", "NOTE PC", "TABLET", "CTV")

# Character bounds of the silver text columns.
FILE_NAME_LEN = 255
DISTRIBUTOR_LEN = 255
PROJECT_LEN = 100
WEEK_LEN = 20
TEXT_LEN = 50


def project_staging(raw: DataFrame) -> DataFrame:
    """Rename report columns and strip both tax ids to digits; nothing else changes."""
    return raw.select(
        digits_only("tier2_partnercode").alias("tier2_partnercode"),
        digits_only("endcustomer_code").alias("endcustomer_code"),
        F.col("tier1_partnername"),
        F.col("distributor"),
        F.col("salestype").alias("sales_type"),
        F.col("salesdate").alias("sales_date"),
        F.col("invoice_number").alias("nf_number"),
        F.col("PN").alias("sku"),
        F.col("qty"),
        F.col("projeto"),
        F.col("type"),
        F.col("week"),
        F.col("file_name"),
        F.col("load_ts"),
    )


def distributor_name(tier1_partnername: Column | str, distributor: Column | str) -> Column:
    """Upper-cased display name, or code-name when the display name is NULL; untrimmed."""
    a = F.col(tier1_partnername) if isinstance(tier1_partnername, str) else tier1_partnername
    b = F.col(distributor) if isinstance(distributor, str) else distributor
    return F.upper(cut(F.coalesce(a, b), DISTRIBUTOR_LEN))


def reseller_id(tier2_digits: Column | str, endcustomer_digits: Column | str) -> Column:
    """Tier-2 partner digits, else end-customer digits; ``''`` counts as present."""
    a = F.col(tier2_digits) if isinstance(tier2_digits, str) else tier2_digits
    b = F.col(endcustomer_digits) if isinstance(endcustomer_digits, str) else endcustomer_digits
    return cut(F.coalesce(a, b), TEXT_LEN)


def derive_distributor_name(raw: DataFrame) -> DataFrame:
    """Distinct (display name, code-name) pairs with the derived distributor name."""
    pairs = raw.select("tier1_partnername", "distributor").distinct()
    return pairs.withColumn(
        "distributor_name", distributor_name("tier1_partnername", "distributor")
    )


def derive_reseller_id(raw: DataFrame) -> DataFrame:
    """Distinct (tier-2 code, end-customer code) pairs with the reseller tax id."""
    pairs = raw.select("tier2_partnercode", "endcustomer_code").distinct()
    return pairs.withColumn(
        "cnpj_revenda",
        reseller_id(digits_only("tier2_partnercode"), digits_only("endcustomer_code")),
    )


def distributor_kept(name: Column, excluded: str = DEFAULT_EXCLUDED_DISTRIBUTOR) -> Column:
    """True when a derived distributor name is present and not the excluded one."""
    return name.isNotNull() & (ci(name) != F.lit(excluded))


def type_in_scope(type_col: Column, allowed: Sequence[str] = IN_SCOPE_TYPES) -> Column:
    """True when the bounded category is CI-equal to an in-scope one; NULL is out."""
    return F.coalesce(ci(cut(type_col, TEXT_LEN)).isin(*allowed), F.lit(False))


def filter_excluded_distributor(
    raw: DataFrame, excluded: str = DEFAULT_EXCLUDED_DISTRIBUTOR
) -> DataFrame:
    """Raw rows whose derived distributor is present and not the excluded store."""
    return raw.where(
        distributor_kept(distributor_name("tier1_partnername", "distributor"), excluded)
    )


def filter_product_types(
    raw: DataFrame, allowed: Sequence[str] = IN_SCOPE_TYPES
) -> DataFrame:
    """Raw rows whose product category is in scope."""
    return raw.where(type_in_scope(F.col("type"), allowed))


def cast_silver_types(raw: DataFrame) -> DataFrame:
    """Bound text lengths and type quantity and load date, for every landed line."""
    return raw.select(
        cut("file_name", FILE_NAME_LEN).alias("file_name"),
        F.try_to_date(F.col("load_ts"), "yyyy-MM-dd").cast("timestamp_ntz").alias("load_ts"),
        cut(digits_only("tier2_partnercode"), TEXT_LEN).alias("tier2_partnercode"),
        cut(digits_only("endcustomer_code"), TEXT_LEN).alias("endcustomer_code"),
        cut("salestype", TEXT_LEN).alias("sales_type"),
        cut("invoice_number", TEXT_LEN).alias("nf_number"),
        cut("PN", TEXT_LEN).alias("sku"),
        parse_quantity("qty").alias("qty"),
        cut("projeto", PROJECT_LEN).alias("projeto"),
        cut("type", TEXT_LEN).alias("type"),
        cut("week", WEEK_LEN).alias("week"),
    )


def silver_columns(raw: DataFrame, carry: Sequence[Column] = ()) -> DataFrame:
    """Typed silver columns of every raw row, before filtering and keying.

    ``carry`` adds source expressions (such as the original text) after them.
    """
    tier2 = digits_only("tier2_partnercode")
    endc = digits_only("endcustomer_code")
    return raw.select(
        cut("file_name", FILE_NAME_LEN).alias("file_name"),
        F.try_to_date(F.col("load_ts"), "yyyy-MM-dd").cast("timestamp_ntz").alias("load_ts"),
        cut(tier2, TEXT_LEN).alias("tier2_partnercode"),
        cut(endc, TEXT_LEN).alias("endcustomer_code"),
        distributor_name("tier1_partnername", "distributor").alias("distributor_name"),
        cut("salestype", TEXT_LEN).alias("sales_type"),
        parse_mixed_dates("salesdate").alias("sales_date"),
        cut("invoice_number", TEXT_LEN).alias("nf_number"),
        cut("PN", TEXT_LEN).alias("sku"),
        parse_quantity("qty").alias("qty"),
        reseller_id(tier2, endc).alias("cnpj_revenda"),
        cut("projeto", PROJECT_LEN).alias("projeto"),
        cut("type", TEXT_LEN).alias("type"),
        cut("week", WEEK_LEN).alias("week"),
        *carry,
    )


def build_silver(
    raw: DataFrame,
    excluded: str = DEFAULT_EXCLUDED_DISTRIBUTOR,
    allowed_types: Sequence[str] = IN_SCOPE_TYPES,
    key_parts: Sequence[str] = BUSINESS_KEY_COLUMNS,
) -> DataFrame:
    """Clean, type, filter and key landed lines; one row per kept raw row.

    ``key_parts`` are the typed columns hashed, in order, into the business key.
    """
    silver = silver_with_unparsed(raw, excluded, allowed_types, key_parts)
    return silver.select([f.name for f in SILVER.fields])


def silver_with_unparsed(
    raw: DataFrame,
    excluded: str = DEFAULT_EXCLUDED_DISTRIBUTOR,
    allowed_types: Sequence[str] = IN_SCOPE_TYPES,
    key_parts: Sequence[str] = BUSINESS_KEY_COLUMNS,
) -> DataFrame:
    """The lines of ``build_silver``, and the source text of those whose date or quantity did not parse.

    That text is in ``salesdate`` and ``qty_text``, which are NULL for all other lines.
    """
    typed = silver_columns(raw, carry=[F.col("salesdate"), F.col("qty").alias("qty_text")])
    kept = typed.where(
        distributor_kept(F.col("distributor_name"), excluded)
        & type_in_scope(F.col("type"), allowed_types)
    )
    key = business_key() if tuple(key_parts) == BUSINESS_KEY_COLUMNS else key_columns(key_parts)
    unparsed = F.col("sales_date").isNull() | F.col("qty").isNull()
    text = {c: F.when(unparsed, F.col(c)).alias(c) for c in ("salesdate", "qty_text")}
    return kept.withColumns({"business_key": key, **text})


def silver_drop_reason(
    raw: DataFrame,
    excluded: str = DEFAULT_EXCLUDED_DISTRIBUTOR,
    allowed_types: Sequence[str] = IN_SCOPE_TYPES,
) -> Column:
    """Why a raw line is dropped by the silver filters, or ``'kept'``."""
    name = distributor_name("tier1_partnername", "distributor")
    return (
        F.when(name.isNull(), F.lit("no_distributor"))
        .when(ci(name) == F.lit(excluded), F.lit("excluded"))
        .when(~type_in_scope(F.col("type"), allowed_types), F.lit("out_of_scope_type"))
        .otherwise(F.lit("kept"))
    )
