"""Gap detection against the dimensions, and the backfills that close the gaps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellstar.functions import ci, digits_only, product_model, stable_id
from sellstar.operators import merge, registry
from sellstar.sources.tables import materialize

PRODUCT_ID_PREFIX = "PROD"


def union_distinct_tax_ids(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL tax ids of either role, in one scan (``''`` kept)."""
    ids = silver.select(
        F.explode(F.array("cnpj_revenda", "endcustomer_code")).alias("cnpj")
    )
    return ids.where(F.col("cnpj").isNotNull()).distinct()


def distinct_skus(silver: DataFrame) -> DataFrame:
    """One row per CI class of SKUs: smallest spelling and silver row count."""
    return (
        silver.where(F.col("sku").isNotNull())
        .groupBy(ci("sku").alias("_k"))
        .agg(F.min("sku").alias("sku"), F.count("*").alias("n_rows"))
        .select("sku", "n_rows")
    )


def non_null_keys(silver: DataFrame) -> DataFrame:
    """``role, key``: the keys of every clean line that are not NULL, repeats and ``''`` included, in one scan."""
    columns = {"reseller": "cnpj_revenda", "end_customer": "endcustomer_code", "product": "sku"}
    keys = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("key")) for role, c in columns.items()])
    return silver.select(F.inline(keys)).where(F.col("key").isNotNull())


def distinct_keys(silver: DataFrame) -> DataFrame:
    """Distinct non-NULL keys the gap checks use: tax ids per role, and SKU classes."""
    resellers = silver.select(F.lit("reseller").alias("role"), F.col("cnpj_revenda").alias("key"))
    customers = silver.select(F.lit("end_customer").alias("role"), F.col("endcustomer_code").alias("key"))
    ids = resellers.unionByName(customers).where(F.col("key").isNotNull()).distinct()
    return ids.unionByName(distinct_skus(silver).select(F.lit("sku").alias("role"), F.col("sku").alias("key")))


def _collated_anti(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` whose column has no CI-equal value in ``right``."""
    probe = left.withColumn("_probe", ci(left_col))
    keys = right.where(F.col(right_col).isNotNull()).select(ci(right_col).alias("_hit")).distinct()
    return probe.join(keys, probe["_probe"] == keys["_hit"], "left_anti").drop("_probe")


def anti_missing_companies(silver: DataFrame, dim_company: DataFrame) -> DataFrame:
    """Tax ids of the clean lines that no company holds (CI comparison)."""
    return _collated_anti(union_distinct_tax_ids(silver), "cnpj", dim_company, "cnpj")


def anti_missing_products(silver: DataFrame, dim_product: DataFrame) -> DataFrame:
    """SKU classes of the clean lines that no product holds (CI comparison)."""
    return _collated_anti(distinct_skus(silver), "sku", dim_product, "sku").select("sku")


def product_batch(skus: DataFrame) -> DataFrame:
    """Products to register: stable id and model per SKU; smaller SKU wins an id."""
    rows = skus.select(
        stable_id("sku", PRODUCT_ID_PREFIX).alias("product_id"),
        F.col("sku"),
        product_model("sku").alias("model"),
    )
    return (
        rows.groupBy("product_id")
        .agg(F.min(F.struct("sku", "model")).alias("_m"))
        .select("product_id", "_m.sku", "_m.model")
    )


def backfill_products(silver: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The product dimension after registering every missing SKU."""
    batch = materialize(product_batch(anti_missing_products(silver, dim_product)))
    return merge.upsert_product(dim_product, batch)


def accepted_batch(enriched: DataFrame) -> DataFrame:
    """Accepted enrichment rows keyed by tax id (document's, else the requested one)."""
    ok = enriched.where(F.col("outcome") == F.lit("ok"))
    return ok.withColumn(
        "company_key", F.coalesce(digits_only("cnpj"), F.col("request_cnpj"))
    )


def backfill_companies(
    silver: DataFrame,
    dim_company: DataFrame,
    dim_company_group: DataFrame,
    responses: DataFrame,
    as_of: dt.datetime,
) -> tuple[DataFrame, DataFrame]:
    """Upsert enriched companies' groups, then the companies; returns both dimensions."""
    missing = anti_missing_companies(silver, dim_company)
    enriched = registry.enrich_companies(registry.split_valid_tax_ids(missing), responses)
    batch = materialize(accepted_batch(enriched))
    groups = materialize(merge.upsert_company_group(dim_company_group, batch, as_of))
    companies = merge.upsert_company(dim_company, groups, batch, as_of)
    return groups, companies
