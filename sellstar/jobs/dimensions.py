"""Jobs over the dimensions: gap detection, validation, ids and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.functions import company_root as _root, expected_check_digits
from sellstar.functions import digits_only, product_model as _model, stable_id as _stable_id
from sellstar.jobs._inputs import Inputs
from sellstar.schemas import RESPONSES
from sellstar.sources.store import TableStore
from sellstar.sources.tables import shared_work_dir
from sellstar.operators import dimensions, merge, registry
from sellstar.operators.registry_fetch import fetch_registry_batched as _fetch, recorded_fetch

# Time stamp written into upserted dimension rows by the weekly run.
DEFAULT_AS_OF = dt.datetime(2025, 1, 13, 0, 0, 0)


def union_distinct_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct tax id of the clean lines, in either role."""
    return dimensions.union_distinct_tax_ids(Inputs(spark, tables_dir).silver)


def distinct_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU classes of the clean lines (case, accent and trailing-blank variants as one)."""
    return dimensions.distinct_skus(Inputs(spark, tables_dir).silver)


def anti_missing_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax ids of the clean lines that the company dimension lacks."""
    t = Inputs(spark, tables_dir)
    return dimensions.anti_missing_companies(t.silver, t.dim_company)


def anti_missing_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU classes of the clean lines that the product dimension lacks."""
    t = Inputs(spark, tables_dir)
    return dimensions.anti_missing_products(t.silver, t.dim_product)


def _marked_missing(t: Inputs) -> DataFrame:
    return registry.split_valid_tax_ids(dimensions.anti_missing_companies(t.silver, t.dim_company))


def split_valid_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The missing tax ids, each marked valid or invalid before any lookup."""
    return _marked_missing(Inputs(spark, tables_dir))


def count_tax_id_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many missing tax ids are valid and how many are not."""
    return registry.count_tax_id_validity(_marked_missing(Inputs(spark, tables_dir)))


def tax_id_check_digits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check digits of every distinct 14-character digit string in the reports."""
    raw = Inputs(spark, tables_dir).raw
    ids = raw.select(
        F.explode(F.array(digits_only("tier2_partnercode"), digits_only("endcustomer_code"))).alias("cnpj")
    )
    ids = ids.where(F.length("cnpj") == 14).distinct()
    return ids.select(
        "cnpj",
        expected_check_digits("cnpj").alias("expected"),
        (F.substring("cnpj", 13, 2) == expected_check_digits("cnpj")).alias("ok"),
    )


def company_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct tier-2 partner code with its company-group root."""
    raw = Inputs(spark, tables_dir).raw
    codes = raw.select("tier2_partnercode").where(F.col("tier2_partnercode").isNotNull()).distinct()
    return codes.withColumn("root", _root("tier2_partnercode"))


def stable_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct SKU text with its deterministic product id."""
    raw = Inputs(spark, tables_dir).raw
    skus = raw.select(F.col("PN").alias("sku")).where(F.col("sku").isNotNull()).distinct()
    return skus.withColumn("product_id", _stable_id("sku", dimensions.PRODUCT_ID_PREFIX))


def product_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct silver SKU with its model code."""
    silver = Inputs(spark, tables_dir).silver
    skus = silver.select("sku").where(F.col("sku").isNotNull()).distinct()
    return skus.withColumn("model", _model("sku"))


def upsert_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every SKU class of the clean lines to the product dimension."""
    t = Inputs(spark, tables_dir)
    batch = dimensions.product_batch(dimensions.distinct_skus(t.silver).select("sku"))
    return merge.upsert_product(t.dim_product, batch)


def backfill_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension after registering every missing SKU."""
    t = Inputs(spark, tables_dir)
    return dimensions.backfill_products(t.silver, t.dim_product)


def _flattened_batch(t: Inputs) -> DataFrame:
    flat = registry.flatten_company_json(t.responses)
    return flat.withColumn("company_key", F.coalesce(digits_only("cnpj"), F.col("request_cnpj")))


def upsert_company_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every accepted registry document to the company-group dimension."""
    t = Inputs(spark, tables_dir)
    return merge.upsert_company_group(t.dim_company_group, _flattened_batch(t), DEFAULT_AS_OF)


def upsert_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every accepted registry document to the company dimension."""
    t = Inputs(spark, tables_dir)
    batch = _flattened_batch(t)
    groups = merge.upsert_company_group(t.dim_company_group, batch, DEFAULT_AS_OF)
    return merge.upsert_company(t.dim_company, groups, batch, DEFAULT_AS_OF)


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company and group ids for the valid missing tax ids."""
    t = Inputs(spark, tables_dir)
    valid = _marked_missing(t).where("is_valid")
    return merge.assign_surrogate_keys(valid, t.dim_company, t.dim_company_group)


def enrich_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each missing tax id with its outcome and, when accepted, its registry names."""
    t = Inputs(spark, tables_dir)
    return registry.enrich_companies(_marked_missing(t), t.responses)


def backfill_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The company dimension after upserting the accepted missing companies and groups."""
    t = Inputs(spark, tables_dir)
    _, companies = dimensions.backfill_companies(
        t.silver, t.dim_company, t.dim_company_group, t.responses, DEFAULT_AS_OF
    )
    return companies


def join_registry_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed registry response of each valid missing tax id."""
    t = Inputs(spark, tables_dir)
    return registry.join_registry_responses(_marked_missing(t).where("is_valid"), t.responses)


def split_registry_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed registry response classed ok, rejected or failed."""
    return registry.split_registry_status(Inputs(spark, tables_dir).responses)


def flatten_company_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted registry documents as twenty-field company rows."""
    return registry.flatten_company_json(Inputs(spark, tables_dir).responses)


def primary_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary activity code and text of each accepted registry document."""
    return registry.primary_activity(Inputs(spark, tables_dir).responses)


def explode_secondary_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per secondary activity of every parsed registry document."""
    return registry.explode_secondary_activities(Inputs(spark, tables_dir).responses)


def merge_fact_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact after merging a full rebuild into it by business key."""
    t = Inputs(spark, tables_dir)
    return merge.merge_fact_incremental(t.fact, t.gold)


def fetch_registry_batched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every valid missing tax id in batches, replaying the landed responses.

    The recorded registry answers each id with its greatest landed body (NULL
    when it has none); a replay needs no rate budget, so it does not pause.
    The responses are landed once as a table and read back from it, so later
    use never repeats a lookup.
    """
    t = Inputs(spark, tables_dir)
    valid = _marked_missing(t).where("is_valid").select(F.col("cnpj").alias("request_cnpj"))
    recorded = t.responses.groupBy("request_cnpj").agg(F.max("body").alias("recorded_body"))
    ids = valid.join(recorded, "request_cnpj", "left")
    fetched = _fetch(ids, recorded_fetch(), pause_seconds=0.0)
    store = TableStore(spark, shared_work_dir(spark, "registry"))
    return spark.read.schema(RESPONSES).parquet(store.append("registry_responses", fetched))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL keys the gap checks use: tax ids per role, and SKU classes."""
    return dimensions.distinct_keys(Inputs(spark, tables_dir).silver)


def filter_non_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys of the clean lines by role, without the missing ones: what the gap checks start from."""
    return dimensions.non_null_keys(Inputs(spark, tables_dir).silver)
