"""Jobs over the keyed fact: aggregation, latest line, dimension lookups, gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellstar.jobs._inputs import Inputs
from sellstar.operators import facts, joins, reports


def agg_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines summed when they repeat within one file and load."""
    return facts.agg_repeated_lines(Inputs(spark, tables_dir).silver)


def latest_per_business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summed line per business key: newest load, latest file, fixed tie-break."""
    return facts.latest_per_business_key(
        facts.agg_repeated_lines(Inputs(spark, tables_dir).silver)
    )


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed sell-out fact: one row per business key with its dimension ids."""
    return Inputs(spark, tables_dir).gold


def join_reseller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct reseller tax id of silver with its company id."""
    t = Inputs(spark, tables_dir)
    keys = t.silver.select("cnpj_revenda").distinct()
    return joins.join_reseller(keys, t.dim_company).select("cnpj_revenda", "cnpj_id")


def join_end_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct end-customer code of silver with its company id."""
    t = Inputs(spark, tables_dir)
    keys = t.silver.select("endcustomer_code").distinct()
    return joins.join_end_customer(keys, t.dim_company).select(
        "endcustomer_code", "endcustomer_cnpj_id"
    )


def join_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct SKU of silver with its product id."""
    t = Inputs(spark, tables_dir)
    keys = t.silver.select("sku").distinct()
    return joins.join_product(keys, t.dim_product).select("sku", "product_id")


def join_distributor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct distributor name of silver with its distributor id."""
    t = Inputs(spark, tables_dir)
    keys = t.silver.select("distributor_name").distinct()
    return joins.join_distributor(keys, t.dim_distributor).select(
        "distributor_name", "distributor_id"
    )


def tie_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys whose deduplication had to drop tied lines, with the dropped quantity."""
    return facts.tie_losses(facts.agg_repeated_lines(Inputs(spark, tables_dir).silver))


def quantity_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact lines equal in date, invoice, distributor and SKU under several keys."""
    return reports.quantity_corrections(Inputs(spark, tables_dir).gold)
