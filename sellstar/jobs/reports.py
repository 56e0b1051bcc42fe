"""Report jobs: data quality, reconciliation, sales rollups, dimension audits, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellstar.jobs._inputs import Inputs
from sellstar.jobs.dimensions import _marked_missing
from sellstar.operators import registry, reports

# Report sizes: resellers per distributor and most frequent SKUs.
TOP_RESELLERS = 10
TOP_SKUS = 20


def silver_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines per load date by what the silver filters do with them."""
    return reports.silver_drop_report(Inputs(spark, tables_dir).raw)


def quarantine_unparsed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope lines whose date or quantity did not parse, with the source text."""
    return reports.quarantine_unparsed_values(Inputs(spark, tables_dir).raw)


def gold_unresolved_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, fact rows lacking each kind of dimension id."""
    return reports.gold_unresolved_ids(Inputs(spark, tables_dir).gold)


def unknown_distributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributor names the distributor dimension cannot resolve, with their volume."""
    t = Inputs(spark, tables_dir)
    return reports.unknown_distributors(t.silver, t.dim_distributor)


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report files landed under more than one load date."""
    return reports.resent_files(Inputs(spark, tables_dir).raw)


def raw_to_gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and load: landed lines, silver lines and quantity, surviving fact rows."""
    t = Inputs(spark, tables_dir)
    return reports.raw_to_gold_reconciliation(t.raw, t.silver, t.gold)


def sales_date_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines per load date and whole weeks of reporting delay."""
    return reports.sales_date_lag(Inputs(spark, tables_dir).silver)


def invalid_tax_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each invalid tax id of the clean lines fails, with its line count."""
    return reports.invalid_tax_id_report(Inputs(spark, tables_dir).silver)


def dimension_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Natural keys held twice in a dimension, with the id lookups use."""
    t = Inputs(spark, tables_dir)
    return reports.dimension_key_duplicates(t.dim_company, t.dim_product, t.dim_distributor)


def orphan_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies whose group id names no company group."""
    t = Inputs(spark, tables_dir)
    return reports.orphan_companies(t.dim_company, t.dim_company_group)


def product_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKU classes whose spellings hash to more than one product id."""
    t = Inputs(spark, tables_dir)
    return reports.product_id_conflicts(t.silver, t.dim_product)


def sales_by_distributor_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold quantity and lines per distributor and sales month."""
    return reports.sales_by_distributor_month(Inputs(spark, tables_dir).gold)


def sales_by_reseller_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold quantity per reseller company group."""
    t = Inputs(spark, tables_dir)
    return reports.sales_by_reseller_group(t.gold, t.dim_company, t.dim_company_group)


def sales_by_product_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold quantity per product model."""
    t = Inputs(spark, tables_dir)
    return reports.sales_by_product_model(t.gold, t.dim_product)


def top_resellers_per_distributor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest resellers of each distributor, ties at the cut kept."""
    return reports.top_resellers_per_distributor(Inputs(spark, tables_dir).gold, TOP_RESELLERS)


def end_customer_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distributor, fact lines naming an end customer and how many resolve."""
    return reports.end_customer_coverage(Inputs(spark, tables_dir).gold)


def registry_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many missing tax ids ended invalid, accepted, rejected or failed."""
    t = Inputs(spark, tables_dir)
    return reports.registry_outcome_counts(registry.enrich_companies(_marked_missing(t), t.responses))


def activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted companies per primary activity code."""
    return reports.activity_profile(registry.flatten_company_json(Inputs(spark, tables_dir).responses))


def secondary_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each secondary activity code appears."""
    acts = registry.explode_secondary_activities(Inputs(spark, tables_dir).responses)
    return reports.secondary_activity_counts(acts)


def company_group_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies attached to each company group."""
    t = Inputs(spark, tables_dir)
    return reports.company_group_sizes(t.dim_company_group, t.dim_company)


def fact_rebuild_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys only stored, new keys and changed keys between the stored fact and a rebuild."""
    t = Inputs(spark, tables_dir)
    return reports.fact_rebuild_diff(t.fact, t.gold)


def approx_distinct_resellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct resellers per distributor (HyperLogLog++)."""
    return reports.approx_distinct_resellers(Inputs(spark, tables_dir).silver)


def approx_qty_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of quantity per category."""
    return reports.approx_qty_quantiles(Inputs(spark, tables_dir).silver)


def approx_top_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent SKUs with their line counts."""
    return reports.top_skus(Inputs(spark, tables_dir).silver, TOP_SKUS)


# Weeks after which a reported line counts as late.
LATE_WEEKS = 8


def late_line_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load date, the share of dated lines reported more than eight weeks late."""
    return reports.late_line_share(Inputs(spark, tables_dir).silver, LATE_WEEKS)


def repeated_line_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file and load, exact repeated lines inside the delivery."""
    return reports.repeated_line_rate(Inputs(spark, tables_dir).raw)


def monthly_sales_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, distributor and sales month: the lines and quantity known after that load."""
    return reports.monthly_sales_as_known(Inputs(spark, tables_dir).silver)
