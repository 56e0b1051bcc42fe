"""Jobs that run whole warehouse plans over the input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sellstar.jobs._inputs import Inputs
from sellstar.jobs.dimensions import DEFAULT_AS_OF
from sellstar.operators import corrections, dimensions, merge, registry, reports
from sellstar.operators.cleanse import build_silver
from sellstar.operators.facts import build_gold
from sellstar.operators.joins import prepare_lookups
from sellstar.plans.refresh import replay_load_dates as _replay
from sellstar.schemas import DIM_COMPANY, DIM_COMPANY_GROUP, DIM_PRODUCT, GOLD, RAW, SILVER
from sellstar.sources.store import TableStore
from sellstar.sources.tables import materialize, shared_work_dir


def replay_load_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored fact rebuilt by one incremental merge per load date, in order."""
    t = Inputs(spark, tables_dir)
    work = TableStore(spark, shared_work_dir(spark, "replay"))
    return _replay(spark, t.raw, t.fact, t.dim_company, t.dim_product, t.dim_distributor, work)


def _store(spark: SparkSession, store: TableStore | None, label: str) -> TableStore:
    return store or TableStore(spark, shared_work_dir(spark, label))


def silver_table(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild the silver table in full as a new version of a store table, read back."""
    store = _store(spark, store, "silver")
    store.publish("silver", Inputs(spark, tables_dir).silver)
    return store.read("silver", SILVER)


def quarantine_table(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the lines whose date or quantity did not parse beside silver, and read them back."""
    store = _store(spark, store, "quarantine")
    store.publish("silver_quarantine", reports.quarantine_unparsed_values(Inputs(spark, tables_dir).raw))
    return store.read("silver_quarantine")


def product_table(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the product dimension with every missing SKU registered, and read it back."""
    t, store = Inputs(spark, tables_dir), _store(spark, store, "products")
    store.publish("dim_product", dimensions.backfill_products(t.silver, t.dim_product))
    return store.read("dim_product", DIM_PRODUCT)


def enrichment_outcomes(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The outcome of each missing tax id; accepted companies, activities, rejected and invalid ids are stored."""
    t, store = Inputs(spark, tables_dir), _store(spark, store, "enrichment")
    missing = dimensions.anti_missing_companies(t.silver, t.dim_company)
    marked = materialize(registry.split_valid_tax_ids(missing))
    for name, table in registry.enrichment_tables(marked, t.responses).items():
        store.publish(f"enrichment_{name}", table)
    return registry.enrich_companies(marked, t.responses)


def company_tables(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the groups and companies with the accepted missing ones upserted, in one commit; returns the companies."""
    t, store = Inputs(spark, tables_dir), _store(spark, store, "companies").together(uuid.uuid4().hex)
    missing = dimensions.anti_missing_companies(t.silver, t.dim_company)
    enriched = registry.enrich_companies(registry.split_valid_tax_ids(missing), t.responses)
    batch = materialize(dimensions.accepted_batch(enriched))
    store.publish("dim_company_group", merge.upsert_company_group(t.dim_company_group, batch, DEFAULT_AS_OF))
    groups = store.read("dim_company_group", DIM_COMPANY_GROUP)
    store.publish("dim_company", merge.upsert_company(t.dim_company, groups, batch, DEFAULT_AS_OF))
    store.commit()
    return store.read("dim_company", DIM_COMPANY)


def fact_table(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the stored fact merged with a full rebuild as its new version, and read it back."""
    t, store = Inputs(spark, tables_dir), _store(spark, store, "fact")
    store.publish("fact_sellout", merge.merge_rebuilt_fact(t.fact, t.gold))
    return store.read("fact_sellout", GOLD)


def relinked_fact(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the stored fact with its dimension ids looked up anew, and read it back."""
    t, store = Inputs(spark, tables_dir), _store(spark, store, "relinked")
    lookups = prepare_lookups(t.dim_company, t.dim_product, t.dim_distributor)
    store.publish("fact_sellout", corrections.relink_fact(t.fact, lookups))
    return store.read("fact_sellout", GOLD)


def repaired_companies(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store fact, groups and companies with one id per company and a group for each, in one commit; returns the companies."""
    t, store = Inputs(spark, tables_dir), _store(spark, store, "repaired").together(uuid.uuid4().hex)
    kept, replaced = corrections.merge_equal_companies(t.dim_company)
    companies, groups = corrections.give_groups(kept, t.dim_company_group, DEFAULT_AS_OF)
    store.publish("fact_sellout", corrections.redirect_companies(t.fact, replaced))
    store.publish("dim_company_group", groups)
    store.publish("dim_company", companies)
    store.commit()
    return store.read("dim_company", DIM_COMPANY)


def fact_without_load(
    spark: SparkSession, tables_dir: str, load_date: str = "2024-05-20", store: TableStore | None = None
) -> DataFrame:
    """Withdraw one load: store the report lines without it, and the fact that the other loads give.

    Both are committed at once. A stopped withdrawal leaves no trace for readers and is simply run again.
    """
    t, store = Inputs(spark, tables_dir), _store(spark, store, "withdrawn").together(uuid.uuid4().hex)
    store.publish("sellout_raw", corrections.without_load(t.raw, load_date))
    silver = build_silver(store.read("sellout_raw", RAW), t.excluded)
    gold = build_gold(silver, t.dim_company, t.dim_product, t.dim_distributor)
    store.publish("fact_sellout", merge.merge_rebuilt_fact(corrections.without_load(t.fact, load_date), gold))
    store.commit()
    return store.read("fact_sellout", GOLD)


def unusable_id_register(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the register of tax ids that cannot become companies anew from all landed lines, and read it back."""
    t, store = Inputs(spark, tables_dir), _store(spark, store, "register")
    marked = registry.split_valid_tax_ids(dimensions.anti_missing_companies(t.silver, t.dim_company))
    outcomes = registry.enrich_companies(materialize(marked), t.responses)
    store.publish("unusable_tax_ids", reports.unusable_tax_ids(t.silver, outcomes))
    return store.read("unusable_tax_ids")
