"""Audits that run the weekly refresh and compare the stored tables before and after it."""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.operators.changes import id_changes, row_changes
from sellstar.plans.refresh import RefreshParams, Warehouse, refresh_warehouse
from sellstar.schemas import DIM_COMPANY, DIM_COMPANY_GROUP, DIM_PRODUCT, GOLD, RAW, SILVER
from sellstar.sources.store import TableStore

STORED = {
    "sellout_raw": RAW,
    "silver": SILVER,
    "dim_company": DIM_COMPANY,
    "dim_company_group": DIM_COMPANY_GROUP,
    "dim_product": DIM_PRODUCT,
    "fact_sellout": GOLD,
}


def refresh_idempotence(spark: SparkSession, store: TableStore, landing_root: str, params: RefreshParams) -> DataFrame:
    """Refresh twice with the same inputs: per stored table, the rows that the second run changed."""
    refresh_warehouse(spark, store, landing_root, params)
    # A DataFrame keeps reading the versions that were current when it was made.
    first = {name: (store.read(name, schema), len(store.versions(name))) for name, schema in STORED.items()}
    refresh_warehouse(spark, store, landing_root, params, repeat=uuid.uuid4().hex)
    reports = [
        row_changes(before, store.read(name, STORED[name])).select(
            F.lit(name).alias("table_name"),
            "first_rows", "second_rows", "only_first", "only_second",
            F.expr("only_first > 0 OR only_second > 0").alias("changed"),
            F.lit(len(store.versions(name)) - versions).cast("long").alias("versions"),
        )
        for name, (before, versions) in first.items()
    ]
    return functools.reduce(DataFrame.unionByName, reports)


def id_stability(spark: SparkSession, store: TableStore, landing_root: str, params: RefreshParams) -> DataFrame:
    """Refresh once: every company and group id with its natural key before and after."""
    wh = Warehouse(store)
    companies, groups = wh.dim_company(), wh.dim_company_group()
    refresh_warehouse(spark, store, landing_root, params)
    return id_changes("company", companies, wh.dim_company(), "cnpj_id", "cnpj").unionByName(
        id_changes("company_group", groups, wh.dim_company_group(), "group_id", "group_number")
    )
