"""Catching up on missed weeks: one refresh per week's folder, oldest first, with a summary of each."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from sellstar.operators.changes import key_changes
from sellstar.plans.refresh import Lookup, RefreshParams, refresh_warehouse
from sellstar.sources import landing
from sellstar.sources.store import TableStore

# Tables that the summary compares, with the name of their count of new keys.
COUNTED = {
    "dim_product": ("product_id", "new_products"),
    "dim_company": ("cnpj_id", "new_companies"),
    "dim_company_group": ("group_id", "new_groups"),
    "fact_sellout": ("business_key", "new_keys"),
}
SUMMARY = (
    "load_date string, landed_rows long, new_products long, new_companies long, new_groups long, "
    "new_keys long, changed_keys long, fact_rows long"
)


def catch_up(
    spark: SparkSession, store: TableStore, landing_root: str, weeks: Iterable[tuple[str, str]], lookup: Lookup | None = None
) -> DataFrame:
    """Refresh once per (prefix, load date), oldest first; one summary row per run.

    Finished weeks are passed over when a stopped catch-up starts again. The
    state before each week is noted first, so its summary stays the same.
    """
    done = []
    for prefix, load_date in sorted(weeks, key=lambda week: week[1]):
        params = RefreshParams(load_date, dt.datetime.fromisoformat(load_date), prefix)
        run = params.run_key(landing.fingerprint(landing.list_landing_files(spark, landing_root, prefix)))
        summary = store.published_with_token("catch_up_summary", run)
        done.append(summary or _run_week(spark, store, landing_root, params, run, lookup))
    return spark.read.schema(SUMMARY).parquet(*done)


def _run_week(
    spark: SparkSession, store: TableStore, landing_root: str, params: RefreshParams, run: str, lookup: Lookup | None
) -> str:
    names = ["sellout_raw", *COUNTED]
    current = [(name, path) for name in names for path in store.current_paths(name)]
    noted = store.publish("catch_up_start", spark.createDataFrame(current, "name string, path string"), token=run)
    paths = defaultdict(list)
    for name, path in spark.read.parquet(noted).collect():
        paths[name].append(path)
    refresh_warehouse(spark, store, landing_root, params, lookup=lookup)
    before = {name: spark.read.schema(store.read(name).schema).parquet(*paths[name]) for name in names}
    row = {"load_date": params.load_date, "fact_rows": store.read("fact_sellout").count()}
    row["landed_rows"] = store.read("sellout_raw").count() - before["sellout_raw"].count()
    for name, (key, label) in COUNTED.items():
        row[label], row["changed_keys"] = key_changes(before[name], store.read(name), key).first()
    return store.append("catch_up_summary", spark.createDataFrame([row], SUMMARY), token=run)
