"""Properties over the shared test tables: grain, partition independence, idempotence,
error bounds of the sketches, and the plan shapes the jobs rely on at scale."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import os
import tempfile
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellstar.functions import business_key
from sellstar.jobs import dimensions as dim_jobs
from sellstar.jobs import reports as report_jobs
from sellstar.jobs._inputs import Inputs
from sellstar.operators import cleanse, dimensions, facts, merge, registry
from sellstar.operators.registry_fetch import fetch_registry_batched
from sellstar.schemas import RAW, REPORT_COLUMNS
from sellstar.sources.store import TableStore
from sellstar.sources.tables import read_table
from tests.conftest import sf_dir, spark_rows

TABLES = "sf0.01"


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, sf_dir(TABLES))


def test_gold_keys_are_unique(inputs):
    gold = inputs.gold
    assert gold.count() == gold.select("business_key").distinct().count()


def test_gold_does_not_depend_on_partitioning_or_join_strategy(spark, inputs):
    shuffled = inputs.raw.repartition(13, F.rand(7))
    a = spark_rows(inputs.gold)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = facts.build_gold(cleanse.build_silver(shuffled), inputs.dim_company,
                                  inputs.dim_product, inputs.dim_distributor, max_broadcast_rows=0)
        assert "SortMergeJoin" in _plan(salted)
        b = spark_rows(salted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert a == b


def test_merge_twice_equals_once(inputs):
    once = merge.merge_fact_incremental(inputs.fact, inputs.gold)
    twice = merge.merge_fact_incremental(once, inputs.gold)
    assert spark_rows(once) == spark_rows(twice)


def test_sequential_ids_are_dense_and_partition_independent(spark):
    keys = spark.range(0, 5000).select(F.format_string("%06d", F.col("id") * 7 % 5000).alias("k"))
    a = merge.assign_sequential_ids(keys, "k", "id", base=100, ranges=7)
    b = merge.assign_sequential_ids(keys.repartition(3), "k", "id", base=100, ranges=31)
    ra = {r["k"]: r["id"] for r in a.collect()}
    assert ra == {r["k"]: r["id"] for r in b.collect()}
    assert sorted(ra.values()) == list(range(101, 5101))
    assert [ra[k] for k in sorted(ra)] == list(range(101, 5101))


def test_existing_ids_never_change_and_new_ids_are_new(inputs):
    t0 = {r["cnpj_id"]: r["cnpj"] for r in inputs.dim_company.collect()}
    _, after = dimensions.backfill_companies(
        inputs.silver, inputs.dim_company, inputs.dim_company_group, inputs.responses,
        dim_jobs.DEFAULT_AS_OF,
    )
    t1 = {}
    for r in after.collect():
        assert r["cnpj_id"] not in t1
        t1[r["cnpj_id"]] = r["cnpj"]
    assert all(t1[i] == c for i, c in t0.items())


def test_every_missing_id_has_one_outcome(inputs):
    marked = registry.split_valid_tax_ids(dimensions.anti_missing_companies(inputs.silver, inputs.dim_company))
    enriched = registry.enrich_companies(marked, inputs.responses)
    assert enriched.count() == marked.count() == enriched.select("request_cnpj").distinct().count()
    assert {r[0] for r in enriched.select("outcome").distinct().collect()} <= {"invalid", "ok", "rejected", "failed"}


def test_approx_distinct_within_five_percent(spark, inputs):
    approx = {r[0]: r[1] for r in report_jobs.approx_distinct_resellers(spark, sf_dir(TABLES)).collect()}
    exact = {r[0]: r[1] for r in inputs.silver.groupBy("distributor_name").agg(
        F.count_distinct("cnpj_revenda")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, inputs):
    got = {r["type"]: r for r in report_jobs.approx_qty_quantiles(spark, sf_dir(TABLES)).collect()}
    groups: dict[str, list] = {}
    rows = inputs.silver.where("qty IS NOT NULL").select("type", "qty").collect()
    spellings: dict[str, set] = {}
    for r in rows:
        k = cleanse_key(r["type"])
        spellings.setdefault(k, set()).add(r["type"])
        groups.setdefault(k, []).append(r["qty"])
    assert len(got) == len(groups)
    for k, values in groups.items():
        values.sort()
        n = len(values)
        row = got[min(spellings[k])]
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(x - target) for x in ranks) <= 0.01 * n + 1


def cleanse_key(t):
    import unicodedata
    if t is None:
        return None
    s = "".join(c for c in unicodedata.normalize("NFD", t.rstrip(" ")) if unicodedata.category(c) != "Mn")
    return s.lower()


def test_top_skus_within_count_bound(spark, inputs):
    got = report_jobs.approx_top_skus(spark, sf_dir(TABLES)).collect()
    exact = Counter(r[0] for r in inputs.silver.where("sku IS NOT NULL").select("sku").collect())
    n = sum(exact.values())
    assert len(got) == min(20, len(exact))
    for r in got:
        assert exact[r["sku"]] <= r["n_rows"] <= exact[r["sku"]] + 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    must = {s for s, c in exact.items() if c > twentieth + 0.001 * n}
    assert must <= {r["sku"] for r in got}


def test_batched_fetch_answers_every_id(spark):
    # Made-up ids and bodies; odd ids answer, even ones fail.
    ids = spark.createDataFrame([(f"{i:014d}",) for i in range(250)], "request_cnpj string")

    def fetch(batch: pd.DataFrame) -> list:
        return ["{}" if int(c) % 2 else None for c in batch["request_cnpj"]]

    out = fetch_registry_batched(ids, fetch, partitions=1, batch_size=10, pause_every=100,
                                 pause_seconds=0.0)
    rows = out.collect()
    assert len(rows) == 250
    assert sum(1 for r in rows if r["body"] is None) == 125


# -- table store --------------------------------------------------------------


def test_store_publishes_whole_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", spark.range(3))
    store.append("t", spark.range(3, 5))
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    half = store._new_version_path("t", "snapshot").removeprefix("file:")
    os.makedirs(half)
    with open(os.path.join(half, "part-0.parquet"), "wb") as fh:
        fh.write(b"unfinished")
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 1, 2, 3, 4]
    store.publish("t", spark.range(10, 11))
    assert [r[0] for r in store.read("t").collect()] == [10]


def test_store_token_appends_once(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.append("t", spark.range(2), token="ab12")
    store.append("t", spark.range(2), token="ab12")
    assert store.read("t").count() == 2


# -- CSV landing ---------------------------------------------------------------


def _write_landing(spark, tables: str) -> str:
    root = tempfile.mkdtemp(prefix="landing-")
    for r in read_table(spark, tables, "landing_files").collect():
        path = os.path.join(root, r["file_key"])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(r["body"])
    return root


def _brute_force_lines(spark, tables: str, prefix: str, load_date: str) -> Counter:
    nulls = {"", "NA", "N/A", "NULL", "NaN"}
    out = Counter()
    for r in read_table(spark, tables, "landing_files").collect():
        key = r["file_key"]
        if not key.startswith(prefix) or not key.endswith(".csv"):
            continue
        rows = list(csv.reader(io.StringIO(r["body"]), delimiter=";", quotechar='"'))
        header, data = rows[0], rows[1:]
        for fields in data:
            if not fields:
                continue
            rec = dict(zip(header, fields))
            vals = tuple(None if rec.get(c) in nulls or c not in rec else rec[c] for c in REPORT_COLUMNS)
            out[vals + (key, load_date)] += 1
    return out


# -- plan shapes -----------------------------------------------------------------


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_is_jvm_side_with_partial_limits_and_broadcast_lookups(inputs):
    plan = _plan(inputs.gold)
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_silver_plan_has_no_shuffle_and_prunes_nothing_needed(inputs):
    plan = _plan(inputs.silver)
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_lines_are_shuffled_once_until_one_is_left_per_key(inputs):
    summed = facts.agg_repeated_lines(inputs.silver)
    for df in (facts.latest_per_business_key(summed), facts.tie_losses(summed)):
        plan = _plan(df)
        assert plan.count("Exchange") == 1 and "Sort" not in plan.partition("Exchange")[2]


def test_lines_travel_packed_and_without_keys_that_follow_from_them(spark, inputs):
    plan = _plan(facts.agg_repeated_lines(inputs.silver))
    sent = plan.partition("Exchange")[2].split("\n")[1]
    assert "_texts" in sent and "AS business_key" not in sent and "AS file_name" not in sent

    # Made-up lines: keys that do not follow from the values, and values that hold the marks of packed texts.
    names = [*facts.EXACT_GROUP_COLUMNS, *facts.CI_GROUP_COLUMNS, "qty"]
    odd = ["", None, "\x1f", "\x1e", "\x1e0\x1f", "\x1e1", "a\x1f\x1eb", " x ", "\r\n", "é"]
    columns = inputs.silver.select(*names).schema
    kept = {"sales_date": None, "load_ts": dt.datetime(2024, 1, 8), "qty": Decimal("1.00")}
    rows = [tuple(kept.get(c, odd[(i + j) % len(odd)]) for j, c in enumerate(names)) for i in range(len(odd))]
    lines = spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType) for f in columns]))
    assert spark_rows(facts.lines_by_key(lines).select(*names)) == spark_rows(lines)
    computed = lines.withColumn("business_key", business_key())
    assert spark_rows(facts.lines_by_key(computed).select(*names)) == spark_rows(computed)


def test_no_fact_step_collapses_to_one_partition(inputs):
    from sellstar.operators import reports

    for df in (inputs.gold, facts.tie_losses(facts.agg_repeated_lines(inputs.silver)),
               reports.top_resellers_per_distributor(inputs.gold)):
        assert "SinglePartition" not in _plan(df)


def test_shuffle_lookup_spreads_a_hot_key_over_tasks(spark):
    from sellstar.operators import joins
    from sellstar.schemas import DIM_DISTRIBUTOR

    # Made-up lines: one distributor name holds 90% of them.
    lines = spark.createDataFrame(
        [("HOT", i) for i in range(900)] + [(f"D{i % 10}", i) for i in range(100)],
        "distributor_name string, n int",
    )
    dim = spark.createDataFrame([(1, "hot"), (2, "d1")], DIM_DISTRIBUTOR)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = joins.join_distributor(lines, dim, max_broadcast_rows=0)
        assert "SortMergeJoin" in _plan(out) and "Generate" not in _plan(out)  # no dimension row is repeated
        hot = out.where("distributor_name = 'HOT'").select(F.spark_partition_id().alias("p"))
        tasks = hot.groupBy("p").count().collect()
        rows = out.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert len(rows) == 1000
    assert {r["distributor_id"] for r in rows if r["distributor_name"] == "HOT"} == {1}
    assert len(tasks) >= 4 and max(t["count"] for t in tasks) < 900 * 0.5


def test_command_line_runs_a_job(spark):
    from sellstar.__main__ import main, resolve

    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    assert main(["reports.resent_files", sf_dir(TABLES), out]) == 0
    assert spark.read.parquet(out).count() == report_jobs.resent_files(spark, sf_dir(TABLES)).count()
    with pytest.raises(SystemExit):
        resolve("nothing.here")


def test_url_fetcher_answers_and_fails_per_id(spark):
    from sellstar.operators.registry_fetch import fetch_registry_batched, http_fetch

    folder = tempfile.mkdtemp(prefix="registry-")
    # Made-up registry answers served from files, so no network is involved.
    with open(os.path.join(folder, "11222333000181.json"), "w") as fh:
        fh.write('{"status": "OK"}')
    ids = spark.createDataFrame([("11222333000181",), ("11444777000161",)], "request_cnpj string")
    fetch = http_fetch(f"file://{folder}/{{cnpj}}.json", timeout=5, attempts=1)
    out = {r["request_cnpj"]: r["body"] for r in
           fetch_registry_batched(ids, fetch, partitions=2, pause_seconds=0.0).collect()}
    assert out == {"11222333000181": '{"status": "OK"}', "11444777000161": None}


def test_missing_keys_are_dropped_but_empty_ones_stay(spark):
    from sellstar.schemas import SILVER

    rows = [{"cnpj_revenda": "", "endcustomer_code": None, "sku": "A"}, {"cnpj_revenda": "", "endcustomer_code": " ", "sku": None}]
    keys = dimensions.non_null_keys(spark.createDataFrame(rows, SILVER))
    expected = [("reseller", ""), ("reseller", ""), ("end_customer", " "), ("product", "A")]
    assert Counter(tuple(r) for r in keys.collect()) == Counter(expected)
