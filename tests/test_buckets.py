"""Merges into hash buckets, several tables in one commit, and removal of replaced folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from sellstar import schemas
from sellstar.jobs import warehouse
from sellstar.operators.merge import changed_rows, merge_as_layer, merge_fact_incremental, merge_rebuilt_fact, merged_layers
from sellstar.schemas import GOLD
from sellstar.sources.store import TableStore

ROWS = StructType().add("k", StringType()).add("v", IntegerType())


def replace(old, new):
    return old.join(new.select("k"), "k", "left_anti").select("k", "v").unionByName(new.select("k", "v"))


def rows_of(df) -> dict:
    rows = df.select("k", "v").collect()
    assert len({r.k for r in rows}) == len(rows)
    return {r.k: r.v for r in rows}


def files_of(folder) -> dict:
    found = [os.path.join(at, name) for at, _, names in os.walk(folder) for name in names if name.endswith(".parquet")]
    return {path: os.stat(path).st_mtime_ns for path in found}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def pairs(spark, values: dict):
    return spark.createDataFrame(list(values.items()), ROWS)


def test_only_rows_that_change_the_fact_are_merged(spark):
    def facts(*rows):
        return spark.createDataFrame([{"business_key": k, "week": w} for k, w in rows], GOLD)

    fact = facts(("same", None), ("other", "1"), ("twice", "1"), ("twice", "1"), ("kept", "1"))
    batch = facts(("same", None), ("other", "2"), ("twice", "1"), ("new", None))
    changed = changed_rows(fact, batch)
    assert {r.business_key for r in changed.collect()} == {"other", "twice", "new"}
    merged = merge_fact_incremental(fact, changed)
    assert sorted(map(str, merged.collect())) == sorted(map(str, merge_fact_incremental(fact, batch).collect()))


def test_a_rebuilt_fact_is_computed_once_and_merged_by_the_same_rule(spark):
    def facts(*rows):
        return spark.createDataFrame([{"business_key": k, "week": w} for k, w in rows], GOLD)

    computed = spark.sparkContext.accumulator(0)

    def noted(week):
        computed.add(1)
        return week

    fact = facts(("kept", "0"), ("twice", "0"), ("twice", "0"), ("held twice", "1"), ("held twice", None), (None, "0"))
    batch = facts(("twice", "1"), ("new", None), ("new again", "2"), (None, "3"))
    rebuilt = batch.withColumn("week", F.udf(noted, "string")("week"))
    merged = sorted(map(str, merge_rebuilt_fact(fact, rebuilt).collect()))
    assert computed.value == 4
    assert merged == sorted(map(str, merge_fact_incremental(fact, batch).collect()))


def test_the_stored_fact_is_merged_with_one_pass_over_the_lines(spark, tmp_path):
    plans = []

    class NotingStore(TableStore):
        def _write(self, df, table, kind, token=None):
            plans.append((table, df._jdf.queryExecution().optimizedPlan().toString()))
            return super()._write(df, table, kind, token)

    tables = {
        "sellout_raw": schemas.RAW, "fact_sellout": GOLD, "dim_company": schemas.DIM_COMPANY,
        "dim_product": schemas.DIM_PRODUCT, "dim_distributor": schemas.DIM_DISTRIBUTOR,
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (warehouse.fact_table, warehouse.fact_without_load):
        job(spark, str(tmp_path), store=NotingStore(spark, str(tmp_path / job.__name__)))
    # Only the scan of the landed lines has their sales date as text.
    scans = [plan.count("salesdate#") and plan.count("Relation [tier2_partnercode") for table, plan in plans if table == "fact_sellout"]
    assert scans == [1, 1]


def test_layers_equal_merges_in_turn_and_each_writes_only_its_rows(spark, store):
    def facts(*rows):
        return spark.createDataFrame([{"business_key": k, "week": w} for k, w in rows], GOLD)

    fact = facts(("kept", "0"), ("twice", "0"), ("twice", "0"), (None, "0"), (None, "1"), ("a", "0"))
    expected = fact
    merge_as_layer(store, "layers", fact)
    for batch in (facts(("a", "1"), ("b", "1")), facts(), facts(("b", None), ("c", "3"))):
        expected = merge_fact_incremental(expected, batch)
        merge_as_layer(store, "layers", batch)
        assert spark.read.parquet(store.versions("layers")[-1].path).count() == batch.count()
        assert sorted(map(str, merged_layers(store, "layers").collect())) == sorted(map(str, expected.collect()))
