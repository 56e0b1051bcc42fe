"""Corrections and comparisons of stored tables, over small made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from sellstar import schemas
from sellstar.__main__ import main
from sellstar.jobs import warehouse
from sellstar.jobs._inputs import Inputs
from sellstar.operators import changes, facts, reports
from sellstar.sources.store import TableStore
from tests.conftest import sf_dir

L1, L2, L3 = dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15), dt.datetime(2024, 1, 22)


def table(spark, schema, *rows: dict):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in rows], schema)


def test_changes_count_repeats_and_nulls(spark):
    before = spark.createDataFrame([(1, None), (1, None), (2, "x"), (3, "y")], "id long, v string")
    after = spark.createDataFrame([(1, None), (2, "z"), (4, "w"), (3, "y")], "id long, v string")
    assert tuple(changes.row_changes(before, after).first()) == (4, 4, 2, 2)
    assert tuple(changes.row_changes(before.limit(0), before.limit(0)).first()) == (0, 0, 0, 0)
    assert tuple(changes.key_changes(before.distinct(), after, "id").first()) == (1, 1)
    found = changes.id_changes("d", before.distinct(), after.where("id != 3"), "id", "v")
    assert {r.id: r.outcome for r in found.collect()} == {1: "kept", 2: "changed", 3: "lost", 4: "new"}


def test_unusable_ids_count_a_line_once(spark):
    silver = table(
        spark, schemas.SILVER,
        {"cnpj_revenda": "1", "endcustomer_code": "1", "load_ts": L1}, {"cnpj_revenda": "2", "endcustomer_code": "1", "load_ts": L2},
    )
    outcomes = spark.createDataFrame([("1", "invalid"), ("2", "ok")], "request_cnpj string, outcome string")
    assert [tuple(r) for r in reports.unusable_tax_ids(silver, outcomes).collect()] == [("1", "invalid", L1, L2, 2)]


def test_monthly_sales_follow_redeliveries(spark):
    line = {"business_key": "a", "distributor_name": "alfa", "sales_date": dt.date(2024, 1, 2), "file_name": "f"}
    silver = table(
        spark, schemas.SILVER,
        line | {"load_ts": L1, "qty": D(5)}, line | {"load_ts": L3, "qty": D(7)},
        line | {"business_key": "b", "load_ts": L2, "qty": None, "sales_date": None},
    )
    assert {tuple(r) for r in reports.monthly_sales_as_known(silver).collect()} == {
        (L1, "alfa", "2024-01", 1, D(5)), (L2, "alfa", "2024-01", 1, D(5)), (L3, "alfa", "2024-01", 1, D(7)),
        (L2, "alfa", None, 1, None), (L3, "alfa", None, 1, None),
    }


def test_monthly_sales_equal_a_rebuild_per_load(spark):
    silver = Inputs(spark, sf_dir("sf0.001")).silver.checkpoint()
    loads = sorted(r[0] for r in silver.select("load_ts").distinct().collect())[::9]
    found = reports.monthly_sales_as_known(silver).where(F.col("load_ts").isin(loads))
    expected = Counter()
    for load in loads:
        known = facts.latest_per_business_key(facts.agg_repeated_lines(silver.where(F.col("load_ts") <= F.lit(load))))
        expected.update((load, *r) for r in reports.sales_by_distributor_month(known).collect())
    assert Counter(map(tuple, found.collect())) == expected


def test_catch_up_from_the_command_line_resumes(spark, tmp_path):
    for week, lines in {"W01": ["Alfa;45292;S1;1"], "W02": ["Alfa;45292;S1;1", "Alfa;45293;S2;2"], "W03": []}.items():
        folder = tmp_path / "landing" / week
        folder.mkdir(parents=True)
        if lines:
            header = "distributor;salesdate;PN;qty;type"
            (folder / "a.csv").write_text("\n".join([header, *[f"{line};MON" for line in lines]]))
    store = TableStore(spark, str(tmp_path / "store"))
    for name, schema in {
        "sellout_raw": schemas.RAW, "fact_sellout": schemas.GOLD, "dim_product": schemas.DIM_PRODUCT, "dim_company": schemas.DIM_COMPANY,
        "dim_company_group": schemas.DIM_COMPANY_GROUP, "dim_distributor": schemas.DIM_DISTRIBUTOR, "registry_responses": schemas.RESPONSES,
    }.items():
        store.publish(name, spark.createDataFrame([], schema))
    first, second, empty = "W01/=2024-01-08", "W02/=2024-01-15", "W03/=2024-01-22"
    call = ["catch-up", store.root, str(tmp_path / "landing")]
    assert main([*call, "--week", first]) == 0  # stopped after one week
    assert main([*call, "--week", empty, "--week", second, "--week", first]) == 0
    summary = {r.load_date: tuple(r)[1:] for r in store.read("catch_up_summary").collect()}
    assert summary == {
        "2024-01-08": (1, 1, 0, 0, 1, 0, 1), "2024-01-15": (2, 1, 0, 0, 1, 1, 2), "2024-01-22": (0, 0, 0, 0, 0, 0, 2),
    }


def test_a_stopped_withdrawal_changes_neither_lines_nor_fact(spark, tmp_path):
    class Stopped(Exception):
        pass

    class StoppingStore(TableStore):
        def _write(self, df, table, kind, token=None):
            if table == "fact_sellout" and self.group:
                raise Stopped
            return super()._write(df, table, kind, token)

    root = str(tmp_path / "withdrawn")
    with pytest.raises(Stopped):
        warehouse.fact_without_load(spark, sf_dir("sf0.001"), store=StoppingStore(spark, root))
    store = TableStore(spark, root)
    assert not store.exists("sellout_raw") and not store.exists("fact_sellout")
    fact = warehouse.fact_without_load(spark, sf_dir("sf0.001"), store=store)
    assert store.exists("sellout_raw") and store.read("fact_sellout").count() == fact.count()
