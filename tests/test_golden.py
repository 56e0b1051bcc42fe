"""Hand-built inputs with expected outputs worked out by hand.

All tax ids, names and documents below are made up for the tests; the tax ids
are chosen so that their check digits are (or, where stated, are not) valid.
"""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from sellstar.functions import (
    digits_only,
    is_valid_tax_id,
    parse_mixed_dates,
    parse_quantity,
    remove_substrings,
    stable_id,
)
from sellstar.functions.keys import stable_id_of_items
from sellstar.operators import cleanse, dimensions, facts, joins, merge, registry
from sellstar.schemas import DIM_COMPANY, DIM_COMPANY_GROUP, DIM_DISTRIBUTOR, DIM_PRODUCT, GOLD, RAW

D = decimal.Decimal

# Made-up tax ids: A and A2 share the root 11222333, B has its own.
A, A2, B = "11.222.333/0001-81", "11.222.333/0002-62", "11.444.777/0001-61"
A_D, A2_D, B_D = "11222333000181", "11222333000262", "11444777000161"
AS_OF = dt.datetime(2025, 1, 13)

# Made-up report lines: (tier2, end customer, tier1, distributor, salesdate,
# invoice, PN, qty, type, file); loads are set per file below.
LINES = [
    (A, B, "Alfa", "Outro", "45292", "1001", "AB-X100ZKQ", "5", "MOBILE", "w01.csv"),
    (A, B, "Alfa", None, "2024-01-01", "1001", "AB-X100ZKQ", "5", "MOBILE", "w02.csv"),
    (A, B, "alfa", None, "01/01/2024", "1001", "AB-X100ZKQ", "5.0", "MOBILE", "w02.csv"),
    (A, B, "Alfa", None, "45292", "1001", "AB-X100ZKQ", "6", "MOBILE", "w02.csv"),
    (None, B, None, "São Bento", "45293.75", "1002", "cd-y200", "2.345", "tablet ", "w01.csv"),
    ("ISENTO", B, "Alfa", None, "Jan 3", "1003", "EF-Z300", "-1", "MON", "w01.csv"),
    (A, B, "Own_Shop", None, "45292", "1004", "AB-X100ZKQ", "1", "MOBILE", "w01.csv"),
    (A, B, None, None, "45292", "1005", "AB-X100ZKQ", "1", "MOBILE", "w01.csv"),
    (A, B, "Alfa", None, "45292", "1006", "AB-X100ZKQ", "1", "PRINTER", "w01.csv"),
    (A, None, "Gama", None, "45294", "1007", "AB-X100ZKQ", "3", "CTV", "w02.csv"),
    (A2, None, "Gama", None, "45294", "1007", "AB-X100ZKQ", "3", "CTV", "w03.csv"),
    (A, None, "Alfa", None, "45295", "1008", "AB-X100ZKQ", "4", "LFD", "w03.csv"),
    (A2, None, "Alfa", None, "45295", "1008", "AB-X100ZKQ", "4", "LFD", "w03.csv"),
]
LOADS = {"w01.csv": "2024-01-08", "w02.csv": "2024-01-15", "w03.csv": "2024-01-15"}
EXCLUDED = "OWN_SHOP"


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        (t2, ec, t1, d, "Sell Out", sd, inv, pn, q, "P1", ty, "W01", f, LOADS[f])
        for (t2, ec, t1, d, sd, inv, pn, q, ty, f) in LINES
    ]
    return spark.createDataFrame(rows, RAW)


@pytest.fixture(scope="module")
def silver(raw):
    return cleanse.build_silver(raw, EXCLUDED)


@pytest.fixture(scope="module")
def dims(spark):
    t0 = dt.datetime(2020, 1, 1)
    groups = spark.createDataFrame([(1, "11222333", "OLD", None, t0, t0)], DIM_COMPANY_GROUP)
    companies = spark.createDataFrame(
        [(1, 1, A_D, "OLD NAME", "OLD", "SP", "ATIVA", t0, t0)], DIM_COMPANY
    )
    products = spark.createDataFrame(
        [("PROD_1522e5f88c", "AB-X100ZKQ", "AB-X100Z"), ("PROD_3837a78cd2", "CD-Y200", "CD-Y200")],
        DIM_PRODUCT,
    )
    distributors = spark.createDataFrame([(1, "alfa"), (2, "Sao Bento ")], DIM_DISTRIBUTOR)
    return groups, companies, products, distributors


def test_silver_keeps_ten_lines(silver):
    assert silver.count() == 10


def test_aggregation_sums_repeats_within_a_file(silver):
    assert facts.agg_repeated_lines(silver).count() == 9


def test_gold_rows(silver, dims):
    _, companies, products, distributors = dims
    gold = facts.build_gold(silver, companies, products, distributors)
    got = {
        r["business_key"]: (r["nf_number"], r["sales_date"], r["distributor_name"], r["qty"],
                            r["cnpj_revenda"], r["file_name"])
        for r in gold.collect()
    }
    d = dt.date
    assert got == {
        "975e46efa9a6d347dabc7e01b111ac8b": ("1001", d(2024, 1, 1), "ALFA", D("10.00"), A_D, "w02.csv"),
        "e53a3e9cbba487915d46cd98a06c6169": ("1001", d(2024, 1, 1), "ALFA", D("6.00"), A_D, "w02.csv"),
        "9548a9c7c31ca5c69bc6aa341abecad4": ("1002", d(2024, 1, 2), "SÃO BENTO", D("2.35"), B_D, "w01.csv"),
        "b16a7e092ef242a83bbb42db309a49a6": ("1003", None, "ALFA", D("-1.00"), "", "w01.csv"),
        "eea938ceb6372dc464874549b3237232": ("1007", d(2024, 1, 3), "GAMA", D("3.00"), A2_D, "w03.csv"),
        "0ad266c4d3c5b66a95cc241e3c6d132b": ("1008", d(2024, 1, 4), "ALFA", D("4.00"), A_D, "w03.csv"),
    }


def test_gold_dimension_ids(silver, dims):
    _, companies, products, distributors = dims
    gold = facts.build_gold(silver, companies, products, distributors)
    by_nf = {r["nf_number"]: r for r in gold.collect()}
    assert by_nf["1002"]["product_id"] == "PROD_3837a78cd2"  # cd-y200 matches CD-Y200
    assert by_nf["1003"]["product_id"] is None
    assert by_nf["1002"]["distributor_id"] == 2  # SÃO BENTO matches 'Sao Bento '
    assert by_nf["1007"]["distributor_id"] is None
    assert by_nf["1008"]["distributor_id"] == 1
    assert by_nf["1008"]["cnpj_id"] == 1


def test_missing_companies(silver, dims):
    _, companies, _, _ = dims
    got = {r["cnpj"] for r in dimensions.anti_missing_companies(silver, companies).collect()}
    assert got == {A2_D, B_D, ""}


def test_backfill_products_adds_only_the_unknown_sku(silver, dims):
    _, _, products, _ = dims
    out = {tuple(r) for r in dimensions.backfill_products(silver, products).collect()}
    before = {tuple(r) for r in products.collect()}
    assert out - before == {("PROD_e1366ff406", "EF-Z300", "EF-Z300")}
    assert dimensions.anti_missing_products(
        silver, dimensions.backfill_products(silver, products)
    ).count() == 0


def _ok_batch(spark, rows):
    df = spark.createDataFrame(rows, "request_cnpj string, cnpj string, nome string, fantasia string, uf string, situacao string")
    return df.withColumn("company_key", F.coalesce(digits_only("cnpj"), F.col("request_cnpj")))


def test_group_and_company_upserts(spark, dims):
    groups, companies, _, _ = dims
    batch = _ok_batch(spark, [
        (A2_D, A2, "ACME FILIAL", "ACME", "SP", "ATIVA"),
        (B_D, B, "BETA LTDA", None, "RJ", "ATIVA"),
    ])
    g = {r["group_number"]: r for r in merge.upsert_company_group(groups, batch, AS_OF).collect()}
    assert g["11222333"]["group_id"] == 1 and g["11222333"]["legal_name"] == "ACME FILIAL"
    assert g["11444777"]["group_id"] == 2
    assert g["11444777"]["creation_date"] == AS_OF
    new_groups = merge.upsert_company_group(groups, batch, AS_OF)
    c = {r["cnpj"]: r for r in merge.upsert_company(companies, new_groups, batch, AS_OF).collect()}
    assert (c[A2_D]["cnpj_id"], c[A2_D]["group_id"]) == (2, 1)
    assert (c[B_D]["cnpj_id"], c[B_D]["group_id"]) == (3, 2)
    assert c[A_D]["legal_name"] == "OLD NAME"


def test_company_update_keeps_id_and_group_and_overwrites_nulls(spark, dims):
    groups, companies, _, _ = dims
    batch = _ok_batch(spark, [(A_D, A, "NEW NAME", None, "MG", "BAIXADA")])
    out = merge.upsert_company(companies, groups, batch, AS_OF).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["cnpj_id"], r["group_id"], r["cnpj"]) == (1, 1, A_D)
    assert r["legal_name"] == "NEW NAME" and r["brand_name"] is None
    assert r["sefaz_register_status"] == "BAIXADA" and r["update_date"] == AS_OF


def test_product_upsert_changes_only_the_sku(spark, dims):
    _, _, products, _ = dims
    batch = spark.createDataFrame([("PROD_3837a78cd2", "cd-y200", "cd-y200")], DIM_PRODUCT)
    out = {r["product_id"]: (r["sku"], r["model"]) for r in merge.upsert_product(products, batch).collect()}
    assert out["PROD_3837a78cd2"] == ("cd-y200", "CD-Y200")
    assert len(out) == 2


def test_fact_merge_replaces_and_inserts(spark):
    def row(k, q):
        return (k, None, None, None, None, None, None, "X", None, None, D(q), None, None,
                dt.datetime(2024, 1, 1), "f", None, None)

    target = spark.createDataFrame([row("k1", "1"), row("k2", "2")], GOLD)
    batch = spark.createDataFrame([row("k2", "20"), row("k3", "3")], GOLD)
    out = {r["business_key"]: r["qty"] for r in merge.merge_fact_incremental(target, batch).collect()}
    assert out == {"k1": D("1.00"), "k2": D("20.00"), "k3": D("3.00")}
    twice = merge.merge_fact_incremental(merge.merge_fact_incremental(target, batch), batch)
    assert {r["business_key"]: r["qty"] for r in twice.collect()} == out


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("o")).first()["o"]


def test_digits_only(spark):
    assert _one(spark, A, digits_only("v")) == A_D
    assert _one(spark, "ISENTO", digits_only("v")) == ""
    assert _one(spark, None, digits_only("v")) is None


@pytest.mark.parametrize("text", ["45292", "45292.75", "2024-01-01", "01/01/2024"])
def test_dates_that_parse(spark, text):
    assert _one(spark, text, parse_mixed_dates("v")) == dt.date(2024, 1, 1)


def test_date_serial_edges(spark):
    assert _one(spark, "60", parse_mixed_dates("v")) == dt.date(1900, 2, 28)
    assert _one(spark, "2958465", parse_mixed_dates("v")) == dt.date(9999, 12, 31)
    assert _one(spark, "2958466", parse_mixed_dates("v")) is None


@pytest.mark.parametrize(
    "text", ["20240101", "31/02/2024", "1/2/2024", "2024-01-01 10:00:00", "-5", "0000-00-00", " 45292", ""]
)
def test_dates_that_do_not_parse(spark, text):
    assert _one(spark, text, parse_mixed_dates("v")) is None


@pytest.mark.parametrize(
    "text,expected",
    [("5", "5.00"), ("2.345", "2.35"), ("-2.345", "-2.35"), ("1,5", None), ("1e20", None),
     (" 3 ", "3.00"), ("abc", None), ("", None), ("3.125", "3.13"), ("5.0", "5.00"), ("1e2", "100.00")],
)
def test_quantity(spark, text, expected):
    got = _one(spark, text, parse_quantity("v"))
    assert (None if got is None else str(got)) == expected


def test_stable_ids(spark):
    assert _one(spark, "AB-X100ZKQ", stable_id("v", "PROD")) == "PROD_1522e5f88c"
    assert _one(spark, "CD-Y200", stable_id("v")) == "3837a78cd2"
    assert _one(spark, "cd-y200", stable_id("v")) == "3837a78cd2"
    assert _one(spark, "AB-X100ZKQ ", stable_id("v", "PROD")) == "PROD_87eb57d7ee"
    assert _one(spark, None, stable_id("v")) == "e3b0c44298"
    assert _one(spark, ["AB", "CD"], stable_id_of_items("v"), "v array<string>") == "03ce127502"


@pytest.mark.parametrize(
    "value,valid",
    [(A_D, True), (A2_D, True), (B_D, True), ("01234567000195", True), ("00000000000000", True),
     ("11222333000180", False), ("11222333000171", False), ("11111111111111", False),
     ("1234567000195", False), (A, False), ("", False), (None, False)],
)
def test_tax_id_validity(spark, value, valid):
    assert _one(spark, value, is_valid_tax_id("v")) is valid


def test_remove_substrings(spark):
    df = spark.createDataFrame([("a.b-c", 1), (None, 2)], "s string, n int")
    out = remove_substrings(df, ["s", "absent", "n"], [".", "-"]).orderBy("n").collect()
    assert [r["s"] for r in out] == ["abc", None]


# Made-up registry documents.
OK_FULL = (
    '{"status":"OK","cnpj":"11.222.333/0001-81","nome":"ACME LTDA","fantasia":"ACME","uf":"SP",'
    '"situacao":"ATIVA","atividade_principal":[{"code":"47.51-2-01","text":"Varejo"}],'
    '"atividades_secundarias":[{"code":"95.11-8-00","text":"Reparo"},{"code":"46.51-6-01","text":"Atacado"}]}'
)
OK_SPARSE = '{"status":"OK","cnpj":"11.222.333/0002-62","nome":"ACME FILIAL","situacao":null,"atividade_principal":[]}'
REJECTED = '{"status":"ERROR","message":"rejected"}'


def test_registry_documents(spark):
    responses = spark.createDataFrame(
        [("1", OK_FULL), ("2", OK_SPARSE), ("3", REJECTED), ("4", None), ("5", "not json"),
         ("6", '{"status": "OK", "cnpj": "00.0')],
        "request_cnpj string, body string",
    )
    status = {r["request_cnpj"]: r["status"] for r in registry.split_registry_status(responses).collect()}
    assert status == {"1": "ok", "2": "ok", "3": "rejected", "4": "failed", "5": "failed", "6": "failed"}
    flat = {r["request_cnpj"]: r for r in registry.flatten_company_json(responses).collect()}
    assert flat["1"]["cnae"] == "Varejo" and flat["1"]["cnpj"] == "11.222.333/0001-81"
    assert flat["2"]["uf"] == "" and flat["2"]["cnae"] == ""
    assert flat["2"]["situacao"] is None and flat["2"]["fantasia"] is None
    acts = registry.explode_secondary_activities(responses).collect()
    assert sorted(r["code_cnae_sec"] for r in acts) == ["46.51-6-01", "95.11-8-00"]
    assert {r["cnae_principal"] for r in acts} == {"Varejo"}


def test_lookup_never_multiplies_rows(spark):
    lines = spark.createDataFrame([("ALFA",), ("alfa ",), (None,)], "distributor_name string")
    dim = spark.createDataFrame([(5, "Alfa"), (3, "ÁLFA "), (9, None)], DIM_DISTRIBUTOR)
    out = joins.join_distributor(lines, dim).collect()
    assert len(out) == 3
    assert sorted((r["distributor_id"] for r in out), key=lambda x: (x is None, x)) == [3, 3, None]


def test_enrichment_tables(spark):
    # Made-up ids: valid A and A2, an invalid masked id, and B without a response.
    marked = registry.split_valid_tax_ids(
        spark.createDataFrame([(A_D,), (A2_D,), (A,), (B_D,)], "cnpj string")
    )
    responses = spark.createDataFrame([(A_D, OK_FULL), (A2_D, REJECTED)], "request_cnpj string, body string")
    out = registry.enrichment_tables(marked, responses)
    assert [r["request_cnpj"] for r in out["companies"].collect()] == [A_D]
    assert out["activities"].count() == 2
    assert [r["request_cnpj"] for r in out["rejected"].collect()] == [A2_D]
    assert [r["cnpj"] for r in out["invalid"].collect()] == [A]


def test_whole_text_patterns_do_not_accept_a_trailing_line_break(spark):
    assert _one(spark, "45292\n", parse_mixed_dates("v")) is None
    assert _one(spark, "2024-01-01\n", parse_mixed_dates("v")) is None
    assert _one(spark, A_D + "\n", is_valid_tax_id("v")) is False


def test_business_key_parts_are_a_parameter(raw):
    default = cleanse.build_silver(raw, EXCLUDED)
    same = cleanse.build_silver(raw, EXCLUDED, key_parts=["sales_date", "nf_number", "distributor_name", "sku", "qty"])
    fewer = cleanse.build_silver(raw, EXCLUDED, key_parts=["nf_number", "sku"])
    assert sorted(r[0] for r in default.select("business_key").collect()) == sorted(
        r[0] for r in same.select("business_key").collect())
    assert fewer.select("business_key").distinct().count() == 5


def test_a_malformed_load_date_does_not_stop_the_build(spark):
    # Made-up line landed twice, once with a malformed load date.
    row = (A, None, "Alfa", None, "Sell Out", "45292", "1", "P1", "1", None, "MON", "W1", "f.csv")
    raw = spark.createDataFrame([row + ("2024-01-08",), row + ("junk",)], RAW)
    got = sorted((r["load_ts"] is None) for r in cleanse.build_silver(raw).collect())
    assert got == [False, True]
