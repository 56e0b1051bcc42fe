"""Reports over small tables whose expected rows are worked out by hand.

All names, tax ids and quantities are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from sellstar.operators import cleanse, dimensions, facts, reports
from sellstar.schemas import (
    DIM_COMPANY,
    DIM_COMPANY_GROUP,
    DIM_DISTRIBUTOR,
    DIM_PRODUCT,
    GOLD,
    RAW,
    SILVER,
)

L1, L2 = dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15)
VALID = "11222333000181"


@pytest.fixture(scope="module")
def table(spark):
    """A function that makes a table from dicts; columns that a row leaves out are NULL."""

    def make(schema, *rows: dict):
        names = schema.fieldNames()
        assert all(set(r) <= set(names) for r in rows)
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)

    return make


def rows(df) -> Counter:
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def expect(df, *expected: tuple) -> None:
    assert rows(df) == Counter(expected)


def test_silver_drop_report(table):
    raw = table(
        RAW,
        {"load_ts": "2024-01-08", "type": "MOBILE"},
        {"load_ts": "2024-01-08", "tier1_partnername": "own_shop ", "type": "PRINTER"},
        {"load_ts": "2024-01-08", "tier1_partnername": "Alfa", "type": "PRINTER"},
        {"load_ts": "2024-01-08", "distributor": "Alfa"},
        {"load_ts": "2024-01-08", "distributor": "Alfa", "type": "tablet "},
        {"load_ts": "2024-01-08", "distributor": "Alfa", "type": "tablet "},
        {"load_ts": "2024-01-15", "distributor": "Alfa", "type": "MON"},
    )
    expect(
        reports.silver_drop_report(raw, "OWN_SHOP"),
        ("2024-01-08", "no_distributor", 1), ("2024-01-08", "excluded", 1), ("2024-01-08", "out_of_scope_type", 2),
        ("2024-01-08", "kept", 2), ("2024-01-15", "kept", 1),
    )


def test_quarantine_unparsed_values(table):
    line = {"load_ts": "2024-01-08", "file_name": "a.csv", "distributor": "Alfa", "type": "MON"}
    raw = table(
        RAW,
        line | {"invoice_number": "1", "salesdate": "soon", "qty": "-2"},
        line | {"invoice_number": "2", "salesdate": "45292", "qty": "1e17"},
        line | {"invoice_number": "3"},
        line | {"invoice_number": "3"},
        line | {"invoice_number": "4", "salesdate": "45292", "qty": "1"},
        line | {"invoice_number": "5", "type": "PRINTER"},
    )
    expect(
        reports.quarantine_unparsed_values(raw, "OWN_SHOP"),
        ("a.csv", L1, "1", "soon", "-2", "date"),
        ("a.csv", L1, "2", "45292", "1e17", "qty"),
        ("a.csv", L1, "3", None, None, "both"),
        ("a.csv", L1, "3", None, None, "both"),
    )


def test_resent_files(table):
    loads = [("a.csv", "2024-01-15"), ("a.csv", "2024-01-08"), ("a.csv", "2024-01-08"), ("A.csv", "2024-01-08"),
             ("b.csv", "2024-01-08"), ("b.csv", "2024-01-08")]
    raw = table(RAW, *[{"file_name": f, "load_ts": t} for f, t in loads])
    expect(reports.resent_files(raw), ("a.csv", 2, "2024-01-08", "2024-01-15", 3))


def test_repeated_line_rate(table):
    line = {"file_name": "a.csv", "load_ts": "2024-01-08", "PN": "P"}
    raw = table(RAW, line, line, line, line | {"PN": None}, line | {"load_ts": "2024-01-15"})
    expect(reports.repeated_line_rate(raw), ("a.csv", "2024-01-08", 4, 2, 2), ("a.csv", "2024-01-15", 1, 1, 0))


def test_raw_to_gold_reconciliation(table):
    long_name = "x" * 300
    line = {"file_name": "a.csv", "load_ts": "2024-01-08", "distributor": "Alfa", "type": "MON", "PN": "P"}
    raw = table(
        RAW,
        line | {"qty": "3"}, line | {"qty": "-1"}, line | {"qty": "9", "type": "PRINTER"},
        line | {"file_name": long_name, "type": None},
    )
    silver = cleanse.build_silver(raw, "OWN_SHOP")
    gold = table(GOLD, {"business_key": "k", "file_name": "a.csv", "load_ts": L1})
    expect(
        reports.raw_to_gold_reconciliation(raw, silver, gold),
        ("a.csv", L1, 3, 2, D("2.00"), 1), ("x" * 255, L1, 1, 0, None, 0),
    )


def test_sales_date_lag_and_late_lines(table):
    days = ["2024-01-08", "2024-01-09", "2024-01-15", "2024-01-16", None, "2023-11-13", "2023-11-14"]
    silver = table(SILVER, *[{"load_ts": L2, "sales_date": d and dt.date.fromisoformat(d)} for d in days], {"load_ts": L1})
    expect(
        reports.sales_date_lag(silver),
        (L2, 1, 1), (L2, 0, 2), (L2, -1, 1), (L2, None, 1), (L2, 9, 1), (L2, 8, 1), (L1, None, 1),
    )
    expect(reports.late_line_share(silver), (L2, 7, 6, 1, 1 / 6), (L1, 1, 0, 0, None))


def test_invalid_tax_id_report(table):
    pairs = [("", ""), ("12345678901", None), (VALID, "12345678901"), ("123", VALID), ("11222333000182", None)]
    silver = table(SILVER, *[{"cnpj_revenda": a, "endcustomer_code": b} for a, b in pairs])
    expect(
        reports.invalid_tax_id_report(silver),
        ("", "empty", 1), ("12345678901", "person", 2), ("123", "length", 1), ("11222333000182", "check_digits", 1),
    )


def test_unknown_distributors(table):
    lines = [("ALFÁ", D(1)), ("BETA", D(-2)), ("BETA", None), ("BETA ", None)]
    silver = table(SILVER, *[{"distributor_name": n, "qty": q} for n, q in lines])
    known = table(DIM_DISTRIBUTOR, {"distributor_id": 1, "name": "alfa "}, {"distributor_id": 2})
    expect(reports.unknown_distributors(silver, known), ("BETA", 2, D("-2.00")), ("BETA ", 1, None))


def test_distinct_keys(table):
    lines = [("1", "2", "ab"), ("1", "", "AB "), ("2", None, None), (None, "2", "c")]
    silver = table(SILVER, *[{"cnpj_revenda": r, "endcustomer_code": e, "sku": s} for r, e, s in lines])
    expect(
        dimensions.distinct_keys(silver),
        ("reseller", "1"), ("reseller", "2"), ("end_customer", "2"), ("end_customer", ""), ("sku", "AB "), ("sku", "c"),
    )


def test_gold_unresolved_ids(table):
    gold = table(
        GOLD,
        {"load_ts": L1, "endcustomer_code": "9", "sku": "s"},
        {"load_ts": L1, "endcustomer_code": "", "cnpj_id": 1, "distributor_id": 1},
        {"load_ts": L2, "endcustomer_code": "9", "endcustomer_cnpj_id": 1, "sku": "s", "product_id": "p", "cnpj_id": 1},
    )
    expect(reports.gold_unresolved_ids(gold), (L1, 2, 1, 1, 1, 1), (L2, 1, 0, 0, 0, 1))


def test_sales_by_distributor_month(table):
    lines = [("A", "2024-01-31", D(5)), ("A", "2024-01-01", D(-2)), ("A", None, None), (None, "2024-02-01", D(1))]
    gold = table(GOLD, *[{"distributor_name": n, "sales_date": d and dt.date.fromisoformat(d), "qty": q} for n, d, q in lines])
    expect(
        reports.sales_by_distributor_month(gold),
        ("A", "2024-01", 2, D("3.00")), ("A", None, 1, None), (None, "2024-02", 1, D("1.00")),
    )


def test_sales_by_reseller_group(table):
    gold = table(GOLD, *[{"cnpj_id": c, "qty": q} for c, q in [(1, D(5)), (2, D(-2)), (2, None), (3, None), (4, D(1)), (None, D(1))]])
    companies = table(DIM_COMPANY, *[{"cnpj_id": c, "group_id": g} for c, g in [(1, 7), (2, 7), (3, None), (4, 99)]])
    groups = table(DIM_COMPANY_GROUP, {"group_id": 7, "group_number": "11222333"})
    expect(reports.sales_by_reseller_group(gold, companies, groups), ("11222333", 3, 2, D("3.00")), (None, 3, 2, D("2.00")))


def test_sales_by_product_model(table):
    gold = table(GOLD, *[{"product_id": p, "sku": s, "qty": q} for p, s, q in [("p", "a", D(1)), ("p", "A", D(-3)), (None, "z", None), (None, None, None)]])
    products = table(DIM_PRODUCT, {"product_id": "p", "sku": "a", "model": "M"})
    expect(reports.sales_by_product_model(gold, products), ("M", 2, 2, D("-2.00")), (None, 2, 1, None))


def test_top_resellers_keep_ties_at_the_cut(table):
    lines = [("A", "1", D(5)), ("A", "2", D(1)), ("A", "2", D(2)), ("A", "3", D(3)), ("A", "4", D(1)), ("A", None, D(99)),
             ("B", "1", None), ("B", "2", D(-1))]
    gold = table(GOLD, *[{"distributor_name": n, "cnpj_revenda": r, "qty": q} for n, r, q in lines])
    expect(
        reports.top_resellers_per_distributor(gold, k=2),
        ("A", "1", D("5.00"), 1), ("A", "2", D("3.00"), 2), ("A", "3", D("3.00"), 2),
        ("B", "1", D("0.00"), 1), ("B", "2", D("-1.00"), 2),
    )


def test_end_customer_coverage(table):
    gold = table(GOLD, *[{"distributor_name": n, "endcustomer_code": c, "endcustomer_cnpj_id": i}
                         for n, c, i in [("A", "1", 5), ("A", "2", None), ("A", "", None), ("A", None, None), (None, None, None)]])
    expect(reports.end_customer_coverage(gold), ("A", 4, 2, 1), (None, 1, 0, 0))


def test_quantity_corrections(table):
    line = {"sales_date": dt.date(2024, 1, 1), "nf_number": "1", "distributor_name": "A", "sku": "s"}
    gold = table(
        GOLD,
        line | {"business_key": "a", "qty": D(5)}, line | {"business_key": "b", "qty": D(-6)}, line | {"business_key": "c"},
        {"business_key": "d"}, {"business_key": "e"}, line | {"business_key": "f", "sku": "S", "qty": D(1)},
    )
    expect(
        reports.quantity_corrections(gold),
        (dt.date(2024, 1, 1), "1", "A", "s", 3, D("-6.00"), D("5.00")), (None, None, None, None, 2, None, None),
    )


def test_fact_rebuild_diff(table):
    same, old = {"business_key": "same", "qty": D(1)}, {"business_key": "changed", "qty": D(1), "week": "W1", "sku": "s"}
    stored = table(GOLD, same, old, {"business_key": "gone"})
    rebuilt = table(GOLD, same, old | {"qty": None, "week": "W2"}, {"business_key": "fresh"})
    expect(
        reports.fact_rebuild_diff(stored, rebuilt),
        ("changed", "changed", ("qty", "week")), ("gone", "only_stored", ()), ("fresh", "new", ()),
    )


def test_tie_losses(table):
    line = {"business_key": "k", "load_ts": L2, "file_name": "b.csv", "distributor_name": "A"}
    silver = table(
        SILVER,
        line | {"cnpj_revenda": "1", "qty": D(3)},  # stays: the smallest tax id
        line | {"cnpj_revenda": "2", "qty": D(4)}, line | {"qty": D(-1)},
        line | {"file_name": "a.csv", "qty": D(50)}, line | {"load_ts": L1, "file_name": "c.csv", "qty": D(60)},
        line | {"business_key": "n", "cnpj_revenda": "1", "qty": D(3)}, line | {"business_key": "n", "cnpj_revenda": "2"},
        line | {"business_key": "alone", "qty": D(1)},
    )
    expect(facts.tie_losses(facts.agg_repeated_lines(silver)), ("k", 3, D("3.00")), ("n", 2, None))


def test_dimension_key_duplicates(table):
    companies = table(DIM_COMPANY, *[{"cnpj_id": i, "cnpj": c} for i, c in [(7, "1"), (3, "1"), (1, "2"), (4, None), (5, None)]])
    products = table(DIM_PRODUCT, {"product_id": "p2", "sku": "ab"}, {"product_id": "p1", "sku": "AB "})
    distributors = table(DIM_DISTRIBUTOR, {"distributor_id": 10, "name": "São"}, {"distributor_id": 9, "name": "sao"})
    expect(
        reports.dimension_key_duplicates(companies, products, distributors),
        ("company", "1", 2, "3"), ("product", "AB ", 2, "p1"), ("distributor", "São", 2, "9"),
    )


def test_companies_and_their_groups(table):
    companies = table(DIM_COMPANY, *[{"cnpj_id": i, "group_id": g, "cnpj": str(i)} for i, g in [(1, 1), (1, 1), (2, None), (3, 9)]])
    groups = table(DIM_COMPANY_GROUP, {"group_id": 1, "group_number": "x"}, {"group_id": 2})
    expect(reports.orphan_companies(companies, groups), (2, None, "2"), (3, 9, "3"))
    expect(reports.company_group_sizes(groups, companies), (1, "x", 2), (2, None, 0))


def test_product_id_conflicts(table):
    silver = table(SILVER, {"sku": "AB-X100ZKQ "}, {"sku": "AB-X100ZKQ "}, {"sku": "alone"}, {})
    found = reports.product_id_conflicts(silver, table(DIM_PRODUCT, {"product_id": "p", "sku": "AB-X100ZKQ"})).collect()
    assert [(r.sku, r.n_ids) for r in found] == [("AB-X100ZKQ", 2)]
    assert "PROD_1522e5f88c" in found[0].product_ids and found[0].product_ids == sorted(set(found[0].product_ids))


def test_registry_counts(spark):
    outcomes = spark.createDataFrame([("ok",), ("ok",), ("failed",)], "outcome string")
    expect(reports.registry_outcome_counts(outcomes), ("ok", 2), ("failed", 1))
    companies = spark.createDataFrame([("1", "10", "b"), ("1", "10", "a"), ("2", "10", "c"), ("3", "", None)], "request_cnpj string, code string, cnae string")
    expect(reports.activity_profile(companies), ("10", "a", 2), ("", None, 1))
    activities = spark.createDataFrame([("1", "10"), ("1", "10"), ("2", "10"), ("2", "")], "request_cnpj string, code_cnae_sec string")
    expect(reports.secondary_activity_counts(activities), ("10", 3, 2), ("", 1, 1))


def test_repeated_lines_are_told_apart_without_shuffling_whole_lines(spark):
    columns = ["tier2_partnercode", "invoice_number", "file_name", "load_ts"]
    rows = [("ab", "c"), ("a", "bc"), ("ab", "c"), (None, "abc"), ("abc", None), ("", "abc"), ("-", None), (None, "-")]
    raw = spark.createDataFrame([(*r, "f", "2024-01-01") for r in rows], ", ".join(f"{c} string" for c in columns))
    rate = reports.repeated_line_rate(raw)
    assert [tuple(r) for r in rate.collect()] == [("f", "2024-01-01", 8, 7, 1)]
    shuffles = [s for s in rate._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in s]
    assert shuffles and not any("invoice_number" in s for s in shuffles)
