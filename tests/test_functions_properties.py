"""Column functions against plain-Python statements of the same rules, on random input.

Each example is a batch of generated values evaluated in one Spark job.
"""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sellstar.functions import digits_only, is_valid_tax_id, parse_quantity, stable_id

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr.alias("o")).orderBy("i").collect()]


def py_quantity(text):
    pattern = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    if text is None or not re.fullmatch(pattern, text):
        return None
    v = decimal.Decimal(text.strip()).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return None if abs(v) >= decimal.Decimal("1e16") else v


sku_text = st.text(
    alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12
)


@SETTINGS
@given(st.lists(sku_text, min_size=2, max_size=40, unique_by=lambda v: v.strip().lower()))
def test_stable_ids_are_short_hex_and_ignore_case(spark, values):
    plain = [v for v in values if v.isascii() and v == v.strip()]
    ids = _eval(spark, plain, stable_id("v"))
    assert all(re.fullmatch("[0-9a-f]{10}", i) for i in ids)
    assert len(set(ids)) == len(plain)
    assert _eval(spark, [v.swapcase() for v in plain], stable_id("v")) == ids


# Worked by hand with weights 5 4 3 2 9 8 7 6 5 4 3 2 and 6 5 4 3 2 9 8 7 6 5 4 3 2, modulo 11.
VALID_TAX_IDS = ["11222333000181", "00000000000191", "11444777000161"]


@SETTINGS
@given(st.sampled_from(VALID_TAX_IDS), st.integers(0, 13), st.integers(1, 9))
def test_tax_id_with_a_changed_digit(spark, valid, place, step):
    other = valid[:place] + str((int(valid[place]) + step) % 10) + valid[place + 1 :]
    got = _eval(spark, [valid, other, valid[:-1], valid + "0", f" {valid}", None], is_valid_tax_id("v"))
    assert got[0] is True and got[2:] == [False] * 4
    if place >= 12:  # each check digit has one right value
        assert got[1] is False


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=10)), min_size=1, max_size=40))
def test_digits_only_matches_python(spark, values):
    expected = [None if v is None else "".join(c for c in v if c in "0123456789") for v in values]
    assert _eval(spark, values, digits_only("v")) == expected


numbers = st.one_of(
    st.decimals(min_value=-10**15, max_value=10**15, places=3, allow_nan=False).map(str),
    st.integers(min_value=-10**17, max_value=10**17).map(str),
    st.sampled_from(["1,5", "", "abc", "1e20", " 3 ", "5.", ".5", "+2", "1e-3", "NaN", "2.00499999999999999999999", "4.99999999999999999999e-3"]),
)


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=40))
def test_quantity_matches_python(spark, values):
    assert _eval(spark, values, parse_quantity("v")) == [py_quantity(v) for v in values]
