"""Column expressions used by every step. All are native Spark expressions."""

from sellstar.functions.text import ci, cut, digits_only, packed, remove_substrings, unpacked, CI_COLLATION
from sellstar.functions.dates import date_from_serial, ntz_literal, parse_mixed_dates
from sellstar.functions.quantity import parse_quantity
from sellstar.functions.keys import business_key, stable_id, product_model
from sellstar.functions.taxid import (
    company_root,
    expected_check_digits,
    is_valid_tax_id,
)

__all__ = [
    "CI_COLLATION",
    "ci",
    "cut",
    "digits_only",
    "packed",
    "remove_substrings",
    "unpacked",
    "date_from_serial",
    "parse_mixed_dates",
    "ntz_literal",
    "parse_quantity",
    "business_key",
    "stable_id",
    "product_model",
    "company_root",
    "expected_check_digits",
    "is_valid_tax_id",
]
