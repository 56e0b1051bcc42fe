"""Brazilian company tax ids: check digits, validity and the company-group root."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellstar.functions.text import digits_only

# Mod-11 weights of the two check digits: the first over the 12 leading digits,
# the second over the 13 leading digits.
FIRST_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

TAX_ID_LENGTH = 14
ROOT_LENGTH = 8


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_digit(c: Column, weights: tuple[int, ...]) -> Column:
    total = None
    for i, w in enumerate(weights):
        digit = F.ascii(F.substring(c, i + 1, 1)) - F.lit(48)
        term = digit * F.lit(w)
        total = term if total is None else total + term
    r = total % F.lit(11)
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def expected_check_digits(c: Column | str) -> Column:
    """The two check digits a 14-digit tax id should end with, as text.

    Meaningful only for values made of 14 ASCII digits.
    """
    s = _col(c)
    return F.concat(
        _check_digit(s, FIRST_DIGIT_WEIGHTS).cast("string"),
        _check_digit(s, SECOND_DIGIT_WEIGHTS).cast("string"),
    )


def is_valid_tax_id(c: Column | str) -> Column:
    """True for exactly 14 ASCII digits whose check digits agree; never NULL.

    Masked ids, person ids (11 digits), the empty text and NULL are invalid.
    Fourteen zeros pass, since the arithmetic accepts them.
    """
    s = _col(c)
    shaped = s.isNotNull() & s.rlike(r"^[0-9]{14}\z")
    return F.when(
        shaped, F.substring(s, 13, 2) == expected_check_digits(s)
    ).otherwise(F.lit(False))


def company_root(c: Column | str) -> Column:
    """First eight digits of the cleaned tax id (shorter when fewer exist)."""
    return F.substring(digits_only(_col(c)), 1, ROOT_LENGTH)
