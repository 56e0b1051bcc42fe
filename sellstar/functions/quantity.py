"""Quantity parsing: report text to decimal(18,2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), an optional exponent, blanks allowed around it.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Wide enough to hold every value that fits decimal(18,2) exactly, with spare
# fraction digits so rounding to two places happens once.
_WIDE = "decimal(38,20)"

# Fraction digits that cannot change the second place are cut, since a cast would
# round them first. A positive exponent moves up to 16 of them before the point.
_SURPLUS = ((r"(\.[0-9]{15})[0-9]+(?=$|[eE]-)", "$1"), (r"(\.[0-9]{19})[0-9]+(?=[eE])", "$1"))


def parse_quantity(c: Column | str) -> Column:
    """Quantity text to decimal(18,2), rounded half away from zero.

    Text that is not a decimal number (``'1,5'``, ``''``, ``'abc'``) and values
    that do not fit decimal(18,2) (``'1e20'``) give NULL. Negative values stay.
    """
    s = F.col(c) if isinstance(c, str) else c
    number = F.regexp_replace(s, r"^\s+|\s+$", "")
    for surplus, kept in _SURPLUS:
        number = F.regexp_replace(number, surplus, kept)
    wide = number.try_cast(_WIDE)
    rounded = F.round(wide, 2).try_cast("decimal(18,2)")
    return F.when(s.rlike(NUMBER_PATTERN), rounded)
