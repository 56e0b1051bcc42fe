"""Sales-date parsing for the mixed formats distributors deliver."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of spreadsheet serial dates, and the largest serial that is still a
# valid date (9999-12-31).
SERIAL_EPOCH = _dt.date(1899, 12, 30)
MAX_SERIAL = 2958465

SERIAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_serial(c: Column | str) -> Column:
    """Spreadsheet serial text (integer part used) to a date, NULL past 9999-12-31."""
    whole = F.regexp_extract(_col(c), r"^([0-9]+)", 1)
    days = whole.try_cast("bigint")
    return F.when(
        days <= F.lit(MAX_SERIAL),
        F.date_add(F.lit(SERIAL_EPOCH), days.cast("int")),
    )


def parse_mixed_dates(c: Column | str) -> Column:
    """Mixed-format sales date text to a date; first matching whole-text pattern wins.

    1. ASCII digits with an optional ``.digits`` fraction: a spreadsheet serial.
    2. ``yyyy-MM-dd``.
    3. ``dd/MM/yyyy``.

    Anything else, and impossible calendar dates, give NULL.
    """
    s = _col(c)
    return (
        F.when(s.rlike(SERIAL_PATTERN), date_from_serial(s))
        .when(s.rlike(ISO_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(DAY_FIRST_PATTERN), F.try_to_date(s, "dd/MM/yyyy"))
    )


def ntz_literal(ts: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of the wall-clock time ``ts``, whatever the zones."""
    return F.make_timestamp_ntz(
        F.lit(ts.year),
        F.lit(ts.month),
        F.lit(ts.day),
        F.lit(ts.hour),
        F.lit(ts.minute),
        F.lit(ts.second + ts.microsecond / 1_000_000).cast("decimal(8,6)"),
    )
