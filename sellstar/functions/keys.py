"""Deterministic keys: the fact line's business key and the stable product id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the parts of a hashed key.
KEY_SEPARATOR = "|"

# The typed silver columns hashed into a line's business key, in hash order.
BUSINESS_KEY_COLUMNS = ("sales_date", "nf_number", "distributor_name", "sku", "qty")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_key(
    sales_date: Column | str = "sales_date",
    nf_number: Column | str = "nf_number",
    distributor_name: Column | str = "distributor_name",
    sku: Column | str = "sku",
    qty: Column | str = "qty",
) -> Column:
    """Lower-case hex MD5 of the typed key parts joined by ``|``.

    The date is rendered ``yyyy-MM-dd`` and the decimal quantity with its two
    decimals (``5.00``). NULL parts are skipped together with their separator,
    so all NULL hashes the empty text.
    """
    parts = [
        F.date_format(_col(sales_date), "yyyy-MM-dd"),
        _col(nf_number),
        _col(distributor_name),
        _col(sku),
        _col(qty).cast("string"),
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))


def stable_id(
    text: Column | str, prefix: str | None = None, length: int = 10
) -> Column:
    """Deterministic id: first ``length`` hex digits of SHA-256, with ``prefix_``.

    A string is split into its characters, which are joined with ``|``; an
    array column is joined as it is. The joined text loses surrounding white
    space (blanks, tabs, newlines) and is lower-cased before hashing. NULL
    hashes the empty text.
    """
    c = _col(text)
    return _stable_id_of(F.array_join(F.split(c, ""), KEY_SEPARATOR), prefix, length)


def stable_id_of_items(
    items: Column | str, prefix: str | None = None, length: int = 10
) -> Column:
    """``stable_id`` of an array of items, joined by ``|``."""
    return _stable_id_of(F.array_join(_col(items), KEY_SEPARATOR), prefix, length)


def _stable_id_of(joined: Column, prefix: str | None, length: int) -> Column:
    stripped = F.regexp_replace(joined, r"(?U)^\s+|\s+$", "")
    normal = F.coalesce(F.lower(stripped), F.lit(""))
    digest = F.substring(F.sha2(normal, 256), 1, length)
    return F.concat(F.lit(f"{prefix}_"), digest) if prefix else digest


def product_model(sku: Column | str, length: int = 8) -> Column:
    """Model code of a SKU: its first ``length`` characters, case and blanks kept."""
    return F.substring(_col(sku), 1, length)


def key_columns(names: Sequence[str] = BUSINESS_KEY_COLUMNS) -> Column:
    """``business_key`` over a caller-chosen list of columns, in order."""
    parts = []
    for n in names:
        c = F.col(n)
        if n == "sales_date":
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        parts.append(c)
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
