"""Text helpers: bounded strings, digit stripping, literal removal and collation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Names, SKUs and categories in the reports compare equal when they differ only
# in letter case, accents or trailing blanks. Spark's ICU collation with these
# three modifiers expresses that directly and keeps the comparison JVM-side.
CI_COLLATION = "UNICODE_CI_AI_RTRIM"

# Marks inside packed texts: between two values, and before a mark that a value holds itself. Alone it stands for NULL.
VALUE_END = "\x1f"
ESCAPE = "\x1e"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The column under the case-, accent- and trailing-blank-insensitive collation.

    Use it for comparisons, grouping and join keys; project it as a separate
    column before a join so the planner can still pick a hash join.
    """
    return F.collate(_col(c), CI_COLLATION)


def cut(c: Column | str, n: int) -> Column:
    """First ``n`` characters (not bytes); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def digits_only(c: Column | str) -> Column:
    """Remove every character other than the ASCII digits 0-9.

    A value without digits gives ``''``, not NULL; NULL stays NULL.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "")


def packed(columns: Iterable[str]) -> Column:
    """The values of several text columns, NULLs included, as one text that ``unpacked`` takes apart.

    A row of many short columns is mostly offsets and padding. Packed, it takes
    less room where it is shuffled.
    """
    values = []
    for c in columns:
        value = F.replace(F.col(c), F.lit(ESCAPE), F.lit(f"{ESCAPE}0"))
        value = F.replace(value, F.lit(VALUE_END), F.lit(f"{ESCAPE}1"))
        values.append(F.coalesce(value, F.lit(ESCAPE)))
    return F.concat_ws(VALUE_END, *values)


def unpacked(df: DataFrame, text: str, columns: Iterable[str]) -> DataFrame:
    """``df`` with the packed column ``text`` replaced by the ``columns`` it was made of."""
    df = df.withColumn("_values", F.split(text, VALUE_END)).drop(text)
    found = {}
    for i, c in enumerate(columns):
        value = F.nullif(F.get("_values", F.lit(i)), F.lit(ESCAPE))
        value = F.replace(value, F.lit(f"{ESCAPE}1"), F.lit(VALUE_END))
        found[c] = F.replace(value, F.lit(f"{ESCAPE}0"), F.lit(ESCAPE))
    return df.withColumns(found).drop("_values")


def remove_substrings(
    df: DataFrame, columns: Iterable[str], substrings: Iterable[str]
) -> DataFrame:
    """Remove literal substrings, one after another in list order, from text columns.

    Columns that are absent or not strings are skipped. NULL stays NULL.
    All replacements are folded into one projection.
    """
    subs = list(substrings)
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    changes = {}
    for name in columns:
        if name not in text_cols:
            continue
        expr = F.col(name)
        for s in subs:
            expr = F.replace(expr, F.lit(s), F.lit(""))
        changes[name] = expr
    return df.withColumns(changes) if changes else df
