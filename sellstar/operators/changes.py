"""What a run changed: comparisons of a table's state before and after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: first_rows, second_rows, only_first, only_second.

    Whole rows are compared, NULL equal to NULL, and repeated rows count as
    often as they occur.
    """
    sides = before.withColumns({"_a": F.lit(1), "_b": F.lit(0)}).unionByName(
        after.withColumns({"_a": F.lit(0), "_b": F.lit(1)})
    )
    rows = sides.groupBy(*before.columns).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    sums = {
        "first_rows": F.col("_a"),
        "second_rows": F.col("_b"),
        "only_first": F.greatest(F.col("_a") - F.col("_b"), F.lit(0)),
        "only_second": F.greatest(F.col("_b") - F.col("_a"), F.lit(0)),
    }
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in sums.items()])


def key_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: new_keys (only in ``after``) and changed_keys (held before with other values)."""
    values = F.struct(*[c for c in after.columns if c != key])
    old = before.select(key, values.alias("_old"), F.lit(True).alias("_held"))
    both = after.select(key, values.alias("_new")).join(old, key, "left")
    return both.agg(
        F.count_if(F.col("_held").isNull()).alias("new_keys"),
        F.count_if(F.col("_held") & ~F.col("_old").eqNullSafe(F.col("_new"))).alias("changed_keys"),
    )


def id_changes(dimension: str, before: DataFrame, after: DataFrame, id_column: str, key_column: str) -> DataFrame:
    """dimension, id, key_before, key_after and outcome (kept, changed, lost, new) of every surrogate id."""
    sides = [
        table.select(F.col(id_column).cast("long").alias("id"), F.col(key_column).alias(f"key_{side}"), F.lit(True).alias(side))
        for side, table in (("before", before), ("after", after))
    ]
    outcome = (
        F.when(F.col("before").isNull(), "new")
        .when(F.col("after").isNull(), "lost")
        .when(F.col("key_before").eqNullSafe(F.col("key_after")), "kept")
        .otherwise("changed")
    )
    joined = sides[0].join(sides[1], "id", "full")
    return joined.select(F.lit(dimension).alias("dimension"), "id", "key_before", "key_after", outcome.alias("outcome"))
