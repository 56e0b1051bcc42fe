"""Silver lines to the keyed fact: sum repeats, keep the latest delivery, add ids.

Plan shape: the lines are shuffled once, by ``business_key``. Summing repeats,
choosing the latest line and finding ties all work inside that distribution, and
nothing is sorted before it, so the volume moved is that of the lines themselves.
They travel packed, and without their key where it follows from their values.
The lines of one key meet in one task: they are deliveries of one invoice item,
and they are sorted on disk if there are many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellstar.functions import business_key, ci, packed, unpacked
from sellstar.functions.keys import BUSINESS_KEY_COLUMNS
from sellstar.operators.joins import (
    DEFAULT_BROADCAST_ROWS,
    Lookups,
    is_broadcast,
    lookup,
    prepare_lookups,
)
from sellstar.schemas import AGGREGATED_COLUMNS, GOLD_COLUMNS
from sellstar.sources.tables import stored_rows

# Grouping columns compared exactly, and those compared CI-equal, when summing
# repeated lines. Lines from different files or loads never add up.
EXACT_GROUP_COLUMNS = (
    "business_key",
    "sales_date",
    "nf_number",
    "cnpj_revenda",
    "sku",
    "load_ts",
    "file_name",
    "distributor_name",
    "endcustomer_code",
)
CI_GROUP_COLUMNS = ("sales_type", "type", "projeto", "week")

# Tie-break among lines of the newest load and file, ascending, NULLs last.
TIE_BREAK_COLUMNS = (
    "cnpj_revenda",
    "endcustomer_code",
    "sales_type",
    "week",
    "type",
    "projeto",
    "nf_number",
    "sku",
)

# Columns a key's lines can still differ in after the tie-break above (only
# when hashed parts collide); ordering on them keeps the choice deterministic.
DETERMINISM_COLUMNS = ("sales_date", "distributor_name", "qty")


def lines_by_key(silver: DataFrame) -> DataFrame:
    """The columns of ``silver`` that the fact needs, with all lines of a business key in one partition.

    A key that is the digest of the line's own values is not sent but computed
    again: it would be a quarter of the volume.
    """
    texts = [c for c in EXACT_GROUP_COLUMNS + CI_GROUP_COLUMNS if c not in ("business_key", "load_ts", *BUSINESS_KEY_COLUMNS)]
    follows = F.col("business_key").eqNullSafe(business_key())
    sent = silver.select(
        *BUSINESS_KEY_COLUMNS,
        "load_ts",
        packed(texts).alias("_texts"),
        follows.alias("_follows"),
        F.when(~follows, F.col("business_key")).alias("_key"),
    )
    # The planner knows the lines as dealt by business_key only if both expressions are the same.
    key = F.when(F.col("_follows"), business_key()).otherwise(F.col("_key"))
    dealt = sent.repartition(key).withColumn("business_key", key).drop("_follows", "_key")
    return unpacked(dealt, "_texts", texts)


def agg_repeated_lines(silver: DataFrame) -> DataFrame:
    """Sum ``qty`` over lines equal in the key and every descriptive column.

    CI columns group case-, accent- and trailing-blank-insensitively and show
    the smallest binary spelling of their group. ``tier2_partnercode`` is not
    carried. The sum of all-NULL quantities is NULL.
    """
    keys = [F.col(c) for c in EXACT_GROUP_COLUMNS] + [
        ci(c).alias(f"_ci_{c}") for c in CI_GROUP_COLUMNS
    ]
    aggs = [F.min(c).alias(c) for c in CI_GROUP_COLUMNS] + [
        F.sum("qty").cast("decimal(28,2)").alias("qty")
    ]
    grouped = lines_by_key(silver).groupBy(*keys).agg(*aggs)
    return grouped.select(*AGGREGATED_COLUMNS)


def latest_order() -> list:
    """Row order of the latest-per-key choice: newest load, latest file, tie-break."""
    return [F.col("load_ts").desc(), F.col("file_name").desc()] + [
        F.col(c).asc_nulls_last() for c in TIE_BREAK_COLUMNS + DETERMINISM_COLUMNS
    ]


def latest_per_business_key(aggregated: DataFrame) -> DataFrame:
    """Keep one aggregated line per business key, chosen by ``latest_order``."""
    w = Window.partitionBy("business_key").orderBy(*latest_order())
    ranked = aggregated.withColumn("_rn", F.row_number().over(w))
    return ranked.where(F.col("_rn") == 1).drop("_rn")


def attach_dimension_ids(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Add reseller, end-customer, product and distributor ids; never multiplies rows."""
    if not all(map(is_broadcast, (lookups.company, lookups.product, lookups.distributor))):
        lines = stored_rows(lines, "lines")  # read again to count frequent keys
    code = F.col("endcustomer_code")
    out = lookup(lines, F.col("cnpj_revenda"), lookups.company, "_cnpj_id", "_ck", prepared=True, counted=lines)
    out = out.withColumnRenamed("_cnpj_id", "cnpj_id")
    end_customer = F.when(code != F.lit(""), code)
    out = lookup(out, end_customer, lookups.company, "_cnpj_id", "_ck", prepared=True, counted=lines)
    out = out.withColumnRenamed("_cnpj_id", "endcustomer_cnpj_id")
    out = lookup(out, F.col("sku"), lookups.product, "_product_id", "_pk", prepared=True, counted=lines)
    out = out.withColumnRenamed("_product_id", "product_id")
    out = lookup(
        out, F.col("distributor_name"), lookups.distributor, "_distributor_id", "_dk", prepared=True, counted=lines
    )
    return out.withColumnRenamed("_distributor_id", "distributor_id")


def build_gold(
    silver: DataFrame,
    dim_company: DataFrame | None = None,
    dim_product: DataFrame | None = None,
    dim_distributor: DataFrame | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    lookups: Lookups | None = None,
) -> DataFrame:
    """One row per business key with the summed quantity and dimension ids.

    Pass ``lookups`` (``prepare_lookups``) to reuse reduced dimensions across
    several builds, as a replay of many loads does.
    """
    if lookups is None:
        lookups = prepare_lookups(dim_company, dim_product, dim_distributor, max_broadcast_rows)
    latest = latest_per_business_key(agg_repeated_lines(silver))
    return attach_dimension_ids(latest, lookups).select(*GOLD_COLUMNS)


def tie_break_key() -> Column:
    """A struct that sorts ascending like the tie-break (NULLs last) of ``latest_order``."""
    parts = []
    for c in TIE_BREAK_COLUMNS + DETERMINISM_COLUMNS:
        parts += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*parts)


def tie_losses(aggregated: DataFrame) -> DataFrame:
    """Keys where several aggregated lines tie on the newest load and file.

    ``n_tied`` counts the tied lines; ``dropped_qty`` sums the quantities of the
    tied lines deduplication does not keep (NULL if none are non-NULL). Both
    steps are aggregations with map-side partial aggregation: first per key,
    load and file, then per key keeping the newest (load, file).
    """
    per_file = aggregated.groupBy("business_key", "load_ts", "file_name").agg(
        F.count("*").alias("n"),
        F.sum("qty").alias("s"),
        F.count("qty").alias("nq"),
        F.min_by("qty", tie_break_key()).alias("kept_qty"),
    )
    newest = per_file.groupBy("business_key").agg(
        F.max_by(F.struct("n", "s", "nq", "kept_qty"), F.struct("load_ts", "file_name")).alias("t")
    )
    dropped_non_null = F.col("t.nq") - F.when(F.col("t.kept_qty").isNotNull(), 1).otherwise(0)
    return newest.where(F.col("t.n") >= 2).select(
        "business_key",
        F.col("t.n").alias("n_tied"),
        F.when(dropped_non_null > 0, F.col("t.s") - F.coalesce(F.col("t.kept_qty"), F.lit(0)))
        .cast("decimal(28,2)")
        .alias("dropped_qty"),
    )
