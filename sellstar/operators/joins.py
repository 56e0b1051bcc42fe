"""Dimension lookups: collated left joins that never multiply fact rows.

A dimension may hold a natural key more than once, under different spellings
or ids. Each lookup first reduces the dimension to one row per collated key
(the lowest id), so the left join keeps exactly one output row per fact row.

Strategy: the reduced dimension is broadcast only after counting it against a
row limit, so what is shipped to every executor has a proven size. Above the
limit the join is a shuffle join. Keys that hold many fact rows (one large
reseller chain, say) are found by counting; there are at most ``FREQUENT_KEYS``
of them, so their dimension rows are broadcast and their fact rows, like those
without a key, are dealt by a hash of the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellstar.functions import ci
from sellstar.sources.tables import materialize

# Largest reduced dimension shipped whole to every executor. A reduced row is a
# key and an id, well under 100 bytes, so this stays below about 200 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000

# A key is frequent if it holds at least one fact row in so many; there are never more frequent keys than this.
FREQUENT_KEYS = 1000


def reduce_dimension(
    dim: DataFrame, key: str, value: str, key_alias: str = "_k", value_alias: str | None = None
) -> DataFrame:
    """One row per collated natural key holding the lowest id; NULL keys dropped."""
    value_alias = value_alias or value
    return (
        dim.where(F.col(key).isNotNull())
        .select(ci(key).alias(key_alias), F.col(value))
        .groupBy(key_alias)
        .agg(F.min(value).alias(value_alias))
    )


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the side is counted to be at most ``max_rows``.

    The side is materialized first, so counting it and joining it compute it
    once.
    """
    kept = materialize(df)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def is_broadcast(df: DataFrame) -> bool:
    """True when ``broadcast_if_small`` chose to broadcast ``df``."""
    return "ResolvedHint (strategy=broadcast)" in df._jdf.queryExecution().analyzed().toString()


@dataclass(frozen=True)
class Lookups:
    """The reduced dimensions of the fact's four lookups, each computed once."""

    company: DataFrame
    product: DataFrame
    distributor: DataFrame


def prepare_lookups(
    dim_company: DataFrame,
    dim_product: DataFrame,
    dim_distributor: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> Lookups:
    """Reduce, materialize and size-check the dimensions once for many joins."""
    return Lookups(
        broadcast_if_small(company_lookup(dim_company), max_broadcast_rows),
        broadcast_if_small(product_lookup(dim_product), max_broadcast_rows),
        broadcast_if_small(distributor_lookup(dim_distributor), max_broadcast_rows),
    )


def lookup(
    fact: DataFrame,
    fact_key: Column,
    reduced_dim: DataFrame,
    value_alias: str,
    key_alias: str = "_k",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    prepared: bool = False,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left-join a reduced dimension on the collated fact key; adds ``value_alias``.

    ``prepared`` marks a dimension already reduced and size-checked
    (``prepare_lookups``). Frequent keys of a shuffle join are counted in
    ``counted``, rows with the same keys that cost less to compute.

    The collated key is projected as its own column first: a collation applied
    inside the join condition hides the equi-join from the planner.
    """
    probe = f"{key_alias}_probe"
    left = fact.withColumn(probe, ci(fact_key))
    right = reduced_dim if prepared else broadcast_if_small(reduced_dim, max_broadcast_rows)
    if is_broadcast(right):
        joined = left.join(right, left[probe] == right[key_alias], "left")
        return joined.drop(probe, key_alias)
    return _spread_left_join(left, probe, right, key_alias, value_alias, frequent_keys(counted or fact, fact_key))


def frequent_keys(lines: DataFrame, key: Column) -> DataFrame:
    """The collated keys that hold at least one in ``FREQUENT_KEYS`` of ``lines``, as ``_frequent``."""
    counts = lines.groupBy(ci(key).alias("_frequent")).agg(F.count("*").alias("_n"))
    share = F.lit(FREQUENT_KEYS) * F.col("_n") >= F.lit(lines.count())
    return materialize(counts.where(F.col("_frequent").isNotNull() & share).select("_frequent"))


def _spread_left_join(left: DataFrame, probe: str, right: DataFrame, key: str, value: str, frequent: DataFrame) -> DataFrame:
    known = frequent.join(right, frequent["_frequent"] == right[key], "left")
    known = known.select("_frequent", F.col(value).alias("_known"), F.lit(True).alias("_is_known"))
    columns = left.columns
    marked = left.join(F.broadcast(known), left[probe] == known["_frequent"], "left")
    # Rows that need no partner are dealt by a hash of their own and match nothing.
    is_done = F.coalesce("_is_known", F.col(probe).isNull())
    own = ci(F.xxhash64(*[c for c in columns if c != probe]).cast("string"))
    marked = marked.withColumns({"_is_done": is_done, "_dealt_by": F.when(is_done, own).otherwise(F.col(probe))})
    joined = marked.join(right, (marked["_dealt_by"] == right[key]) & ~marked["_is_done"], "left")
    return joined.select(*[c for c in columns if c != probe], F.coalesce("_known", value).alias(value))


def company_lookup(dim_company: DataFrame) -> DataFrame:
    """Collated tax id -> lowest company surrogate id."""
    return reduce_dimension(dim_company, "cnpj", "cnpj_id", "_ck", "_cnpj_id")


def product_lookup(dim_product: DataFrame) -> DataFrame:
    """Collated SKU -> smallest product id."""
    return reduce_dimension(dim_product, "sku", "product_id", "_pk", "_product_id")


def distributor_lookup(dim_distributor: DataFrame) -> DataFrame:
    """Collated distributor name -> lowest distributor id."""
    return reduce_dimension(dim_distributor, "name", "distributor_id", "_dk", "_distributor_id")


def join_reseller(lines: DataFrame, dim_company: DataFrame, **kw) -> DataFrame:
    """Add ``cnpj_id``: the company whose tax id is CI-equal to ``cnpj_revenda``."""
    out = lookup(lines, F.col("cnpj_revenda"), company_lookup(dim_company), "_cnpj_id", "_ck", **kw)
    return out.withColumnRenamed("_cnpj_id", "cnpj_id")


def join_end_customer(lines: DataFrame, dim_company: DataFrame, **kw) -> DataFrame:
    """Add ``endcustomer_cnpj_id``: the company dimension in its end-customer role."""
    code = F.col("endcustomer_code")
    key = F.when(code != F.lit(""), code)
    out = lookup(lines, key, company_lookup(dim_company), "_cnpj_id", "_ck", **kw)
    return out.withColumnRenamed("_cnpj_id", "endcustomer_cnpj_id")


def join_product(lines: DataFrame, dim_product: DataFrame, **kw) -> DataFrame:
    """Add ``product_id`` by SKU, ignoring case, accents and trailing blanks."""
    out = lookup(lines, F.col("sku"), product_lookup(dim_product), "_product_id", "_pk", **kw)
    return out.withColumnRenamed("_product_id", "product_id")


def join_distributor(lines: DataFrame, dim_distributor: DataFrame, **kw) -> DataFrame:
    """Add ``distributor_id`` by distributor name."""
    out = lookup(
        lines,
        F.col("distributor_name"),
        distributor_lookup(dim_distributor),
        "_distributor_id",
        "_dk",
        **kw,
    )
    return out.withColumnRenamed("_distributor_id", "distributor_id")
