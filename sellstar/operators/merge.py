"""Keyed merges: the incremental fact merge and the dimension upserts.

Each merge is a pure function ``(target, updates) -> new target``; storing the
result as the table's next version is the caller's job (``sources.store``).
Updates overwrite with their values, NULLs included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from sellstar.functions import company_root, ntz_literal
from sellstar.operators.joins import broadcast_if_small
from sellstar.sources.store import TableStore
from sellstar.sources.tables import materialize
from sellstar.schemas import DIM_COMPANY, DIM_COMPANY_GROUP, GOLD, GOLD_COLUMNS

# Partitions the new keys are range-split into before numbering them.
ID_RANGES = 64


def merge_fact_incremental(target: DataFrame, batch: DataFrame, key: str = "business_key") -> DataFrame:
    """Replace target rows whose key is in the batch, insert new keys, keep the rest.

    Keys compare exactly. Merging the same batch twice equals merging it once.
    ``batch`` is read twice, so it should be stored; ``merge_rebuilt_fact`` takes one that is not.
    """
    kept = target.join(batch.select(key), key, "left_anti")
    return kept.select(*GOLD_COLUMNS).unionByName(batch.select(*GOLD_COLUMNS))


def merge_rebuilt_fact(target: DataFrame, rebuilt: DataFrame, key: str = "business_key") -> DataFrame:
    """``merge_fact_incremental`` of rows that are still to be computed, which happens only once.

    Target rows of one key stay together, so that a key held several times does not multiply new rows.
    """
    row = F.struct(*GOLD_COLUMNS)
    held = target.groupBy(key).agg(F.collect_list(row).alias("_held"))
    both = rebuilt.select(key, row.alias("_new")).join(held, key, "full_outer")
    return both.select(F.inline(F.when(F.col("_new").isNull(), F.col("_held")).otherwise(F.array("_new"))))


def merge_as_layer(store: TableStore, table: str, batch: DataFrame) -> None:
    """Merge ``batch`` into ``table`` by writing its rows alone, as the layer above all earlier ones."""
    store.append(table, batch.select(*GOLD_COLUMNS, F.lit(len(store.versions(table))).alias("_layer")))


def merged_layers(store: TableStore, table: str, key: str = "business_key") -> DataFrame:
    """The rows that ``merge_fact_incremental`` of each layer into those below gives: per key, those of its highest layer."""
    highest = F.rank().over(Window.partitionBy(key).orderBy(F.desc("_layer")))
    layers = store.read(table, StructType([*GOLD.fields, StructField("_layer", IntegerType())]))
    return layers.withColumn("_rank", highest).where("_rank = 1").select(*GOLD_COLUMNS)


def changed_rows(target: DataFrame, batch: DataFrame, key: str = "business_key") -> DataFrame:
    """The rows of ``batch`` whose merge changes ``target``: new keys, other values, or keys held several times."""
    values = F.struct(*[c for c in GOLD_COLUMNS if c != key])
    held = target.groupBy(key).agg(F.count("*").alias("_n"), F.max(values).alias("_old"))
    same = F.coalesce((F.col("_n") == 1) & values.eqNullSafe(F.col("_old")), F.lit(False))
    return batch.join(held, key, "left").where(~same).select(*GOLD_COLUMNS)


def assign_sequential_ids(
    keys: DataFrame, key: str, id_col: str, base=None, ranges: int = ID_RANGES
) -> DataFrame:
    """Number the distinct ``keys`` 1, 2, ... in ascending key order, plus ``base``.

    ``base`` is a number or Column (the highest existing id). Rather than a
    window over one partition, the keys are range-partitioned, numbered inside
    each sorted partition, and offset by the sizes of the partitions before it,
    which come from a table with one row per partition. The ids depend only on
    the key order, never on how the keys were split.
    """
    split = (
        keys.select(key)
        .distinct()
        .repartitionByRange(ranges, key)
        .sortWithinPartitions(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id holds the partition in its upper 31 bits and
    # the row position inside the partition in its lower 33 bits.
    # Sizes and positions must come from the same split, so it is computed once.
    split = materialize(
        split.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    )
    sizes = split.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    start = F.lit(0) if base is None else (base if isinstance(base, Column) else F.lit(base))
    numbered = split.join(F.broadcast(offsets), "_part")
    return numbered.select(
        F.col(key),
        (start + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("long").alias(id_col),
    )


def highest_id(table: DataFrame, id_col: str) -> Column:
    """The table's highest id (0 when empty) as a scalar subquery column."""
    return table.select(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()


def _with_base(keys: DataFrame, target: DataFrame, id_col: str, key: str, new_id: str) -> DataFrame:
    return assign_sequential_ids(keys, key, new_id, base=highest_id(target, id_col))


def upsert_product(dim_product: DataFrame, batch: DataFrame) -> DataFrame:
    """Known ids take the batch SKU and keep their model; new ids are inserted."""
    upd = broadcast_if_small(
        batch.select("product_id", F.col("sku").alias("_sku"), F.lit(True).alias("_hit"))
    )
    updated = dim_product.join(upd, "product_id", "left").select(
        "product_id",
        F.when(F.col("_hit"), F.col("_sku")).otherwise(F.col("sku")).alias("sku"),
        "model",
    )
    new = batch.join(dim_product.select("product_id"), "product_id", "left_anti")
    return updated.unionByName(new.select("product_id", "sku", "model"))


def group_updates(batch: DataFrame) -> DataFrame:
    """One update per company-group root: the row with the greatest company key."""
    rows = batch.select(
        company_root("company_key").alias("root"),
        F.struct(
            F.col("company_key").alias("k"),
            F.col("nome").alias("nome"),
            F.col("fantasia").alias("fantasia"),
        ).alias("_r"),
    )
    return rows.groupBy("root").agg(F.max("_r").alias("_r")).select(
        "root", F.col("_r.nome").alias("_legal_name"), F.col("_r.fantasia").alias("_brand_name")
    )


def upsert_company_group(
    dim_group: DataFrame, batch: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Groups of the batch's companies: existing roots updated, new roots added.

    Existing rows keep ``group_id`` and take the names and ``as_of`` in both
    timestamps; new roots get ids after the highest existing one, by root order.
    """
    ts = ntz_literal(as_of)
    upd = broadcast_if_small(group_updates(batch))
    joined = dim_group.join(upd, dim_group["group_number"] == upd["root"], "left")
    hit = F.col("root").isNotNull()
    updated = joined.select(
        "group_id",
        "group_number",
        F.when(hit, F.col("_legal_name")).otherwise(F.col("legal_name")).alias("legal_name"),
        F.when(hit, F.col("_brand_name")).otherwise(F.col("brand_name")).alias("brand_name"),
        F.when(hit, ts).otherwise(F.col("creation_date")).alias("creation_date"),
        F.when(hit, ts).otherwise(F.col("update_date")).alias("update_date"),
    )
    existing = dim_group.select(F.col("group_number").alias("root")).distinct()
    new_roots = upd.join(existing, "root", "left_anti")
    ids = _with_base(new_roots.select("root"), dim_group, "group_id", "root", "group_id")
    new = new_roots.join(ids, "root").select(
        "group_id",
        F.col("root").alias("group_number"),
        F.col("_legal_name").alias("legal_name"),
        F.col("_brand_name").alias("brand_name"),
        ts.alias("creation_date"),
        ts.alias("update_date"),
    )
    cols = [f.name for f in DIM_COMPANY_GROUP.fields]
    return updated.select(*cols).unionByName(new.select(*cols))


def company_updates(batch: DataFrame) -> DataFrame:
    """One update per company key: the row with the greatest ``nome`` (NULL lowest)."""
    r = F.struct(
        F.col("nome").alias("nome"),
        F.col("fantasia").alias("fantasia"),
        F.col("uf").alias("uf"),
        F.col("situacao").alias("situacao"),
    )
    return batch.groupBy("company_key").agg(F.max(r).alias("_r")).select(
        "company_key",
        F.col("_r.nome").alias("_legal_name"),
        F.col("_r.fantasia").alias("_brand_name"),
        F.col("_r.uf").alias("_uf"),
        F.col("_r.situacao").alias("_status"),
    )


def group_of_root(groups: DataFrame) -> DataFrame:
    """Lowest group id per group number."""
    return groups.groupBy(F.col("group_number").alias("root")).agg(
        F.min("group_id").alias("_group_id")
    )


def upsert_company(
    dim_company: DataFrame, groups: DataFrame, batch: DataFrame, as_of: dt.datetime
) -> DataFrame:
    """Companies of the batch: existing ones updated in place, new ones added.

    A row whose ``cnpj`` equals a key ignoring trailing blanks keeps its id,
    group and ``cnpj``, and takes names, state, status and ``as_of``. New keys
    get ids after the highest existing one, by key order, and the group of
    their root.
    """
    ts = ntz_literal(as_of)
    upd = broadcast_if_small(company_updates(batch))
    probe = dim_company.withColumn("_probe", F.rtrim("cnpj"))
    joined = probe.join(upd, probe["_probe"] == upd["company_key"], "left")
    hit = F.col("company_key").isNotNull()

    def pick(new: str, old: str):
        return F.when(hit, F.col(new)).otherwise(F.col(old)).alias(old)

    updated = joined.select(
        "cnpj_id",
        "group_id",
        "cnpj",
        pick("_legal_name", "legal_name"),
        pick("_brand_name", "brand_name"),
        pick("_uf", "uf"),
        pick("_status", "sefaz_register_status"),
        F.when(hit, ts).otherwise(F.col("creation_date")).alias("creation_date"),
        F.when(hit, ts).otherwise(F.col("update_date")).alias("update_date"),
    )
    existing = dim_company.select(F.rtrim("cnpj").alias("company_key")).distinct()
    new_keys = upd.join(existing, "company_key", "left_anti")
    ids = _with_base(new_keys.select("company_key"), dim_company, "cnpj_id", "company_key", "cnpj_id")
    new = (
        new_keys.join(ids, "company_key")
        .withColumn("root", company_root("company_key"))
        .join(group_of_root(groups), "root", "left")
        .select(
            "cnpj_id",
            F.col("_group_id").alias("group_id"),
            F.col("company_key").alias("cnpj"),
            F.col("_legal_name").alias("legal_name"),
            F.col("_brand_name").alias("brand_name"),
            F.col("_uf").alias("uf"),
            F.col("_status").alias("sefaz_register_status"),
            ts.alias("creation_date"),
            ts.alias("update_date"),
        )
    )
    cols = [f.name for f in DIM_COMPANY.fields]
    return updated.select(*cols).unionByName(new.select(*cols))


def assign_surrogate_keys(
    valid_ids: DataFrame, dim_company: DataFrame, dim_group: DataFrame
) -> DataFrame:
    """Company and group ids for new valid tax ids, after the highest existing ones.

    An existing group number keeps its lowest group id; new group numbers are
    numbered by dense rank, so two new ids of one new root share a group.
    """
    ids = valid_ids.select("cnpj").distinct()
    company_ids = _with_base(ids, dim_company, "cnpj_id", "cnpj", "cnpj_id")
    with_root = company_ids.withColumn("group_number", F.substring("cnpj", 1, 8))
    known = group_of_root(dim_group).withColumnRenamed("root", "group_number")
    roots = with_root.select("group_number").distinct().join(known, "group_number", "left")
    new_roots = roots.where(F.col("_group_id").isNull()).select("group_number")
    new_group_ids = _with_base(new_roots, dim_group, "group_id", "group_number", "_new_group_id")
    resolved = roots.join(new_group_ids, "group_number", "left").select(
        "group_number", F.coalesce("_group_id", "_new_group_id").alias("group_id")
    )
    return with_root.join(resolved, "group_number", "left").select(
        "cnpj", "cnpj_id", "group_number", "group_id"
    )
