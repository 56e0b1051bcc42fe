"""What several corpus operators need: stable row keys, checkpoints and ranks without hot groups."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellstar.operators.joins import broadcast_if_small

# A word is a run of characters other than blank, tab and line or page breaks.
WORD = r"[^\x20\x09-\x0D]+"

# Most bitmaps of marked rows that every executor gets. Each takes 4 KB and covers 32,768 rows of a file.
MOST_BITMAPS = 50_000


def work_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint directory, which every executor reaches.

    A session without a checkpoint directory gets a temporary one if it runs in
    a single process; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{sc.getCheckpointDir().rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint directory, with its lineage cut."""
    work_folder(df.sparkSession, "check")
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet into the shared folder and read again, so that its size is known."""
    path = work_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """``columns`` of ``df`` by new names, with ``_file`` and ``_row``: where a row is stored.

    The pair stays the same whenever the rows are read again, also for repeated
    rows and repeated or missing ids. ``df`` must read Parquet files; see
    ``file_based``.
    """
    meta = df.metadataColumn("_metadata")
    own = [(df[c] if isinstance(c, str) else c).alias(name) for name, c in columns.items()]
    return df.select(
        F.xxhash64(meta.getField("file_path")).alias("_file"), meta.getField("row_index").alias("_row"), *own
    )


def file_based(df: DataFrame, label: str = "rows") -> DataFrame:
    """``df`` itself if it reads Parquet files directly, else a stored copy that does."""
    try:
        df.select(df.metadataColumn("_metadata").getField("row_index"))
    except AnalysisException:
        return stored(df, label)
    return df


def with_marks(df: DataFrame, rows: DataFrame) -> DataFrame:
    """``df`` with ``_marked``: whether ``rows`` names the _file and _row of the row.

    The places are sent to the rows as bitmaps, one bit per row, so that long
    texts need no shuffle however many rows are named.
    """
    # Spark's bitmaps count from 1.
    number = F.col("_row") + 1
    place = F.bitmap_bit_position(number)
    bitmaps = rows.groupBy("_file", F.bitmap_bucket_number(number).alias("_block")).agg(
        F.bitmap_construct_agg(place).alias("_bits")
    )
    work_folder(df.sparkSession, "marks")
    bitmaps = broadcast_if_small(bitmaps, MOST_BITMAPS)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    joined = df.withColumn("_block", F.bitmap_bucket_number(number)).join(bitmaps, ["_file", "_block"], "left")
    return joined.withColumn("_marked", marked).drop("_block", "_bits")


def rank_in_groups(df: DataFrame, keys: list[str], order: list[str], seed: int, slots: int = 256) -> DataFrame:
    """``df`` with ``_rank``: 1, 2, ... within each group of non-null ``keys``, in seeded random order.

    A group may hold most rows: it is split into ``slots`` by a hash of
    ``order``, each slot is ranked alone, and the counts of the slots before it
    are added. ``df`` is read twice; rows that agree in ``order`` must be equal.
    """
    df = df.withColumn("_slot", F.pmod(F.xxhash64(F.lit(seed), *order), F.lit(slots)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*keys, "_slot").agg(F.count("*").alias("_n"))
    counts = counts.select(*keys, "_slot", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys, "_slot").orderBy(F.xxhash64(F.lit(seed + 1), *order), *order)
    ranked = df.withColumn("_rank", F.row_number().over(inside))
    return (
        ranked.join(counts, [*keys, "_slot"])
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .drop("_slot", "_before")
    )


def summed(df: DataFrame, size: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """An array of ``size`` sums over all rows of ``df``.

    ``add`` adds one batch to a task's array. Tasks send their sums to Spark,
    which adds them up by place, so only ``size`` numbers reach the driver.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(size)
        for batch in batches:
            add(own, batch)
        at = own.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(own[at])], ["place", "value"])

    sums = df.mapInArrow(task, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy().astype(int)] = sums["value"].to_numpy()
    return total
