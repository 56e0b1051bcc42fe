"""Exact deduplication with streaming state that never expires.

A stream of digests feeds a keyed aggregation whose state lives on disk
(RocksDB): for each digest the document to keep, where its text is stored, and
the number of copies. Later runs can go on from the same state. Every hit is
then checked byte by byte against the text that the state points to, so two
texts that share a digest are never taken for copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.shared import checkpointed, file_based, stored, with_marks, with_row_key, work_folder

# State on disk; each task closes its store when it has committed, so a run holds no more than its
# running tasks need.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

# A group's kept text is repeated once for so many copies when they are compared with it.
COPIES_TOGETHER = 100


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_state(spark: SparkSession, inbox: str, state: str, groups: str) -> None:
    """Take all new files of ``inbox`` into the keyed state and write the groups that changed.

    ``inbox`` holds Parquet files of digest, doc_id, _file and _row. ``state``
    keeps the stream's progress and the keyed state; a stopped run goes on where
    it ended. A repeated batch overwrites its own folder under ``groups``.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        arrivals = spark.readStream.schema("digest string, doc_id long, _file long, _row long").parquet(inbox)
        kept = F.max(F.struct("doc_id", "_file", "_row")).alias("keeper")
        totals = arrivals.groupBy("digest").agg(kept, F.count("*").alias("group_size"))
        stream = (
            totals.writeStream.outputMode("update")
            .option("checkpointLocation", state)
            .trigger(availableNow=True)
            .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{groups}/batch={n}"))
            .start()
        )
        stream.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def latest_groups(spark: SparkSession, groups: str) -> DataFrame:
    """digest, keeper, group_size after the last batch; counts only grow, so the largest is the latest."""
    schema = "digest string, keeper struct<doc_id: long, _file: long, _row: long>, group_size long, batch int"
    changes = spark.read.schema(schema).parquet(groups)
    last = changes.groupBy("digest").agg(F.max(F.struct("group_size", "keeper")).alias("_last"))
    return last.select("digest", "_last.keeper", "_last.group_size")


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which copy of its text stays.

    Returns _file, _row, doc_id, digest, keep_id, group_size, kept. A null text
    counts as empty. The largest doc_id of a group stays (null is smallest);
    among repeated rows of that id, one stays. An empty table gives no rows.
    """
    docs = file_based(docs)
    spark = docs.sparkSession
    texts = with_row_key(docs, {"doc_id": docs["doc_id"].cast("long"), "text": F.coalesce(docs["text"], F.lit(""))})
    texts = texts.withColumn("digest", digest(F.col("text")))
    work = work_folder(spark, "exact")
    texts.select("digest", "doc_id", "_file", "_row").write.parquet(f"{work}/inbox")
    light = spark.read.parquet(f"{work}/inbox")
    if light.isEmpty():
        return _verdicts(light.withColumns({"keeper": F.struct("doc_id", "_file", "_row"), "group_size": F.lit(1).cast("long")}))
    update_state(spark, f"{work}/inbox", f"{work}/state", f"{work}/groups")
    latest_groups(spark, f"{work}/groups").write.parquet(f"{work}/latest")
    groups = spark.read.parquet(f"{work}/latest")

    # Full texts of all hits against the text at the stored place. The places of the hits are known first, so other
    # texts never leave the task that reads them, and a large group is split, with its kept text beside each part.
    hits = light.select("digest", "_file", "_row").join(groups.where("group_size > 1"), "digest")
    part = F.pmod(F.xxhash64("_file", "_row"), F.floor(F.col("group_size") / COPIES_TOGETHER) + 1).cast("int")
    hits = stored(hits.withColumn("part", part), "hits")
    repeated = with_marks(texts.select("_file", "_row", "text"), hits).where("_marked").drop("_marked")
    hits = stored(repeated.join(hits, ["_file", "_row"]), "texts")
    is_keeper = (F.col("keeper._file") == F.col("_file")) & (F.col("keeper._row") == F.col("_row"))
    parts = F.explode(F.sequence(F.lit(0), F.floor(F.col("group_size") / COPIES_TOGETHER).cast("int"))).alias("part")
    originals = hits.where(is_keeper).select("digest", F.col("text").alias("_kept_text"), parts)
    clashes = hits.join(originals, ["digest", "part"]).where(F.col("text") != F.col("_kept_text")).select("digest").distinct()
    clashes = checkpointed(clashes)
    if clashes.isEmpty():
        return _verdicts(light.join(groups, "digest"))
    exact = texts.join(clashes, "digest", "left_semi")
    per_text = exact.groupBy("digest", "text").agg(
        F.max(F.struct("doc_id", "_file", "_row")).alias("keeper"), F.count("*").alias("group_size")
    )
    apart = exact.join(per_text, ["digest", "text"]).drop("text")
    return _verdicts(light.join(clashes, "digest", "left_anti").join(groups, "digest").unionByName(apart))


def _verdicts(rows: DataFrame) -> DataFrame:
    same = (F.col("keeper._file") == F.col("_file")) & (F.col("keeper._row") == F.col("_row"))
    return rows.select(
        "_file", "_row", "doc_id", "digest", F.col("keeper.doc_id").alias("keep_id"), "group_size", same.alias("kept")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each group of equal texts; all columns stay."""
    docs = file_based(docs)
    lost = exact_duplicates(docs).where(~F.col("kept")).select("_file", "_row")
    return without_rows(docs, lost)


def without_rows(docs: DataFrame, lost: DataFrame) -> DataFrame:
    """``docs`` without the rows whose _file and _row ``lost`` names. The rows that stay are not shuffled."""
    keyed = with_row_key(docs, {"_all": F.struct(*[docs[c] for c in docs.columns])})
    left = with_marks(keyed, lost).where("NOT _marked")
    return left.select([F.col("_all").getField(c).alias(c) for c in docs.columns])
