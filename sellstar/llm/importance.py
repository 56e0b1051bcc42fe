"""Draw the documents whose wording is closest to a target collection.

Every document gets an importance weight: how much likelier its hashed words and
word sequences are in the target than in the corpus. Documents are drawn by that
weight plus seeded noise. Lines that many documents share are cut out as
segments first: features of each different line are counted once and multiplied
by its occurrences, and only sequences that cross a line end are counted for
each document.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellstar.llm.shared import checkpointed, file_based, stored, summed, with_row_key

# Words of lower-cased UTF-8: digits, letters, and everything outside ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# A line that makes up at least one in so many lines is frequent; there are never more of them than this.
FREQUENT = 1000


def line_features(line: bytes, longest: int, buckets: int) -> tuple[int, list[int]]:
    """Number of words, and the bucket of every run of up to ``longest`` words of one line."""
    words = WORD.findall(line.lower())
    runs = (b" ".join(words[k : k + n]) for n in range(2, longest + 1) for k in range(len(words) - n + 1))
    return len(words), [zlib.crc32(run) % buckets for part in (words, runs) for run in part]


def crossing_features(text: bytes, longest: int, buckets: int) -> list[int]:
    """The bucket of every run of 2 to ``longest`` words that begins in one line and ends in another."""
    words, line = [], []
    for k, part in enumerate(text.lower().split(b"\n")):
        own = WORD.findall(part)
        words += own
        line += [k] * len(own)
    starts = ((k, k + n) for n in range(2, longest + 1) for k in range(len(words) - n + 1))
    return [zlib.crc32(b" ".join(words[a:b])) % buckets for a, b in starts if line[a] != line[b - 1]]


def _featured(rows: DataFrame, columns: list[str], find: Callable[[bytes], tuple[int, list[int]]]) -> DataFrame:
    """``columns`` of ``rows`` with the number of words and the buckets that ``find`` gives for ``text``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find(text.as_py()) for text in batch["text"]]
            new = [pa.array([n for n, _ in found], pa.int64()), pa.array([b for _, b in found], pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, *new], [*columns, "words", "buckets"])

    rows = rows.select(*columns, F.col("text").cast("binary").alias("text"))
    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(task, f"{types}, words long, buckets array<int>")


def segment_texts(docs: DataFrame, longest: int, buckets: int) -> tuple[DataFrame, DataFrame | None]:
    """Features of the different lines of ``docs`` (_file, _row, text), and of what crosses line ends.

    The first holds ``line`` (two hashes of the text), ``n`` (occurrences),
    words, buckets; the second _file, _row, words, buckets, and is None for single words.
    """
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("n"))
    lines = lines.withColumns(line_key("text"))
    lines = _featured(lines, ["h1", "h2", "n"], lambda line: line_features(line, longest, buckets))
    lines = stored(lines, "lines")
    if longest == 1:
        return lines, None
    crossing = _featured(docs, ["_file", "_row"], lambda text: (0, crossing_features(text, longest, buckets)))
    return lines, stored(crossing, "crossing")


def line_key(line: str) -> dict:
    """Two independent hashes that together name a line."""
    return {"h1": F.xxhash64(line), "h2": F.xxhash64(F.lit(1), line)}


def bucket_counts(lines: DataFrame, crossing: DataFrame | None, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def add(own: np.ndarray, batch: pa.RecordBatch) -> None:
        found = batch["buckets"]
        times = np.repeat(batch["n"].to_numpy(), found.value_lengths().to_numpy())
        own += np.bincount(found.flatten().to_numpy(), times, buckets)

    counts = summed(lines.select("n", "buckets"), buckets, add)
    if crossing is not None:
        counts += summed(crossing.select(F.lit(1).alias("n"), "buckets"), buckets, add)
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, with one more feature in each bucket."""
    size, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = [(t + 1) * (s_all + size) / ((s + 1) * (t_all + size)) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _summed_gains(rows: DataFrame, columns: list[str], gains: np.ndarray) -> DataFrame:
    """``columns`` of ``rows``, words, features (their number) and gain (their sum)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["buckets"].value_lengths().to_numpy().astype(np.int64)
            so_far = np.concatenate([[0], np.cumsum(gains[batch["buckets"].flatten().to_numpy()])])
            ends = np.cumsum(sizes)
            new = [batch["words"], pa.array(sizes), pa.array(so_far[ends] - so_far[ends - sizes])]
            yield pa.RecordBatch.from_arrays([*batch.select(columns).columns, *new], [*columns, "words", "features", "gain"])

    rows = rows.select(*columns, "words", "buckets")
    types = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in columns)
    return rows.mapInArrow(task, f"{types}, words long, features long, gain long")


def document_weights(docs: DataFrame, lines: DataFrame, crossing: DataFrame | None, gains: np.ndarray) -> DataFrame:
    """_file, _row, words, features, weight: the floored mean gain of each document's features (0 without any).

    Sums of the different lines are joined to the documents that hold them.
    Frequent lines are broadcast, so no task gets all documents with one line.
    """
    total = lines.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_frequent = F.col("n") * FREQUENT >= total
    frequent = _summed_gains(lines.where(is_frequent), ["h1", "h2"], gains)
    others = _summed_gains(lines.where(~is_frequent), ["h1", "h2"], gains)
    held = docs.select("_file", "_row", F.explode(F.split("text", "\n")).alias("line")).withColumns(line_key("line"))
    held = held.drop("line")
    parts = held.join(F.broadcast(frequent), ["h1", "h2"]).unionByName(
        held.join(F.broadcast(frequent.select("h1", "h2")), ["h1", "h2"], "left_anti").join(others, ["h1", "h2"])
    )
    parts = parts.drop("h1", "h2")
    if crossing is not None:
        parts = parts.unionByName(_summed_gains(crossing, ["_file", "_row"], gains))
    sums = parts.groupBy("_file", "_row").agg(*[F.sum(c).alias(c) for c in ("words", "features", "gain")])
    weight = F.expr("CASE WHEN features = 0 THEN 0 ELSE (gain - pmod(gain, features)) div features END")
    return sums.select("_file", "_row", "words", "features", weight.alias("weight"))


def draw_best(scored: DataFrame, draws: int) -> DataFrame:
    """_file, _row, rank of the ``draws`` rows with the highest ``score``, ties to the smaller doc_id.

    Scores are whole numbers from a range that does not depend on the number of
    documents, so the documents of each score are counted and ranked apart.
    """
    counts = scored.groupBy("score").count().orderBy(F.desc("score")).collect()
    before, offsets = 0, []
    for score, n in counts:
        if before < draws:
            offsets.append((score, before))
        before += n
    offsets = scored.sparkSession.createDataFrame(offsets, "score long, before long")
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"), "_file", "_row")
    ranked = scored.join(F.broadcast(offsets), "score").withColumn("rank", F.row_number().over(order) + F.col("before"))
    return ranked.where(F.col("rank") <= draws).select("_file", "_row", "rank")


def resample(
    docs: DataFrame,
    target: DataFrame,
    longest: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    percent: int = 10,
    seed: int = 2024,
) -> DataFrame:
    """Every document with its importance weight, its score and, if drawn, its rank.

    ``docs`` (doc_id, text) is the corpus, ``target`` (text) shows what is
    wanted. Of the documents with ``min_words`` words, ``percent`` % are drawn;
    the noise depends on ``seed`` and doc_id only, so reruns agree. Returns
    _file, _row, doc_id, words, n_features, weight, score, rank. A null text has no words; an empty
    target or corpus counts as one feature in each bucket.
    """
    docs = file_based(docs)
    rows = with_row_key(docs, {"doc_id": "doc_id", "text": F.coalesce(docs["text"], F.lit(""))})
    wanted = target.select(F.coalesce("text", F.lit("")).alias("text"), F.lit(0).alias("_file"))
    wanted = wanted.withColumn("_row", F.monotonically_increasing_id())
    lines, crossing = segment_texts(rows, longest, buckets)
    gains = bucket_gains(
        bucket_counts(lines, crossing, buckets), bucket_counts(*segment_texts(wanted, longest, buckets), buckets)
    )
    weights = document_weights(rows, lines, crossing, gains)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.ln(-F.ln(chance)))
    scored = weights.join(rows.drop("text"), ["_file", "_row"]).withColumn("score", F.col("weight") + noise)
    scored = checkpointed(scored.withColumnRenamed("features", "n_features"))
    able = scored.where(F.col("words") >= min_words)
    drawn = draw_best(able, able.count() * percent // 100)
    return scored.join(drawn, ["_file", "_row"], "left")
