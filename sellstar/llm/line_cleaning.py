"""Line-first cleaning: drop bad lines, then documents that lose too much of their text.

Page furniture is learned, in any language: it is what many different pages of
one source repeat. Only DataFrame functions are used, so texts never leave the JVM.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellstar.llm.shared import WORD, checkpointed, stored

# White space between words, and symbols that markup and broken encodings leave behind.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

# Any mark that can end a sentence or clause, in every script, but no comma, quote or bullet.
# Thai, Lao and Khmer part sentences by blanks.
SENTENCE_MARK = r"""[\p{Po}&&[^,،、'"&*/%#@\\·•]]|[\p{IsThai}\p{IsLao}\p{IsKhmer}]"""
# Furniture comes in lines of at most so many words.
FURNITURE_WORDS = 20


def line_key(line: Column) -> Column:
    """Hash of a line without the blanks around it."""
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def learn_furniture(docs: DataFrame, min_pages: int = 10, min_share: float = 0.01) -> DataFrame:
    """Keys of the short lines that recur across the pages of each source: source, furniture (array).

    A line is furniture if at least ``min_pages`` pages of its source have it, and
    ``min_share`` of them. Pages with the same longest line are copies of one
    text and count once, so a text is no furniture for being copied. Documents
    without a source form a source of their own.
    """
    lines = F.split(F.coalesce(docs["text"], F.lit("")), "\n")
    longest = F.array_max(F.transform(lines, lambda x: F.struct(F.length(x).alias("size"), line_key(x).alias("key"))))
    short = F.filter(lines, lambda x: F.regexp_count(x, F.lit(WORD)).between(1, FURNITURE_WORDS))
    # The key null stands for the page itself, so one pass also counts the pages.
    keys = F.concat(F.array(F.lit(None).cast("long")), F.array_distinct(F.transform(short, line_key)))
    seen = docs.select(docs["source"], longest["key"].alias("page"), F.explode(keys).alias("line")).distinct()
    counts = seen.groupBy("source", "line").agg(F.count("*").alias("n"))
    counts = checkpointed(counts.where(F.col("line").isNull() | (F.col("n") >= min_pages)))
    pages = counts.where("line IS NULL").select(F.col("source").alias("of"), F.col("n").alias("n_pages"))
    shared = counts.where("line IS NOT NULL").join(pages, F.col("source").eqNullSafe(F.col("of")))
    shared = shared.where(F.col("n") >= min_share * F.col("n_pages"))
    return shared.groupBy("source").agg(F.collect_list("line").alias("furniture"))


def line_failures(line: Column, words: Column, furniture: Column) -> dict[str, Column]:
    """Each rule's verdict on one line with so many words: true if the line fails it."""
    return {
        "no_words": words == 0,
        # Menus and tables: at least one separator to three words.
        "navigation": F.regexp_count(line, F.lit(r"(?:^|\s)[|>»›·•/](?=\s|$)")) * 3 >= words,
        "symbols": F.regexp_count(line, F.lit(SYMBOLS + "+")) * 5 > words * 2,
        # A long line without any end of a sentence, or with one shout after the other.
        "punctuation": (words >= 20)
        & (~line.rlike(SENTENCE_MARK) | (F.regexp_count(line, F.lit(r"!(?=\s|$)")) * 2 > words)),
        "boilerplate": (words <= FURNITURE_WORDS)
        & F.coalesce(F.array_contains(furniture, line_key(line)), F.lit(False)),
    }


def text_measures(text: Column) -> dict[str, Column]:
    """Plain counts of a non-null text: words, their characters, symbols, repeated lines."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, BLANKS, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        "n_repeat_words": repeated_words(text),
    }


def repeated_words(text: Column, window: int = 3) -> Column:
    """Words that lie in a run of ``window`` words which the text has more than once.

    The 64-bit hashes of all runs are sorted with their places, so equal runs
    become neighbours: the cost grows with the length times its logarithm.
    ``transform(array(x), v -> ...)[0]`` computes ``x`` once and names it.
    """

    def named(value: Column, body) -> Column:
        return F.transform(F.array(value), body).getItem(0)

    def places(words: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(words) - window),
            lambda i: F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(window)]).alias("run"), i.alias("at")),
        )
        met = named(
            F.sort_array(runs),
            lambda s: F.transform(
                s,
                lambda x, k: F.when(
                    (x["run"] == F.get(s, k - 1)["run"]) | (x["run"] == F.get(s, k + 1)["run"]), x["at"]
                ),
            ),
        )
        return F.array_sort(F.filter(met, lambda at: at.isNotNull()))

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            starts,
            none,
            lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(window), at - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return named(words, lambda w: F.when(F.size(w) < window, F.lit(0).cast("long")).otherwise(covered(places(w))))


def clean_lines(text: Column, furniture: Column) -> Column:
    """The lines of a non-null text that pass every rule, joined again."""

    def passes(line: Column) -> Column:
        counted = F.array(F.regexp_count(line, F.lit(WORD)))  # once for all rules
        return F.exists(
            counted, lambda words: ~functools.reduce(operator.or_, line_failures(line, words, furniture).values())
        )

    return F.array_join(F.filter(F.split(text, "\n"), passes), "\n")


def clean_documents(
    docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_lost: float = 0.5
) -> DataFrame:
    """``docs`` (doc_id, text, source) judged line by line, then as a whole; one row per row.

    Returns doc_id, the counts of ``text_measures``, base_failed (fewer than
    ``min_words`` words, or more than ``max_repeated`` of them repeated),
    clean_text, n_clean_words, kept (not base_failed, and the failed lines hold at
    most ``max_lost`` of the words). A null text counts as empty and fails.
    """
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    learned = stored(learn_furniture(docs), "furniture").withColumnRenamed("source", "of")
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(docs["doc_id"], docs["source"], text.alias("text"))
    rows = rows.join(learned, F.col("source").eqNullSafe(F.col("of")), "left")
    measures = [measure.alias(name) for name, measure in text_measures(F.col("text")).items()]
    rows = rows.select("doc_id", clean_lines(F.col("text"), F.col("furniture")).alias("clean_text"), *measures)
    base = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rows = rows.withColumn("base_failed", base)
    rows = rows.withColumn("n_clean_words", F.regexp_count("clean_text", F.lit(WORD)).cast("long"))
    enough = F.col("n_clean_words") >= (1 - max_lost) * F.col("n_words")
    return rows.withColumn("kept", ~F.col("base_failed") & enough)
