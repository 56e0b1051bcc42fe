"""Personal data by pattern, and identifiers that only their context gives away.

Fixed expressions find e-mail and network addresses, card and phone numbers.
These seeds teach which words stand before personal data: a graph of contexts
and the values seen in them is scored in turns, and contexts of high confidence
reveal further identifiers that no expression describes, which are then marked
wherever they stand. Only DataFrame functions
are used, so texts never leave the JVM.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellstar.llm.shared import checkpointed, file_based, with_row_key

# Possessive quantifiers and the checks before a match keep the search linear in the text's length.
_LOCAL, _HOST = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
EXPRESSIONS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Not personal in itself: a word with at least five digits, which may be an identifier.
    "token": r"(?<![A-Za-z0-9])(?=(?:[A-Za-z/_-]*+[0-9]){5})[A-Za-z0-9]++(?:[/_-][A-Za-z0-9]++)*+",
}
KINDS = ("email", "ip", "card", "phone")


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit at its end."""
    size = F.length(number)

    def worth(place: Column) -> Column:  # 1 is the last digit
        digit = F.substring(number, size - place + 1, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), size), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    """The check that a match must pass beyond its expression."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255
        )
    if kind == "card":
        number = digits(value)
        return F.when(F.length(number).between(14, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    if kind == "token":
        return F.length(digits(value)) >= 5
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """Every match with the length of the text since the last one and the two words before it."""
    expression = F.lit(EXPRESSIONS[kind])
    gaps, values = F.split(text, EXPRESSIONS[kind]), F.regexp_extract_all(text, expression, F.lit(0))

    def row(x: Column, k: Column) -> Column:
        before = F.lower(F.right(x["gap"], F.lit(60)))
        return F.struct(
            F.lit(kind).alias("kind"),
            k.alias("k"),
            F.length(x["gap"]).cast("long").alias("gap"),
            x["value"].alias("value"),
            F.regexp_replace(F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1), r"\s+", " ").alias("context"),
        )

    pairs = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    needed = text.contains("@") if kind == "email" else text.contains("+") if kind == "phone" else text.rlike("[0-9]")
    return F.when(needed, F.transform(pairs, row))


def find_spans(texts: DataFrame) -> DataFrame:
    """_file, _row, kind, start, end, value, context of all valid matches in ``texts`` (_file, _row, text).

    Places count code points, the end is exclusive. Matches of one kind do not
    overlap; those that fail their check are dropped without another try.
    """
    empty = F.array().cast("array<struct<kind: string, k: int, gap: bigint, value: string, context: string>>")
    found = F.concat(*[F.coalesce(_matches(F.col("text"), kind), empty) for kind in EXPRESSIONS])
    rows = texts.select("_file", "_row", F.explode(found).alias("m")).select("_file", "_row", "m.*")
    rows = rows.where("value IS NOT NULL")
    so_far = Window.partitionBy("_file", "_row", "kind").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    valid = functools.reduce(operator.or_, [(F.col("kind") == k) & is_valid(k, F.col("value")) for k in EXPRESSIONS])
    rows = rows.withColumn("end", end).withColumn("start", end - F.length("value"))
    return rows.where(valid).select("_file", "_row", "kind", "start", "end", "value", "context")


def confident_contexts(
    seen: DataFrame, rounds: int = 3, min_values: int = 5, min_score: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """The contexts in which the known identifiers are nearly all of one kind, and what they reveal.

    The first result has context, kind and score, the second value and kind of the
    unknown identifiers found in such contexts.

    ``seen`` has one row (context, value, kind) per match; kind ``token`` is
    still unknown. A context scores the share of its values of one kind among
    those that speak for or against it. Against it speak known values of other
    kinds, and unknown ones that stand in more contexts without that kind than
    with it; other unknown values say nothing. A context needs ``min_values``
    different known values. Unknown values of confident contexts are known in the
    next of the ``rounds`` passes.
    """
    edges = checkpointed(seen.where("context != ''").select("context", "value", "kind").distinct())
    tokens = edges.where("kind = 'token'").drop("kind")
    spread = tokens.groupBy("value").agg(F.count("*").alias("n_contexts"))
    known = seeds = edges.where("kind != 'token'")
    learned = None
    for _ in range(rounds):
        counts = known.groupBy("context", "kind").agg(F.count("*").alias("n_known"))
        totals = known.groupBy("context").agg(F.countDistinct("value").alias("n_all"))
        counts = checkpointed(counts.join(totals, "context"))
        unknown = tokens if learned is None else tokens.join(learned, "value", "left_anti")
        met = unknown.join(counts.select("context", "kind"), "context")
        near = met.groupBy("value", "kind").agg(F.count("*").alias("n_near")).join(spread, "value")
        met = checkpointed(met.join(near, ["value", "kind"]).withColumn("against", F.expr("n_contexts > 2 * n_near")))
        against = met.where("against").groupBy("context", "kind").agg(F.count("*").alias("n_against"))
        score = F.col("n_known") / (F.col("n_all") + F.coalesce("n_against", F.lit(0)))
        scored = counts.where(F.col("n_known") >= min_values).join(against, ["context", "kind"], "left")
        scored = scored.select("context", "kind", score.alias("score")).where(F.col("score") >= min_score)
        best = F.max(F.struct("score", "kind")).alias("best")
        scored = checkpointed(scored.groupBy("context").agg(best).select("context", "best.kind", "best.score"))
        found = met.where("NOT against").join(scored, ["context", "kind"])
        found = found.groupBy("value").agg(F.max(F.struct("score", "kind")).getField("kind").alias("kind"))
        found = checkpointed(found)
        if found.isEmpty():
            break
        learned = found if learned is None else checkpointed(learned.unionByName(found))
        known = seeds.unionByName(tokens.join(learned, "value").select("context", "value", "kind"))
    return scored, found if learned is None else learned


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in ``docs`` (doc_id, text), one row per row.

    Returns _file, _row, doc_id and ``found``, an array of (start, kind, end,
    value, by_context) in order of start, then e-mail, ip, card, phone. Matches
    of the fixed expressions always stay; identifiers that a context gave away, there or
    elsewhere, have by_context and never overlap them. A null text counts as empty.
    """
    docs = file_based(docs)
    rows = with_row_key(docs, {"doc_id": "doc_id", "text": "text"})
    spans = checkpointed(find_spans(rows.where(F.col("text").rlike("[0-9@]")).select("_file", "_row", "text")))
    # Identifiers apart from what the expressions cover.
    doc = Window.partitionBy("_file", "_row").orderBy("start", "end")
    base = F.col("kind") != "token"
    last_end = F.max(F.when(base, F.col("end"))).over(doc.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_start = F.min(F.when(base, F.col("start"))).over(doc.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    apart = F.coalesce(last_end <= F.col("start"), F.lit(True)) & F.coalesce(next_start >= F.col("end"), F.lit(True))
    spans = checkpointed(spans.withColumn("_apart", apart).where(base | F.col("_apart")).drop("_apart"))
    contexts, values = confident_contexts(spans.select("context", "value", "kind"))
    tokens = spans.where("kind = 'token'").drop("kind")
    tokens = tokens.join(contexts.select("context", F.col("kind").alias("context_kind")), "context", "left")
    tokens = tokens.join(values.select("value", F.col("kind").alias("value_kind")), "value", "left")
    extra = tokens.withColumn("kind", F.coalesce("context_kind", "value_kind")).where("kind IS NOT NULL")
    extra = extra.drop("context_kind", "value_kind").withColumn("by_context", F.lit(True))
    spans = spans.where(base).withColumn("by_context", F.lit(False)).unionByName(extra)
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("place")
    item = F.struct("start", place, "end", "kind", "value", "by_context")
    per_row = spans.groupBy("_file", "_row").agg(F.sort_array(F.collect_list(item)).alias("found"))
    return rows.select("_file", "_row", "doc_id").join(per_row, ["_file", "_row"], "left").withColumn(
        "found", F.coalesce("found", F.array().cast(per_row.schema["found"].dataType))
    )


def span_list(found: Column) -> Column:
    """``kind:start:end`` of an array of spans, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def count_kind(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")
