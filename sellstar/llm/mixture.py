"""Mixing sources to target weights by fitting word budgets exactly.

Each source gets a budget of words. Whole copies of the source are taken first.
What remains is fitted on the table of text sizes: a proportional number of
documents of each size, then bounded-knapsack dynamic programming for the last
words. Only then are documents picked, in seeded random order within each size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellstar.llm.shared import WORD, checkpointed, file_based, rank_in_groups, with_row_key

# The dynamic programme starts once a remaining budget is below this many words.
EXACT_BELOW = 1 << 15
# Bits of memory that it may take to choose anew among documents already taken.
MOST_BITS = 1 << 31


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """source, source_size, target from one row (source, source_size) per source.

    ``weights`` repeat over the sources in code-point order, null last. Together
    the targets are ``share`` times all words; none is above ``most`` times its
    source, and what is cut off goes to the others by weight.
    """
    ordered = checkpointed(
        sizes.repartitionByRange(F.col("source").asc_nulls_last()).sortWithinPartitions(F.col("source").asc_nulls_last())
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    counts = {r["_part"]: r["n"] for r in ordered.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    firsts, total = [], 0
    for part in sorted(counts):
        firsts.append((part, total))
        total += counts[part]
    first = sizes.sparkSession.createDataFrame(firsts, "_part int, _first long")
    place = (F.col("_first") + F.col("_at")) % len(weights)
    weighted = ordered.join(F.broadcast(first), "_part").select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, map(float, weights))), place.cast("int") + 1).alias("weight")
    )
    weighted = checkpointed(weighted)
    cap, level, capped = F.col("source_size") * float(most), 0.0, -1
    while True:
        over = F.col("weight") * level >= cap
        free = F.when(~over, F.col("weight"))
        row = weighted.agg(F.sum("source_size"), F.sum(F.when(over, cap)), F.sum(free), F.count(F.when(over, 1))).first()
        if row[3] == capped or not row[2]:
            break
        capped, level = row[3], (share * row[0] - (row[1] or 0.0)) / row[2]
    return weighted.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each size to take so that their words come as near to ``budget`` from below as found.

    ``sizes`` are distinct and positive, ``counts`` how many documents have each.
    """
    unit = int(np.gcd.reduce(sizes))
    sizes, budget = sizes // unit, int(budget) // unit
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    left = budget - int((sizes * taken).sum())
    order = np.random.default_rng(seed).permutation(len(sizes))
    while left >= EXACT_BELOW:  # one more of each size, until little is left
        before = left
        for i in order:
            if taken[i] < counts[i] and sizes[i] <= left and left >= EXACT_BELOW:
                taken[i] += 1
                left -= int(sizes[i])
        if left == before:
            break
    if left < EXACT_BELOW:
        for i, n in _subset_sum(sizes, counts - taken, left, order):
            taken[i] += n
            left -= n * int(sizes[i])
    # Few long documents may leave a gap: give back more and more of them and choose again.
    pool = EXACT_BELOW
    while left and taken.any():
        pool, trial, free = pool * 2, taken.copy(), left
        for i in order:
            back = min(int(trial[i]), max(0, -((free - pool) // int(sizes[i]))))
            trial[i] -= back
            free += back * int(sizes[i])
        steps = np.ceil(np.log2(np.minimum(counts - trial, free // sizes) + 1)).sum()
        if steps * free > MOST_BITS:
            break
        chosen = _subset_sum(sizes, counts - trial, free, order)
        gap = free - sum(n * int(sizes[i]) for i, n in chosen)
        if gap < left:
            taken, left = trial.copy(), gap
            for i, n in chosen:
                taken[i] += n
        if not trial.any():
            break
    return taken


def _subset_sum(sizes: np.ndarray, spare: np.ndarray, budget: int, order: np.ndarray) -> list[tuple[int, int]]:
    """Bounded knapsack: (index, number) whose sizes add up to the largest reachable sum within ``budget``.

    Sums are bits of one integer. Multiples are split into powers of two, and
    the search ends as soon as the whole budget is reachable.
    """
    reach, full = [1], (1 << (budget + 1)) - 1
    items: list[tuple[int, int]] = []
    for i in order:
        many, step = min(int(spare[i]), budget // int(sizes[i])), 1
        while many > 0 and not reach[-1] >> budget:
            step = min(step, many)
            items.append((int(i), step))
            reach.append((reach[-1] | reach[-1] << (step * int(sizes[i]))) & full)
            many, step = many - step, step * 2
        if reach[-1] >> budget:
            break
    at, chosen = reach[-1].bit_length() - 1, []
    for k in range(len(items), 0, -1):
        if not reach[k - 1] >> at & 1:
            i, n = items[k - 1]
            chosen.append((i, n))
            at -= n * int(sizes[i])
    return chosen


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, seed: int = 17
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns _file, _row, doc_id, source, size, source_size, target, copies: words
    of the text (null: 0), of its source, the source's budget, and 0 to ``most``
    copies. Texts without words are taken as often as their source is taken
    whole. The same rows give the same mix. An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    docs = file_based(docs)
    texts = with_row_key(docs, {"doc_id": docs["doc_id"].cast("long"), "source": "source", "text": "text"})
    # A null source needs a key of its own that joins.
    rows = checkpointed(
        texts.select("_file", "_row", "doc_id", F.col("source").isNull().alias("no_source"),
                     F.coalesce("source", F.lit("")).alias("source_key"), size.alias("size"))
    )
    key = ["no_source", "source_key"]
    lengths = checkpointed(rows.groupBy(*key, "size").agg(F.count("*").alias("n")))
    totals = lengths.groupBy(*key).agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    named = totals.select(F.expr("if(no_source, null, source_key)").alias("source"), "source_size")
    targets = source_targets(named, weights, share, most)
    targets = targets.select(
        F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source_key"),
        "source_size", "target",
    )

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ignore_index=True)
        words, target = int(group["source_size"][0]), float(group["target"][0])
        whole = min(int(target // words), most) if words else 0
        extra, some = np.zeros(len(group), np.int64), (group["size"] > 0).to_numpy()
        if words and whole < most:
            sizes, counts = group["size"].to_numpy()[some], group["n"].to_numpy()[some]
            extra[some] = fit_budget(sizes, counts, round(target - whole * words), seed)
        return group.assign(whole=whole, extra=extra)

    # One row per distinct text size of a source, however many documents have it.
    plans = lengths.join(targets, key).groupBy(*key).applyInPandas(
        plan,
        "no_source boolean, source_key string, size long, n long, source_size long, target double, whole long, extra long",
    )
    ranked = rank_in_groups(rows, [*key, "size"], ["doc_id", "_file", "_row"], seed)
    return ranked.join(plans, [*key, "size"]).select(
        "_file", "_row", "doc_id", F.expr("if(no_source, null, source_key)").alias("source"), "size", "source_size",
        "target", (F.col("whole") + (F.col("_rank") <= F.col("extra")).cast("long")).alias("copies"),
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them; all columns stay."""
    docs = file_based(docs)
    copies = mix_sources(docs, **options).where("copies > 0").select("_file", "_row", "copies")
    keyed = with_row_key(docs, {"_all": F.struct(*[docs[c] for c in docs.columns])})
    taken = keyed.join(copies, ["_file", "_row"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select([F.col("_all").getField(c).alias(c) for c in docs.columns])
