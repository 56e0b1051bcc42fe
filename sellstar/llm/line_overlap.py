"""Line deduplication between pairs of overlapping documents.

Runs of lines with enough words are hashed; a run that several documents hold is
rare enough to tell that they overlap. Every later document is aligned with the
first holder of each of its runs by patience diff, and the lines of common
blocks are deleted from the later one, as are common blocks in another order or
number. As runs lead to their first holder only, the number of pairs grows with
the text, also for thousands of copies.
"""

from __future__ import annotations

import bisect
import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellstar.llm.shared import checkpointed, file_based, stored, with_row_key


def line_hashes(text: str) -> tuple[list[int], list[int]]:
    """Signed 64-bit hash of each line without blanks around it, and its number of words."""
    lines = text.encode("utf-8", "replace").split(b"\n")
    hashed = np.array([xxhash.xxh64_intdigest(line.strip()) for line in lines], np.uint64).view(np.int64)
    return hashed.tolist(), [len(line.split()) for line in lines]


def runs(hashes: list[int], words: list[int], min_words: int) -> list[int]:
    """Hash of the shortest run of at least ``min_words`` words from each line with words on, and up to each.

    Every line of a longer run lies in one of these runs that is part of it.
    """
    raw, bounds, end, total = np.array(hashes, np.int64), set(), 0, 0
    for start, own in enumerate(words):
        while end < len(words) and total < min_words:
            total += words[end]
            end += 1
        if total < min_words:
            break
        if own:
            bounds.add((start, end))
        total -= own
    start = total = 0
    for end, own in enumerate(words, 1):
        total += own
        while total - words[start] >= min_words:
            total -= words[start]
            start += 1
        if own and total >= min_words:
            bounds.add((start, end))
    found = [xxhash.xxh64_intdigest(raw[start:end].tobytes()) for start, end in bounds]
    return np.unique(np.array(found, np.uint64).view(np.int64)).tolist()


def patience_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Aligned common blocks (start in ``a``, start in ``b``, lines) of two lists, in order.

    Lines that both sides have exactly once anchor the alignment: the longest
    sequence of them in the same order is matched, then the gaps between.
    """
    matched: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {x: j for j, x in enumerate(b[b0:b1], b0) if in_b[x] == 1}
        unique = [(i, place[x]) for i, x in enumerate(a[a0:a1], a0) if in_a[x] == 1 and x in place]
        # Longest rising sequence of places in b: one pile per length, each card knows the one before it.
        tops: list[int] = []
        cards: list[int] = []
        back: list[int] = []
        for k, (_, j) in enumerate(unique):
            pile = bisect.bisect_left(tops, j)
            back.append(cards[pile - 1] if pile else -1)
            tops[pile : pile + 1] = [j]
            cards[pile : pile + 1] = [k]
        k, last = cards[-1] if cards else -1, (a1, b1)
        while k >= 0:
            i, j = unique[k]
            matched.append((i, j))
            todo.append((i + 1, last[0], j + 1, last[1]))
            last, k = (i, j), back[k]
        if cards:
            todo.append((a0, last[0], b0, last[1]))
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(matched):
        if blocks and (i, j) == (blocks[-1][0] + blocks[-1][2], blocks[-1][1] + blocks[-1][2]):
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def common_tails(a: list[int | None], b: list[int]) -> list[int]:
    """For each line of ``b``, how many lines up to it also stand in a row somewhere in ``a``.

    A suffix automaton of ``a`` reads ``b``, so the time grows with the number of
    lines, however often they repeat.
    """
    steps: list[dict[int | None, int]] = [{}]
    sizes, links, last = [0], [-1], 0
    for x in a:
        state, new = last, len(sizes)
        steps.append({})
        sizes.append(sizes[last] + 1)
        links.append(0)
        while state >= 0 and x not in steps[state]:
            steps[state][x] = new
            state = links[state]
        if state >= 0:
            known = steps[state][x]
            if sizes[known] > sizes[state] + 1:
                copy, size = len(sizes), sizes[state] + 1
                steps.append(dict(steps[known]))
                sizes.append(size)
                links.append(links[known])
                while state >= 0 and steps[state].get(x) == known:
                    steps[state][x] = copy
                    state = links[state]
                links[known] = known = copy
            links[new] = known
        last = new
    tails, state, size = [], 0, 0
    for x in b:
        while state and x not in steps[state]:
            state = links[state]
            size = sizes[state]
        if x in steps[state]:
            state, size = steps[state][x], size + 1
        tails.append(size)
    return tails


def shared_blocks(old: list[int], new: list[int], words: list[int], min_words: int) -> list[tuple[int, int]]:
    """Line ranges (first, last) of ``new`` that hold every run of at least ``min_words`` words that ``old`` has too.

    ``words`` belongs to ``new``. The alignment finds the blocks in the same
    order on both sides; moved and repeated ones are looked up in all of ``old``.
    """
    blocks = [(j, j + n - 1) for _, j, n in patience_blocks(old, new) if sum(words[j : j + n]) >= min_words]
    left = [own > 0 for own in words]
    for first, last in blocks:
        left[first : last + 1] = [False] * (last + 1 - first)
    # Only stretches of known lines can hold more; mostly there are none.
    known, wanted, start = set(old), set(), 0
    for end in range(len(new) + 1):
        if end == len(new) or new[end] not in known:
            if sum(words[start:end]) >= min_words and any(left[start:end]):
                wanted.update(new[start:end])
            start = end + 1
    if not wanted:
        return blocks
    marked = [x if x in wanted else None for x in old]
    tails = common_tails([x for x, before in zip(marked, [0, *marked]) if x is not None or before is not None], new)
    so_far, at = [0, *itertools.accumulate(words)], 0
    while at < len(new):
        found, end = None, at
        while left[at] and end < len(new) and end - tails[end] < at:
            first = end - tails[end] + 1
            if so_far[end + 1] - so_far[first] >= min_words:
                found = (first, end)
            end += 1
        if found:
            blocks.append(found)
        at = found[1] + 1 if found else at + 1
    return blocks


def overlap_blocks(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """_file, _row, blocks: the line ranges (first, last) that each later document shares with an earlier one.

    Documents are in order of doc_id (null first), repeated ids in order of
    storage. Only blocks of at least ``min_words`` words count.
    """

    def hash_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_hashes(t.as_py() or "") for t in batch["text"]]
            columns = [
                *batch.select(["_file", "_row", "doc_id"]).columns,
                pa.array([h for h, _ in found], pa.list_(pa.int64())),
                pa.array([w for _, w in found], pa.list_(pa.int32())),
                pa.array([runs(h, w, min_words) for h, w in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["_file", "_row", "doc_id", "hashes", "words", "runs"])

    texts = with_row_key(docs, {"doc_id": docs["doc_id"].cast("long"), "text": "text"})
    schema = "_file long, _row long, doc_id long, hashes array<long>, words array<int>, runs array<long>"
    rows = checkpointed(texts.mapInArrow(hash_task, schema).where("size(runs) > 0"))
    me = F.struct("doc_id", "_file", "_row")
    held = rows.select(me.alias("later"), F.explode("runs").alias("run"))
    first = held.groupBy("run").agg(F.min("later").alias("earlier"), F.count("*").alias("n")).where("n > 1").drop("n")
    pairs = held.join(first, "run").where("earlier < later").select("later", "earlier").distinct()
    side = rows.select(me.alias("key"), "hashes", "words")
    both = pairs.join(side.withColumnsRenamed({"key": "earlier", "hashes": "old"}).drop("words"), "earlier")
    both = both.join(side.withColumnRenamed("key", "later"), "later").select("later._file", "later._row", "old", "hashes", "words")

    def align_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, firsts, lasts = [], [], []
            for k, (old, new, words) in enumerate(zip(batch["old"], batch["hashes"], batch["words"])):
                words = words.as_py()
                for first, last in shared_blocks(old.as_py(), new.as_py(), words, min_words):
                    at.append(k)
                    firsts.append(first)
                    lasts.append(last)
            if at:
                rows = batch.select(["_file", "_row"]).take(pa.array(at))
                spans = [pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *spans], ["_file", "_row", "first", "last"])

    spans = both.mapInArrow(align_task, "_file long, _row long, first int, last int")
    return spans.groupBy("_file", "_row").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("blocks"))


def delete_overlaps(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the line blocks that an earlier document has.

    Returns _file, _row, doc_id, text, n_lines, n_deleted, blocks. A null text
    counts as empty; a document of which nothing is left has an empty text.
    """
    docs = file_based(docs)
    found = stored(overlap_blocks(docs, min_words), "blocks")
    rows = with_row_key(docs, {"doc_id": "doc_id", "text": F.coalesce(docs["text"], F.lit(""))})
    rows = rows.join(found, ["_file", "_row"], "left").withColumn("lines", F.split("text", "\n"))
    kept = F.filter("lines", lambda _, i: ~F.exists("blocks", lambda b: i.between(b["first"], b["last"])))
    rows = rows.withColumn("kept", F.when(F.col("blocks").isNull(), F.col("lines")).otherwise(kept))
    return rows.select(
        "_file", "_row", "doc_id", F.array_join("kept", "\n").alias("text"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_deleted"), "blocks",
    )
