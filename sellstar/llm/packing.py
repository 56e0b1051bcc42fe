"""Packing token sequences: a configuration linear program over the table of lengths.

A configuration is a set of lengths that fits into one training sequence.
Multiplicative weights price the lengths that are still behind, knapsack
dynamic programming finds the best configuration at those prices, and the
fractional solution is rounded down to whole sequences. What is left is placed
best-fit, also by counts. All of this works on the table of lengths, which has as
many rows as a sequence has tokens; documents only look up their place.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

from sellstar.llm.shared import checkpointed, file_based, rank_in_groups, with_row_key

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 0
# Stands for its own id wherever a text has it; the id follows those of the rank file.
SPECIAL = "<|endoftext|>"


@functools.lru_cache(maxsize=2)
def tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a rank file; loaded once per Python process."""
    ranks = load_tiktoken_bpe(ranks_path)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


@functools.lru_cache(maxsize=2)
def patient_tokenizer(ranks_path: str) -> Tokenizer:
    """The same tokenizer from the JSON file beside the rank file: slower, but without a limit on blanks in a row."""
    return Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")


def token_ids(text: str | None, ranks_path: str) -> np.ndarray:
    """Ids of a whole text and the id that ends it, as little-endian 32-bit numbers."""
    try:
        ids = tokenizer(ranks_path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # its expression gives up on about a million blanks in a row
        ids = patient_tokenizer(ranks_path).encode(text, add_special_tokens=False).ids
    return np.append(ids, END_ID).astype("<u4")


def pieces(docs: DataFrame, ranks_path: str, capacity: int) -> DataFrame:
    """_file, _row, doc_id, piece, start, length, ids_crc32: documents cut only where they exceed ``capacity``.

    The first piece of a long document takes what is left over, all others are full.
    """
    names = ["_file", "_row", "doc_id", "piece", "start", "length", "ids_crc32"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, own = [], []
            for i, text in enumerate(batch["text"]):
                ids = token_ids(text.as_py(), ranks_path)
                end, start, piece = (len(ids) - 1) % capacity + 1, 0, 0
                while start < len(ids):
                    at.append(i)
                    own.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + capacity, piece + 1
            if own:
                rows = batch.select(names[:3]).take(pa.array(at))
                numbers = [pa.array(c, pa.int64()) for c in zip(*own)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *numbers], names)

    texts = with_row_key(docs, {"doc_id": docs["doc_id"].cast("long"), "text": "text"})
    return texts.mapInArrow(task, ", ".join(f"{n} long" for n in names))


def best_configuration(price: np.ndarray, capacity: int) -> dict[int, int]:
    """The lengths, with repeats, of the highest total ``price[length]`` that fit into ``capacity``."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        value = best[room - 1 :: -1][:room] + price[1 : room + 1]
        at = int(value.argmax())
        best[room], last[room] = value[at], at + 1
    found: dict[int, int] = defaultdict(int)
    room = capacity
    while room > 0 and best[room] > 0:
        if price[last[room]] > 0:
            found[int(last[room])] += 1
        room -= int(last[room])
    return dict(found)


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """How to pack ``counts[length]`` pieces: (number of sequences, their lengths), all pieces used.

    Each round of the program covers one length at least, or a 32nd of the table, so their number
    depends on ``capacity``, not on the number of pieces.
    """
    counts = counts.astype(np.int64)
    lengths = np.arange(capacity + 1)
    need, cover = counts.astype(float), np.zeros(capacity + 1)
    solution: dict[tuple[tuple[int, int], ...], float] = defaultdict(float)
    weight, bins = np.ones(capacity + 1), (lengths * counts).sum() / capacity
    while (behind := cover < need * (1 - 1e-12)).any():
        config = best_configuration(np.where(behind, weight * lengths, 0.0), capacity)
        # As much as one round may add, and never more pieces of a length than there are.
        step = min([max(1.0, bins / 32), *((need[x] - cover[x]) / n for x, n in config.items())])
        solution[tuple(sorted(config.items(), reverse=True))] += step
        for x, n in config.items():
            cover[x] += n * step
        done = np.divide(cover, need, out=np.ones_like(cover), where=need > 0)
        weight = np.exp(0.5 * (done.mean() - done))
    plan, left = [], counts.copy()
    for config, amount in sorted(solution.items(), key=lambda x: -x[1]):
        whole = min([int(amount + 1e-6), *(int(left[x]) // n for x, n in config)])
        if whole:
            plan.append((whole, tuple(x for x, n in config for _ in range(n))))
            for x, n in config:
                left[x] -= n * whole
    # The fractions that rounding leaves: less than one sequence for each configuration.
    plan += _best_fit(left, capacity)
    # A few lengths with many pieces each can end in a poor solution. Then best-fit packs them all.
    plain = _best_fit(counts, capacity)
    return plan if sum(n for n, _ in plan) <= 1.01 * sum(n for n, _ in plain) + 1 else plain


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Longest first into the fullest sequence with room; equal sequences are handled as one group."""
    groups: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by free room
    for length in range(capacity, 0, -1):
        many = int(counts[length])
        for room in sorted(r for r in groups if r >= length):
            if not many:
                break
            fits, waiting = room // length, groups.pop(room)
            while waiting and many:
                bins, content = waiting.pop()
                full = min(bins, many // fits)
                if full:
                    groups[room - fits * length].append((full, content + (length,) * fits))
                    many, bins = many - full * fits, bins - full
                if bins and 0 < many < fits:
                    groups[room - many * length].append((1, content + (length,) * many))
                    many, bins = 0, bins - 1
                if bins:
                    waiting.append((bins, content))
            if waiting:
                groups[room].extend(waiting)
        fits = capacity // length
        if many // fits:
            groups[capacity - fits * length].append((many // fits, (length,) * fits))
        if many % fits:
            groups[capacity - many % fits * length].append((1, (length,) * (many % fits)))
    return [g for group in groups.values() for g in group]


def places(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Columns length, first rank, first sequence, offset: where the pieces of a length go, in order of rank."""
    rows, taken, sequence = [], defaultdict(int), 0
    for bins, content in plan:
        offset = 0
        for length in content:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += bins
            offset += length
        sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(docs: DataFrame, ranks_path: str | None = None, capacity: int = 2048, seed: int = 5) -> DataFrame:
    """All pieces of ``docs`` (doc_id, text) with their place in sequences of at most ``capacity`` tokens.

    Returns _file, _row, doc_id, piece, start, length, ids_crc32, sequence_id,
    offset. A null or empty text is one piece with only the end id. Sequences
    have no gaps; pieces of one length are spread in seeded random order.
    ``ranks_path`` defaults to a file of the folder TOKENIZER_DIR.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    cut = checkpointed(pieces(file_based(docs), ranks_path, capacity))
    counts = np.zeros(capacity + 1, np.int64)
    for row in cut.groupBy("length").agg(F.count("*").alias("n")).collect():  # at most ``capacity`` rows
        counts[row["length"]] = row["n"]
    table = docs.sparkSession.sparkContext.broadcast(places(plan_sequences(counts, capacity)))
    names = ["_file", "_row", "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = table.value.T
        begins = np.searchsorted(length, np.arange(capacity + 2))
        for batch in batches:
            own, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy() - 1
            at = np.empty(len(own), np.int64)
            for x in np.unique(own):
                a, b = begins[x], begins[x + 1]
                mine = own == x
                at[mine] = a + np.searchsorted(first[a:b], rank[mine], side="right") - 1
            found = [pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*batch.select(names[:-2]).columns, *found], names)

    ranked = rank_in_groups(cut, ["length"], ["doc_id", "_file", "_row", "piece"], seed)
    return ranked.mapInArrow(look_up, ", ".join(f"{n} long" for n in names))
