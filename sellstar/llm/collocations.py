"""Phrases whose words stand together more often than their parts suggest.

First passes count hashed runs of words, as no frequent phrase holds a rare run.
Then every task counts the words that follow each other, up to the next rare
run, in a trie over word numbers whose leaves are hash tables; a table that
grows too large bursts into one table per next word. When a task's trie is full,
whole subtrees leave it as sorted runs. Spark deals the runs by ranges of
phrases, so that each partition holds whole subtrees, sorts them, and one pass
over the sorted runs counts every phrase and all its beginnings. A range never
depends on a single word or pair: phrases after a very frequent word are spread
like all others.
"""

from __future__ import annotations

import string
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellstar.llm.shared import checkpointed, stored

# The end of a piece, as a word of its own with number 0. No word holds one of the marks that end a piece.
END = b"."
ENDS = b".,;:!?\n\x0b\x0c\r"
TO_LOWER = bytes.maketrans(string.ascii_uppercase.encode() + ENDS, string.ascii_lowercase.encode() + END * len(ENDS))
CHUNK = 200_000
# Bytes of text that hold about one word.
WORD_BYTES = 5
# Size of a filter of frequent runs as a power of two: 16 MB, whatever their number. A full filter lets rare runs
# through, which costs time but changes no count.
FILTER_BITS = 27


def word_chunks(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, list[bytes]]]:
    """The words of all texts by lang, in chunks that repeat the last ``overlap`` words of the chunk before.

    Texts wait undivided until they make a chunk, as their words take ten times the space.
    """
    held: dict[str, bytearray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            text, at = text.as_py().translate(TO_LOWER), 0
            waiting = held.setdefault(lang, bytearray())
            while at < len(text):
                # A very long text is taken in parts that end at a blank.
                cut = text.find(b" ", at + WORD_BYTES * CHUNK) + 1 or len(text)
                waiting += text[at:cut]
                at = cut
                if len(waiting) > WORD_BYTES * CHUNK:
                    words = split_words(waiting)
                    if len(words) > 2 * overlap:
                        yield lang, words
                        words = words[-overlap:]
                    waiting[:] = b" ".join(words) + b" "
            waiting += END
    for lang, waiting in held.items():
        yield lang, split_words(waiting) + [END] * overlap


def split_words(text: bytearray) -> list[bytes]:
    return bytes(text).replace(END, b" . ").split()


class WordNumbers(dict):
    """Numbers of the words seen so far, in order, and their hashes."""

    def __init__(self):
        self.hashes = array("Q")
        self[END]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def possible_runs(
    lang: str, ids: np.ndarray, hashes: array, known: list[np.ndarray], longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... ``longest`` words: a 64-bit key of the run from each place on, and whether it may be frequent.

    That takes both parts without the outer words, and a place in ``known``: its
    first filter holds single words and pairs, each other one a word more.
    """

    def holds(run_filter: np.ndarray, keys: np.ndarray) -> np.ndarray:
        place = keys * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - FILTER_BITS)
        return (run_filter[place >> np.uint64(6)] >> (place & np.uint64(63)).astype(np.int64) & 1).astype(bool)

    own = np.array(hashes, np.uint64)[ids]
    keys, possible = own ^ np.uint64(xxhash.xxh64_intdigest(lang)), ids > 0
    if known:
        possible &= holds(known[0], keys)
    yield keys, possible
    for n in range(2, longest + 1):
        keys = keys[:-1] * np.uint64(0x9E3779B97F4A7C15) ^ own[n - 1 :]
        possible = possible[:-1] & possible[1:]
        if n - 2 < len(known):
            possible &= holds(known[n - 2], keys)
        yield keys, possible


def frequent_runs(texts: DataFrame, known: list[np.ndarray], least: int) -> np.ndarray:
    """A bit filter of the runs that occur ``least`` times in ``texts`` (lang, text), one word longer than ``known`` has.

    The first filter, of pairs, holds single words too.
    """
    longest = len(known) + 2
    # Workers read a broadcast straight into arrays; inside the task's own code they would hold the filters twice.
    filters = texts.sparkSession.sparkContext.broadcast(known)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, found, size = WordNumbers(), [], 0

        def counted() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(found) * np.uint64(0xC2B2AE3D27D4EB4F), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        for lang, words in word_chunks(batches, longest - 1):
            runs = list(possible_runs(lang, numbers.of(words), numbers.hashes, filters.value, longest))
            if longest == 2:  # the last word comes again in the next chunk
                found.append(runs[0][0][:-1][runs[0][1][:-1]])
            keys, possible = runs[-1]
            found.append(keys[possible])
            size += len(found[-1])
            if size > 10 * CHUNK:
                yield counted()
                found, size = [], 0
            if len(numbers) > 2 * CHUNK:
                numbers = WordNumbers()
        if found:
            yield counted()

    runs = texts.mapInArrow(task, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    places = runs.select(F.shiftrightunsigned("key", 64 - FILTER_BITS).alias("place"))
    bits = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
    bits, run_filter = bits.toArrow(), np.zeros(1 << (FILTER_BITS - 6), np.int64)
    run_filter[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return run_filter


# A word number inside a window.
NUMBER = np.dtype("<u4")


class Node(dict):
    """An inner node of the trie: the subtree of each next word."""


class PhraseTrie:
    """Counts of windows of up to ``longest`` words. A hash table of over ``burst`` windows becomes a node.

    A window is held as the bytes of its word numbers, a third of the size of a tuple.
    """

    def __init__(self, longest: int, burst: int = 4096):
        self.longest, self.burst = longest, burst
        self.numbers = WordNumbers()
        self.roots: dict[str, Node] = {}
        self.alone: dict[str, np.ndarray] = {}
        self.size = 0

    def add(self, lang: str, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Count the window that begins at each of the first ``ids`` and has the given length.

        Windows of one word are counted by word number; number 0 stands for words in no window (length 0).
        """
        first = ids[: len(lengths)]
        single = np.where(lengths == 1, first, 0)[(lengths < 2) & (first > 0)]
        held = self.alone.get(lang, np.zeros(0, np.int64))
        self.alone[lang] = np.bincount(single, minlength=len(held))
        self.alone[lang][: len(held)] += held
        starts = (lengths > 1).nonzero()[0]
        columns = [np.where(lengths[starts] > k, ids[starts + k], 0) for k in range(self.longest)]
        found = np.stack(columns, axis=1).astype(NUMBER).view(f"V{NUMBER.itemsize * self.longest}")
        root = self.roots.setdefault(lang, Node())
        for window, n in Counter(found.ravel().tolist()).items():
            parent, depth = root, 0
            word = word_at(window, 0)
            table = root.get(word)
            while table.__class__ is Node:
                depth += 1
                word = word_at(window, depth)
                parent, table = table, table.get(word)
            if table is None:
                table = parent[word] = {}
            if window in table:
                table[window] += n
                continue
            table[window] = n
            self.size += 1
            if len(table) > self.burst and depth + 1 < self.longest:
                parent[word] = node = Node()
                for known, m in table.items():
                    node.setdefault(word_at(known, depth + 1), {})[known] = m

    def spill(self, room: int = 0) -> Iterator[tuple[str, list[tuple[bytes, int]]]]:
        """The sorted runs of whole subtrees, the largest first, until at most ``room`` windows are left.

        A phrase is written with a blank after each word, so that all phrases
        with the same beginning are neighbours in byte order.
        """
        words = [word + b" " for word in self.numbers]
        words[0] = b""
        sizes = [(count(tree), lang, first) for lang, root in self.roots.items() for first, tree in root.items()]
        for size, lang, first in sorted(sizes, reverse=True):
            if self.size <= room:
                return
            tree = self.roots[lang].pop(first)
            self.size -= size
            yield lang, sorted((b"".join([words[i] for i in np.frombuffer(window, NUMBER)]), n) for window, n in windows(tree))
        if not room:
            for lang, counts in self.alone.items():
                yield lang, sorted((words[i], int(counts[i])) for i in counts.nonzero()[0])
            self.alone.clear()


def word_at(window: bytes, place: int) -> int:
    return int.from_bytes(window[place * NUMBER.itemsize : (place + 1) * NUMBER.itemsize], "little")


def windows(tree: dict) -> Iterator[tuple[bytes, int]]:
    if tree.__class__ is Node:
        for part in tree.values():
            yield from windows(part)
    else:
        yield from tree.items()


def count(tree: dict) -> int:
    return sum(count(part) for part in tree.values()) if tree.__class__ is Node else len(tree)


def sorted_runs(texts: DataFrame, known: list[np.ndarray], longest: int, room: int) -> DataFrame:
    """lang, phrase, n: how often each window of words occurs, as partial counts of each task.

    A window ends where the filters ``known`` show that it gets rare. A task holds
    at most about ``room`` different windows and as many different words.
    """
    filters = texts.sparkSession.sparkContext.broadcast(known)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie(longest)

        def spilled(left: int) -> Iterator[pa.RecordBatch]:
            rows: list[tuple[str, bytes, int]] = []
            for lang, run in trie.spill(left):
                rows += [(lang, phrase, n) for phrase, n in run]
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "phrase", "n"])
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["lang", "phrase", "n"])

        for lang, words in word_chunks(batches, longest - 1):
            ids = trie.numbers.of(words)
            starts = len(ids) - longest + 1
            lengths = np.zeros(starts, np.int64)
            for _, possible in possible_runs(lang, ids, trie.numbers.hashes, filters.value, longest):
                lengths += possible[:starts]
            trie.add(lang, ids, lengths)
            if len(trie.numbers) > room:
                yield from spilled(0)
                trie = PhraseTrie(longest)
            elif trie.size > room:
                yield from spilled(room // 2)
        yield from spilled(0)

    return texts.mapInArrow(task, "lang string, phrase binary, n long")


def merged_counts(runs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase, words, n of every phrase of up to ``longest`` words that occurs ``least`` times.

    ``phrase`` has a blank after each word, as in the runs. The empty phrase
    counts all words of its language.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.num_rows
            if not rows:
                continue
            parts = pc.split_pattern(batch["phrase"], b" ")
            lengths = pc.list_value_length(parts).to_numpy() - 1
            starts, flat = parts.offsets.to_numpy()[:-1], parts.flatten()
            starts = starts - parts.offsets[0].as_py()
            n, lang, phrase = batch["n"].to_numpy(), batch["lang"], batch["phrase"]
            new = np.ones(rows, bool)
            new[1:] = pc.not_equal(lang[1:], lang[:-1]).to_numpy(zero_copy_only=False)
            size_so_far = np.zeros(rows, np.int64)
            for words in range(longest + 1):
                inside = lengths >= words
                if words:
                    word = flat.take(pa.array(np.where(inside, starts + words - 1, starts)))
                    new[1:] |= pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)
                    new[1:] |= inside[1:] != inside[:-1]
                    size_so_far += np.where(inside, pc.binary_length(word).to_numpy() + 1, 0)
                first = new.nonzero()[0]
                total = np.add.reduceat(n, first)
                # The outer groups may go on in the batches or partitions beside this one.
                keep = total >= least
                keep[[0, -1]] = True
                keep &= inside[first]
                at = first[keep]
                found = [p.as_py()[:size] for p, size in zip(phrase.take(pa.array(at)), size_so_far[at])]
                columns = [lang.take(pa.array(at)), pa.array(found, pa.binary()), pa.array([words] * len(at), pa.int32())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(total[keep])], ["lang", "phrase", "words", "n"])

    ranges = runs.repartitionByRange("lang", "phrase").sortWithinPartitions("lang", "phrase")
    partial = ranges.mapInArrow(task, "lang string, phrase binary, words int, n long")
    return partial.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def count_phrases(docs: DataFrame, longest: int = 4, least: int = 30, room: int = 400_000) -> DataFrame:
    """lang, phrase (words joined by blanks), words, n of all phrases that occur at least ``least`` times in ``docs``.

    Phrases do not cross ``.,;:!?`` or line ends, and differ by more than the case
    of A to Z. Counts are per lang (null: ``und``); a null text has no words. The
    phrase without words counts all words. ``longest`` is 2 at least.
    """
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    known: list[np.ndarray] = []
    for _ in range(2, longest):
        known.append(frequent_runs(texts, known, least))
    runs = stored(sorted_runs(texts, known, longest, room), "runs")
    found = merged_counts(runs, longest, least)
    return found.withColumn("phrase", F.expr("cast(substring(phrase, 1, greatest(length(phrase) - 1, 0)) as string)"))


def mine_collocations(
    docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, contained_percent: int = 80
) -> DataFrame:
    """The ``top`` collocations of each lang: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times is cut in two where the parts, which occur
    ``l`` and ``r`` times, make ``score`` = floor(2,000,000 a / (l + r)) smallest.
    A phrase inside a longer one with at least ``contained_percent`` of its
    occurrences is left out. Ties go to the more frequent phrase, then in byte
    order. A table without words gives no rows.
    """
    counts = checkpointed(count_phrases(docs, longest, least))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    known = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    word = F.split("phrase", " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("head", F.array_join(F.slice(word, F.lit(1), F.col("k")), " "))
    cuts = cuts.withColumn("tail", F.array_join(F.slice(word, F.col("k") + 1, F.col("words") - F.col("k")), " "))
    cuts = cuts.join(known.withColumnsRenamed({"part": "head", "f": "l"}), ["lang", "head"])
    cuts = cuts.join(known.withColumnsRenamed({"part": "tail", "f": "r"}), ["lang", "tail"])
    exact = "cast((cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r) as long)"
    cuts = cuts.withColumn("score", F.expr(exact))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
    inner = inner.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    inner = inner.select("lang", F.array_join(F.slice(word, F.col("at"), F.col("size")), " ").alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    scored = scored.join(inner, ["lang", "phrase"], "left")
    scored = scored.where(f"longer IS NULL OR 100 * longer < {int(contained_percent)} * a")

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
