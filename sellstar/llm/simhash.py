"""SimHash near-duplicates through a generalised pigeonhole index.

The 64 bits are divided into parts of correlated bits. Two fingerprints that
differ in at most ``k`` bits must agree up to ``t_i`` bits in some part ``i``
whenever the thresholds ``t_i`` (-1: part not used) add up to ``k - parts + 1``.
Dynamic programming picks the thresholds with the fewest expected candidates, for
each number of parts: few fingerprints need many short parts, with few probes,
and many fingerprints need longer parts.
Buckets of few fingerprints are compared pair by pair. Larger ones, where pairs
would grow with the square, are linked through shared midpoints instead, which
finds exactly the same components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sellstar.llm.components import connected_components
from sellstar.llm.exact_dedup import without_rows
from sellstar.llm.shared import checkpointed, file_based, summed, with_row_key

BITS = 64
# A bucket above this many fingerprints is linked by midpoints, not by pairs.
PAIRED_BUCKET = 64


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Unsigned SimHash of a whole text: a bit is 1 if over half of the shingle hashes have it.

    A-Z are lower-cased. Fewer words than a shingle count as one shingle; a
    null text or one without words gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest, votes, total = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64), 0
    while part := [digest(joined[a:b], seed) for a, b in itertools.islice(spans, 1 << 16)]:
        bits = np.unpackbits(np.array(part, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
        total += len(part)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """_file, _row, doc_id and fp (the fingerprint as a signed long) of every row of ``docs``."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle, seed) for t in batch["text"]), np.uint64, len(batch))
            columns = [batch["_file"], batch["_row"], batch["doc_id"], pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["_file", "_row", "doc_id", "fp"])

    texts = with_row_key(docs, {"doc_id": docs["doc_id"].cast("long"), "text": "text"})
    return texts.mapInArrow(task, "_file long, _row long, doc_id long, fp long")


def bit_sums(fps: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many have both."""

    def add(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        raw = batch["fp"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
        sums[:-1] += (bits.T @ bits).ravel()
        sums[-1] += len(bits)

    sums = summed(fps.select("fp"), BITS * BITS + 1, add)
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def correlated_parts(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, correlated ones together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    related = np.abs((both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        order = sorted(free)
        group = [max(order, key=lambda b: related[b, order].sum())]
        free.discard(group[0])
        while len(group) < (BITS + k) // parts:
            group.append(max(sorted(free), key=lambda b: related[b, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def expected_work(n: int, both: np.ndarray, part: list[int], t: int) -> float:
    """Keys written plus pairs expected to meet if ``part`` may differ in up to ``t`` bits."""
    if t < 0:
        return 0.0
    share = np.diag(both)[part] / max(n, 1)
    chance = np.zeros(t + 1)  # of 0 to t differing bits between two fingerprints
    chance[0] = 1
    for differs in 2 * share * (1 - share):
        chance = chance * (1 - differs) + np.append(0, chance[:-1]) * differs
    return n * sum(1 for _ in itertools.combinations(part, t)) + n * n / 2 * chance.sum()


def allocate_thresholds(cost: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The least cost, and thresholds -1, 0, 1, ... for each part that add up to ``total`` at that cost.

    ``cost[i][t + 1]`` is the cost of threshold ``t`` in part ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in cost:
        step: dict[int, tuple[float, list[int]]] = {}
        for so_far, (spent, chosen) in best.items():
            for t, c in enumerate(row, start=-1):
                if so_far + t not in step or spent + c < step[so_far + t][0]:
                    step[so_far + t] = (spent + c, [*chosen, t])
        best = step
    return best[total]


def choose_probes(n: int, both: np.ndarray, max_bits: int) -> list[int]:
    """The masks of the cheapest index over ``n`` fingerprints, with 1 to ``max_bits + 1`` parts."""
    plans = []
    for parts in range(1, max_bits + 2):
        groups = correlated_parts(n, both, parts)
        cost = [[expected_work(n, both, g, t) for t in range(-1, max_bits + 1)] for g in groups]
        spent, thresholds = allocate_thresholds(cost, max_bits - parts + 1)
        plans.append((spent, probe_masks(groups, thresholds)))
    return min(plans)[1]


def probe_masks(parts: list[list[int]], thresholds: list[int]) -> list[int]:
    """One mask per probe: the bits of a part without those that may differ, as signed longs."""
    masks = [
        sum(1 << b for b in part) & ~sum(1 << b for b in open_bits)
        for part, t in zip(parts, thresholds)
        if t >= 0
        for open_bits in itertools.combinations(part, t)
    ]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_links(fps: DataFrame, max_bits: int = 2, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links a, b between distinct fingerprints ``fps`` (fp) that join all within ``max_bits`` bits.

    Their components are exactly those of all pairs within ``max_bits``; not
    every such pair gets its own link.
    """
    masks = choose_probes(*bit_sums(fps), max_bits)
    probes = F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("probe", "mask")
    keys = fps.select("fp", probes).select("fp", "probe", F.expr("fp & mask").alias("part"))
    sizes = keys.groupBy("probe", "part").agg(F.count("*").alias("size")).where("size > 1")
    members = checkpointed(keys.join(sizes, ["probe", "part"]))
    few = members.where(F.col("size") <= paired_bucket).drop("size")
    pairs = few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), ["probe", "part"])
    close = pairs.where(F.expr(f"a < b AND bit_count(a ^ b) <= {max_bits}")).select("a", "b")
    crowded = members.where(F.col("size") > paired_bucket).select("fp").distinct()
    return close.unionByName(midpoint_links(crowded, max_bits))


def midpoint_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints through values that lie between them.

    Two values within ``max_bits`` bits have a middle within half of that
    (rounded down) of one and the rest of the other. So all that lie around a
    middle are linked to the smallest that is near enough to it. A group holds at
    most as many members as a value has neighbours, however many fingerprints
    there are.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    flips = [sum(1 << b for b in bits) for r in range(far + 1) for bits in itertools.combinations(range(BITS), r)]
    flips = [m - (1 << BITS) if m >> (BITS - 1) else m for m in flips]
    flip = F.explode(F.array(*[F.lit(m).cast("long") for m in flips])).alias("flip")
    around = fps.select("fp", flip).select("fp", F.expr("fp ^ flip").alias("middle"), F.bit_count("flip").alias("bits"))
    first = F.min(F.when(F.col("bits") <= near, F.col("fp"))).over(Window.partitionBy("middle"))
    return around.select(first.alias("a"), F.col("fp").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, seed: int = 42) -> DataFrame:
    """_file, _row, doc_id, fp, component_id, kept of every row of ``docs`` (doc_id, text).

    component_id is the smallest doc_id that links of at most ``max_bits``
    differing bits reach, the row's own included; null ids are passed over and
    a component of nothing else has null. ``kept`` marks one row of each
    component, of the smallest id. Texts without words share fingerprint 0. An
    empty table gives no rows.
    """
    rows = checkpointed(fingerprints(file_based(docs), shingle, seed))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_file", "_row")
    distinct = checkpointed(rows.groupBy("fp").agg(F.min(row).alias("first")))
    roots = connected_components(near_links(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("keeper"))
    kept = (F.col("keeper._file") == F.col("_file")) & (F.col("keeper._row") == F.col("_row"))
    return rows.join(rooted.join(lowest, "root").select("fp", "keeper"), "fp").select(
        "_file", "_row", "doc_id", "fp", F.col("keeper.doc_id").alias("component_id"), kept.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row left of each component, of its smallest id; all columns stay."""
    docs = file_based(docs)
    lost = near_duplicates(docs, shingle, max_bits).where("NOT kept")
    return without_rows(docs, lost.select("_file", "_row"))
