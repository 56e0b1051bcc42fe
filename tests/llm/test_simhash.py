from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from sellstar.llm import simhash
from sellstar.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values: list[int], max_bits: int) -> dict[int, int]:
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= max_bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def signed(v: int) -> int:
    return v - (1 << 64) if v >> 63 else v


@pytest.mark.parametrize("text", ["", "One", "One TWO", "Ä É one two", "a b c d e f a b c d", "x\ty\nz  w"])
def test_fingerprint_of_short_texts(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("paired_bucket", [0, 64])
def test_links_join_exactly_what_all_pairs_join(spark, max_bits, paired_bucket):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(12)}
    for v in list(values):  # chains and clusters around each value
        for _ in range(5):
            for _ in range(rng.randint(1, 3)):
                v ^= 1 << rng.randrange(64)
            values.add(v)
    fps = spark.createDataFrame([(signed(v),) for v in values], "fp long")
    links = simhash.near_links(fps, max_bits, paired_bucket=paired_bucket)
    found = {r.node: r.root for r in connected_components(links).collect()}
    expected = plain_components(sorted(values), max_bits)
    groups = {}
    for v in values:
        groups.setdefault(expected[v], set()).add(signed(v))
    assert all(len({found.get(v, v) for v in group}) == 1 for group in groups.values())
    assert len({found.get(signed(v), signed(v)) for v in values}) == len(groups)


def test_thresholds_add_up_at_least_cost():
    cost = [[0, 5, 9], [0, 1, 2], [0, 7, 8]]
    assert simhash.allocate_thresholds(cost, -1) == (2, [-1, 1, -1])


def test_the_index_gets_longer_keys_with_more_fingerprints():
    def key_bits(n: int) -> int:
        both = np.full((64, 64), n / 4)
        np.fill_diagonal(both, n / 2)
        return min(mask.bit_count() for mask in (m % (1 << 64) for m in simhash.choose_probes(n, both, 2)))

    assert key_bits(10**5) == 21
    assert key_bits(10**9) >= 31
    # Every pair within two bits still meets under some mask.
    for n in (10**5, 10**9, 10**12):
        both = np.full((64, 64), n / 4)
        np.fill_diagonal(both, n / 2)
        masks = [m % (1 << 64) for m in simhash.choose_probes(n, both, 2)]
        pairs = itertools.combinations(range(64), 2)
        assert all(any(not mask & (1 << a | 1 << b) for mask in masks) for a, b in pairs)


def test_near_copies_of_a_long_text_share_a_component(documents, odd):
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    near = [*words[:1500], "changed", *words[1501:]]
    assert (simhash.fingerprint(" ".join(words)) ^ simhash.fingerprint(" ".join(near))).bit_count() <= 2
    docs = documents([*odd, (20, " ".join(words)), (21, " ".join(near)), (22, " ".join(words))])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(odd) + 3
    assert {r.component_id for r in found if r.doc_id in (20, 21, 22)} == {20}
    assert {r.component_id for r in found if r.fp == 0} == {2}
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {20, 21, 22} & {r.doc_id for r in left.collect()} == {20}
    # Repeated rows, repeated ids and missing ids leave one row for each component too.
    texts = [r.text or "" for r in left.collect()]
    assert len(texts) == len(set(map(plain_fingerprint, texts))) == sum(r.kept for r in found)


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
