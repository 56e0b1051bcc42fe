from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from sellstar.llm import importance

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def plain(docs: dict, target: list, longest: int, buckets: int, min_words: int, percent: int) -> dict:
    """Weight, score and rank of each document, straight from the definition."""

    def features(text):
        words = WORD.findall((text or "").lower())
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = {i: features(text) for i, text in docs.items()}
    s, t = Counter(b for _, own in found.values() for b in own), Counter(b for x in target for b in features(x)[1])
    gain = [
        math.floor(1000 * math.log((t[k] + 1) * (s.total() + buckets) / ((s[k] + 1) * (t.total() + buckets))))
        for k in range(buckets)
    ]
    rows = {}
    for i, (words, own) in found.items():
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in rows if rows[i][0] >= min_words), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][4] = rank
    return {i: tuple(row) for i, row in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_the_definition(documents, longest):
    rng = random.Random(longest)
    lines = [" ".join(rng.choice("Ab cd é f1 g-h, i.".split()) for _ in range(rng.randrange(6))) for _ in range(30)]
    docs = {i: "\n".join(rng.choices(lines, k=rng.randrange(12))) for i in range(200)} | {200: None}
    target = ["ab cd ab\ncd é", None, "i f1"]
    settings = {"longest": longest, "buckets": 50, "min_words": 5, "percent": 30}
    got = importance.resample(documents(docs.items()), documents(enumerate(target)), **settings)
    columns = ("words", "n_features", "weight", "score", "rank")
    assert {r.doc_id: tuple(r[c] for c in columns) for r in got.collect()} == plain(docs, target, **settings)


def test_odd_rows_and_empty_tables(documents, odd):
    docs, nothing = documents(odd), documents([])
    rows = importance.resample(docs, docs, min_words=0, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(odd) + 1))
    assert importance.resample(docs, nothing).count() == len(odd)
    assert importance.resample(nothing, docs).count() == 0
