from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sellstar.llm import packing


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 300), max_size=20))
def test_plan_uses_every_piece_once_and_few_sequences(table):
    counts = np.zeros(65, np.int64)
    for length, n in table.items():
        counts[length] = n
    used, bins = np.zeros(65, np.int64), 0
    for n, content in packing.plan_sequences(counts, 64):
        assert n > 0 and sum(content) <= 64
        bins += n
        np.add.at(used, list(content), n)
    assert (used == counts).all()
    free: list[int] = []  # room left by plain first-fit, longest first
    for length in sorted(np.repeat(np.arange(65), counts).tolist(), reverse=True):
        at = next((i for i, room in enumerate(free) if room >= length), len(free))
        free[at : at + 1] = [(free[at] if at < len(free) else 64) - length]
    assert bins <= 1.03 * len(free) + 1


def test_the_program_plans_most_sequences(monkeypatch):
    plain, left = packing._best_fit, []
    monkeypatch.setattr(packing, "_best_fit", lambda counts, capacity: left.append(plain(counts, capacity)) or left[-1])
    counts = np.random.default_rng(3).integers(0, 2000, 257)
    counts[0] = 0
    total = sum(n for n, _ in packing.plan_sequences(counts, 256))
    rest, whole = (sum(n for n, _ in plan) for plan in left)
    assert rest < 0.1 * total and total <= 1.01 * whole


def test_best_configuration():
    price = np.zeros(11)
    price[[3, 4]] = [3.1, 4]
    assert packing.best_configuration(price, 10) == {3: 2, 4: 1}


def test_round_trip(documents, odd):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [*odd, (40, " \n" * 10**6 + "x"), *[(50 + i, f"Été {i} <|endoftext|> x  \n" * i) for i in range(30)]]
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.pack(documents(rows), capacity=256).collect():
        pieces[r._file, r._row, r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    expected, found = [], []
    for doc_id, text, *_ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        expected.append((doc_id, [(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]))
    found = [(key[2], sorted(own)) for key, own in pieces.items()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256


def test_empty_table(documents):
    assert packing.pack(documents([])).count() == 0
