from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sellstar.llm import mixture


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=12), st.integers(0, 2000))
def test_budget_is_fitted_within_the_counts(table, budget):
    sizes, counts = np.array(list(table)), np.array(list(table.values()))
    taken = mixture.fit_budget(sizes, counts, budget, 1)
    assert (0 <= taken).all() and (taken <= counts).all()
    assert (sizes * taken).sum() <= max(budget, 0)
    if (table.get(1) or 0) >= 60 or budget >= (sizes * counts).sum():
        assert (sizes * taken).sum() == min(budget, (sizes * counts).sum())


def test_subset_sum_is_exact():
    assert mixture.fit_budget(np.array([7, 11, 13]), np.array([2, 2, 2]), 31, 0).tolist() == [1, 1, 1]


@pytest.mark.parametrize("seed", range(8))
def test_few_long_documents_are_chosen_again_until_they_fit(seed):
    sizes, counts = np.array([40_000, 50_001, 60_000]), np.array([1, 1, 1])
    assert mixture.fit_budget(sizes, counts, 100_000, seed).tolist() == [1, 0, 1]


def test_targets_stop_at_twice_a_source(spark):
    rows = [("a", 10), ("b", 100), (None, 100), ("c", 100)]
    found = mixture.source_targets(spark.createDataFrame(rows, "source string, source_size long"), (3, 1, 2), 1.5, 2)
    targets = {r.source: r.target for r in found.collect()}
    # 465 words in all; a (weight 3) stops at 20; b, c and null share 445 by 1, 2 and 3, where null stops at 200, then c.
    assert targets == pytest.approx({"a": 20, "b": 81.66667, "c": 163.33333, None: 200}, rel=1e-5)


def test_mix_meets_targets_and_repeats_exactly(documents, odd):
    rows = [(100 + i, "w " * (1 + i % 17), None, "abc"[i % 3]) for i in range(300)]
    docs = documents([*odd, *rows])
    first = mixture.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert len(first) == len(odd) + 300
    taken, target = {}, {}
    for r in first:
        assert 0 <= r.copies <= 2
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in "ab")
    again = mixture.mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "copies").collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    repeated = mixture.take_mix(docs)
    assert repeated.columns == docs.columns
    assert repeated.count() == sum(r.copies for r in first)


def test_empty_table(documents):
    assert mixture.mix_sources(documents([])).count() == 0
