from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sellstar.llm import collocations


def plain_counts(docs: list, longest: int) -> dict:
    counts = defaultdict(Counter)
    for _, text, lang in docs:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").lower()):
            words = piece.split()
            for n in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
    return counts


def plain(docs: list, longest: int, least: int, top: int) -> set:
    """Collocations straight from the definition."""
    rows = set()
    for lang, f in plain_counts(docs, longest).items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} "]
            if not any(100 * b >= 80 * a for b in around):
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p), f[p[:k]], f[p[k:]]))
        n = sum(c for p, c in f.items() if len(p) == 1)
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            rows.add((lang, rank, p, -a, left, right, n, -score))
    return rows


def made_up_texts(seed: int) -> list:
    rng = random.Random(seed)
    words = ["New", "york", "city", "of", "the", "the", "the", "a\x01", "a", "é", "end.", "so,", "\n", "\t"]
    return [(i, " ".join(rng.choices(words, k=rng.randrange(80))), rng.choice(["en", "fr", None])) for i in range(120)]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_the_definition(documents, seed):
    docs = made_up_texts(seed)
    got = collocations.mine_collocations(documents(docs), longest=4, least=5, top=40)
    assert {tuple(r) for r in got.collect()} == plain(docs, 4, 5, 40)


def test_spilled_and_burst_tries_count_the_same(documents, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 10)
    docs = made_up_texts(3)
    got = collocations.count_phrases(documents(docs), longest=3, least=4, room=20).where("words > 0")
    expected = {(lang, " ".join(p), n) for lang, f in plain_counts(docs, 3).items() for p, n in f.items() if n >= 4}
    assert {(r.lang, r.phrase, r.n) for r in got.collect()} == expected


def test_hash_tables_burst_and_whole_subtrees_are_spilled():
    trie = collocations.PhraseTrie(longest=3, burst=4)
    ids = trie.numbers.of([b"x", b"0", b"x", b"1", b"x", b"2", b"x", b"3", b"x", b"4", b"x", b"5", b"x", b"0", b".", b"."])
    trie.add("en", ids, np.array([3, 1, 3, 1, 3, 1, 3, 1, 3, 1, 3, 0, 2, 0]))
    trie.add("en", ids, np.array([3]))
    assert isinstance(trie.roots["en"][trie.numbers[b"x"]], collocations.Node)
    lang, run = next(trie.spill(room=5))
    assert (lang, run) == ("en", sorted([(b"x 0 x ", 2), (b"x 0 ", 1)] + [(b"x %d x " % k, 1) for k in range(1, 6)]))
    # Single words, and the number of those in no window, come last.
    assert trie.size == 0 and list(trie.spill()) == [("en", [(b"", 2), *[(b"%d " % k, 1) for k in range(5)]])]


def test_waiting_texts_and_windows_take_little_memory():
    """Many languages at once: their words would take over 60 MB, and windows as tuples of numbers 30 MB more."""
    text = b" ".join(b"w%d" % (k % 5000) for k in range(100_000))
    batch = pa.RecordBatch.from_arrays([pa.array([f"l{k}" for k in range(12)]), pa.array([text] * 12)], ["lang", "text"])
    tracemalloc.start()
    try:
        chunks = collocations.word_chunks(iter([batch]), 3)
        _, words = next(chunks)
        assert tracemalloc.get_traced_memory()[1] < 40e6
        assert words[:100_000] == text.split()
        assert sum(len(rest) for _, rest in chunks) == 11 * (100_000 + 4)
        trie = collocations.PhraseTrie(longest=4)
        before = tracemalloc.get_traced_memory()[0]
        ids = np.random.default_rng(1).integers(1000, 90_000, 100_003)
        trie.add("en", ids, np.full(100_000, 4))
        assert (tracemalloc.get_traced_memory()[0] - before) / trie.size < 400
    finally:
        tracemalloc.stop()


def test_chunks_hold_very_long_words_and_blanks(monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK", 2)
    texts = [b"x" * 50, b" " * 90 + b"a b", b"y" * 40 + b" c " + b"z" * 40, b"", b"d e f g h i j k l m n o p q"]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    found = []
    for _, words in collocations.word_chunks(iter([batch]), 3):
        assert len(words) > 3
        found += words[:-3]
    assert found == [word for text in texts for word in [*text.split(), b"."]]


def test_odd_rows_and_an_empty_table(documents, odd):
    rows = collocations.mine_collocations(documents(odd)).collect()
    # The very long text repeats two words; all shorter phrases lie inside these.
    assert [(r.lang, r.phrase, r.a) for r in rows] == [
        ("en", "long words long words", 19999), ("en", "words long words long", 19998)
    ]
    assert collocations.mine_collocations(documents([])).count() == 0
