from __future__ import annotations

import random

import pytest

import corpus_pipeline

SOURCES = ("a", "b")


def made_up_text(rng: random.Random, words: int) -> list[str]:
    """Invented sentences from a small vocabulary."""
    vocabulary = "the old harbour was quiet when ships came back from north with salt timber and stories of long winters".split()
    return rng.choices(vocabulary, k=words)


@pytest.fixture
def folder(documents, tmp_path):
    """A folder with the table ``documents`` made of the given rows."""

    def make(rows) -> str:
        documents(rows).write.parquet(str(tmp_path / "tables" / "documents.parquet"))
        return str(tmp_path / "tables")

    return make


def test_every_stage_does_its_work_and_keeps_clean_documents(spark, folder, odd):
    rng = random.Random(4)
    texts = {i: made_up_text(rng, 400) for i in range(100, 140)}
    clean = [(i, " ".join(words), "en", SOURCES[i % 2]) for i, words in texts.items()]
    exact = [(200 + i, text, "en", "b") for i, (_, text, *_) in enumerate(clean[:10])]
    near = [(300 + i, text + " ", "en", "a") for i, (_, text, *_) in enumerate(clean[10:20])]
    noise = [(400 + i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=500)), None, "a") for i in range(5)]
    docs = spark.read.parquet(f"{folder([*clean, *exact, *near, *noise, *odd])}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source", "_file", "words"]
        left[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        docs.write.parquet(path := f"{spark.sparkContext.getCheckpointDir()}/stage-{rng.random()}")
        docs = spark.read.parquet(path)
    clean_ids, copies = set(texts), {*range(200, 210), *range(300, 310)}
    assert clean_ids | copies <= set(left["language ID"]) and not {2, 3, 4, 5, *range(400, 405)} & set(left["language ID"])
    # Of equal texts the one with the largest id stays, of near copies one of each group.
    exact_left = set(left["exact dedup"])
    assert exact_left >= {*range(110, 140), *range(200, 210), *range(300, 310)} and not exact_left & set(range(100, 110))
    near_left = left["SimHash near-dedup"]
    assert all((i in near_left) != (i + 190 in near_left) for i in range(110, 120))
    assert set(range(120, 140)) <= set(near_left)


def test_whole_run(spark, folder, odd):
    rng = random.Random(5)
    rows = [(i, " ".join(made_up_text(rng, 300)), "en", SOURCES[i % 2]) for i in range(20, 60)]
    packed = corpus_pipeline.run(spark, folder([*rows, *odd])).collect()
    found = {r.doc_id for r in packed}
    assert found >= set(range(20, 60, 2)) and found & set(range(21, 60, 2))  # both sources take part
    ends: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_empty_table(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
