from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sellstar.llm import language_mix

ENGLISH = "the weather in the north was cold and the ships waited for the wind to turn before they left the harbour "
GERMAN = "das wetter im norden war kalt und die schiffe warteten auf den wind bevor sie den hafen verlassen konnten "


@pytest.fixture
def model(documents):
    return language_mix.fit_languages(documents([(1, ENGLISH * 200, "en"), (2, GERMAN * 200, "de"), (3, None, "fr"), (4, "x", None)]))


def test_single_and_mixed_texts(model):
    assert model.languages == ("de", "en")
    assert model.mixture("the ships left the north") == {"en": 1.0}
    mixed = model.mixture(ENGLISH * 3 + GERMAN)
    assert set(mixed) == {"en", "de"} and 0.6 < mixed["en"] < 0.9
    assert sum(mixed.values()) == pytest.approx(1)


def test_texts_in_no_known_language_go(documents, model):
    rng = random.Random(1)
    rows = [
        (1, ENGLISH, "en"), (2, GERMAN[:40], None), (3, "Погода на севере была холодной, и корабли ждали ветра", None),
        (4, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)), "en"), (5, "½ ² ①", "en"), (6, ENGLISH + GERMAN, "de"),
    ]
    docs = documents(rows)
    assert {r.doc_id for r in language_mix.drop_undetermined(docs, model).collect()} == {1, 2, 6}
    assert [r.doc_id for r in language_mix.identify_languages(docs, model).where("lang_pred = 'und'").collect()] == [5]


def test_odd_rows(documents, odd, model):
    docs = documents(odd)
    found = language_mix.identify_languages(docs, model).collect()
    assert len(found) == len(odd)
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {2, 3, 4, 5, None}
    left = language_mix.drop_undetermined(docs, model)
    assert left.columns == docs.columns and left.count() == 5


def test_without_labels_or_rows(documents):
    empty = documents([])
    model = language_mix.fit_languages(empty)
    assert model.mixture("some text") == {}
    assert language_mix.identify_languages(empty, model).count() == 0


def test_folds_by_checksum(spark):
    fold = language_mix.in_fold(F.col("id"), 3, 1)
    found = [r.f for r in spark.createDataFrame([(1,), (None,)], "id long").select(fold.alias("f")).collect()]
    assert found == [0x83DCEFB7 % 3 == 1, False]


def test_held_out_accuracy(spark):
    from sellstar.llm import queries
    from tests.conftest import sf_dir

    truth = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = queries.language_predictions(spark, sf_dir("sf0.01")).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
