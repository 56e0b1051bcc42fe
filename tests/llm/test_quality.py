from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellstar.llm import quality, queries
from tests.conftest import sf_dir


def test_isotonic_shares_never_fall():
    good, n = np.array([0, 2, 1, 0, 3.0]), np.array([2, 2, 2, 0, 3.0])
    assert quality.isotonic(good, n).tolist() == pytest.approx([0, 0.75, 0.75, 0.75, 1])


def test_odd_rows_and_no_labels(documents, odd):
    rows = quality.document_statistics(documents(odd))
    assert quality.fit_quality(rows.withColumn("label", F.lit(1.0)).limit(0)) is None
    assert {r.score for r in quality.score_quality(rows, None).collect()} == {0.5}
    model = quality.fit_quality(rows.withColumn("label", F.lit(1.0)))
    found = quality.score_quality(rows, model).collect()
    assert len(found) == len(odd) and all(0 <= r.score <= 1 for r in found)


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{sf_dir('sf0.01')}/labels.parquet")
    found = queries.quality_scores(spark, sf_dir("sf0.01")).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93
