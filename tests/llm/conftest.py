"""Small document tables with odd rows, written as the Parquet files that jobs read."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, _file string, words int"


@pytest.fixture
def documents(spark: SparkSession, tmp_path):
    """A function that stores (doc_id, text, lang, source) rows; two more columns clash with names used inside."""

    def make(rows) -> DataFrame:
        full = [(*row, *[None] * (4 - len(row)), "own", 7) for row in rows]
        path = str(tmp_path / f"documents-{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame(full, DOCUMENTS).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return make


# Nulls in every column, empty and blank texts, repeated rows, repeated ids, ties, and a very long text.
ODD = [
    (1, "one two three four", "en", "a"),
    (1, "one two three four", "en", "a"),
    (1, "another text under the same id", "en", None),
    (2, None, None, None),
    (3, "", "en", "b"),
    (None, "one two three four", None, "b"),
    (None, None, None, None),
    (4, " \n\t ", "en", "b"),
    (5, "12 34 !!", None, "c"),
    (6, "long words " * 20000, "en", "c"),
]


@pytest.fixture
def odd() -> list:
    return ODD
