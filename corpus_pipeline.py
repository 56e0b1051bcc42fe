"""Prepare a text corpus for training: identify languages, remove copies, mix sources, pack sequences.

Rows whose text is null or has no letter go in the first stage, repeated rows in
the second. An empty table stays empty, and other columns are carried on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellstar.llm import exact_dedup, language_mix, mixture, packing, simhash
from sellstar.llm.shared import work_folder
from sellstar.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the labelled languages: other languages, letters at random and texts without letters go."""
    return language_mix.drop_undetermined(docs, language_mix.fit_languages(docs))


def exact_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, so that each source reaches its target."""
    return mixture.take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece in the training sequences."""
    return packing.pack(docs).drop("_file", "_row")


STAGES = [
    ("language ID", known_language),
    ("exact dedup", exact_copies_removed),
    ("SimHash near-dedup", near_copies_removed),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of ``sf_dir``; each one's result is stored for the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    work = work_folder(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{k}")
        docs = spark.read.parquet(f"{work}/{k}")
    return docs
