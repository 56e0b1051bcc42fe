"""The corpus operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm import (
    collocations,
    exact_dedup,
    importance,
    language_mix,
    license_scan,
    line_cleaning,
    line_overlap,
    main_text,
    mixture,
    packing,
    personal_data,
    quality,
    simhash,
)
from sellstar.llm.shared import checkpointed
from sellstar.sources.tables import read_table


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, from a model that never sees the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = language_mix.in_fold(F.col("doc_id"), 3, 1)
    model = language_mix.fit_languages(docs.where(~held_out))
    found = language_mix.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages", "shares")


def exact_duplicate_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy of its text that stays, and the number of copies."""
    found = exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix with the sources' target weights takes."""
    mix = mixture.mix_sources(read_table(spark, tables_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return packing.pack(read_table(spark, tables_dir, "documents")).drop("_file", "_row")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def line_cleaning_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document, and whether it stays after its bad lines are gone."""
    found = line_cleaning.clean_documents(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_clean_words"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers and places of the personal data in every document."""
    rows = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda x: ~x["by_context"])
    counts = [personal_data.count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return rows.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(base), 256).alias("base_sha256"),
        personal_data.span_list(F.col("found")).alias("spans"),
    )


def overlap_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document already has."""
    found = line_overlap.delete_overlaps(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", "n_lines", "n_deleted", "blocks")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    found = main_text.extract_main_text(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.7) -> DataFrame:
    """The quality of every document, from a model that never sees the held-out quarter."""
    rows = checkpointed(quality.document_statistics(read_table(spark, tables_dir, "documents")))
    held_out = language_mix.in_fold(F.col("doc_id"), 4, 2)
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    labelled = rows.where(~held_out).join(labels.where("label IS NOT NULL"), "doc_id").select("doc_id", "x", "label")
    scores = quality.score_quality(rows, quality.fit_quality(checkpointed(labelled)))
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or grants by a notice."""
    found = license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def importance_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of the documents whose words are closest to those of the benchmark, by rank."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def collocation_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language of the documents."""
    return collocations.mine_collocations(read_table(spark, tables_dir, "documents"))
