"""Find licence notices in texts by an exact set-similarity join with notice templates.

A text is cut into overlapping blocks, long enough that every notice lies whole
in one of them. A template is found in a block that holds at least a given share
of its words. Words are ordered by how few documents use them; a block can only
match if it shares one of the template's rarest words (prefix filter), has
enough template words (length filter), and has enough of them left after the
first shared one (positional filter). What passes is counted exactly, so no
match is missed. Only DataFrame functions are used, so texts never leave the JVM.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm.shared import checkpointed, file_based, with_row_key

# Usual notices of common licences: label and wording.
TEMPLATES = [
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("artistic", "This is free software; you may redistribute it under the terms of the Artistic License 2.0"),
    ("boost", "Distributed under the Boost Software License, Version 1.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("epl", "made available under the terms of the Eclipse Public License 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
# Words that name a licence wherever they stand in a row: label and phrase.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> list[str]:
    """Words of a template: runs of digits, letters (A to Z in lower case) and characters outside ASCII."""
    lower = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return [word for word in re.split(BETWEEN_WORDS, lower) if word]


def spaced_words(text: Column) -> Column:
    """The words of ``text``, each between two blanks of its own."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, BETWEEN_WORDS, "  ")), F.lit(" "))


def count_words(spaced: Column) -> Column:
    """Number of words in a string of ``spaced_words``, or in a part of it that cuts no word."""
    blanks = F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))
    return F.when(spaced == "  ", 0).otherwise(F.floor(blanks / 2))


def phrase_places(spaced: Column, n_words: Column, phrase: str) -> Column:
    """Struct of n (places of ``phrase``), first and last (their outermost starts in words from 0); null without any.

    The words of a phrase must differ from each other, so that places do not overlap.
    """
    words = words_of(phrase)
    if len(set(words)) < len(words):
        raise ValueError(f"a phrase with repeated words: {phrase}")
    mark = "".join(f" {word} " for word in words)
    left_out = F.length(spaced) - F.length(F.replace(spaced, F.lit(mark), F.lit("")))
    places = F.struct(
        F.floor(left_out / len(mark)).alias("n"),
        count_words(F.substring_index(spaced, mark, 1)).alias("first"),
        (n_words - count_words(F.substring_index(spaced, mark, -1)) - len(words)).alias("last"),
    )
    return F.when(spaced.contains(mark), places)


def prefix_index(spark: SparkSession, templates: list[tuple[str, str]], order: list[str], share: float) -> DataFrame:
    """One row for each of the rarest words of each template, of which every match must hold one.

    word, at (its place among the template's words by frequency), template,
    label, tokens, need (words a match must hold), nested (templates whose words
    include or are included in this one's). Its size depends on the templates only.
    """
    place = {word: k for k, word in enumerate(order)}
    tokens = [sorted(set(words_of(text)), key=place.__getitem__) for _, text in templates]
    rows = []
    for k, own in enumerate(tokens):
        need = math.ceil(share * len(own) - 1e-9)
        nested = [j for j, other in enumerate(tokens) if j != k and (set(own) <= set(other) or set(other) <= set(own))]
        for at, word in enumerate(own[: len(own) - need + 1], 1):
            columns = {"word": word, "at": at, "template": k, "label": templates[k][0], "tokens": own, "need": need}
            nested_column = F.lit(nested) if nested else F.array().cast("array<int>")
            rows.append(F.struct(*[F.lit(v).alias(c) for c, v in columns.items()], nested_column.alias("nested")))
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_notices(texts: DataFrame, templates: list[tuple[str, str]], order: list[str], share: float) -> DataFrame:
    """_file, _row, label, share: the notices in ``texts`` (_file, _row, text), given all template words, rarest first."""
    index = prefix_index(texts.sparkSession, templates, order, share)
    rarest, fewest = index.agg(F.collect_set("word"), F.min("need")).first()
    step = max(len(words_of(text)) for _, text in templates)
    words = texts.select("_file", "_row", F.split(F.trim(spaced_words(F.col("text"))), "  ").alias("words"))
    words = words.where(F.arrays_overlap("words", F.lit(rarest)))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    held = F.transform(starts, lambda at: F.array_intersect(F.lit(order), F.slice("words", at, F.lit(2 * step))))
    blocks = words.select("_file", "_row", F.posexplode(held).alias("block", "held"))
    size = F.size("held")
    blocks = blocks.where(size >= fewest)
    heads = blocks.select("*", F.posexplode(F.slice("held", F.lit(1), size - fewest + 1)).alias("k", "word"))
    left = F.least(F.size("tokens") - F.col("at"), size - F.col("k") - 1)
    pairs = heads.join(F.broadcast(index), "word").where((size >= F.col("need")) & (left + 1 >= F.col("need")))
    common = F.array_intersect("tokens", "held")
    # A pair that shares several rare words is counted at the first of them.
    pairs = pairs.where((F.size(common) >= F.col("need")) & (common[0] == F.col("word")))
    match = F.struct((F.size(common) / F.size("tokens")).alias("share"), F.size("tokens").alias("size"), "template", "nested", "label")
    found = pairs.groupBy("_file", "_row", "block").agg(F.collect_list(match).alias("found"))

    def is_best(x: Column) -> Column:
        def beats(y: Column) -> Column:
            better = (y["share"] > x["share"]) | ((y["share"] == x["share"]) & (y["size"] > x["size"]))
            return F.array_contains(x["nested"], y["template"]) & better

        return ~F.exists("found", beats)

    return found.select("_file", "_row", F.inline(F.filter("found", is_best))).select("_file", "_row", "label", "share")


def scan_licenses(
    docs: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    phrases: list[tuple[str, str]] = PHRASES,
    share: float = 0.9,
) -> DataFrame:
    """Licences named in every row of ``docs`` (doc_id, text).

    Returns _file, _row, doc_id, n_words, n_places, first_word, last_word
    (places of ``phrases``, in words from 0), phrase_labels, labels (with those
    of the notices), score: the largest share of a notice's words found, 1 for a
    phrase, 0 without a licence. Of notices with nested word sets, the one found
    most completely counts, then the longer one. A null text counts as empty.
    """
    docs = file_based(docs)
    rows = with_row_key(docs, {"doc_id": "doc_id", "text": F.coalesce(docs["text"], F.lit(""))})
    spaced = rows.select("_file", "_row", "doc_id", spaced_words(F.col("text")).alias("spaced"))
    known = sorted({word for _, text in templates for word in words_of(text)})
    places = [phrase_places(F.col("spaced"), F.col("n_words"), phrase).alias(f"p{k}") for k, (_, phrase) in enumerate(phrases)]
    own = F.array_intersect(F.split(F.trim("spaced"), "  "), F.lit(known)).alias("own")
    base = spaced.withColumn("n_words", count_words(F.col("spaced")))
    base = checkpointed(base.select("_file", "_row", "doc_id", "n_words", *places, own))

    counts = dict(base.select(F.explode("own").alias("word")).groupBy("word").count().collect())
    order = sorted(known, key=lambda word: (counts.get(word, 0), word))
    notices = find_notices(rows, templates, order, share).groupBy("_file", "_row")
    notices = notices.agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))

    each = range(len(phrases))
    named = F.array_compact(F.array(*[F.when(F.col(f"p{k}").isNotNull(), phrases[k][0]) for k in each]))
    none = F.array().cast("array<string>")
    return (
        base.join(notices, ["_file", "_row"], "left")
        .withColumn("phrase_labels", F.array_sort(F.array_distinct(named)))
        .select(
            "_file", "_row", "doc_id", "n_words",
            sum((F.coalesce(F.col(f"p{k}.n"), F.lit(0)) for k in each), F.lit(0)).cast("long").alias("n_places"),
            F.array_min(F.array(*[F.col(f"p{k}.first") for k in each])).alias("first_word"),
            F.array_max(F.array(*[F.col(f"p{k}.last") for k in each])).alias("last_word"),
            "phrase_labels",
            F.array_sort(F.array_union("phrase_labels", F.coalesce("found", none))).alias("labels"),
            F.when(F.size("phrase_labels") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
