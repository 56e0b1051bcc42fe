"""Language identification as a mixture: which languages a text holds, and in what shares.

Each language is a distribution over hashed three-byte sequences, counted over
all labelled training texts. Expectation-maximisation estimates the shares of
the languages in a document. A language joins the document's set only if it
raises the log-likelihood by more than a penalty.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellstar.llm.exact_dedup import without_rows
from sellstar.llm.shared import file_based, with_row_key

# Hashed three-byte sequences; a power of two.
SLOTS = 1 << 14
UNDETERMINED = "und"
WORD_SIGN = re.compile(r"[^\W\d_]")
# Bytes that separate words: all of ASCII but the letters.
_SPACED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str) -> bool:
    """Whether ``text`` has a letter; number signs such as a half or a circled one are none."""
    return any(sign[0].isalpha() for sign in WORD_SIGN.finditer(text))


def sequences(text: str) -> np.ndarray:
    """Slot of each three-byte sequence of the lower-cased text, with non-letters as blanks."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_SPACED) + b" "
    codes = np.frombuffer(raw, np.uint8).astype(np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(18)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and the probability of each slot (rows) in each language (columns)."""

    languages: tuple[str, ...]
    chances: np.ndarray

    def mixture(self, text: str | None, penalty: float = 4.0, rounds: int = 30) -> dict[str, float]:
        """Shares of the languages found in ``text``, adding up to 1; empty if it has no letter."""
        return self.explain(text, penalty, rounds)[0]

    @functools.cached_property
    def typical(self) -> np.ndarray:
        """Mean log-likelihood of a sequence in each language's own texts."""
        return (self.chances * np.log(self.chances)).sum(axis=0)

    def explain(self, text: str | None, penalty: float = 4.0, rounds: int = 30) -> tuple[dict[str, float], float]:
        """The mixture of ``text``, and by how much it makes the mean sequence likelier than in the languages' own texts.

        ``penalty`` times the logarithm of the text's length is what a further
        language must add to the log-likelihood.
        """
        if not text or not self.languages or not has_letter(text):
            return {}, 0.0
        counts = np.bincount(sequences(text), minlength=SLOTS)
        seen = counts.nonzero()[0]
        counts, chances = counts[seen].astype(float), self.chances[seen]
        total = counts.sum()
        fits = counts @ np.log(chances)
        chosen, shares = [int(fits.argmax())], np.ones(1)
        best, price = fits.max(), penalty * np.log(total + 1)
        while len(chosen) < len(self.languages):
            # The likelihood is concave in the shares, so this bounds what each other language can add.
            gains = (counts / (chances[:, chosen] @ shares)) @ chances - total
            gains[chosen] = -np.inf
            added = int(gains.argmax())
            if gains[added] <= price:
                break
            trial, part = [*chosen, added], np.append(shares * 0.8, 0.2)
            own = chances[:, trial]
            for _ in range(rounds):
                part = part * ((counts / (own @ part)) @ own) / total
            fit = counts @ np.log(own @ part)
            if fit - best <= price:
                break
            chosen, shares, best = trial, part, fit
        shares = shares / shares.sum()
        return {self.languages[i]: float(s) for i, s in zip(chosen, shares)}, float(best / total - self.typical[chosen] @ shares)


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """A model from every row of ``labelled`` (text, lang) whose text and lang are not null.

    Each task adds up the sequences of its texts; only these sums are shuffled,
    at most ``SLOTS`` for each language.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                own = sums.setdefault(lang.as_py(), np.zeros(SLOTS, np.int64))
                own += np.bincount(sequences(text.as_py()), minlength=SLOTS)
        for lang, own in sums.items():
            seen = own.nonzero()[0]
            columns = [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(own[seen])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "slot", "n"])

    rows = labelled.select("text", "lang").dropna().mapInArrow(task, "lang string, slot int, n long")
    sums = rows.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(set(sums["lang"].to_pylist())))
    counts = np.full((SLOTS, len(languages)), 0.5)
    at = {lang: i for i, lang in enumerate(languages)}
    columns = np.array([at[x] for x in sums["lang"].to_pylist()], int)
    counts[sums["slot"].to_numpy().astype(int), columns] += sums["n"].to_numpy()
    return LanguageModel(languages, counts / counts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 4.0) -> DataFrame:
    """_file, _row, doc_id, lang_pred, score, languages, shares, fit of every row of ``docs`` (doc_id, text).

    lang_pred is the language with the largest share and score that share. fit
    tells how likely the text is in its languages: about 0 for usual texts, far
    below for other languages and for letters at random. A
    text that is null or has no letter is ``und`` with score 0, as is every text
    if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            explained = [shared.value.explain(t.as_py(), penalty) for t in batch["text"]]
            found = [shares for shares, _ in explained]
            top = [max(m, key=m.get) if m else UNDETERMINED for m in found]
            columns = [
                batch["_file"],
                batch["_row"],
                batch["doc_id"],
                pa.array(top, pa.string()),
                pa.array([min(1.0, m.get(x, 0.0)) for m, x in zip(found, top)], pa.float64()),
                pa.array([list(m) for m in found], pa.list_(pa.string())),
                pa.array([list(m.values()) for m in found], pa.list_(pa.float64())),
                pa.array([fit for _, fit in explained], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["_file", "_row", "doc_id", "lang_pred", "score", "languages", "shares", "fit"]
            )

    texts = with_row_key(docs, {"doc_id": docs["doc_id"].cast("long"), "text": "text"})
    return texts.mapInArrow(
        task,
        "_file long, _row long, doc_id long, lang_pred string, score double, languages array<string>, "
        "shares array<double>, fit double",
    )


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into ``fold`` by the checksum of its id; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))


def drop_undetermined(docs: DataFrame, model: LanguageModel, min_score: float = 0.3, min_fit: float = -4.0) -> DataFrame:
    """``docs`` without texts in no known language.

    These have no letters, a main share below ``min_score``, or sequences whose
    mean log-likelihood lies more than -``min_fit`` below that of the languages' own texts.
    """
    docs = file_based(docs)
    found = identify_languages(docs, model)
    unknown = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score) | (F.col("fit") < min_fit)
    return without_rows(docs, found.where(unknown).select("_file", "_row"))
