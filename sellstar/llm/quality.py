"""A quality classifier on statistics of whole documents.

Random Fourier features turn a linear model into one with a Gaussian kernel.
Each task sums its part of the normal equations, ridge regression solves them,
and isotonic regression on rows of their own turns fitted values into shares of
good documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellstar.llm.shared import summed, with_row_key

STATISTICS = (
    "log_words", "word_length", "distinct_words", "top_word", "doubled_words", "log_lines", "repeated_lines",
    "line_end_points", "upper_case", "digits", "symbols", "shouts", "bars", "other_marks",
)
# Fitted values are calibrated on this many equal steps between -0.5 and 1.5.
STEPS = 512


def statistics(text: str | None) -> list[float]:
    """``STATISTICS`` of a whole text; all 0 for a null text or one without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    counts = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    ascii_counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    upper, lower = ascii_counts[65:91].sum(), ascii_counts[97:123].sum()
    marks = {c: ascii_counts[ord(c)] for c in "#*$%&<>!|.,;:?'\"()-/"}
    symbols = sum(marks[c] for c in "#*$%&<>")
    return [
        float(np.log1p(n)),
        size / n,
        len(counts) / n**0.8,
        max(counts.values()) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        float(np.log1p(len(lines))),
        1 - len(set(lines)) / len(lines),
        sum(line.rstrip()[-1] in ".?!:;\"'”»" for line in lines) / len(lines),
        upper / max(upper + lower, 1),
        ascii_counts[48:58].sum() / size,
        min(symbols / n, 2.0),
        min(marks["!"] / n, 2.0),
        min(marks["|"] / n, 2.0),
        sum(marks[c] for c in ".,;:?'\"()-/") / n,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """_file, _row, doc_id and x (``STATISTICS``) of every row of ``docs`` (doc_id, text)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.select(["_file", "_row", "doc_id"]).columns, x], ["_file", "_row", "doc_id", "x"])

    texts = with_row_key(docs, {"doc_id": docs["doc_id"].cast("long"), "text": "text"})
    return texts.mapInArrow(task, "_file long, _row long, doc_id long, x array<double>")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, random frequencies and phases, ridge weights, calibrated share per step."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    shares: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate the Gaussian kernel, and a constant."""
        z = np.clip((x - self.mean) / self.scale, -6, 6)
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(z @ self.frequencies + self.phases), np.ones((len(z), 1))])

    def steps(self, x: np.ndarray) -> np.ndarray:
        return np.clip((self.features(x) @ self.weights + 0.5) / 2 * STEPS, 0, STEPS - 1).astype(int)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.shares[self.steps(x)]


def isotonic(good: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Never falling shares ``good / n`` closest to the given ones; steps without rows take the share to their left."""
    pools: list[list[float]] = []  # good, n, steps
    for g, m in zip(good, n):
        pools.append([g, m, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            g2, m2, k2 = pools.pop()
            pools[-1] = [pools[-1][0] + g2, pools[-1][1] + m2, pools[-1][2] + k2]
    return np.concatenate([np.full(int(k), g / m if m else 0.0) for g, m, k in pools])


def fit_quality(
    labelled: DataFrame, features: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 11
) -> QualityModel | None:
    """A model from all rows of ``labelled`` (doc_id, x, label between 0 and 1); None without any.

    A quarter of the documents, by a hash of the id, serves only the calibration.
    """
    d = len(STATISTICS)

    def moments(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        x = _matrix(batch)
        sums += np.concatenate([x.sum(axis=0), (x**2).sum(axis=0), [len(x)]])

    sums = summed(labelled.select("x"), 2 * d + 1, moments)
    if not sums[-1]:
        return None
    mean = sums[:d] / sums[-1]
    scale = np.sqrt(np.maximum(sums[d : 2 * d] / sums[-1] - mean**2, 0)) + 1e-3
    rng = np.random.default_rng(seed)
    draft = QualityModel(
        mean, scale, rng.normal(0, 1 / width, (d, features)), rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.zeros(STEPS)
    )
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    size = features + 1

    def equations(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        z, y = draft.features(_matrix(batch)), batch["label"].to_numpy(zero_copy_only=False)
        sums += np.concatenate([(z.T @ z).ravel(), z.T @ y, [len(z)]])

    sums = summed(labelled.where(~calibrates).select("x", "label"), size * size + size + 1, equations)
    left, right = sums[: size * size].reshape(size, size), sums[size * size : -1]
    weights = np.linalg.solve(left + ridge * max(sums[-1], 1) * np.eye(size) / size, right)
    fitted = QualityModel(draft.mean, draft.scale, draft.frequencies, draft.phases, weights, draft.shares)

    def histogram(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        at, y = fitted.steps(_matrix(batch)), batch["label"].to_numpy(zero_copy_only=False)
        sums += np.concatenate([np.bincount(at, y, STEPS), np.bincount(at, minlength=STEPS)])

    sums = summed(labelled.where(calibrates).select("x", "label"), 2 * STEPS, histogram)
    if not sums.any():  # too few rows to spare any
        sums = summed(labelled.select("x", "label"), 2 * STEPS, histogram)
    return QualityModel(
        draft.mean, draft.scale, draft.frequencies, draft.phases, weights, isotonic(sums[:STEPS], sums[STEPS:])
    )


def score_quality(rows: DataFrame, model: QualityModel | None) -> DataFrame:
    """``rows`` (_file, _row, doc_id, x) with ``score``, the expected share of good documents; 0.5 without a model."""
    if model is None:
        return rows.withColumn("score", F.lit(0.5)).drop("x")
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.select(["_file", "_row", "doc_id"])
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(shared.value.scores(_matrix(batch)))], [*own.schema.names, "score"])

    return rows.mapInArrow(task, "_file long, _row long, doc_id long, score double")
