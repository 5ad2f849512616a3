"""Document quality by regularised quadratic discriminant analysis.

Statistics of a whole text (lengths, repetition, kinds of characters) are brought
near a normal shape by logarithms. For good and for bad documents one mean and one
covariance are fitted, each covariance shrunk towards its own diagonal. A score is
the probability of being good that follows from the two densities at the document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.workspace import saved

FEATURES = 14
SHRINKAGE = 0.1
#: Added to each variance, so that a statistic without spread doesn't decide alone.
LEAST_VARIANCE = 1e-2
GOOD = 0.7

_KIND = np.zeros(256, np.int64)  # other characters, digits, capitals, small letters, full stops and the like, white space
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 1, 2, 3, 3
_KIND[[33, 44, 46, 58, 59, 63]], _KIND[[9, 10, 11, 12, 13, 32]] = 4, 5


def statistics(text: bytes | None) -> list[float]:
    """``FEATURES`` transformed statistics of one UTF-8 text; all finite for an empty one too."""
    text = text or b""
    words = text.split()
    n, lines = len(words) or 1, text.count(b"\n") + 1
    other, digits, capitals, small, stops, _ = np.bincount(_KIND[np.frombuffer(text, np.uint8)], minlength=6).tolist()
    letters, size = capitals + small + 1, len(text) + 1
    counts = Counter(words)
    lengths = np.fromiter(map(len, counts), np.float64, len(counts))
    weights = np.fromiter(counts.values(), np.float64, len(counts))
    mean = float(lengths @ weights) / n
    spread = math.sqrt(max(float((lengths - mean) ** 2 @ weights) / n, 0.0))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    rate = lambda part, whole: math.log(1e-3 + part / whole)
    return [
        math.log1p(len(words)),
        math.log(0.1 + mean),
        math.log(0.1 + spread),
        math.log1p(len(counts)) - 0.8 * math.log1p(len(words)),
        rate(max(counts.values(), default=0), n),
        rate(repeats, n),
        rate(other, size),
        rate(digits, size),
        rate(capitals, letters),
        rate(stops, n),
        rate(text.count(b"!"), n),
        rate(counts[b"|"], n),
        math.log1p(len(words) / lines),
        rate(sum(c for w, c in counts.items() if len(w) <= 3), n),
    ]


def statistics_column(text: str) -> Column:
    """Statistics of a string column."""

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py()) for t in texts], pa.list_(pa.float64()))

    return described(F.col(text).cast("binary"))


class Discriminant(NamedTuple):
    """Means, inverse Cholesky factors of the covariances, and constants of the bad and the good class."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        apart = np.einsum("cij,cnj->cni", self.factors, x - self.means[:, None])
        density = self.constants[:, None] - 0.5 * (apart**2).sum(2)
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each label of the task's rows: count, sums and sums of products, in one array."""
    totals = np.zeros((2, 1 + FEATURES + FEATURES**2))
    for batch in batches:
        x = batch["statistics"].flatten().to_numpy().reshape(-1, FEATURES)
        for label in (0, 1):
            rows = x[batch["label"].to_numpy() == label]
            totals[label] += np.concatenate([[len(rows)], rows.sum(0), (rows.T @ rows).ravel()])
    yield pa.RecordBatch.from_pydict({"label": pa.array([0, 1], pa.int32()), "sums": totals.tolist()})


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | float:
    """The discriminant of ``(statistics, label)`` rows, over all of them.

    Only sums reach the driver. Where one class has no rows there is nothing to tell
    apart: the result is then the share of good rows, or 1 without any rows.
    """
    parts = labelled.select("statistics", "label").mapInArrow(_moments, "label int, sums array<double>")
    summed = parts.select("label", F.posexplode("sums")).groupBy("label", "pos").agg(F.sum("col").alias("sum")).collect()
    totals = np.zeros((2, 1 + FEATURES + FEATURES**2))
    for row in summed:
        totals[row["label"], row["pos"]] = row["sum"]
    n = totals[:, 0]
    if not n.all():
        return float(n[1] / n.sum()) if n.any() else 1.0
    means = totals[:, 1 : 1 + FEATURES] / n[:, None]
    covariances = totals[:, 1 + FEATURES :].reshape(2, FEATURES, FEATURES) / n[:, None, None]
    covariances = covariances - means[:, :, None] * means[:, None]
    own = np.stack([np.diag(np.diag(c)) for c in covariances])
    covariances = (1 - shrinkage) * covariances + shrinkage * own + LEAST_VARIANCE * np.eye(FEATURES)
    lower = np.linalg.cholesky(covariances)
    constants = np.log(n / n.sum()) - np.log(np.diagonal(lower, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(lower), constants)


def score_column(statistics: str | Column, model: Discriminant | float) -> Column:
    """Score from 0 to 1 of a column of statistics."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf("double")
    def scores(statistics: pa.Array) -> pa.Array:
        return pa.array(model.scores(statistics.flatten().to_numpy().reshape(-1, FEATURES)), pa.float64())

    return scores(statistics)


def with_statistics(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` and the ``statistics`` of its ``text``."""
    return docs.select(*columns, statistics_column("text").alias("statistics"))


def fit_quality(described: DataFrame, labels: DataFrame) -> Discriminant | float:
    """The discriminant of ``(doc_id, statistics)`` rows with a ``quality`` of 0 or 1 in ``labels``.

    An id that ``labels`` holds more than once counts by its smallest quality.
    """
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    return fit(described.join(known, "doc_id"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)``, one row for each row of ``docs``, fitted to ``labels``.

    A null text counts as empty; rows without an id are scored but teach nothing.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    described = saved(with_statistics(docs, "doc_id"), "statistics")
    return described.select("doc_id", score_column("statistics", fit_quality(described, labels)).alias("score"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """Rows of ``docs`` that score at least ``least``, in all their columns."""
    # Saved, so that no task runs the statistics and the fit in two Python processes at once.
    model = fit_quality(saved(with_statistics(docs, "doc_id"), "statistics"), labels)
    return docs.where(score_column(statistics_column("text"), model) >= least)
