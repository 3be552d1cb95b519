"""Document quality by a regularised quadratic discriminant.

Every text is reduced to a few transformed statistics.  Each class gets a mean
and a covariance that is shrunk towards the pooled covariance and a diagonal.
The score is the difference of the two classes' Gaussian log densities, from
Mahalanobis distances with Cholesky factors computed once, turned into a
probability.

Sums and products per class are aggregated by Spark over all labelled rows;
only those two rows of moments reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

STATISTICS = (
    "length", "upper", "lower", "digits", "symbols", "stops", "breaks", "distinct", "repeats", "word_length",
    "longest",
)


def _bytes_in(characters: str) -> np.ndarray:
    return np.frombuffer(characters.encode(), dtype=np.uint8)


UPPER = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _bytes_in("abcdefghijklmnopqrstuvwxyz")
DIGITS = _bytes_in("0123456789")
SYMBOLS = _bytes_in("!#$%&*+/<=>@\\^_`{|}~")
STOPS = _bytes_in(".,;:?'\"()-")


def text_statistics(text: str) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``; all defined for empty text.

    Shares enter as logarithms with a floor, so that a share of a thousandth and
    one of a tenth are as far apart as they look to a reader.
    """
    raw = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    n = len(raw) + 1
    words = text.split()
    m = len(words) + 1
    repeats = sum(map(eq, words, words[1:]))

    def share(count: float, of: int) -> float:
        return float(np.log(count / of + 0.003))

    return [
        float(np.log(m)),
        share(counts[UPPER].sum(), n),
        share(counts[LOWER].sum(), n),
        share(counts[DIGITS].sum(), n),
        share(counts[SYMBOLS].sum(), n),
        share(counts[STOPS].sum(), n),
        share(counts[10], n),
        float(np.log(len(set(words)) + 1) / np.log(m + 1)),
        share(repeats, m),
        float(np.log1p(len(raw) / m)),
        float(np.log1p(max(map(len, words), default=0))),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def statistics_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``text_statistics`` of whole texts; nulls count as empty text."""
    for texts in batches:
        yield pd.Series([text_statistics(t or "") for t in texts])


def class_moments(rows: DataFrame, features: str, label: str, size: int) -> DataFrame:
    """Per label value: ``n``, the features' sums and their pairwise product sums."""
    x = [F.col(features)[i] for i in range(size)]
    sums = [F.sum(v) for v in x]
    products = [F.sum(x[i] * x[j]) for i in range(size) for j in range(i + 1)]
    return rows.groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums"), F.array(*products).alias("products")
    )


@dataclass(frozen=True)
class ClassDensity:
    log_prior: float
    mean: np.ndarray
    whitener: np.ndarray  # inverse Cholesky factor of the covariance
    log_det: float

    def log_density(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.mean) @ self.whitener.T
        return self.log_prior - 0.5 * self.log_det - 0.5 * (z * z).sum(axis=1)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two class densities, or only a base rate when a class has no examples."""

    base_rate: float
    negative: ClassDensity | None = None
    positive: ClassDensity | None = None

    def probability(self, x: np.ndarray) -> np.ndarray:
        if self.negative is None or self.positive is None:
            return np.full(len(x), self.base_rate)
        margin = self.positive.log_density(x) - self.negative.log_density(x)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(moments: list, size: int, pooled_share: float = 0.05, ridge: float = 0.01) -> QuadraticDiscriminant:
    """Densities from the rows of :func:`class_moments` for labels 0 and 1.

    A class covariance is ``1 - pooled_share`` parts its own and ``pooled_share``
    parts pooled, plus ``ridge`` times the pooled variances on the diagonal.
    """
    rows = {int(r["label"]): r for r in moments if r["label"] in (0, 1)}
    total = sum(r["n"] for r in rows.values())
    base_rate = rows[1]["n"] / total if 1 in rows else 0.0
    if len(rows) < 2:
        return QuadraticDiscriminant(base_rate)
    means, covariances = {}, {}
    lower = np.tril_indices(size)
    for label, r in rows.items():
        second = np.zeros((size, size))
        second[lower] = np.array(r["products"]) / r["n"]
        second = second + np.tril(second, -1).T
        means[label] = np.array(r["sums"]) / r["n"]
        covariances[label] = second - np.outer(means[label], means[label])
    pooled = sum(rows[c]["n"] / total * covariances[c] for c in rows)
    densities = {}
    for label in rows:
        shrunk = (1 - pooled_share) * covariances[label] + pooled_share * pooled
        shrunk += np.diag(ridge * np.diag(pooled) + 1e-6)
        factor = np.linalg.cholesky(shrunk)
        densities[label] = ClassDensity(
            float(np.log(rows[label]["n"] / total)),
            means[label],
            np.linalg.inv(factor),
            float(2 * np.log(np.diag(factor)).sum()),
        )
    return QuadraticDiscriminant(base_rate, densities[0], densities[1])


def quality_score(features: Column, model: QuadraticDiscriminant) -> Column:
    """Probability of label 1 for a column of statistics."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series(model.probability(np.stack(rows.to_numpy())) if len(rows) else [], dtype="float64")

    return score(features)
