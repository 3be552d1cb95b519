"""The corpus queries over a folder of made-up tables, with odd rows among them."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from cuvee.llm import quality, queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def test_discriminant_equals_plain_densities(spark):
    pick = np.random.default_rng(4)
    x, y = pick.normal(size=(300, 3)) * [1, 2, 5] + [0, 1, 9], pick.integers(0, 2, 300)
    x[y == 1] += [1, 0, 2]
    rows = spark.createDataFrame([(v.tolist(), int(c)) for v, c in zip(x, y, strict=True)], "x array<double>, y int")
    model = quality.fit(quality.class_moments(rows, "x", "y", 3).collect(), 3, pooled_share=0.1, ridge=0.02)
    own = [np.cov(x[y == c].T, bias=True) for c in (0, 1)]
    pooled = sum((y == c).mean() * own[c] for c in (0, 1))
    logs = []
    for c in (0, 1):
        cov = 0.9 * own[c] + 0.1 * pooled + np.diag(0.02 * np.diag(pooled) + 1e-6)
        away = x - x[y == c].mean(axis=0)
        logs.append(np.log((y == c).mean()) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * (away @ np.linalg.inv(cov) * away).sum(axis=1))
    assert np.allclose(model.probability(x), 1 / (1 + np.exp(logs[0] - logs[1])))
