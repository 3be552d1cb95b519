"""F1 ranges, feature importance and the stream of unique samples."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuvee.operators import importance, intervals, metrics, models
from cuvee.operators.scoring import score
from cuvee.schema import FEATURES
from cuvee.streaming.unique import unique_samples_stream


def plain_f1(pairs: np.ndarray) -> float:
    total = 0.0
    for c in np.unique(pairs[:, 0]):
        support, predicted = (pairs[:, 0] == c).sum(), (pairs[:, 1] == c).sum()
        total += 2 * ((pairs == c).all(axis=1)).sum() / (support + predicted) * support
    return total / len(pairs)


def test_interval_equals_resampled_rows(spark):
    pick = random.Random(2)
    rows = [(1, float(pick.choice([5, 6, 6, 7])), pick.choice([None, 2.0, 5.0, 6.0, 6.0, 7.0, float("nan")])) for _ in range(120)]
    rows += [(2, 4.0, 4.0), (2, 5.0, 5.0), (3, 5.0, None)]
    got = {r["run_id"]: r for r in intervals.weighted_f1_interval(spark.createDataFrame(rows, "run_id long, label double, prediction double")).collect()}
    assert tuple(got[2])[1:] == (1.0, 1.0, 1.0) and tuple(got[3])[1:] == (0.0, 0.0, 0.0)
    pairs = np.array([(label, -1 if p is None else p) for run, label, p in rows if run == 1])
    assert got[1]["weighted_f1"] == pytest.approx(plain_f1(pairs))
    rng = np.random.default_rng(8)
    drawn = np.array([plain_f1(pairs[rng.integers(0, len(pairs), len(pairs))]) for _ in range(3000)])
    assert (drawn < got[1]["low"]).mean() <= 0.04 and (drawn <= got[1]["low"]).mean() >= 0.01
    assert (drawn > got[1]["high"]).mean() <= 0.04 and (drawn >= got[1]["high"]).mean() >= 0.01


def test_only_the_telling_feature_matters(spark):
    pick = random.Random(6)
    rows = []
    for _ in range(600):
        values = [pick.random() for _ in FEATURES]
        values[3] = 1.0
        rows.append((*values, 5.0 if values[7] < 0.5 else 6.0))
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES) + ", label double").repartition(4)
    model = models.fit(models.decision_tree(), table)
    got = {r["feature"]: r for r in importance.feature_importance(model, table).collect()}
    assert got.keys() == set(FEATURES)
    assert got[FEATURES[3]]["importance"] == 0
    # A random value is on the right side half of the time.
    assert got[FEATURES[7]]["importance"] == pytest.approx(0.5, abs=0.08)
    assert max(got, key=lambda f: got[f]["importance"]) == FEATURES[7]
    assert got["ph"]["weighted_f1"] == pytest.approx(metrics.headline_f1(score(model, table)))


def test_shuffled_rows_are_numbered_without_gaps(spark):
    rows = spark.range(500).select("id", F.floor(F.rand(3) * 50).alias("order")).repartition(7)
    assert sorted(r["place"] for r in importance._numbered(rows, "order").collect()) == list(range(500))


def test_resent_samples_pass_once(spark, tmp_path):
    """Copies within a batch, in the next batch and after a restart; made-up samples, one of them with NaN and null."""
    start = dt.datetime(2025, 1, 1)
    schema = "sample_id long, ph double, quality int, ingested_at timestamp"

    def sample(i: int) -> tuple:
        return i, float("nan") if i == 3 else 3.0, None if i % 2 else 5, start + dt.timedelta(minutes=20 * i)

    for ids in ([0, 1, 1, 2, 3], [3, 2, 4, 5], [5, 4, 40, 41], [41, 42]):
        spark.createDataFrame([sample(i) for i in ids], schema).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/landing")
        unique_samples_stream(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    got = spark.read.schema(schema).parquet(f"{tmp_path}/out").collect()
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr(sample(i)) for i in [0, 1, 2, 3, 4, 5, 40, 41, 42])
