"""Running counts, medians, drift, correlations and regression against plain Python and numpy."""

from __future__ import annotations

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from cuvee.config import job_path
from cuvee.operators import distributions, metrics, models
from cuvee.plans import sample_queries
from cuvee.schema import FEATURES
from tests.conftest import as_bag, data_dir, duck

SCHEMA = "sample_id long, dataset string, " + ", ".join(f"{c} double" for c in FEATURES) + ", quality int, measured_at timestamp"
ODD_VALUES = [None, float("nan"), float("inf"), -1.0, 0.0, -0.0]


def made_up_samples(seed: int, size: int = 400) -> list[tuple]:
    """Samples with unusable values of every kind; one value fills half of the first feature's rows."""
    import datetime as dt

    pick = random.Random(seed)
    rows = []
    for i in range(size):
        values = [pick.choice(ODD_VALUES) if pick.random() < 0.1 else round(pick.gauss(10, 3), 1) for _ in FEATURES]
        if i % 2:
            values[0] = 7.0
        dataset = pick.choice(["training", "training", "validation", "test"])
        day = dt.datetime(2025, pick.randint(1, 4), pick.randint(1, 28))
        rows.append((i, dataset, *values, pick.choice([None, 3, 5, 6, 10]), day))
    return rows + rows[:40]


def counts(value) -> bool:
    return value is not None and 0 <= value < math.inf


def test_running_counts_span_partitions(spark):
    pick = random.Random(1)
    values = [(pick.choice("ab"), float(pick.choice([5, pick.randrange(300)]))) for _ in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(values, "g string, value double").groupBy("g", "value").agg(F.count("*").alias("n"))
        got = distributions.running_counts(table, ["g"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(got) == len(set(values))
    for r in got:
        assert (r["n"], r["below"]) == (values.count((r["g"], r["value"])), sum(g == r["g"] and v < r["value"] for g, v in values))


@pytest.mark.parametrize("size", [1, 2, 5, 400])
def test_repaired_samples_equal_plain_medians(spark, size):
    rows = made_up_samples(size, size)
    samples = spark.createDataFrame(rows, SCHEMA).repartition(5)
    unique = {r[0]: r for r in rows}
    medians = []
    for k in range(2, 13):
        usable = [r[k] for r in unique.values() if r[1] == "training" and counts(r[k])]
        medians.append(statistics.median(usable) if usable else None)
    got = {r["sample_id"]: tuple(r)[1:] for r in distributions.repair_samples(samples).collect()}
    assert got.keys() == unique.keys()
    for i, r in unique.items():
        filled = [v if counts(v) else m for v, m in zip(r[2:13], medians, strict=True)]
        assert got[i] == (r[1], *filled, r[13], sum(not counts(v) for v in r[2:13]))


def test_drift_equals_plain_distance(spark):
    rows = made_up_samples(3)
    got = {(r["month"].month, r["feature"]): (r["n"], r["drift"]) for r in distributions.feature_drift(spark.createDataFrame(rows, SCHEMA)).collect()}
    for k, feature in enumerate(FEATURES, 2):
        base = np.array([r[k] for r in rows if r[1] == "training" and counts(r[k])])
        for month in range(1, 5):
            new = np.array([r[k] for r in rows if r[1] != "training" and r[14].month == month and counts(r[k])])
            gaps = [abs((new <= x).mean() - (base <= x).mean()) for x in np.concatenate([base, new])]
            n, drift = got.pop((month, feature))
            assert n == len(new) and drift == pytest.approx(max(gaps))
    assert not got


def test_drift_without_baseline_is_unknown(spark):
    rows = [(i, "test", *[1.0] * 11, 5, None) for i in range(2)]
    samples = spark.createDataFrame(rows, SCHEMA).withColumn("measured_at", F.lit("2025-03-05").cast("timestamp"))
    assert {(r["n"], r["drift"]) for r in distributions.feature_drift(samples).collect()} == {(2, None)}


def test_correlations_equal_numpy(spark):
    rows = [(*r[:11], 4.0 if counts(r[11]) else r[11], *r[12:]) for r in made_up_samples(9)]
    got = {(r["a"], r["b"]): (r["n"], r["correlation"]) for r in distributions.feature_correlations(spark.createDataFrame(rows, SCHEMA)).collect()}
    names = [*FEATURES, "quality"]
    assert len(got) == 66
    for (a, b), (n, correlation) in got.items():
        i, j = names.index(a) + 2, names.index(b) + 2
        limit = [10 if k == 13 else math.inf for k in (i, j)]
        pairs = np.array([(r[i], r[j]) for r in rows if counts(r[i]) and counts(r[j]) and r[i] < limit[0] and r[j] < limit[1]])
        assert i < j and n == len(pairs)
        varied = (pairs.min(axis=0) < pairs.max(axis=0)).all()
        assert (correlation == pytest.approx(np.corrcoef(pairs.T)[0, 1])) if varied else correlation is None
    assert {tuple(r)[2:] for r in distributions.feature_correlations(spark.createDataFrame([], SCHEMA)).collect()} == {(0, None)}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["feature_drift", "repair_samples", "feature_correlations"])
def test_distributions_match_reference_sql(spark, name, folder_name):
    folder = f"{data_dir()}/{folder_name}"
    got = getattr(sample_queries, name)(spark, folder)
    expected = duck(folder).execute(getattr(sample_queries, f"{name.upper()}_SQL"))
    assert [d[0] for d in expected.description] == got.columns
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


def test_regression_equals_least_squares(spark, small):
    got = {r["term"]: r for r in sample_queries.regress_quality(spark, small).collect()}
    table = duck(small).execute(f"SELECT dataset, {', '.join(FEATURES)}, quality FROM wine_samples WHERE quality BETWEEN 0 AND 9").fetchall()
    rows = [r for r in table if all(counts(v) for v in r[1:12])]
    train, validation = (np.array([r[1:] for r in rows if r[0] == d], dtype=float) for d in ("training", "validation"))
    weights = np.linalg.lstsq(np.column_stack([np.ones(len(train)), train[:, :11]]), train[:, 11], rcond=None)[0]
    assert [got[t]["coefficient"] for t in ("intercept", *FEATURES)] == pytest.approx(weights.tolist(), rel=1e-5)
    error = validation[:, :11] @ weights[1:] + weights[0] - validation[:, 11]
    spread = ((validation[:, 11] - validation[:, 11].mean()) ** 2).sum()
    wanted = [math.sqrt((error**2).mean()), abs(error).mean(), 1 - (error**2).sum() / spread]
    assert list(got["alcohol"])[2:] == pytest.approx(wanted, rel=1e-6)
    saved = models.load_model(job_path(spark, "regress_quality", small, "LinearRegressionModel"))
    assert saved.stages[-1].intercept == got["intercept"]["coefficient"]


def test_errors_of_a_level_label_have_no_r2(spark):
    scored = spark.createDataFrame([(5.0, 4.0), (5.0, 7.0)], "label double, prediction double")
    assert tuple(metrics.regression_errors(scored).first()) == (pytest.approx(math.sqrt(2.5)), 1.5, None)
