"""Training, hard-vote scoring, null-on-error scoring and model save/load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuvee.functions.vote import majority_vote
from cuvee.operators import metrics, models, samples
from cuvee.operators.scoring import score, score_null_on_error
from cuvee.plans.sample_queries import majority_label
from cuvee.schema import FEATURES
from cuvee.sources.tables import read_table


@pytest.fixture(scope="module")
def split(spark, small):
    data = read_table(spark, small, "wine_samples")
    train = samples.labeled_samples(data.where(F.col("dataset") == "training")).cache()
    valid = samples.labeled_samples(data.where(F.col("dataset") == "validation")).cache()
    return train, valid


@pytest.fixture(scope="module")
def fitted(split):
    train, _ = split
    return models.fit_all(train)


def test_vote_rule(spark):
    df = spark.createDataFrame(
        [(5.0, 6.0, 5.0), (7.0, 6.0, 6.0), (8.0, 3.0, 4.0), (2.0, 2.0, 2.0), (None, 4.0, 9.0)],
        "a double, b double, c double",
    )
    got = [r.v for r in df.select(majority_vote([F.col("a"), F.col("b"), F.col("c")]).alias("v")).collect()]
    assert got == [5.0, 6.0, 3.0, 2.0, 4.0]


def test_forest_is_hard_vote_of_its_trees(fitted, split):
    _, valid = split
    scored = score(fitted["forest"], valid, keep_votes=True).collect()
    for r in scored:
        votes = [r.tree_1, r.tree_2, r.tree_3]
        best = min(set(votes), key=lambda v: (-votes.count(v), v))
        assert r.prediction == best


def test_models_beat_majority_baseline(fitted, split):
    train, valid = split
    base = majority_label(train)
    base_f1 = metrics.f1_table(valid.withColumn("prediction", F.lit(base))).first().weighted_f1
    for name, model in fitted.items():
        table = metrics.f1_table(score(model, valid)).collect()
        assert all(0 <= r.f1 <= 1 for r in table)
        assert table[0].weighted_f1 > base_f1, name


def test_predictions_are_classes(fitted, split):
    _, valid = split
    for model in fitted.values():
        preds = {r.prediction for r in score(model, valid).select("prediction").distinct().collect()}
        assert preds <= {float(c) for c in range(10)}


def test_linear_model_has_no_intercept_and_ten_classes(fitted):
    lr = fitted["linear"].stages[-1]
    assert lr.numClasses == 10
    assert all(v == 0.0 for v in lr.interceptVector.toArray())


def test_save_replaces_and_reload_predicts_identically(spark, fitted, split, tmp_path):
    _, valid = split
    path = str(tmp_path / "model")
    models.save_model(fitted["tree"], path)
    models.save_model(fitted["forest"], path)
    reloaded = models.load_model(path)
    both = score(reloaded, score(fitted["forest"], valid, prediction="before"), prediction="after")
    assert both.where(~F.col("before").eqNullSafe(F.col("after"))).count() == 0
    assert both.count() == valid.count()


def test_equal_features_get_equal_predictions(fitted, split):
    _, valid = split
    dup = valid.unionByName(valid)
    for model in fitted.values():
        per_vector = score(model, dup).groupBy(*FEATURES).agg(F.countDistinct("prediction").alias("k"))
        assert per_vector.where(F.col("k") > 1).count() == 0


def test_null_on_error_keeps_every_row(spark, fitted):
    # Made-up samples: one usable, one with a missing and one with a NaN feature.
    rows = spark.createDataFrame(
        [
            (1, 5.0, *[1.0] * 11),
            (2, 6.0, None, *[1.0] * 10),
            (3, 7.0, float("nan"), *[1.0] * 10),
        ],
        "sample_id long, label double, " + ", ".join(f"{c} double" for c in FEATURES),
    )
    out = {r.sample_id: r for r in score_null_on_error(fitted["tree"], rows).collect()}
    assert out[1].scored and out[1].prediction is not None
    assert (out[2].scored, out[2].prediction) == (False, None)
    assert (out[3].scored, out[3].prediction) == (False, None)


def test_scoring_plan_has_no_python(fitted, split):
    _, valid = split
    plan = score(fitted["forest"], valid)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_bare_forest_model_gets_the_hard_vote(fitted, split):
    from pyspark.ml.feature import VectorAssembler

    _, valid = split
    bare = fitted["forest"].stages[-1]
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol=bare.getFeaturesCol()).transform(valid)
    mine = score(bare, vectors, keep_votes=True).select("sample_id", "prediction", "tree_1").collect()
    piped = {r.sample_id: r.prediction for r in score(fitted["forest"], valid).collect()}
    assert all(piped[r.sample_id] == r.prediction for r in mine)
