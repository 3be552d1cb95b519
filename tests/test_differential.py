"""The DataFrame-based models against the RDD-based MLlib API with the same settings.

Both sides train on the same partitions in the same order with the same
settings; trees and the forest's hard vote must agree row for row, the
logistic regression on nearly all rows (the two solve the same problem with
different parameterisations and stopping points).
"""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.mllib.classification import LogisticRegressionWithLBFGS
from pyspark.mllib.regression import LabeledPoint
from pyspark.mllib.tree import DecisionTree, RandomForest
from pyspark.sql import functions as F

from cuvee.operators import models, samples
from cuvee.operators.scoring import score
from cuvee.schema import FEATURES
from cuvee.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small):
    table = read_table(spark, small, "wine_samples")
    train = samples.labeled_samples(table.where(F.col("dataset") == "training")).cache()
    valid = samples.labeled_samples(table.where(F.col("dataset") == "validation")).orderBy("sample_id").coalesce(1).cache()
    return train, valid


def laid_out(spark, tables, estimator):
    """Training rows in fixed partitions, and the same rows as an RDD."""
    train, valid = tables
    train = train.repartition(1 if isinstance(estimator, LogisticRegression) else 4).cache()
    points = train.rdd.map(lambda r: LabeledPoint(r.label, [r[c] for c in FEATURES]))
    return train, valid, points


def agreement(model, ours, valid):
    ours_rows = score(ours, valid).select("prediction").collect()
    theirs = model.predict(valid.rdd.map(lambda r: [r[c] for c in FEATURES])).collect()
    same = sum(1 for a, b in zip(ours_rows, theirs) if a.prediction == float(b))
    return same / len(theirs)


def test_tree_matches(spark, tables):
    train, valid, points = laid_out(spark, tables, models.decision_tree())
    theirs = DecisionTree.trainClassifier(points, 10, {}, "gini", 5, 32)
    assert agreement(theirs, models.fit(models.decision_tree(), train), valid) == 1.0


def test_forest_hard_vote_matches(spark, tables):
    train, valid, points = laid_out(spark, tables, models.random_forest())
    theirs = RandomForest.trainClassifier(points, 10, {}, 3, "auto", "gini", 5, 32, 12345)
    assert agreement(theirs, models.fit(models.random_forest(), train), valid) == 1.0


def test_linear_mostly_matches(spark, tables):
    train, valid, points = laid_out(spark, tables, models.logistic_regression())
    theirs = LogisticRegressionWithLBFGS.train(points, iterations=100, numClasses=10)
    assert agreement(theirs, models.fit(models.logistic_regression(), train), valid) >= 0.95
