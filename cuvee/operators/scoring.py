"""Scoring rows with a fitted model.

``score`` is the one entry point.  For a logistic regression or a single tree
it adds the model's class.  For a random forest it adds each tree's class and
takes a **hard majority vote**, ties going to the smallest class; the built-in
forest ``transform`` would average class probabilities instead, which is a
different classifier.  Only the ``prediction`` (and optional per-tree) columns
are computed: raw scores and probabilities are switched off, so Catalyst has
nothing to prune and each model runs once per row inside the scan's stage.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.vote import majority_vote
from cuvee.operators.models import VECTOR
from cuvee.operators.samples import features_usable
from cuvee.schema import FEATURES, LABEL


def _prediction_only(model, prediction: str, features: str):
    return model.copy(
        {
            model.featuresCol: features,
            model.predictionCol: prediction,
            model.rawPredictionCol: "",
            model.probabilityCol: "",
        }
    )


def _split(model) -> tuple[list, object, str]:
    """Preparation stages, the classifier, and the vector column it reads.

    A ``PipelineModel`` saved by this library assembles its own vector; a
    bare classifier reads the vector column it was fitted on.
    """
    if isinstance(model, PipelineModel):
        return list(model.stages[:-1]), model.stages[-1], VECTOR
    return [], model, model.getFeaturesCol()


def vote_columns(model) -> list[str]:
    """Names of the per-tree columns ``score(..., keep_votes=True)`` adds for a forest."""
    _, clf, _ = _split(model)
    if isinstance(clf, RandomForestClassificationModel):
        return [f"tree_{i + 1}" for i in range(len(clf.trees))]
    return []


def score(model, df: DataFrame, prediction: str = "prediction", keep_votes: bool = False) -> DataFrame:
    """Add ``prediction`` (a double class) to every row of ``df``; all input columns are kept.

    ``model`` is a ``PipelineModel`` from :mod:`cuvee.operators.models`, or a
    bare ``pyspark.ml`` classifier whose feature vector column is in ``df``.
    """
    prep, clf, features = _split(model)
    out = df
    for stage in prep:
        out = stage.transform(out)
    if isinstance(clf, RandomForestClassificationModel):
        names = vote_columns(model)
        for tree, name in zip(clf.trees, names):
            out = _prediction_only(tree, name, features).transform(out)
        out = out.withColumn(prediction, majority_vote([F.col(n) for n in names], clf.numClasses))
        if not keep_votes:
            out = out.drop(*names)
    else:
        out = _prediction_only(clf, prediction, features).transform(out)
    return out.drop(VECTOR) if prep else out


def score_null_on_error(model: PipelineModel, df: DataFrame, prediction: str = "prediction", features=FEATURES) -> DataFrame:
    """Score every row without failing: rows with a null or NaN feature get ``scored`` false and a
    null prediction.

    Unusable rows are given zeros for the model and their class is masked
    afterwards, so valid and invalid rows share one pass with no split or union.
    """
    ok = features_usable(features)
    patched = df.withColumn("scored", ok).select(
        *[c for c in df.columns if c not in features],
        "scored",
        *[F.when(F.col("scored"), F.col(c)).otherwise(F.lit(0.0)).alias(c) for c in features],
    )
    scored = score(model, patched, prediction)
    return scored.select(
        *[c for c in df.columns if c not in features],
        "scored",
        F.when(F.col("scored"), F.col(prediction)).alias(prediction),
    )


def misclassified_rows(scored: DataFrame, prediction: str = "prediction", label: str = LABEL) -> DataFrame:
    """Rows whose prediction is null or differs from the label."""
    return scored.where(~F.col(prediction).eqNullSafe(F.col(label)))
