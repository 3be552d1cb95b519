"""Training, saving and loading the three classifiers.

Defaults: a ten-class multinomial logistic
regression without intercept or regularisation (L-BFGS, 100 iterations,
tolerance 1e-6); a Gini decision tree of depth 5 with 32 bins; and a random
forest of three such trees with ``auto`` feature subsets and seed 12345.

Fitted models are ``PipelineModel`` objects holding the feature assembler and
the classifier, so a saved model scores raw feature columns directly and
``PipelineModel.load`` restores it without knowing its kind.  Training runs
on the executors (tree-aggregated gradients, per-level split histograms); only
the fitted weights and tree nodes come back to the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from cuvee.schema import FEATURES, LABEL, NUM_CLASSES

VECTOR = "features_vector"

LINEAR = "linear"
TREE = "tree"
FOREST = "forest"
MODEL_KINDS = (LINEAR, TREE, FOREST)


def with_class_count(df: DataFrame, label: str = LABEL, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Mark the label as nominal with ``num_classes`` values, so every model has that many classes
    even when the training rows hold fewer."""
    return df.withMetadata(label, {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": label}})


def feature_assembler(features=FEATURES) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR, handleInvalid="error")


def logistic_regression(max_iter: int = 100, tol: float = 1e-6, label: str = LABEL) -> LogisticRegression:
    return LogisticRegression(
        featuresCol=VECTOR,
        labelCol=label,
        family="multinomial",
        fitIntercept=False,
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=True,
        maxIter=max_iter,
        tol=tol,
    )


def linear_regression(label: str = LABEL) -> LinearRegression:
    """Ordinary least squares: the label as a number, without regularisation."""
    return LinearRegression(featuresCol=VECTOR, labelCol=label, regParam=0.0)


def decision_tree(max_depth: int = 5, max_bins: int = 32, seed: int = 0, label: str = LABEL) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol=VECTOR,
        labelCol=label,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
    )


def random_forest(
    num_trees: int = 3,
    max_depth: int = 5,
    max_bins: int = 32,
    subset: str = "auto",
    seed: int = 12345,
    label: str = LABEL,
    keep_places: bool = False,
) -> RandomForestClassifier:
    """A Gini forest.  With ``keep_places`` the fit stores which node of every tree a row has reached,
    instead of walking down from the root again for each level: the same forest, sooner if the trees
    are deep, for four more bytes per row and tree."""
    return RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=label,
        numTrees=num_trees,
        featureSubsetStrategy=subset,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        cacheNodeIds=keep_places,
        checkpointInterval=-1 if keep_places else 10,
    )


def estimator_for(kind: str) -> Estimator:
    """The default estimator of a model kind: ``linear``, ``tree`` or ``forest``."""
    if kind == LINEAR:
        return logistic_regression()
    if kind == TREE:
        return decision_tree()
    if kind == FOREST:
        return random_forest()
    raise ValueError(f"unknown model kind {kind!r}; expected one of {MODEL_KINDS}")


def fit(
    estimator: Estimator,
    train: DataFrame,
    features=FEATURES,
    label: str = LABEL,
    num_classes: int = NUM_CLASSES,
) -> PipelineModel:
    """Fit ``estimator`` on the feature columns and label of ``train``.

    ``train`` must hold valid rows only: labels that are whole numbers below
    ``num_classes`` and usable features.  The fit runs on the partitions that
    ``train`` comes in, whatever its size: a seeded forest depends on them, so the
    same rows in the same partitions give the same model on any cluster.  Every
    estimator persists its own compact training form, so nothing is cached here.
    """
    labeled = with_class_count(train.select(*features, label), label, num_classes)
    return Pipeline(stages=[feature_assembler(features), estimator]).fit(labeled)


def fit_all(train: DataFrame, kinds=MODEL_KINDS, features=FEATURES, label: str = LABEL) -> dict[str, PipelineModel]:
    """Fit several model kinds on the same rows.

    The fits are submitted from separate threads so their Spark jobs run side by
    side: the logistic regression's many short iterations leave the cluster idle
    between jobs, and the tree fits fill those gaps.
    """
    with ThreadPoolExecutor(max_workers=len(kinds)) as pool:
        futures = {kind: pool.submit(fit, estimator_for(kind), train, features, label) for kind in kinds}
        return {kind: futures[kind].result() for kind in kinds}


def train_logistic_regression(train: DataFrame, **params) -> PipelineModel:
    return fit(logistic_regression(**params), train)


def train_decision_tree(train: DataFrame, **params) -> PipelineModel:
    return fit(decision_tree(**params), train)


def train_random_forest(train: DataFrame, **params) -> PipelineModel:
    return fit(random_forest(**params), train)


def save_model(model: PipelineModel, path: str) -> str:
    """Save ``model`` at ``path``, replacing any model saved there before."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Reload a model saved by :func:`save_model`; its kind is read from the saved metadata."""
    return PipelineModel.load(path)
