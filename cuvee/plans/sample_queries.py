"""Queries over typed samples: the ``wine_samples`` and ``wineries`` tables.

Training rows are valid samples (grade an integer class, every feature
present and not NaN) of dataset ``training``; validation rows the valid
samples of ``validation``.  Repeated sample rows count each time.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.config import job_path
from cuvee.operators import distributions, importance, metrics, models, overlap, profiling, runs, samples, tuning, validation
from cuvee.operators.scoring import score, score_null_on_error as null_on_error
from cuvee.schema import FEATURES, LABEL
from cuvee.sources.delimited import read_labeled_delimited
from cuvee.sources.lines import read_lines
from cuvee.sources.sinks import export_delimited, write_table
from cuvee.sources.tables import read_table


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wine_samples")


def _labeled(spark: SparkSession, folder: str, dataset: str) -> DataFrame:
    return samples.labeled_samples(_samples(spark, folder).where(F.col("dataset") == dataset))


# Valid samples as label and feature array.
_VALID = (
    "quality BETWEEN 0 AND 9 AND "
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)
)

ASSEMBLE_LABELED_POINTS_SQL = (
    "SELECT sample_id, dataset, CAST(quality AS DOUBLE) AS label, ["
    + ", ".join(FEATURES)
    + "] AS features FROM wine_samples WHERE "
    + _VALID
)


def assemble_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid samples as ``label`` and an eleven-value ``features`` array, the shape every trainer
    and scorer takes."""
    return samples.assemble_labeled_points(_samples(spark, folder))


# Rows per dataset and sample status.
VALIDATE_SAMPLES_SQL = (
    "SELECT dataset, CASE WHEN quality IS NULL THEN 'no_label' WHEN quality NOT BETWEEN 0 AND 9 THEN 'bad_label' "
    "WHEN NOT ("
    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)
    + ") THEN 'bad_features' ELSE 'ok' END AS status, count(*) AS rows FROM wine_samples GROUP BY ALL"
)


def validate_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per dataset and status (ok, no_label, bad_label, bad_features); rows that are not ok
    are written to a quarantine table with their status."""
    data = _samples(spark, folder)
    write_table(samples.unusable_samples(data), job_path(spark, "validate_samples", folder, "quarantine"))
    return samples.status_counts(data)


# What the exported files must read back as: every valid sample's dataset, label and features.
EXPORT_SAMPLES_DELIMITED_SQL = (
    "SELECT dataset, CAST(quality AS DOUBLE) AS label, ["
    + ", ".join(FEATURES)
    + "] AS features FROM wine_samples WHERE "
    + _VALID
)


def export_samples_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Export valid samples as ``;``-delimited lab files, one folder per dataset, then read them
    back with the lab-line loader: the result must equal the samples exported."""
    valid = _samples(spark, folder).where(samples.valid_sample())
    path = job_path(spark, "export_samples_delimited", folder, "files")
    export_delimited(valid, path)
    loaded = read_labeled_delimited(read_lines(spark, path), keep=("dataset",))
    return loaded.accepted.select(
        "dataset", LABEL, F.array(*[F.col(c) for c in FEATURES]).alias("features")
    )


SPLIT_OVERLAP_SQL = (
    "WITH v AS (SELECT dataset, " + ", ".join(FEATURES) + ", quality FROM wine_samples WHERE " + _VALID + "),\n"
    "t AS (SELECT DISTINCT " + ", ".join(FEATURES) + ", quality FROM v WHERE dataset = 'training'),\n"
    "h AS (SELECT * FROM v WHERE dataset IN ('validation', 'test')),\n"
    "hit AS (SELECT h.* FROM h SEMI JOIN t USING (" + ", ".join(FEATURES) + ", quality)),\n"
    "d AS (SELECT * FROM (VALUES ('validation'), ('test')) x(dataset))\n"
    "SELECT d.dataset,\n"
    "  (SELECT count(*) FROM (SELECT DISTINCT * FROM hit WHERE hit.dataset = d.dataset)) AS shared_vectors,\n"
    "  (SELECT count(*) FROM hit WHERE hit.dataset = d.dataset) AS affected_rows,\n"
    "  (SELECT count(*) FROM h WHERE h.dataset = d.dataset) AS rows\n"
    "FROM d"
)


def split_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Validation and test samples whose features and grade also occur among training samples."""
    return overlap.split_overlap(_samples(spark, folder))


def _fit(spark: SparkSession, folder: str, kind: str) -> PipelineModel:
    return models.fit(models.estimator_for(kind), _labeled(spark, folder, "training"))


def _measure(spark: SparkSession, folder: str, model: PipelineModel) -> DataFrame:
    scored = score(model, _labeled(spark, folder, "validation"))
    return metrics.f1_table(scored)


def train_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic regression on training samples; per-class and weighted F1 on validation."""
    return _measure(spark, folder, _fit(spark, folder, models.LINEAR))


def train_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the decision tree on training samples; per-class and weighted F1 on validation."""
    return _measure(spark, folder, _fit(spark, folder, models.TREE))


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the random forest on training samples; per-class and weighted F1 (hard vote) on
    validation."""
    return _measure(spark, folder, _fit(spark, folder, models.FOREST))


def _score(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    model = _fit(spark, folder, kind)
    return score(model, _labeled(spark, folder, "validation")).select("sample_id", LABEL, "prediction")


def score_logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Validation samples scored by a logistic regression fitted on training samples."""
    return _score(spark, folder, models.LINEAR)


def score_decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Validation samples scored by a decision tree fitted on training samples."""
    return _score(spark, folder, models.TREE)


def score_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Validation samples scored by the three-tree forest, with each tree's vote and the hard
    majority vote."""
    model = _fit(spark, folder, models.FOREST)
    scored = score(model, _labeled(spark, folder, "validation"), keep_votes=True)
    return scored.select("sample_id", LABEL, "tree_1", "tree_2", "tree_3", "prediction")


def score_null_on_error(spark: SparkSession, folder: str) -> DataFrame:
    """Every graded validation sample scored by a decision tree, with a null prediction (and
    ``scored`` false) where a feature is null or NaN instead of a failure."""
    model = _fit(spark, folder, models.TREE)
    graded = _samples(spark, folder).where((F.col("dataset") == "validation") & samples.is_class(F.col("quality")))
    rows = graded.select("sample_id", F.col("quality").cast("double").alias(LABEL), *FEATURES)
    return null_on_error(model, rows).select("sample_id", LABEL, "scored", "prediction")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Save a fitted forest over an earlier model at the same path, reload it and score the
    validation samples with both: ``before`` and ``after`` must agree on every row."""
    path = job_path(spark, "model_roundtrip", folder, "RandomForestModel")
    models.save_model(_fit(spark, folder, models.TREE), path)
    forest = _fit(spark, folder, models.FOREST)
    models.save_model(forest, path)
    reloaded = models.load_model(path)
    rows = _labeled(spark, folder, "validation")
    both = score(reloaded, score(forest, rows, prediction="before"), prediction="after")
    return both.select("sample_id", LABEL, "before", "after")


def majority_label(train: DataFrame, label: str = LABEL) -> float:
    """The label with the most training rows, ties to the smallest (a single scalar)."""
    top = train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col(label).alias("cls"))).alias("top")
    )
    return top.first()["top"]["cls"]


MAJORITY_CLASS_BASELINE_SQL = (
    "WITH v AS (SELECT dataset, CAST(quality AS DOUBLE) AS label FROM wine_samples WHERE " + _VALID + "),\n"
    "b AS (SELECT label FROM v WHERE dataset = 'training' GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),\n"
    "h AS (SELECT label FROM v WHERE dataset = 'validation'),\n"
    "n AS (SELECT count(*) AS n FROM h),\n"
    "s AS (SELECT h.label, count(*) AS support FROM h GROUP BY h.label),\n"
    "f AS (SELECT s.label, s.support, CASE WHEN s.label = b.label THEN 2.0 * s.support / (s.support + n.n) ELSE 0.0 END AS f1,\n"
    "      b.label AS baseline_label FROM s, b, n)\n"
    "SELECT label, support, f1, sum(f1 * support) OVER () / sum(support) OVER () AS weighted_f1, baseline_label FROM f"
)


def majority_class_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Validation F1 of always predicting the most frequent training grade: the floor every model
    must beat."""
    baseline = majority_label(_labeled(spark, folder, "training"))
    validation = _labeled(spark, folder, "validation").withColumn("prediction", F.lit(baseline))
    return metrics.f1_table(validation).withColumn("baseline_label", F.lit(baseline))


def compare_models_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all three models once each on the same training samples, save each, and tabulate
    their validation F1 side by side."""
    fitted = models.fit_all(_labeled(spark, folder, "training"))
    for name, model in fitted.items():
        models.save_model(model, job_path(spark, "compare_models_samples", folder, "models", name))
    rows = _labeled(spark, folder, "validation")
    for name, model in fitted.items():
        rows = score(model, rows, prediction=f"pred_{name}")
    stacked = F.array(
        *[F.struct(F.lit(name).alias("model"), F.col(f"pred_{name}").alias("prediction")) for name in fitted]
    )
    long = rows.select(LABEL, F.inline(stacked))
    return metrics.f1_table(long, ["model"]).select("model", LABEL, "support", "f1", "weighted_f1")


# Rows per dataset and grade with their share.
CLASS_DISTRIBUTION_SQL = """
SELECT dataset, quality, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM wine_samples GROUP BY dataset, quality
"""


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Samples per grade in each dataset, and their share: the class imbalance before training."""
    return profiling.class_distribution(_samples(spark, folder))


FEATURE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT dataset, '{c}' AS feature, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE isnan({c})) AS nans, "
    f"min({c}) FILTER (WHERE NOT isnan({c})) AS min, max({c}) FILTER (WHERE NOT isnan({c})) AS max, "
    f"avg({c}) FILTER (WHERE NOT isnan({c})) AS mean, stddev_samp({c}) FILTER (WHERE NOT isnan({c})) AS stddev "
    f"FROM wine_samples GROUP BY dataset"
    for c in FEATURES
)


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and feature: nulls, NaNs, range, mean and sample standard deviation."""
    return profiling.feature_summary(_samples(spark, folder))


QUALITY_SHARE_BY_MONTH_SQL = """
SELECT dataset, CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE) AS month, quality, count(*) AS rows,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY dataset, CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE)) AS share
FROM wine_samples GROUP BY 1, 2, 3
"""


def quality_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Grade mix per dataset and UTC month of measurement."""
    return profiling.quality_share_by_month(_samples(spark, folder))


WINERY_QUALITY_PROFILE_SQL = """
WITH s AS (SELECT winery_id, sample_id, max(quality) AS q FROM wine_samples WHERE winery_id IS NOT NULL GROUP BY ALL)
SELECT s.winery_id, trim(any_value(w.name)) AS name, count(*) AS samples,
       count(*) FILTER (WHERE q BETWEEN 0 AND 9) AS graded,
       avg(q) FILTER (WHERE q BETWEEN 0 AND 9) AS mean_quality
FROM s LEFT JOIN wineries w ON s.winery_id = w.winery_id GROUP BY s.winery_id
"""


def winery_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per winery: distinct samples, distinct graded samples and their mean grade."""
    return profiling.winery_quality_profile(_samples(spark, folder), read_table(spark, folder, "wineries"))


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate deciles of every feature per dataset, from mergeable sketches."""
    return profiling.approx_feature_quantiles(_samples(spark, folder))


def approx_distinct_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: valid rows and an estimate of distinct (features, grade) vectors."""
    return profiling.approx_distinct_vectors(_samples(spark, folder))


def approx_median_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per grade and feature over valid samples: row count and approximate median."""
    return profiling.approx_median_by_class(_samples(spark, folder))


_MEASURED = "isfinite({c}) AND {c} >= 0"

# Largest gap between cumulative shares, over all values of a feature.
FEATURE_DRIFT_SQL = (
    "WITH v AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, {c} AS x, CASE WHEN dataset <> 'training' THEN "
        f"CAST(date_trunc('month', timezone('UTC', measured_at)) AS DATE) END AS month FROM wine_samples WHERE {_MEASURED.format(c=c)}"
        for c in FEATURES
    )
    + """),
m AS (SELECT DISTINCT feature, month FROM v WHERE month IS NOT NULL),
c AS (SELECT m.feature, m.month, v.x, count(*) FILTER (WHERE v.month = m.month) AS new, count(*) FILTER (WHERE v.month IS NULL) AS base
      FROM m JOIN v ON v.feature = m.feature GROUP BY ALL),
r AS (SELECT *, sum(new) OVER w AS new_through, sum(base) OVER w AS base_through,
        sum(new) OVER (PARTITION BY feature, month) AS n, sum(base) OVER (PARTITION BY feature, month) AS base_n
      FROM c WINDOW w AS (PARTITION BY feature, month ORDER BY x))
SELECT month, feature, CAST(max(n) AS BIGINT) AS n,
  max(CASE WHEN base_n > 0 THEN abs(new_through / n - base_through / base_n) END) AS drift
FROM r GROUP BY month, feature"""
)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and feature, how far new measurements have moved from the training samples' distribution."""
    return distributions.feature_drift(_samples(spark, folder))


# Distinct samples with unusable measurements replaced by the training median.
REPAIR_SAMPLES_SQL = (
    "WITH s AS (SELECT DISTINCT ON (sample_id) * FROM wine_samples),\nm AS (SELECT "
    + ", ".join(f"median({c}) FILTER (WHERE {_MEASURED.format(c=c)}) AS {c}" for c in FEATURES)
    + " FROM s WHERE dataset = 'training')\nSELECT sample_id, dataset, "
    + ", ".join(f"CASE WHEN {_MEASURED.format(c='s.' + c)} THEN s.{c} ELSE m.{c} END AS {c}" for c in FEATURES)
    + ", quality, CAST("
    + " + ".join(f"CASE WHEN {_MEASURED.format(c='s.' + c)} THEN 0 ELSE 1 END" for c in FEATURES)
    + " AS INTEGER) AS repaired FROM s, m"
)


def repair_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every measured sample once, with null, NaN, infinite and negative measurements replaced by
    the training median; written as a table."""
    path = job_path(spark, "repair_samples", folder)
    write_table(distributions.repair_samples(_samples(spark, folder)), path)
    return spark.read.parquet(path)


# Pearson correlations of all pairs of features, and of features with the grade.
FEATURE_CORRELATIONS_SQL = (
    "WITH s AS (SELECT "
    + ", ".join(f"CASE WHEN {_MEASURED.format(c=c)} THEN {c} END AS {c}" for c in FEATURES)
    + ", CASE WHEN quality BETWEEN 0 AND 9 THEN CAST(quality AS DOUBLE) END AS quality FROM wine_samples)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS a, '{b}' AS b, count(*) AS n, CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation "
        f"FROM s WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
        for a, b in combinations((*FEATURES, "quality"), 2)
    )
)


def feature_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every two measurements and of each with the grade: which ones carry
    information, and which repeat each other."""
    return distributions.feature_correlations(_samples(spark, folder))


def regress_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the grade as a linear function of the measurements and save the model.

    Returns the intercept and each feature's coefficient, with the errors on validation samples.
    """
    complete = reduce(and_, [distributions.measured(F.col(c)) for c in FEATURES])
    rows = samples.labeled_samples(_samples(spark, folder).where(complete))
    model = models.fit(models.linear_regression(), rows.where("dataset = 'training'"))
    models.save_model(model, job_path(spark, "regress_quality", folder, "LinearRegressionModel"))
    fitted = model.stages[-1]
    errors = metrics.regression_errors(model.transform(rows.where("dataset = 'validation'"))).first()
    terms = zip(("intercept", *FEATURES), (fitted.intercept, *fitted.coefficients.tolist()), strict=True)
    schema = "term string, coefficient double, rmse double, mae double, r2 double"
    return spark.createDataFrame([(*term, *errors) for term in terms], schema)


def score_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a grade for every sample that no recorded run has scored, graded or not.

    New predictions are appended to a table; samples that are in it already are not
    added again.
    """
    open_samples = runs.unscored_samples(_samples(spark, folder), read_table(spark, folder, "predictions"))
    model = _fit(spark, folder, models.FOREST)
    scored = null_on_error(model, open_samples).select("sample_id", "dataset", "quality", "prediction")
    table = runs.append_new(scored, job_path(spark, "score_backlog", folder), "sample_id")
    return table.join(open_samples.select("sample_id"), "sample_id", "left_semi")


def tune_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit forests of several sizes and depths, choose by validation F1, save the chosen one and
    measure it once on the test samples."""
    found = tuning.fit_candidates(_labeled(spark, folder, "training"), _labeled(spark, folder, "validation"))
    best = tuning.best_candidate(found)
    models.save_model(best.model, job_path(spark, "tune_forest", folder, "RandomForestModel"))
    test_f1 = metrics.headline_f1(score(best.model, _labeled(spark, folder, "test")))
    rows = [(c.num_trees, c.max_depth, c.validation_f1, c is best, test_f1 if c is best else None) for c in found]
    return spark.createDataFrame(rows, "num_trees int, max_depth int, validation_f1 double, chosen boolean, test_f1 double")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How far the forest's validation F1 falls when one measurement is shuffled among the samples."""
    return importance.feature_importance(_fit(spark, folder, models.FOREST), _labeled(spark, folder, "validation"))


def cross_validate_wineries(spark: SparkSession, folder: str) -> DataFrame:
    """Per winery, how many of its samples are graded right by a forest that has seen only other
    producers' wines; the folds are written as a table."""
    rows = samples.labeled_samples(_samples(spark, folder).where(F.col("winery_id").isNotNull()), keep=("winery_id",))
    path = write_table(validation.assign_folds(rows, "winery_id"), job_path(spark, "cross_validate_wineries", folder, "folds"))
    return validation.cross_validate(rows, spark.read.parquet(path), "winery_id")


def retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the past quarter by quarter: does a forest retrained on everything known by then grade
    new wines better than one never retrained?"""
    return validation.backtest_retraining(samples.labeled_samples(_samples(spark, folder), keep=("measured_at", "ingested_at")))
