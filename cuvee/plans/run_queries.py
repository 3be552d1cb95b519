"""Queries over recorded runs: the ``predictions`` and ``model_runs`` tables.

Every function takes a session and the folder holding the tables and returns
a DataFrame.  Where a result can be stated exactly in SQL, the SQL sits next
to the function as a constant named for what it computes; the tests run it in
DuckDB over the same tables and compare.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.config import job_path
from cuvee.functions.unicode import clean_label_text
from cuvee.operators import ensemble, intervals, metrics, reports, runs
from cuvee.operators.reports import normalized_kind
from cuvee.operators.scoring import misclassified_rows as misclassified
from cuvee.sources.sinks import write_lines, write_table
from cuvee.sources.tables import read_table

RUN = ["run_id"]


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predictions")


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def _run_stats(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.class_stats(_predictions(spark, folder), RUN)


# Per run and true class: support, predicted, tp and the run's row count n.
RUN_CLASS_STATS_SQL = """
WITH sup AS (
  SELECT run_id, label, count(*) AS support,
         count(*) FILTER (WHERE prediction = label) AS tp
  FROM predictions GROUP BY run_id, label),
pred AS (
  SELECT run_id, prediction AS label, count(*) AS predicted
  FROM predictions WHERE prediction IS NOT NULL GROUP BY run_id, prediction),
tot AS (SELECT run_id, count(*) AS n FROM predictions GROUP BY run_id),
st AS (
  SELECT sup.run_id, sup.label, sup.support, coalesce(pred.predicted, 0) AS predicted, sup.tp, tot.n
  FROM sup LEFT JOIN pred ON sup.run_id = pred.run_id AND sup.label = pred.label
  JOIN tot ON sup.run_id = tot.run_id),
m AS (
  SELECT *,
    CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (support + predicted) END AS f1,
    CASE WHEN predicted = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / predicted END AS precision,
    CAST(tp AS DOUBLE) / support AS recall,
    CASE WHEN n = support THEN NULL ELSE CAST(predicted - tp AS DOUBLE) / (n - support) END AS fpr
  FROM st),
w AS (
  SELECT run_id, max(n) AS n,
    sum(tp) / max(n) AS accuracy,
    sum(precision * support) / max(n) AS weighted_precision,
    sum(recall * support) / max(n) AS weighted_recall,
    sum(f1 * support) / max(n) AS weighted_f1,
    sum(fpr * support) / max(n) AS weighted_false_positive_rate
  FROM m GROUP BY run_id)
"""


# Counts per run, true class and predicted class (null prediction its own cell).
CONFUSION_MATRIX_SQL = """
SELECT run_id, label, prediction, count(*) AS n
FROM predictions GROUP BY run_id, label, prediction
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows of each run counted by true and predicted class."""
    return metrics.confusion_matrix(_predictions(spark, folder), RUN)


# Square confusion table per run over its true classes, columns c0..c9.
CONFUSION_MATRIX_DENSE_SQL = """
WITH cells AS (SELECT run_id, label, prediction, count(*) AS n FROM predictions GROUP BY run_id, label, prediction),
classes AS (SELECT DISTINCT run_id, label AS k FROM predictions)
SELECT l.run_id, l.label,
""" + ",\n".join(
    f"  CASE WHEN EXISTS (SELECT 1 FROM classes c WHERE c.run_id = l.run_id AND c.k = {k}) "
    f"THEN coalesce((SELECT sum(n) FROM cells x WHERE x.run_id = l.run_id AND x.label = l.label AND x.prediction = {k}), 0) "
    f"END::BIGINT AS c{k}"
    for k in range(10)
) + """
FROM (SELECT DISTINCT run_id, label FROM predictions) l
"""


def confusion_matrix_dense(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run and true class with a count column per class 0..9 (null for a class that
    is not a true class of the run)."""
    cells = metrics.confusion_matrix(_predictions(spark, folder), RUN)
    return metrics.dense_confusion(cells, RUN)


# Distinct true classes of each run.
CLASS_LABELS_SQL = "SELECT DISTINCT run_id, label FROM predictions"


def class_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's distinct true classes."""
    return _predictions(spark, folder).select("run_id", "label").distinct()


F1_BY_CLASS_SQL = RUN_CLASS_STATS_SQL + "SELECT run_id, label, support, predicted, tp, f1 FROM m"


def f1_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and true class: support, predicted, tp and F1."""
    return metrics.f1_by_class(_predictions(spark, folder), RUN)


PRECISION_BY_CLASS_SQL = RUN_CLASS_STATS_SQL + "SELECT run_id, label, precision FROM m"


def precision_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and true class: the share of that class's predictions that are right."""
    return metrics.with_class_metrics(_run_stats(spark, folder)).select("run_id", "label", "precision")


RECALL_BY_CLASS_SQL = RUN_CLASS_STATS_SQL + "SELECT run_id, label, recall FROM m"


def recall_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and true class: the share of that class's rows that are found."""
    return metrics.with_class_metrics(_run_stats(spark, folder)).select("run_id", "label", "recall")


def _weighted(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weighted_metrics(_run_stats(spark, folder), RUN)


WEIGHTED_F1_SQL = RUN_CLASS_STATS_SQL + "SELECT run_id, weighted_f1 FROM w"


def weighted_f1(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the support-weighted mean of per-class F1."""
    return _weighted(spark, folder).select("run_id", "weighted_f1")


WEIGHTED_PRECISION_SQL = RUN_CLASS_STATS_SQL + "SELECT run_id, weighted_precision FROM w"


def weighted_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the support-weighted mean of per-class precision."""
    return _weighted(spark, folder).select("run_id", "weighted_precision")


WEIGHTED_RECALL_SQL = RUN_CLASS_STATS_SQL + "SELECT run_id, weighted_recall FROM w"


def weighted_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the support-weighted mean of per-class recall (equal to accuracy)."""
    return _weighted(spark, folder).select("run_id", "weighted_recall")


WEIGHTED_FALSE_POSITIVE_RATE_SQL = RUN_CLASS_STATS_SQL + "SELECT run_id, weighted_false_positive_rate FROM w"


def weighted_false_positive_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the support-weighted mean of per-class false positive rates (null for one class)."""
    return _weighted(spark, folder).select("run_id", "weighted_false_positive_rate")


# Rows, correct rows and accuracy per run.
ACCURACY_SQL = """
SELECT run_id, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct,
       CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) AS accuracy
FROM predictions GROUP BY run_id
"""


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows, correct rows and their share."""
    return metrics.accuracy(_predictions(spark, folder), RUN)


METRICS_BY_RUN_SQL = RUN_CLASS_STATS_SQL + """
SELECT w.run_id, lower(trim(r.model_kind)) AS model_kind, w.n, w.accuracy, w.weighted_precision,
       w.weighted_recall, w.weighted_f1, w.weighted_false_positive_rate
FROM w LEFT JOIN model_runs r ON w.run_id = r.run_id
"""


def metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every headline metric of every recorded run, with its model kind."""
    kinds = _runs(spark, folder).select("run_id", normalized_kind(F.col("model_kind")).alias("model_kind"))
    return _weighted(spark, folder).join(kinds, "run_id", "left").select(
        "run_id", "model_kind", "n", "accuracy", "weighted_precision", "weighted_recall",
        "weighted_f1", "weighted_false_positive_rate",
    )


# Recorded predictions that miss their true class.
MISCLASSIFIED_ROWS_SQL = """
SELECT run_id, sample_id, prediction, label FROM predictions
WHERE prediction IS NULL OR prediction <> label
"""


def misclassified_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions that are null or differ from the label, unchanged."""
    return misclassified(_predictions(spark, folder)).select("run_id", "sample_id", "prediction", "label")


# Per run and class seen as a label or a non-null prediction: true and predicted shares.
PREDICTED_VS_TRUE_SHARE_SQL = """
WITH tot AS (SELECT run_id, count(*) AS n FROM predictions GROUP BY run_id),
t AS (SELECT run_id, label AS class, count(*) AS c FROM predictions GROUP BY ALL),
p AS (SELECT run_id, prediction AS class, count(*) AS c FROM predictions WHERE prediction IS NOT NULL GROUP BY ALL),
k AS (SELECT run_id, class FROM t UNION SELECT run_id, class FROM p)
SELECT k.run_id, k.class,
       CAST(coalesce(t.c, 0) AS DOUBLE) / tot.n AS true_share,
       CAST(coalesce(p.c, 0) AS DOUBLE) / tot.n AS predicted_share
FROM k JOIN tot USING (run_id)
LEFT JOIN t ON t.run_id = k.run_id AND t.class = k.class
LEFT JOIN p ON p.run_id = k.run_id AND p.class = k.class
"""


def predicted_vs_true_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and class: how often it is predicted against how often it is true."""
    return metrics.class_shares(_predictions(spark, folder), RUN)


RUN_LIFT_OVER_MAJORITY_SQL = RUN_CLASS_STATS_SQL + """,
top AS (SELECT run_id, arg_min(label, (-support, label)) AS majority_label,
               arg_min(support, (-support, label)) AS s, max(n) AS n
        FROM m GROUP BY run_id)
SELECT w.run_id, w.weighted_f1, top.majority_label,
       (CAST(top.s AS DOUBLE) / top.n) * 2.0 * top.s / (top.s + top.n) AS baseline_f1,
       w.weighted_f1 - (CAST(top.s AS DOUBLE) / top.n) * 2.0 * top.s / (top.s + top.n) AS lift
FROM w JOIN top USING (run_id)
"""


def run_lift_over_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: weighted F1 against always predicting the run's most frequent true class."""
    return metrics.lift_over_majority(_predictions(spark, folder), RUN)


def _one_copy_per_sample(samples: DataFrame, *cols: str) -> DataFrame:
    """One row per sample id.  Repeated sample rows are identical, so grouping on the id and
    the wanted columns keeps one copy, with a hash aggregation even for text columns."""
    return samples.select("sample_id", *cols).distinct()


# Accuracy and weighted F1 per run and winery region of the scored samples.
METRICS_BY_WINERY_REGION_SQL = """
WITH s AS (SELECT sample_id, any_value(winery_id) AS winery_id FROM wine_samples GROUP BY sample_id),
p AS (SELECT p.run_id, w.region, p.label, p.prediction
      FROM predictions p LEFT JOIN s ON p.sample_id = s.sample_id
      LEFT JOIN wineries w ON s.winery_id = w.winery_id),
sup AS (SELECT run_id, region, label, count(*) AS support, count(*) FILTER (WHERE prediction = label) AS tp
        FROM p GROUP BY ALL),
pr AS (SELECT run_id, region, prediction AS label, count(*) AS predicted FROM p WHERE prediction IS NOT NULL GROUP BY ALL),
tot AS (SELECT run_id, region, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct FROM p GROUP BY ALL),
m AS (SELECT sup.run_id, sup.region, sup.support,
             CASE WHEN sup.tp = 0 THEN 0.0 ELSE 2.0 * sup.tp / (sup.support + coalesce(pr.predicted, 0)) END AS f1
      FROM sup LEFT JOIN pr ON sup.run_id = pr.run_id AND sup.region IS NOT DISTINCT FROM pr.region AND sup.label = pr.label)
SELECT tot.run_id, tot.region, tot.n, CAST(tot.correct AS DOUBLE) / tot.n AS accuracy,
       (SELECT sum(f1 * support) FROM m WHERE m.run_id = tot.run_id AND m.region IS NOT DISTINCT FROM tot.region) / tot.n AS weighted_f1
FROM tot
"""


def metrics_by_winery_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's accuracy and weighted F1 broken down by the region of the scored samples.

    Samples are reduced to one (sample, winery) row and given their region
    through a size-checked broadcast of the small winery table; predictions
    then join that mapping on sample id, a key no run or region can skew.
    """
    wineries = read_table(spark, folder, "wineries").select("winery_id", "region")
    sample_region = _one_copy_per_sample(read_table(spark, folder, "wine_samples"), "winery_id").join(
        wineries, "winery_id", "left"
    ).select("sample_id", "region")
    scored = _predictions(spark, folder).select("run_id", "sample_id", "label", "prediction").join(
        sample_region, "sample_id", "left"
    )
    groups = ["run_id", "region"]
    weighted = metrics.weighted_metrics(metrics.class_stats(scored, groups), groups)
    return weighted.select("run_id", "region", "n", "accuracy", "weighted_f1")


# Accuracy per run and cleaned wine colour.
METRICS_BY_COLOR_SQL = """
WITH s AS (SELECT sample_id, any_value(color) AS color FROM wine_samples GROUP BY sample_id)
SELECT p.run_id, lower(regexp_replace(nfc_normalize(s.color), '^\\s+|\\s+$', '', 'g')) AS color,
       count(*) AS n, count(*) FILTER (WHERE p.prediction = p.label) AS correct,
       CAST(count(*) FILTER (WHERE p.prediction = p.label) AS DOUBLE) / count(*) AS accuracy
FROM predictions p LEFT JOIN s ON p.sample_id = s.sample_id
GROUP BY ALL
"""


def metrics_by_color(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's accuracy per wine colour, with case, spaces and accent forms unified.

    Rows are counted per raw colour spelling first; the Unicode clean-up (the
    only step Spark SQL lacks a built-in for) then runs on that handful of
    aggregated rows, and the counts are added up per cleaned colour.
    """
    colors = _one_copy_per_sample(read_table(spark, folder, "wine_samples"), "color")
    scored = _predictions(spark, folder).select("run_id", "sample_id", "label", "prediction").join(
        colors, "sample_id", "left"
    )
    raw = metrics.accuracy(scored, ["run_id", "color"])
    cleaned = raw.select("run_id", clean_label_text(F.col("color")).alias("color"), "n", "correct")
    return (
        cleaned.groupBy("run_id", "color")
        .agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


# Per model path, the succeeded run saved there last.
CURRENT_MODEL_PER_PATH_SQL = """
SELECT model_path, arg_max(run_id, (started_at, run_id)) AS run_id,
       lower(trim(arg_max(model_kind, (started_at, run_id)))) AS model_kind,
       CAST(max(started_at) AS TIMESTAMP) AS started_at
FROM model_runs WHERE status = 'succeeded' GROUP BY model_path
"""


def current_model_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """For each model path, the run whose saved model is there now."""
    return runs.current_model_per_path(_runs(spark, folder))


# Pairwise agreement of runs on the samples both scored.
RUN_AGREEMENT_SQL = """
WITH p AS (SELECT run_id, sample_id, any_value(prediction) AS prediction FROM predictions GROUP BY run_id, sample_id)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS common,
       count(*) FILTER (WHERE a.prediction = b.prediction) AS agree,
       CAST(count(*) FILTER (WHERE a.prediction = b.prediction) AS DOUBLE) / count(*) AS agreement
FROM p a JOIN p b ON a.sample_id = b.sample_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""


def run_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """For every pair of runs with common samples: how often their predictions agree."""
    return runs.run_agreement(_predictions(spark, folder))


def _kinds(spark: SparkSession, folder: str) -> DataFrame:
    return _runs(spark, folder).select("run_id", normalized_kind(F.col("model_kind")).alias("kind"))


# Listing lines per run: title, heading, then 'P : L' per row.
PREDICTION_LISTING_SQL = """
WITH k AS (SELECT run_id, lower(trim(model_kind)) AS kind FROM model_runs),
t AS (SELECT DISTINCT p.run_id,
        CASE k.kind WHEN 'logistic_regression' THEN 'Logicstic Regression Prediction for Wine Quality'
                    WHEN 'decision_tree' THEN 'Decision Tree Prediction for Wine Quality'
                    WHEN 'random_forest' THEN 'Random Forest Prediction for Wine Quality' END AS line
      FROM predictions p LEFT JOIN k ON p.run_id = k.run_id)
SELECT run_id, line FROM t
UNION ALL SELECT DISTINCT run_id, 'Predicted : Expected' FROM predictions
UNION ALL SELECT run_id, coalesce(CAST(prediction AS VARCHAR), 'null') || ' : ' || CAST(label AS VARCHAR) FROM predictions
"""


def prediction_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's scored rows as the text listing of predicted against expected class, written
    as text per run (title and heading first)."""
    preds = _predictions(spark, folder)
    titled = preds.join(_kinds(spark, folder), "run_id", "left")
    title = reports.kind_lookup(reports.LISTING_TITLES, F.col("kind"))
    listing = reports.prediction_listing(titled, title, RUN, order_key=F.xxhash64("sample_id", "scored_at"))
    path = job_path(spark, "prediction_listing", folder)
    write_lines(listing, path, order=["seq", "tiebreak"], partition_by=RUN)
    written = spark.read.schema("value string, run_id bigint").text(path)
    return written.select("run_id", F.col("value").alias("line"))


def _f1_report(spark: SparkSession, folder: str, preds: DataFrame, names: dict[str, str]) -> DataFrame:
    table = metrics.f1_table(preds, RUN).join(_kinds(spark, folder), "run_id", "left")
    return reports.metrics_report(table, reports.kind_lookup(names, F.col("kind")), RUN)


def _report_lines_sql(names: dict[str, str], runs_filter: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in names.items())
    return RUN_CLASS_STATS_SQL + f""",
kinds AS (SELECT run_id, CASE lower(trim(model_kind)) {cases} END AS name FROM model_runs),
picked AS ({runs_filter}),
lines AS (
  SELECT w.run_id, 1 AS seq, '********' || kinds.name || ' Matrix***************' AS line
  FROM w JOIN picked USING (run_id) LEFT JOIN kinds USING (run_id)
  UNION ALL
  SELECT m.run_id, 1 + row_number() OVER (PARTITION BY m.run_id ORDER BY m.label) AS seq,
         printf('Class %f F1 score = %f', m.label, round(m.f1, 6)) AS line
  FROM m JOIN picked USING (run_id)
  UNION ALL
  SELECT w.run_id, 2 + (SELECT count(*) FROM m WHERE m.run_id = w.run_id) AS seq,
         printf('Weighted F1 score = %f', round(w.weighted_f1, 6)) AS line
  FROM w JOIN picked USING (run_id))
"""


# Banner, per-class F1 lines and weighted F1 line of every run.
METRICS_REPORT_SQL = (
    _report_lines_sql(reports.SCORER_BANNER_NAMES, "SELECT DISTINCT run_id FROM predictions")
    + "SELECT run_id, CAST(seq AS INTEGER) AS seq, line FROM lines"
)


def metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's per-class and weighted F1 as the scoring programs' report lines."""
    lines = _f1_report(spark, folder, _predictions(spark, folder), reports.SCORER_BANNER_NAMES)
    return lines.select("run_id", F.col("seq").cast("int").alias("seq"), "line")


# The latest succeeded run of each kind with predictions, as report sections 1..3.
COMBINE_REPORTS_SQL = (
    _report_lines_sql(
        reports.TRAINER_BANNER_NAMES,
        "SELECT arg_max(run_id, (started_at, run_id)) AS run_id, lower(trim(model_kind)) AS kind "
        "FROM model_runs WHERE status = 'succeeded' AND run_id IN (SELECT run_id FROM predictions) "
        "GROUP BY lower(trim(model_kind))",
    )
    + """SELECT CAST(CASE picked.kind WHEN 'logistic_regression' THEN 1 WHEN 'decision_tree' THEN 2
                            WHEN 'random_forest' THEN 3 END AS INTEGER) AS section,
       CAST(lines.seq AS INTEGER) AS seq, lines.run_id, lines.line
FROM lines JOIN picked USING (run_id)
WHERE picked.kind IN ('logistic_regression', 'decision_tree', 'random_forest')"""
)


def combine_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The F1 reports of the latest succeeded linear, tree and forest runs, in that order, written
    as one text report."""
    preds = _predictions(spark, folder)
    scored_runs = preds.select("run_id").distinct()
    chosen = runs.latest_run_per_kind(_runs(spark, folder), scored_runs)
    section = reports.kind_lookup({k: i + 1 for i, k in enumerate(reports.KINDS)}, F.col("kind"))
    chosen = chosen.select("run_id", section.cast("int").alias("section")).where(F.col("section").isNotNull())
    picked = preds.join(chosen.select("run_id"), "run_id", "left_semi")
    lines = _f1_report(spark, folder, picked, reports.TRAINER_BANNER_NAMES).join(chosen, "run_id")
    out = lines.select("section", F.col("seq").cast("int").alias("seq"), "run_id", "line")
    write_table(out, job_path(spark, "combine_reports", folder, "lines"))
    written = spark.read.parquet(job_path(spark, "combine_reports", folder, "lines"))
    write_lines(written, job_path(spark, "combine_reports", folder, "report"), order=["section", "seq"])
    return written


def run_registry_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One evaluation row per run with predictions: model path, n, accuracy, weighted F1."""
    paths = _runs(spark, folder).select("run_id", "model_path")
    return _weighted(spark, folder).join(paths, "run_id", "left").select(
        "run_id", "model_path", "n", "accuracy", "weighted_f1"
    )


UPSERT_RUN_METRICS_SQL = RUN_CLASS_STATS_SQL + """
SELECT w.run_id, r.model_path, w.n, w.accuracy, w.weighted_f1
FROM w LEFT JOIN model_runs r ON w.run_id = r.run_id
"""


def _registry_path(spark: SparkSession, folder: str) -> str:
    """The run registry kept for the runs recorded in ``folder``: one registry per source, so
    runs merged from another source never linger in it."""
    return job_path(spark, "run_registry", folder)


def upsert_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every run's evaluation into the run registry table and return the registry."""
    return runs.upsert(spark, run_registry_rows(spark, folder), _registry_path(spark, folder), "run_id")


# Per run, its own accuracy and that of the most frequent prediction of all runs.
ENSEMBLE_VOTE_SQL = """
WITH s AS (SELECT DISTINCT run_id, sample_id, prediction, label FROM predictions),
c AS (SELECT sample_id, prediction, count(*) AS n FROM s WHERE prediction IS NOT NULL AND NOT isnan(prediction) GROUP BY ALL),
v AS (SELECT DISTINCT ON (sample_id) sample_id, prediction AS vote FROM c ORDER BY sample_id, n DESC, prediction)
SELECT run_id, count(*) AS samples, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN vote = label THEN 1.0 ELSE 0.0 END) AS vote_accuracy
FROM s LEFT JOIN v USING (sample_id) GROUP BY run_id
"""


def ensemble_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Let all runs vote on each sample; per run, whether the vote grades better than the run alone.

    The vote result of every sample is written as a table.
    """
    scored = ensemble.scored_once(_predictions(spark, folder))
    path = job_path(spark, "ensemble_vote", folder)
    write_table(ensemble.vote_results(scored), path)
    return ensemble.compare_with_vote(scored, spark.read.parquet(path))


def weighted_f1_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's weighted F1 with a 95 % range, so that chance differences are not taken for progress."""
    return intervals.weighted_f1_interval(_predictions(spark, folder))
