"""End-to-end jobs: train and validate, compare models, batch score.

Each job takes DataFrames and output paths, writes every output with
overwrite semantics (so a rerun after a stop replaces models, tables and
reports instead of adding to them) and returns its result table as read back
from storage.  Parsed inputs are written once as Parquet and reused, which
also cuts the lineage: a lost executor during training recomputes from the
written table, not from the raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import metrics, models, reports
from cuvee.operators.scoring import score
from cuvee.schema import LABEL, NUM_CLASSES
from cuvee.sources.delimited import LoadResult, ingest_lines
from cuvee.sources.sinks import write_lines, write_table

# Registry kind of each model name used by the jobs.
KIND_OF_MODEL = {
    models.LINEAR: reports.LOGISTIC_REGRESSION,
    models.TREE: reports.DECISION_TREE,
    models.FOREST: reports.RANDOM_FOREST,
}

# Folder name of each saved model.
MODEL_FOLDERS = {
    models.LINEAR: "LogisticRegressionModel",
    models.TREE: "DecisionTreeModel",
    models.FOREST: "RandomForestModel",
}


@dataclass(frozen=True)
class JobPaths:
    """Where a job writes: parsed samples, quarantine, models, tables and reports."""

    root: str

    def of(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def loaded(self) -> str:
        """Parsed lines: ``outcome=accepted`` samples and the ``outcome=rejected`` quarantine."""
        return self.of("loaded")

    def model(self, name: str) -> str:
        return self.of("models/" + MODEL_FOLDERS.get(name, name))

    @property
    def confusion(self) -> str:
        return self.of("confusion")

    @property
    def metrics(self) -> str:
        return self.of("metrics")

    @property
    def report(self) -> str:
        return self.of("report")

    @property
    def scored(self) -> str:
        return self.of("scored")


def load_split_lines(lines: DataFrame, paths: JobPaths, datasets=("training", "validation")) -> LoadResult:
    """Parse the lines of the given datasets once, rejecting labels that are not classes,
    and write accepted rows and the quarantine (by dataset)."""
    subset = lines.where(F.col("dataset").isin(*datasets))
    return ingest_lines(subset, paths.loaded, classes=NUM_CLASSES)


def f1_report_lines(table: DataFrame, banner_names: dict[str, str], section_of: dict[str, int]) -> DataFrame:
    """Report lines of an F1 table with a ``model`` column: one numbered section per model."""
    name = reports.kind_lookup({m: banner_names[KIND_OF_MODEL[m]] for m in section_of}, F.col("model"))
    lines = reports.metrics_report(table, name, groups=["model"])
    return lines.withColumn("section", reports.kind_lookup(section_of, F.col("model")))


def _evaluate_and_report(
    spark: SparkSession,
    scored_by_model: DataFrame,
    paths: JobPaths,
    order: list[str],
) -> DataFrame:
    cells = metrics.confusion_matrix(scored_by_model, ["model"])
    write_table(cells, paths.confusion)
    table = metrics.f1_table_from_cells(spark.read.parquet(paths.confusion), ["model"])
    write_table(table, paths.metrics)
    written = spark.read.parquet(paths.metrics)
    section_of = {m: i + 1 for i, m in enumerate(order)}
    lines = f1_report_lines(written, reports.TRAINER_BANNER_NAMES, section_of)
    write_lines(lines, paths.report, order=["section", "seq"])
    return written.select("model", LABEL, "support", "f1", "weighted_f1")


def _scored_by_model(fitted: dict[str, PipelineModel], validation: DataFrame) -> DataFrame:
    """Score the validation rows with every model in one pass and stack the predictions as
    (model, label, prediction)."""
    out = validation
    for name, model in fitted.items():
        out = score(model, out, prediction=f"pred_{name}")
    stacked = F.array(
        *[F.struct(F.lit(name).alias("model"), F.col(f"pred_{name}").alias("prediction")) for name in fitted]
    )
    return out.select(LABEL, F.inline(stacked)).select("model", LABEL, "prediction")


def train_and_validate(spark: SparkSession, lines: DataFrame, model_name: str, paths: JobPaths) -> DataFrame:
    """Fit one model on the training lines, evaluate it on the validation lines, save it and write
    its F1 report.  Returns one row per validation class: model, label, support, f1, weighted_f1."""
    return compare_models(spark, lines, paths, names=(model_name,))


def compare_models(spark: SparkSession, lines: DataFrame, paths: JobPaths, names=models.MODEL_KINDS) -> DataFrame:
    """Fit each named model on the same training lines, evaluate all on the validation lines, save
    each at its own path and write one combined report in the given order."""
    return compare_loaded(spark, load_split_lines(lines, paths).accepted, paths, names)


def compare_loaded(spark: SparkSession, samples: DataFrame, paths: JobPaths, names=models.MODEL_KINDS) -> DataFrame:
    """:func:`compare_models` for labeled samples with a ``dataset`` column, however they were loaded."""
    train = samples.where(F.col("dataset") == "training")
    validation = samples.where(F.col("dataset") == "validation")
    fitted = models.fit_all(train, kinds=names)
    for name, model in fitted.items():
        models.save_model(model, paths.model(name))
    return _evaluate_and_report(spark, _scored_by_model(fitted, validation), paths, list(names))


def batch_score(spark: SparkSession, lines: DataFrame, model_path: str, kind: str, paths: JobPaths, dataset: str = "test") -> DataFrame:
    """Reload a saved model, score the labeled lines of ``dataset`` and write the scored rows, the
    prediction listing and, after it, the F1 report.  Labels are kept as read.

    Returns ``line_id, prediction, label`` for every accepted line, repeats included.
    """
    loaded = ingest_lines(lines.where(F.col("dataset") == dataset), paths.loaded)
    model = models.load_model(model_path)
    scored = score(model, loaded.accepted).select("line_id", "prediction", LABEL)
    write_table(scored, paths.scored)
    result = spark.read.parquet(paths.scored)
    listing = reports.prediction_listing(result, F.lit(reports.LISTING_TITLES[kind]), order_key=F.col("line_id"))
    table = metrics.f1_table(result)
    report = reports.metrics_report(table, F.lit(reports.SCORER_BANNER_NAMES[kind]))
    text = listing.select(F.lit(1).alias("section"), "seq", "tiebreak", "line").unionByName(
        report.select(F.lit(2).alias("section"), "seq", F.lit(0).cast("bigint").alias("tiebreak"), "line")
    )
    write_lines(text, paths.report, order=["section", "seq", "tiebreak"])
    return result
