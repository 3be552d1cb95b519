"""Training and scoring straight from delivered text files: ``python -m cuvee.text_files``.

    python -m cuvee.text_files train /labs/training --validation /labs/validation --output /shared/wine
    python -m cuvee.text_files score /labs/new --model /shared/wine/models/RandomForestModel --output /shared/scored
    python -m cuvee.text_files score /labs/ungraded --ungraded --model ... --output ...

Scoring fits nothing: it loads a model that an earlier run saved.  Lines follow the
rules of :mod:`cuvee.sources.delimited`; header lines are skipped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import models
from cuvee.operators.scoring import score
from cuvee.plans import jobs
from cuvee.plans.jobs import JobPaths
from cuvee.schema import DELIMITER, NUM_CLASSES, NUM_FEATURES
from cuvee.sources.delimited import ingest_lines
from cuvee.sources.lines import read_lines
from cuvee.sources.sinks import write_table


def file_lines(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """The lines of all files below ``path`` with a ``line_id`` in file order and their ``dataset``."""
    lines = read_lines(spark, path).select("value", F.lit(dataset).alias("dataset"))
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def train(
    spark: SparkSession, training: str, output: str, validation: str | None = None, names=models.MODEL_KINDS
) -> DataFrame | None:
    """Fit and save the named models on the training files.

    With validation files, also evaluate them and write the combined report, and
    return the F1 table.
    """
    lines, paths = file_lines(spark, training, "training"), JobPaths(output)
    if validation is not None:
        return jobs.compare_models(spark, lines.unionByName(file_lines(spark, validation, "validation")), paths, names)
    samples = ingest_lines(lines, paths.loaded, classes=NUM_CLASSES).accepted
    for name, model in models.fit_all(samples, names).items():
        models.save_model(model, paths.model(name))
    return None


def score_graded(spark: SparkSession, path: str, model_path: str, kind: str, output: str) -> DataFrame:
    """Score graded files with a saved model; write the prediction listing and the F1 report."""
    return jobs.batch_score(spark, file_lines(spark, path, "test"), model_path, jobs.KIND_OF_MODEL[kind], JobPaths(output))


def score_ungraded(spark: SparkSession, path: str, model_path: str, output: str) -> DataFrame:
    """Predict a grade for every line of files that have none: ``value`` and ``prediction``.

    Eleven fields suffice; what follows them is not read.  Rejected lines are written
    with a reason below ``loaded/``, the predictions to ``scored/``.
    """
    paths = JobPaths(output)
    text = F.rtrim("line", F.lit(DELIMITER))
    enough = F.size(F.split(text, DELIMITER, NUM_FEATURES + 1)) >= NUM_FEATURES
    # The loader reads twelve fields; a stand-in grade takes the place of the missing one.
    features = F.concat(F.substring_index(text, DELIMITER, NUM_FEATURES), F.lit(DELIMITER + "0"))
    letters = F.col("line").rlike("[A-Za-z]")
    lines = read_lines(spark, path).select(F.col("value").alias("line"))
    lines = lines.select("line", F.when(enough & ~letters, features).otherwise(F.col("line")).alias("value"))
    loaded = ingest_lines(lines, paths.loaded, keep=("line",))
    scored = score(models.load_model(model_path), loaded.accepted)
    write_table(scored.select(F.col("line").alias("value"), "prediction"), paths.scored)
    return spark.read.parquet(paths.scored)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cuvee.text_files", description="Train and score from text files.")
    commands = parser.add_subparsers(dest="command", required=True)
    fit = commands.add_parser("train", help="fit and save models")
    fit.add_argument("training")
    fit.add_argument("--validation", help="files to evaluate the models on")
    fit.add_argument("--models", nargs="+", choices=models.MODEL_KINDS, default=list(models.MODEL_KINDS))
    rate = commands.add_parser("score", help="score files with a saved model")
    rate.add_argument("files")
    rate.add_argument("--model", required=True, help="folder of a saved model")
    rate.add_argument("--kind", choices=models.MODEL_KINDS, default=models.FOREST, help="names the model in the report")
    rate.add_argument("--ungraded", action="store_true", help="the files have no grade column")
    for command in (fit, rate):
        command.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("cuvee").getOrCreate()
    if args.command == "train":
        train(spark, args.training, args.output, args.validation, tuple(args.models))
    elif args.ungraded:
        score_ungraded(spark, args.files, args.model, args.output)
    else:
        score_graded(spark, args.files, args.model, args.kind, args.output)


if __name__ == "__main__":
    main()
