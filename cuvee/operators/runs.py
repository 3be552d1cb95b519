"""Bookkeeping over recorded training runs and their predictions."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators.reports import normalized_kind

SUCCEEDED = "succeeded"


def current_model_per_path(runs: DataFrame) -> DataFrame:
    """Per model path, the succeeded run whose save is the one there now: latest ``started_at``,
    ties to the larger ``run_id``.  A max over a struct needs no sort or window."""
    latest = (
        runs.where(F.col("status") == SUCCEEDED)
        .groupBy("model_path")
        .agg(F.max(F.struct("started_at", "run_id", "model_kind")).alias("top"))
    )
    return latest.select(
        "model_path",
        F.col("top.run_id").alias("run_id"),
        normalized_kind(F.col("top.model_kind")).alias("model_kind"),
        F.col("top.started_at").alias("started_at"),
    )


def latest_run_per_kind(runs: DataFrame, scored_runs: DataFrame) -> DataFrame:
    """Per normalised model kind, the latest succeeded run (ties to the larger id) among runs
    that appear in ``scored_runs`` (a one-column frame of run ids)."""
    ok = runs.where(F.col("status") == SUCCEEDED).join(scored_runs, "run_id", "left_semi")
    return (
        ok.select(normalized_kind(F.col("model_kind")).alias("kind"), "started_at", "run_id")
        .groupBy("kind")
        .agg(F.max(F.struct("started_at", "run_id")).alias("top"))
        .select("kind", F.col("top.run_id").alias("run_id"))
    )


def run_agreement(predictions: DataFrame) -> DataFrame:
    """For every pair of runs with a common sample: common samples, equal non-null predictions,
    and their ratio.

    Each sample's predictions meet in a join on the sample; the pairs are
    counted within the tasks that make them, so what is shuffled afterwards is
    one partial count per pair of runs and task.
    """
    rows = predictions.select("sample_id", "run_id", "prediction").distinct()
    left = rows.select("sample_id", F.col("run_id").alias("run_a"), F.col("prediction").alias("prediction_a"))
    right = rows.select("sample_id", F.col("run_id").alias("run_b"), F.col("prediction").alias("prediction_b"))
    equal = F.when(F.col("prediction_a") == F.col("prediction_b"), F.lit(1))
    return (
        left.join(right, "sample_id")
        .where(F.col("run_a") < F.col("run_b"))
        .groupBy("run_a", "run_b")
        .agg(F.count(F.lit(1)).alias("common"), F.count(equal).alias("agree"))
        .withColumn("agreement", F.col("agree") / F.col("common"))
    )


def upsert(spark: SparkSession, updates: DataFrame, path: str, key: str) -> DataFrame:
    """Merge ``updates`` into the versioned table at ``path``, one row per ``key``.

    Each merge makes a new version ``v=<n>`` holding the old rows whose key is not
    updated plus all updated rows; readers take the newest version.  The version is
    written aside and renamed when complete, so a merge that stops midway leaves the
    previous one in force, and merging the same rows again gives the same table.  If
    another merge took the number meanwhile, this one starts again from its result: no
    merge is lost where the file system renames folders in one step.
    """
    while True:
        current = latest_version(spark, path)
        if current is None:
            merged = updates
        else:
            old = spark.read.parquet(version_folder(path, current)).select(*updates.columns)
            # One aggregation instead of an anti-join, so the updates are computed once.
            ranked = [d.select(F.col(key).alias("key"), F.lit(r).alias("rank"), F.struct(*updates.columns).alias("row")) for r, d in enumerate((old, updates))]
            newest = ranked[0].unionByName(ranked[1]).groupBy("key").agg(F.max_by("row", "rank").alias("row"))
            merged = newest.select("row.*")
        version = write_version(merged, path, (current or 0) + 1)
        if version is not None:
            return spark.read.parquet(version_folder(path, version))


def write_version(rows: DataFrame, path: str, number: int, partition_by: Sequence[str] = ()) -> int | None:
    """Write ``rows`` aside, then make them version ``number`` in one step; None if another run was first."""
    aside = f"{path}/_merge-{uuid4().hex}"
    rows.write.partitionBy(*partition_by).parquet(aside)
    _mark_committed(rows.sparkSession, aside)
    return _publish(rows.sparkSession, aside, path, number)


def append_new(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Append to the table at ``path`` the rows whose ``key`` is not in it yet; returns the whole table.

    What an earlier run wrote before it stopped is in the table or is not, row by row, so
    a rerun adds what is missing and repeats nothing.  ``key`` must be unique in ``rows``.
    """
    spark = rows.sparkSession
    fs, folder, _ = _fs(spark, path)
    fs.mkdirs(folder)
    reader = spark.read.schema(rows.schema)
    rows.join(reader.parquet(path).select(key), key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
    return reader.parquet(path)


def unscored_samples(samples: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per sample for which no run has recorded a prediction; null predictions do not count."""
    scored = predictions.where("prediction is not null").select("sample_id")
    return samples.join(scored, "sample_id", "left_anti").dropDuplicates(["sample_id"])


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    current = latest_version(spark, path)
    return None if current is None else spark.read.parquet(version_folder(path, current))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _mark_committed(spark: SparkSession, target: str) -> None:
    fs, hpath, jvm = _fs(spark, target + "/_COMMITTED")
    fs.create(hpath, True).close()


def version_folder(path: str, number: int) -> str:
    return f"{path}/v={number:08d}"


def _publish(spark: SparkSession, aside: str, path: str, number: int) -> int | None:
    """Rename the complete folder ``aside`` to version ``number`` or, past folders that were never
    committed, the next free one.  None, with ``aside`` removed, if another merge was first."""
    fs, source, jvm = _fs(spark, aside)
    source = fs.makeQualified(source)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    # Without options, renaming fails if the target exists.
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    while True:
        target = fs.makeQualified(jvm.org.apache.hadoop.fs.Path(version_folder(path, number)))
        try:
            files.rename(source, target, options)
            return number
        except Py4JJavaError:
            if not fs.exists(target):
                raise
        if fs.exists(jvm.org.apache.hadoop.fs.Path(target, "_COMMITTED")):
            fs.delete(source, True)
            return None
        number += 1


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions under ``path``, in order."""
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    folders = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("v=")]
    return sorted(int(f.getName()[2:]) for f in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(f, "_COMMITTED")))


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Newest committed version number under ``path``, or None."""
    return max(committed_versions(spark, path), default=None)
