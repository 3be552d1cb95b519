"""End-to-end jobs: outputs are written, reports have their shape, reruns replace outputs."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from cuvee.operators import models
from cuvee.plans import jobs
from cuvee.plans.jobs import JobPaths
from cuvee.sources.sinks import export_delimited
from cuvee.sources.lines import read_lines
from cuvee.sources.delimited import read_labeled_delimited
from cuvee.operators.samples import assemble_labeled_points, valid_sample
from cuvee.schema import FEATURES
from cuvee.sources.tables import read_table


def read_text(path):
    return "".join(open(p).read() for p in sorted(glob.glob(path + "/part-*")))


def test_compare_models_writes_models_and_report(spark, small, tmp_path):
    lines = read_table(spark, small, "wine_lines")
    paths = JobPaths(str(tmp_path / "job"))
    first = jobs.compare_models(spark, lines, paths).collect()
    again = jobs.compare_models(spark, lines, paths).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    supports = {}
    for r in first:
        supports.setdefault(r.label, set()).add(r.support)
        assert 0 <= r.f1 <= 1
    assert all(len(s) == 1 for s in supports.values())
    for name in models.MODEL_KINDS:
        assert models.load_model(paths.model(name)) is not None
    report = read_text(paths.report).splitlines()
    banners = [line for line in report if line.startswith("********")]
    assert banners == [
        "********Logistical Regression Matrix***************",
        "********Decision Tree Matrix***************",
        "********Random Forest Matrix***************",
    ]
    assert len(report) == len(first) + 6
    from cuvee.operators import metrics
    from cuvee.plans.sample_queries import majority_label

    loaded = spark.read.parquet(paths.loaded).where("outcome = 'accepted'")
    base = majority_label(loaded.where("dataset = 'training'"))
    validation = loaded.where("dataset = 'validation'").withColumn("prediction", F.lit(base))
    base_f1 = metrics.f1_table(validation).first().weighted_f1
    assert all(r.weighted_f1 > base_f1 for r in first)
    quarantine = spark.read.parquet(paths.loaded).where("outcome = 'rejected'")
    assert quarantine.where(F.col("reason").isNull() | F.col("value").isNull()).count() == 0
    accepted = spark.read.parquet(paths.loaded).where("outcome = 'accepted'")
    assert accepted.where(F.col("value").isNotNull() | F.col("label").isNull()).count() == 0


def test_batch_score_listing_then_report(spark, small, tmp_path):
    lines = read_table(spark, small, "wine_lines")
    paths = JobPaths(str(tmp_path / "score"))
    train = jobs.load_split_lines(lines, JobPaths(paths.of("train")), datasets=("training",)).accepted
    model_path = models.save_model(models.fit(models.decision_tree(), train), paths.model("tree"))
    scored = jobs.batch_score(spark, lines, model_path, "decision_tree", JobPaths(paths.of("run")))
    n = scored.count()
    text = read_text(paths.of("run") + "/report").splitlines()
    assert text[:2] == ["Decision Tree Prediction for Wine Quality", "Predicted : Expected"]
    assert text[2 + n] == "********Decision Tree Matrix***************"
    assert text[-1].startswith("Weighted F1 score = ")
    assert all(" : " in line for line in text[2 : 2 + n])


def test_export_round_trip(spark, small, odd, tmp_path):
    for i, folder in enumerate((small, odd)):
        data = read_table(spark, folder, "wine_samples")
        path = str(tmp_path / f"export{i}")
        export_delimited(data.where(valid_sample()), path)
        loaded = read_labeled_delimited(read_lines(spark, path), keep=("dataset",))
        back = loaded.accepted.select("dataset", "label", F.array(*FEATURES).alias("features"))
        expected = assemble_labeled_points(data).select("dataset", "label", "features")
        assert loaded.rejected.count() == 0
        assert back.count() == expected.count()
        assert back.exceptAll(expected).count() == 0
        header = open(sorted(glob.glob(path + "/dataset=*/part-*"))[0]).readline()
        assert header.startswith('"') and "quality" in header


def test_compare_models_confusion_matches_its_report(spark, small):
    from cuvee.plans import line_queries

    cells = line_queries.compare_models_confusion(spark, small).collect()
    table = line_queries.compare_models(spark, small).collect()
    support = {(r.model, r.label): r.support for r in table}
    counted = {}
    for r in cells:
        counted[(r.model, r.label)] = counted.get((r.model, r.label), 0) + r.n
    assert counted == support
