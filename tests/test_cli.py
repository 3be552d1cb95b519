"""The command line runs a named query and writes its result."""

from __future__ import annotations

from cuvee.__main__ import main
from cuvee.plans.catalog import named_queries


def test_catalog_lists_queries():
    names = named_queries()
    assert {"compare_models", "metrics_by_run", "read_libsvm", "run_agreement"} <= set(names)
    assert "_lines" not in names


def test_cli_writes_result(spark, small, tmp_path):
    out = str(tmp_path / "result")
    main(["accuracy", small, "--result", out])
    assert spark.read.parquet(out).columns == ["run_id", "n", "correct", "accuracy"]


def test_streaming_cli_ingests_once(spark, small, tmp_path):
    from cuvee.sources.tables import read_table
    from cuvee.streaming.__main__ import main as stream_main
    from cuvee.streaming.ingest import read_ingested

    lines = read_table(spark, small, "wine_lines")
    landing = str(tmp_path / "landing")
    lines.write.parquet(landing)
    stream_main(["ingest-lines", landing, "--output", str(tmp_path / "out"), "--once"])
    got = read_ingested(spark, str(tmp_path / "out/ingest-lines/lines"), lines.schema).accepted
    from cuvee.sources.delimited import read_labeled_delimited

    assert got.count() == read_labeled_delimited(lines).accepted.count()


def test_streaming_cli_scores_and_counts(spark, small, tmp_path):
    from pyspark.sql import functions as F

    from cuvee.operators import models, samples
    from cuvee.sources.tables import read_table
    from cuvee.streaming.__main__ import main as stream_main
    from cuvee.streaming.metrics import read_daily_accuracy

    data = read_table(spark, small, "wine_samples")
    model_path = str(tmp_path / "forest")
    models.save_model(models.fit(models.random_forest(), samples.labeled_samples(data.where("dataset = 'training'"))), model_path)
    landing = str(tmp_path / "samples")
    data.write.parquet(landing)
    stream_main(["score-samples", landing, "--model", model_path, "--output", str(tmp_path / "out"), "--once"])
    scored = spark.read.parquet(str(tmp_path / "out/score-samples/scored"))
    assert scored.count() == samples.labeled_samples(data.where(F.col("dataset").isin("validation", "test"))).count()

    preds = read_table(spark, small, "predictions")
    landing = str(tmp_path / "preds")
    preds.write.parquet(landing)
    stream_main(["daily-accuracy", landing, "--output", str(tmp_path / "out"), "--once"])
    daily = read_daily_accuracy(spark, str(tmp_path / "out/daily-accuracy/daily"))
    assert daily.agg(F.sum("rows")).first()[0] == preds.count()
