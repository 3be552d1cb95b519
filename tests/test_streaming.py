"""Streaming jobs: results equal the batch answer, and a restart writes nothing twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuvee.operators import models, samples
from cuvee.operators.scoring import score
from cuvee.sources.delimited import read_labeled_delimited
from cuvee.sources.tables import read_table
from cuvee.streaming import batches
from cuvee.streaming.ingest import ingest_lines_stream, read_ingested
from cuvee.streaming.metrics import daily_accuracy_stream, read_daily_accuracy
from cuvee.streaming.scoring import score_samples_stream


def land(df, path):
    df.write.mode("append").parquet(path)


def run_twice(spark, table, ts, landing, start):
    """Land rows before and after a cut, running the stream after each; replay the first part."""
    cut = table.select(F.percentile_approx(F.unix_micros(ts), 0.5)).first()[0]
    first = table.where(F.unix_micros(ts) <= cut)
    land(first, landing)
    start(spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(landing)).awaitTermination()
    land(table.where(F.unix_micros(ts) > cut), landing)
    start(spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(landing)).awaitTermination()
    # A restart with nothing new must not write anything again.
    start(spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(landing)).awaitTermination()


def test_ingest_equals_batch_load(spark, small, tmp_path):
    lines = read_table(spark, small, "wine_lines")
    root = str(tmp_path)

    def start(stream):
        return ingest_lines_stream(stream, root + "/lines", root + "/cp")

    run_twice(spark, lines, F.col("arrived_at"), root + "/landing", start)
    got, expected = read_ingested(spark, root + "/lines", lines.schema), read_labeled_delimited(lines)
    for found, wanted in ((got.accepted, expected.accepted), (got.rejected, expected.rejected)):
        assert found.count() == wanted.count() > 0
        assert found.exceptAll(wanted).count() == 0 and wanted.exceptAll(found).count() == 0


def test_full_blocks_of_batches_are_merged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BLOCK", 3)
    path = str(tmp_path)
    schema = batches.with_batch(StructType.fromDDL("n long, kind string"))

    def write(batch_id, rows):
        frame = spark.createDataFrame(rows, "n long, kind string").repartition(2)
        batches.write_batch(frame, path, batch_id, ("kind",))

    wanted = []
    for batch_id in range(8):
        rows = [] if batch_id == 1 else [(batch_id, "a"), (batch_id * 10, "b")]
        write(batch_id, rows)
        wanted += [(*r, batch_id) for r in rows]
    write(7, [(7, "a"), (70, "b")])  # the last batch again, as after a stop
    write(6, [(6, "a"), (60, "b")])
    assert sorted(map(tuple, batches.read_batches(spark, path, schema).collect())) == sorted(wanted)
    assert [p.name for p in sorted((tmp_path / "_blocks").iterdir())] == ["v=00000001", "v=00000002"]
    # What readers open: two merged blocks and the two batches after them.
    used = {f.rsplit("/", 3)[-3] for f in batches.read_batches(spark, path, schema).inputFiles()}
    assert used == {"v=00000001", "v=00000002", "batch_id=000000000006", "batch_id=000000000007"}


def test_score_stream_equals_batch(spark, small, tmp_path):
    data = read_table(spark, small, "wine_samples")
    forest = models.fit(models.random_forest(), samples.labeled_samples(data.where(F.col("dataset") == "training")))
    root = str(tmp_path)

    def start(stream):
        return score_samples_stream(stream, forest, root + "/out", root + "/cp")

    run_twice(spark, data, F.col("ingested_at"), root + "/landing", start)
    got = spark.read.parquet(root + "/out")
    batch = score(forest, samples.labeled_samples(data.where(F.col("dataset").isin("validation", "test"))))
    expected = batch.select("sample_id", "dataset", "label", "prediction")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_daily_accuracy_counts_late_rows(spark, tmp_path):
    day = dt.datetime(2026, 5, 1, 12)
    # Made-up scored rows, one of them arriving after a later day was seen.
    rows = [(1, 5.0, 5.0, day), (1, 6.0, 5.0, day), (2, None, 5.0, day + dt.timedelta(days=1))]
    late = [(1, 5.0, 5.0, day)]  # arrives after later days were seen
    schema = "run_id long, prediction double, label double, scored_at timestamp"
    root = str(tmp_path)
    landing = root + "/landing"

    def start():
        stream = spark.readStream.schema(schema).parquet(landing)
        return daily_accuracy_stream(stream, root + "/daily", root + "/cp")

    land(spark.createDataFrame(rows, schema), landing)
    start().awaitTermination()
    land(spark.createDataFrame(late, schema), landing)
    start().awaitTermination()
    start().awaitTermination()
    got = {(r.run_id, r.day): (r.rows, r.correct) for r in read_daily_accuracy(spark, root + "/daily").collect()}
    assert got == {(1, dt.date(2026, 5, 1)): (3, 2), (2, dt.date(2026, 5, 2)): (1, 0)}
