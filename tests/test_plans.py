"""Physical plans: filters and column pruning reach the scan, no Python in hot paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuvee.plans import run_queries
from cuvee.sources import delimited
from cuvee.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dataset_filter_and_pruning_reach_the_scan(spark, small):
    lines = read_table(spark, small, "wine_lines").where(F.col("dataset") == "training")
    text = plan(delimited.read_labeled_delimited(lines).accepted)
    assert "EqualTo(dataset,training)" in text.split("PushedFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<line_id:bigint,dataset:string,value:string>" in text


def test_metrics_read_only_what_they_use(spark, small):
    text = plan(run_queries.weighted_f1(spark, small))
    assert "ReadSchema: struct<run_id:bigint,prediction:double,label:double>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_metric_aggregation_is_two_phase(spark, small):
    text = plan(run_queries.confusion_matrix(spark, small))
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


def test_region_breakdown_broadcasts_wineries_only(spark, small):
    text = plan(run_queries.metrics_by_winery_region(spark, small))
    assert text.count("BroadcastExchange") == 1
    assert "SortMergeJoin" in text


def test_audit_shuffles_on_file_and_text(spark, small):
    from cuvee.plans import line_queries

    text = plan(line_queries.file_ingest_audit(spark, small))
    keys = [k.split(")")[0] for k in text.split("hashpartitioning(")[1:]]
    assert any("file_path" in k and "value" in k for k in keys)
    assert "SortAggregate" not in text


def test_listing_sort_splits_large_runs(spark, small):
    from cuvee.operators import reports

    preds = read_table(spark, small, "predictions")
    listing = reports.prediction_listing(preds, F.lit("t"), ["run_id"], order_key=F.xxhash64("sample_id"))
    text = plan(listing.orderBy("run_id", "seq", "tiebreak"))
    assert "SortAggregate" not in text
    assert "rangepartitioning(run_id" in text and "tiebreak" in text.split("rangepartitioning(")[1].split(")")[0]


def test_run_agreement_counts_pairs_before_the_shuffle(spark, small):
    text = plan(run_queries.run_agreement(spark, small))
    assert "hashpartitioning(run_a" in text and "partial_count" in text
    assert "Python" not in text and "Pandas" not in text


def test_color_cleanup_runs_on_aggregated_rows(spark, small):
    text = plan(run_queries.metrics_by_color(spark, small))
    lines = text.splitlines()
    python_at = next(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    below = lines[python_at + 1 :]
    assert any("HashAggregate" in line for line in below)
    assert not any("ArrowEvalPython" in line for line in below)
