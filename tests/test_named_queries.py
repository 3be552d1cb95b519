"""Jobs and model queries through their named functions: columns, row counts and what must hold between them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cuvee.config import is_local, job_path
from cuvee.operators import samples
from cuvee.operators.overlap import split_overlap
from cuvee.plans import line_queries, run_queries, sample_queries
from cuvee.schema import FEATURES
from cuvee.sources.libsvm import read_libsvm
from cuvee.sources.tables import read_table

F1_COLUMNS = ["label", "support", "f1", "weighted_f1"]


def valid(spark, folder: str, dataset: str):
    table = read_table(spark, folder, "wine_samples").where(F.col("dataset") == dataset)
    return samples.labeled_samples(table)


def majority_f1(spark, folder: str) -> float:
    return sample_queries.majority_class_baseline(spark, folder).first()["weighted_f1"]


def check_f1(rows, support: int):
    """Support adds up, and the weighted mean follows from the classes' rows."""
    assert sum(r["support"] for r in rows) == support
    mean = sum(r["f1"] * r["support"] for r in rows) / support
    assert all(0 <= r["f1"] <= 1 and abs(r["weighted_f1"] - mean) < 1e-9 for r in rows)


@pytest.mark.parametrize("name", ["train_logistic_regression", "train_decision_tree", "train_random_forest"])
def test_trained_models_beat_the_majority(spark, small, name):
    table = getattr(sample_queries, name)(spark, small)
    assert set(F1_COLUMNS) <= set(table.columns)
    rows = table.collect()
    check_f1(rows, valid(spark, small, "validation").count())
    assert rows[0]["weighted_f1"] > majority_f1(spark, small)


@pytest.mark.parametrize("name", ["score_logistic_regression", "score_decision_tree", "score_random_forest"])
def test_scored_samples_keep_their_keys(spark, small, name):
    rows = getattr(sample_queries, name)(spark, small).collect()
    wanted = [r["sample_id"] for r in valid(spark, small, "validation").select("sample_id").collect()]
    assert sorted(r["sample_id"] for r in rows) == sorted(wanted)
    assert all(r["prediction"] in range(10) for r in rows)
    if name == "score_random_forest":
        votes = [c for c in rows[0].asDict() if c.startswith("vote") or c.startswith("tree")]
        for r in rows:
            cast = [v for c in votes for v in (r[c] if isinstance(r[c], list) else [r[c]])]
            assert len(cast) == 3
            assert r["prediction"] == min(cast, key=lambda v: (-cast.count(v), v))


def test_null_on_error_scores_what_it_can(spark, small, odd):
    for folder in (small, odd):
        rows = sample_queries.score_null_on_error(spark, folder).collect()
        assert sum(r["scored"] for r in rows) == valid(spark, folder, "validation").count()
        assert all((r["prediction"] is not None) == r["scored"] for r in rows)


def test_reloaded_model_predicts_alike(spark, small):
    rows = sample_queries.model_roundtrip(spark, small).collect()
    assert len(rows) == valid(spark, small, "validation").count()
    assert all(r["before"] == r["after"] for r in rows)


def test_compared_models_share_their_support(spark, small):
    rows = sample_queries.compare_models_samples(spark, small).collect()
    for model in ("linear", "tree", "forest"):
        check_f1([r for r in rows if r["model"] == model], valid(spark, small, "validation").count())


@pytest.mark.parametrize("model", ["linear", "tree", "forest"])
def test_line_jobs_write_models_and_reports(spark, small, model):
    name = f"train_validate_{model}"
    table = getattr(line_queries, name)(spark, small)
    assert table.columns == ["model", *F1_COLUMNS]
    path = job_path(spark, name, small)
    loaded = spark.read.parquet(f"{path}/loaded").where("outcome = 'accepted' and dataset = 'validation'")
    check_f1(table.collect(), loaded.count())
    report = [r["value"] for r in spark.read.text(f"{path}/report").collect()]
    assert len(report) == table.count() + 2
    scored = getattr(line_queries, f"batch_score_{model}")(spark, small)
    tests = line_queries.read_labeled_delimited(spark, small).where("dataset = 'test'")
    assert sorted(r[0] for r in scored.select("line_id").collect()) == sorted(r[0] for r in tests.select("line_id").collect())


def test_models_from_sparse_lines(spark, small, odd):
    lines = read_table(spark, small, "libsvm_deliveries").where("dataset = 'validation'")
    accepted = read_libsvm(lines).accepted.where("label between 0 and 9 and label = floor(label)").count()
    table = line_queries.train_validate_libsvm(spark, small)
    assert table.columns == ["model", *F1_COLUMNS]
    rows = table.collect()
    for model in ("linear", "tree", "forest"):
        check_f1([r for r in rows if r["model"] == model], accepted)
    bad = spark.read.parquet(job_path(spark, "train_validate_libsvm", small, "loaded")).where("outcome = 'rejected'")
    assert bad.where("reason is null or line_id is null").count() == 0
    assert line_queries.train_validate_libsvm(spark, odd).count() > 0


def test_results_stay_readable_after_a_run_on_other_tables(spark, small, odd):
    first = line_queries.read_labeled_delimited(spark, small)
    compared = line_queries.compare_models(spark, small)
    before = first.count(), compared.count()
    line_queries.read_labeled_delimited(spark, odd)
    line_queries.compare_models(spark, odd)
    line_queries.compare_models_confusion(spark, small)
    assert (first.count(), compared.count()) == before


def test_approximate_profiles(spark, small):
    table = read_table(spark, small, "wine_samples")
    usable = table.where(samples.valid_sample())
    exact = {r["dataset"]: r["n"] for r in usable.groupBy("dataset").agg(F.countDistinct(*FEATURES, "quality").alias("n")).collect()}
    for r in sample_queries.approx_distinct_vectors(spark, small).collect():
        estimate = next(v for k, v in r.asDict().items() if "distinct" in k)
        assert abs(estimate - exact[r["dataset"]]) <= 0.1 * exact[r["dataset"]] + 2
    quantiles = sample_queries.approx_feature_quantiles(spark, small).collect()
    assert {r["feature"] for r in quantiles} == set(FEATURES)
    medians = sample_queries.approx_median_by_class(spark, small).collect()
    assert sum(r["n"] for r in medians if r["feature"] == FEATURES[0]) == usable.count()


def test_overlap_counts_shared_vectors(spark):
    """Made-up rows: two vectors shared with training, one of them repeated on both sides."""
    vectors = {"training": [1, 1, 2, 3], "validation": [1, 1, 2, 4], "test": [5, 3, 3]}
    rows = [(d, *[float(v)] * len(FEATURES), 5) for d, vs in vectors.items() for v in vs]
    schema = "dataset string, " + ", ".join(f"{c} double" for c in FEATURES) + ", quality int"
    found = {r["dataset"]: tuple(r)[1:] for r in split_overlap(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"validation": (2, 3, 4), "test": (1, 2, 3)}


def test_model_kinds_ignore_white_space(spark):
    from cuvee.operators.reports import normalized_kind

    row = spark.createDataFrame([("\tRandom_Forest \n",)], "k string").select(normalized_kind(F.col("k"))).first()
    assert row[0] == "random_forest"


def test_listing_is_read_from_its_files(spark, small):
    listing = run_queries.prediction_listing(spark, small)
    files = spark.read.text(job_path(spark, "prediction_listing", small))
    assert listing.count() == files.count() and listing.columns == ["run_id", "line"]


def test_only_local_sessions_may_write_locally():
    assert is_local("local[8]") and is_local("local")
    assert not is_local("yarn") and not is_local("local-cluster[2,1,1024]") and not is_local("spark://host:7077")
