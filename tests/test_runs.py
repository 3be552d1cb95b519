"""Run bookkeeping: pairwise agreement, registry upserts, latest model per path."""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor

import pytest

from cuvee.operators import runs
from cuvee.plans import run_queries


def brute_agreement(rows):
    by_run = {}
    for run, sample, pred in rows:
        by_run.setdefault(run, {})[sample] = pred
    out = {}
    for a, b in itertools.combinations(sorted(by_run), 2):
        common = set(by_run[a]) & set(by_run[b])
        if common:
            agree = sum(1 for s in common if by_run[a][s] is not None and by_run[a][s] == by_run[b][s])
            out[(a, b)] = (len(common), agree)
    return out


def test_agreement_matches_brute_force(spark):
    # Made-up predictions of seven runs, with null predictions and replayed rows.
    rows = []
    for run in range(1, 8):
        for sample in range(0, 300, run):
            pred = None if (sample * run) % 17 == 0 else float((sample + run) % 3)
            rows.append((run, sample, pred))
    rows += rows[:25]  # replayed rows
    df = spark.createDataFrame(rows, "run_id long, sample_id long, prediction double")
    got = {(r.run_a, r.run_b): (r.common, r.agree) for r in runs.run_agreement(df.repartition(5)).collect()}
    assert got == brute_agreement(rows)


def test_agreement_on_table(spark, small):
    from cuvee.sources.tables import read_table

    preds = read_table(spark, small, "predictions")
    got = {(r.run_a, r.run_b): (r.common, r.agree) for r in runs.run_agreement(preds).collect()}
    rows = [(r.run_id, r.sample_id, r.prediction) for r in preds.collect()]
    assert got == brute_agreement(rows)


def test_upsert_is_idempotent_and_batch_independent(spark, tmp_path):
    schema = "run_id long, n long"
    a = spark.createDataFrame([(1, 10), (2, 20)], schema)
    b = spark.createDataFrame([(2, 21), (3, 30)], schema)
    once = str(tmp_path / "once")
    runs.upsert(spark, spark.createDataFrame([(1, 10), (2, 21), (3, 30)], schema), once, "run_id")
    twice = str(tmp_path / "twice")
    runs.upsert(spark, a, twice, "run_id")
    runs.upsert(spark, b, twice, "run_id")
    runs.upsert(spark, b, twice, "run_id")
    expected = [(1, 10), (2, 21), (3, 30)]
    assert sorted(tuple(r) for r in runs.read_versioned(spark, once).collect()) == expected
    assert sorted(tuple(r) for r in runs.read_versioned(spark, twice).collect()) == expected
    assert runs.latest_version(spark, twice) == 3


def test_uncommitted_version_is_ignored(spark, tmp_path):
    path = str(tmp_path / "reg")
    runs.upsert(spark, spark.createDataFrame([(1, 1)], "run_id long, n long"), path, "run_id")
    spark.createDataFrame([(9, 9)], "run_id long, n long").write.parquet(path + "/v=00000002")
    assert runs.latest_version(spark, path) == 1
    assert [tuple(r) for r in runs.read_versioned(spark, path).collect()] == [(1, 1)]


def test_merges_at_the_same_time_are_all_kept(spark, tmp_path):
    path = str(tmp_path / "reg")
    merge = [spark.createDataFrame([(i, i), (9, 9)], "run_id long, n long") for i in range(4)]
    # A folder that a stopped job left behind takes no part and blocks nothing.
    merge[3].write.parquet(path + "/v=00000002")
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda rows: runs.upsert(spark, rows, path, "run_id"), merge))
    assert sorted(tuple(r) for r in runs.read_versioned(spark, path).collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (9, 9)]
    assert runs.latest_version(spark, path) == 5 and not list((tmp_path / "reg").glob("_merge-*"))


def test_current_model_per_path_ties(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1)
    # A made-up run registry with messy kinds, a tie and runs that do not count.
    df = spark.createDataFrame(
        [(1, " Random_Forest", "p", "succeeded", t), (2, "random_forest", "p", "succeeded", t),
         (3, "decision_tree", "p", "failed", t + dt.timedelta(days=1)), (4, "decision_tree", "q", None, t)],
        "run_id long, model_kind string, model_path string, status string, started_at timestamp",
    )
    got = [(r.model_path, r.run_id, r.model_kind) for r in runs.current_model_per_path(df).collect()]
    assert got == [("p", 2, "random_forest")]


def test_combine_reports_sections(spark, small):
    rows = run_queries.combine_reports(spark, small).orderBy("section", "seq").collect()
    banners = [r.line for r in rows if r.seq == 1]
    assert banners == [
        "********Logistical Regression Matrix***************",
        "********Decision Tree Matrix***************",
        "********Random Forest Matrix***************",
    ]
    for section in (1, 2, 3):
        lines = [r for r in rows if r.section == section]
        assert [r.seq for r in lines] == list(range(1, len(lines) + 1))
        assert lines[-1].line.startswith("Weighted F1 score = ")
        assert len({r.run_id for r in lines}) == 1


def test_metrics_report_banner_names(spark, small):
    rows = run_queries.metrics_report(spark, small).where("seq = 1").collect()
    names = {r.line for r in rows}
    assert names <= {
        "********Logicstic Regression Matrix***************",
        "********Decision Tree Matrix***************",
        "********Random Forest Matrix***************",
    }
    assert len(rows) == run_queries.accuracy(spark, small).count()


@pytest.mark.parametrize("query", ["weighted_f1", "accuracy"])
def test_weighted_recall_equals_accuracy(spark, small, query):
    w = {r.run_id: r.weighted_recall for r in run_queries.weighted_recall(spark, small).collect()}
    a = {r.run_id: r.accuracy for r in run_queries.accuracy(spark, small).collect()}
    assert w.keys() == a.keys()
    assert all(w[k] == pytest.approx(a[k]) for k in w)


def test_upsert_query_rerun_leaves_one_row_per_run(spark, small):
    first = sorted(tuple(r) for r in run_queries.upsert_run_metrics(spark, small).collect())
    second = sorted(tuple(r) for r in run_queries.upsert_run_metrics(spark, small).collect())
    assert first == second
    assert len({r[0] for r in second}) == len(second)
