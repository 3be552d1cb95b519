"""Open samples, run votes and forest choice."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cuvee.config import job_path, output_path
from cuvee.functions.vote import majority_vote
from cuvee.operators import ensemble, models, runs, samples
from cuvee.operators.models import load_model
from cuvee.operators.tuning import Candidate, best_candidate, fit_candidates
from cuvee.plans import run_queries, sample_queries
from cuvee.schema import FEATURES
from cuvee.sources.tables import read_table
from tests.conftest import as_bag, data_dir, duck


@pytest.mark.parametrize(("voters", "classes"), [(1, 10), (3, 10), (30, 10), (70, 12)])
def test_majority_of_many_voters(spark, voters, classes):
    pick = random.Random(voters)
    rows = [[pick.choice([None, float(pick.randrange(classes)), float(classes - 1)]) for _ in range(voters)] for _ in range(40)]
    rows.append([None] * voters)
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, " + ", ".join(f"v{k} double" for k in range(voters)))
    got = table.select("i", majority_vote([F.col(f"v{k}") for k in range(voters)], classes).alias("vote")).collect()
    for i, vote in got:
        cast = Counter(v for v in rows[i] if v is not None)
        assert vote == (min(cast, key=lambda v: (-cast[v], v)) if cast else None)


def test_stopped_append_is_completed_without_repeats(spark):
    path = output_path(spark, "append-test")
    rows = spark.range(10).select(F.col("id").alias("sample_id"), (F.col("id") * 2.0).alias("prediction"))
    # A run that stopped after some of its rows were written.
    rows.where("sample_id in (2, 3, 7)").write.parquet(path)
    for _ in range(2):
        assert sorted(r[0] for r in runs.append_new(rows, path, "sample_id").collect()) == list(range(10))


def test_backlog_holds_every_open_sample_once(spark, small, odd):
    for folder in (small, odd, small):
        scored = {r[0] for r in read_table(spark, folder, "predictions").where("prediction is not null").select("sample_id").collect()}
        samples = {r["sample_id"]: r for r in read_table(spark, folder, "wine_samples").collect()}
        got = sample_queries.score_backlog(spark, folder).collect()
        assert sorted(r["sample_id"] for r in got) == sorted(samples.keys() - scored)
        for r in got:
            given = samples[r["sample_id"]]
            usable = all(v is not None and v == v for v in tuple(given)[5:16])
            assert (r["dataset"], r["quality"]) == (given["dataset"], given["quality"])
            assert r["prediction"] in range(10) if usable else r["prediction"] is None


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_votes_match_reference_sql(spark, folder_name):
    folder = f"{data_dir()}/{folder_name}"
    got = run_queries.ensemble_vote(spark, folder)
    expected = duck(folder).execute(run_queries.ENSEMBLE_VOTE_SQL)
    assert [d[0] for d in expected.description] == got.columns
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


def test_votes_with_ties_copies_and_missing_predictions(spark):
    nan = float("nan")
    rows = [(1, 1, 5.0, 5.0), (1, 1, 5.0, 5.0), (2, 1, 6.0, 5.0), (3, 1, None, 5.0), (1, 2, nan, 4.0), (2, 2, None, 4.0), (1, 3, 0.0, 0.0), (3, 4, 7.0, 7.0), (1, 4, 6.0, 7.0), (2, 4, 7.0, 7.0)]
    scored = ensemble.scored_once(spark.createDataFrame(rows, "run_id long, sample_id long, prediction double, label double"))
    votes = ensemble.vote_results(scored)
    assert {tuple(r) for r in votes.collect()} == {(1, 5.0), (2, None), (3, 0.0), (4, 7.0)}
    got = {r["run_id"]: tuple(r)[1:] for r in ensemble.compare_with_vote(scored, votes).collect()}
    assert got == {1: (4, 0.5, 0.75), 2: (3, pytest.approx(1 / 3), pytest.approx(2 / 3)), 3: (2, 0.5, 1.0)}


def test_smaller_forest_wins_a_tie():
    found = [Candidate(t, d, None, f1) for t, d, f1 in ((30, 5, 0.7), (10, 10, 0.7), (10, 5, 0.7), (3, 5, 0.6), (3, 10, None))]
    assert best_candidate(found) is found[2]


def test_largest_forest_starts_first_and_deep_ones_keep_places(spark, monkeypatch):
    rows = spark.createDataFrame([(*[float(i % 7 + f) for f in range(11)], float(i % 3)) for i in range(60)], [*FEATURES, "label"])
    started, fit = [], models.fit

    def noted(forest, train):
        started.append((forest.getNumTrees(), forest.getMaxDepth(), forest.getCacheNodeIds()))
        return fit(forest, train)

    monkeypatch.setattr(models, "fit", noted)
    found = fit_candidates(rows, rows, trees=(1, 2), depths=(5, 6), at_once=1)
    assert started == [(2, 6, True), (2, 5, False), (1, 6, True), (1, 5, False)]
    assert [(c.num_trees, c.max_depth) for c in found] == [(1, 5), (1, 6), (2, 5), (2, 6)]
    assert [(len(c.model.stages[-1].trees), c.model.stages[-1].getMaxDepth()) for c in found] == [(1, 5), (1, 6), (2, 5), (2, 6)]


def test_keeping_places_gives_the_same_forest(spark, small):
    train = samples.labeled_samples(spark.read.parquet(f"{small}/wine_samples.parquet").where("dataset = 'training'"))
    forests = [models.fit(models.random_forest(5, 10, keep_places=k), train).stages[-1] for k in (False, True)]
    plain, kept = ([t.toDebugString.split("\n", 1)[1] for t in f.trees] for f in forests)
    assert plain == kept


def test_tuned_forest_is_saved(spark, small):
    rows = sample_queries.tune_forest(spark, small).collect()
    assert sorted((r["num_trees"], r["max_depth"]) for r in rows) == [(t, d) for t in (3, 10, 30) for d in (5, 10)]
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1 and [r for r in rows if r["test_f1"] is not None] == chosen
    assert chosen[0]["validation_f1"] == max(r["validation_f1"] for r in rows)
    floor = sample_queries.majority_class_baseline(spark, small).first()["weighted_f1"]
    assert all(r["validation_f1"] > floor for r in rows)
    saved = load_model(job_path(spark, "tune_forest", small, "RandomForestModel")).stages[-1]
    assert len(saved.trees) == chosen[0]["num_trees"]
