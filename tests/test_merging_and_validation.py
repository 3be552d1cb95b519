"""Merged training sources, folds of wineries and the replay of past quarters."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from cuvee.config import job_path
from cuvee.operators import merging, validation
from cuvee.plans import line_queries, sample_queries
from cuvee.schema import FEATURES
from cuvee.sources.tables import read_table
from tests.conftest import as_bag, data_dir, duck

SAMPLE = "sample_id long, dataset string, " + ", ".join(f"{c} double" for c in FEATURES) + ", quality int"


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_merged_sources_match_reference_sql(spark, folder_name):
    folder = f"{data_dir()}/{folder_name}"
    for _ in range(2):  # a rerun replaces the tables
        got = line_queries.merge_training_sources(spark, folder)
    expected = duck(folder).execute(line_queries.MERGE_TRAINING_SOURCES_SQL)
    assert [d[0] for d in expected.description] == got.columns
    assert as_bag(got.collect()) == as_bag(expected.fetchall())
    judged = spark.read.parquet(job_path(spark, "merge_training_sources", folder, "judged"))
    assert judged.where("usable = (reason is not null)").isEmpty()
    assert {r["source"] for r in judged.where("not usable").select("source").distinct().collect()} == set(merging.SOURCES)


def test_one_sample_written_in_three_ways(spark):
    lines = spark.createDataFrame(
        [
            (1, "training", "7;0;0;0;0;0;0;0;0;0;0;5"),
            (2, "training", "7.0;-0;0.0;0;0;0;0;0;0;0;0;5.0;;"),
            (3, "training", "7;0;0;0;0;0;0;0;0;0;0;5.5"),
            (4, "archive", "7;0;0;0;0;0;0;0;0;0;0;5"),
            (5, "training", "fixed acidity;quality"),
            (6, None, "7;0"),
        ],
        "line_id long, dataset string, value string",
    )
    sparse = spark.createDataFrame([(1, "validation", "5 1:7e0"), (2, "test", "6 1:7"), (3, "test", "# note"), (4, "test", "12 1:7"), (5, "test", "5 12:1")], lines.schema)
    typed = spark.createDataFrame([(1, "training", 7.0, -0.0, *[0.0] * 9, 5), (2, "test", None, *[0.0] * 10, 5), (3, "test", *[0.0] * 11, None)], SAMPLE)
    judged = merging.judged_lines(lines).unionByName(merging.judged_sparse_lines(sparse)).unionByName(merging.judged_samples(typed))
    reasons = {(r["source"], r["id"]): r["reason"] for r in judged.where("reason is not null").collect()}
    assert reasons == {
        ("lines", 3): "bad_label",
        ("lines", 4): "unknown_dataset",
        ("lines", 6): "too_few_fields",
        ("sparse", 4): "bad_label",
        ("sparse", 5): "index_out_of_range",
        ("samples", 2): "bad_features",
        ("samples", 3): "no_label",
    }
    got = merging.merge_samples(judged).select("label", "dataset", "from_lines", "from_sparse", "from_samples").collect()
    assert {tuple(r) for r in got} == {(5.0, "validation", 2, 1, 1), (6.0, "test", 0, 1, 0)}
    assert merging.merge_samples(judged.limit(0)).isEmpty()


def valid_rows(spark, folder):
    rows = read_table(spark, folder, "wine_samples").collect()
    return [r for r in rows if r["quality"] in range(10) and all(r[c] is not None and r[c] == r[c] for c in FEATURES)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_every_winery_is_graded_by_strangers(spark, folder_name):
    folder = f"{data_dir()}/{folder_name}"
    rows = [r for r in valid_rows(spark, folder) if r["winery_id"] is not None]
    got = sample_queries.cross_validate_wineries(spark, folder).collect()
    assert {r["winery_id"]: r["n"] for r in got} == Counter(r["winery_id"] for r in rows) and len(got) == len({r["winery_id"] for r in got})
    sizes = Counter(r["fold"] for r in got)
    assert sorted(sizes) == [1, 2, 3, 4, 5] and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(r["accuracy"] == r["correct"] / r["n"] for r in got)
    assert sum(r["correct"] for r in got) > max(Counter(r["quality"] for r in rows).values())


def wine(winery, measured, label):
    return (winery, *[float(measured)] * len(FEATURES), label)


def test_grades_of_one_producer_only_cannot_be_known(spark):
    schema = "winery_id long, " + ", ".join(f"{c} double" for c in FEATURES) + ", label double"
    # Wineries 1 and 2 agree on which wines are 7; only winery 3 has grade 3.
    wines = [wine(w, a, 7.0 if a > 10 else 5.0) for w in (1, 2) for a in range(5, 16) for _ in range(4)]
    rows = spark.createDataFrame([*wines, *[wine(3, 8, 3.0)] * 3], schema)
    folds = validation.assign_folds(rows, "winery_id")
    got = {r["winery_id"]: (r["n"], r["correct"]) for r in validation.cross_validate(rows, folds, "winery_id").collect()}
    assert got == {1: (44, 44), 2: (44, 44), 3: (3, 0)}
    alone = rows.where("winery_id = 3")
    only = validation.cross_validate(alone, validation.assign_folds(alone, "winery_id"), "winery_id")
    assert [tuple(r) for r in only.collect()] == [(3, 1, 3, None, None)]
    assert validation.cross_validate(rows.limit(0), validation.assign_folds(rows.limit(0), "winery_id"), "winery_id").isEmpty()


def test_quarters_use_only_what_had_arrived(spark, small):
    rows = valid_rows(spark, small)
    got = sorted(sample_queries.retraining_backtest(spark, small).collect())
    starts = {date(r["measured_at"].year, (r["measured_at"].month - 1) // 3 * 3 + 1, 1) for r in rows}
    expected = []
    for q in sorted(starts):
        begin = datetime(q.year, q.month, 1)
        known = [r["quality"] for r in rows if r["measured_at"] < begin and r["ingested_at"] < begin]
        new = [r for r in rows if (r["measured_at"].year, (r["measured_at"].month - 1) // 3) == (q.year, (q.month - 1) // 3)]
        if known:
            expected.append((q, len(known), len(new)))
    assert [tuple(r)[:3] for r in got] == expected and len(got) == 7
    assert got[0]["retrained_f1"] == got[0]["frozen_f1"]
    assert all(0 < r["frozen_f1"] <= 1 and 0 < r["retrained_f1"] <= 1 for r in got)


def test_replay_learns_a_grade_that_appears_later(spark):
    schema = ", ".join(f"{c} double" for c in FEATURES) + ", label double, measured_at timestamp, ingested_at timestamp"

    def made(label, month, late=0):
        at = datetime(2025, month, 1, tzinfo=timezone.utc)
        return (*[label] * len(FEATURES), label, at, at + timedelta(days=late))

    # Grade 7 first appears in the second quarter; what comes late is not known in the third.
    rows = [*[made(5.0, 1)] * 20, *[made(7.0, 4)] * 20, made(5.0, 5, late=90), *[made(7.0, 7)] * 3, (*made(5.0, 7)[:-1], None)]
    got = sorted(validation.backtest_retraining(spark.createDataFrame(rows, schema)).collect())
    assert [tuple(r)[:3] for r in got] == [(date(2025, 4, 1), 20, 21), (date(2025, 7, 1), 40, 4)]
    assert got[1]["retrained_f1"] == 1.0 and got[1]["frozen_f1"] == pytest.approx(0.25 * 2 / 5)
    assert validation.backtest_retraining(spark.createDataFrame(rows[:20], schema)).isEmpty()
