"""Metric operators against golden confusion tables and a brute-force model."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuvee.operators import metrics
from cuvee.operators.scoring import misclassified_rows

# Confusion counts of three recorded runs: label -> counts predicted as 4, 5, 6, 7.
GOLDEN = {
    "linear": {3: (0, 1, 0, 0), 4: (0, 2, 0, 0), 5: (0, 44, 22, 0), 6: (0, 19, 39, 7), 7: (0, 2, 8, 12), 8: (0, 0, 3, 1)},
    "tree": {3: (0, 0, 1, 0), 4: (0, 2, 0, 0), 5: (2, 44, 20, 0), 6: (1, 32, 20, 12), 7: (0, 3, 6, 13), 8: (0, 0, 0, 4)},
    "forest": {3: (0, 1, 0, 0), 4: (0, 2, 0, 0), 5: (0, 44, 22, 0), 6: (0, 26, 39, 0), 7: (0, 5, 14, 3), 8: (0, 1, 3, 0)},
}

# Per-class F1 for classes 3..8 and the run's summary figures.
GOLDEN_F1 = {
    "linear": (0.0, 0.0, 0.656716, 0.569343, 0.571429, 0.0),
    "tree": (0.0, 0.0, 0.598639, 0.357143, 0.509804, 0.0),
    "forest": (0.0, 0.0, 0.606897, 0.545455, 0.240000, 0.0),
}
GOLDEN_SUMMARY = {
    # weighted F1, accuracy, weighted precision, weighted FPR, misclassified
    "linear": (0.580763, 0.593750, 0.569464, 0.254409, 65),
    "tree": (0.462126, 0.481250, 0.458584, 0.294007, 83),
    "forest": (0.504936, 0.537500, 0.570372, 0.320367, 74),
}


def golden_pairs():
    rows = []
    for model, table in GOLDEN.items():
        for label, counts in table.items():
            for pred, n in zip((4, 5, 6, 7), counts):
                rows += [(model, float(pred), float(label))] * n
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(golden_pairs(), "model string, prediction double, label double")


def test_golden_f1_by_class(scored):
    rows = metrics.f1_by_class(scored, ["model"]).collect()
    got = {}
    for r in rows:
        got.setdefault(r.model, {})[r.label] = round(r.f1, 6)
    for model, f1s in GOLDEN_F1.items():
        assert [got[model][float(c)] for c in range(3, 9)] == list(f1s)


def test_golden_weighted(scored):
    stats = metrics.class_stats(scored, ["model"])
    got = {r.model: r for r in metrics.weighted_metrics(stats, ["model"]).collect()}
    for model, (wf1, acc, wprec, wfpr, _) in GOLDEN_SUMMARY.items():
        r = got[model]
        assert r.n == 160
        assert round(r.weighted_f1, 6) == wf1
        assert round(r.accuracy, 6) == acc
        assert round(r.weighted_recall, 6) == acc
        assert round(r.weighted_precision, 6) == wprec
        assert round(r.weighted_false_positive_rate, 6) == wfpr


def test_golden_misclassified(scored):
    counts = Counter(r.model for r in misclassified_rows(scored).collect())
    assert {m: counts[m] for m in GOLDEN} == {m: s[4] for m, s in GOLDEN_SUMMARY.items()}


def test_predicted_but_never_true(spark):
    # Made-up pairs: class 9 is predicted but never true.
    df = spark.createDataFrame([(1.0, 1.0), (9.0, 1.0), (2.0, 2.0), (1.0, 2.0)], "prediction double, label double")
    stats = metrics.class_stats(df)
    w = metrics.weighted_metrics(stats).first()
    assert (round(w.weighted_f1, 6), w.accuracy, w.weighted_precision, w.weighted_false_positive_rate) == (
        0.583333, 0.5, 0.75, 0.25,
    )
    f1 = {r.label: round(r.f1, 6) for r in metrics.f1_by_class(df).collect()}
    assert f1 == {1.0: 0.5, 2.0: 0.666667}
    dense = {r.label: r for r in metrics.dense_confusion(metrics.confusion_matrix(df)).collect()}
    assert (dense[1.0].c1, dense[1.0].c2, dense[2.0].c1, dense[2.0].c2) == (1, 0, 1, 1)
    assert dense[1.0].c9 is None and dense[1.0].c0 is None


def test_single_class_fpr_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "prediction double, label double")
    assert metrics.weighted_metrics(metrics.class_stats(df)).first().weighted_false_positive_rate is None


def test_null_prediction_counts_in_support(spark):
    df = spark.createDataFrame([(None, 1.0), (1.0, 1.0), (2.0, 2.0)], "prediction double, label double")
    stats = {r.label: r for r in metrics.class_stats(df).collect()}
    assert (stats[1.0].support, stats[1.0].predicted, stats[1.0].tp, stats[1.0].N) == (2, 1, 1, 3)
    acc = metrics.accuracy(df).first()
    assert (acc.n, acc.correct) == (3, 2)


def brute_force(pairs):
    """Per-class and weighted metrics by counting in Python."""
    n = len(pairs)
    labels = sorted({l for _, l in pairs})
    out = {}
    for c in labels:
        support = sum(1 for _, l in pairs if l == c)
        predicted = sum(1 for p, _ in pairs if p == c)
        tp = sum(1 for p, l in pairs if p == c and l == c)
        f1 = 0.0 if tp == 0 else 2 * tp / (support + predicted)
        prec = 0.0 if predicted == 0 else tp / predicted
        fpr = None if n == support else (predicted - tp) / (n - support)
        out[c] = (support, predicted, tp, f1, prec, tp / support, fpr)
    wf1 = sum(v[3] * v[0] for v in out.values()) / n
    wprec = sum(v[4] * v[0] for v in out.values()) / n
    fprs = [v[6] * v[0] for v in out.values() if v[6] is not None]
    wfpr = None if len(labels) == 1 else sum(fprs) / n
    return out, (wf1, wprec, wfpr)


pair = st.tuples(st.one_of(st.none(), st.integers(0, 4).map(float)), st.integers(0, 3).map(float))


@settings(max_examples=25, deadline=None)
@given(st.lists(pair, min_size=1, max_size=40))
def test_metrics_match_brute_force(spark, pairs):
    df = spark.createDataFrame(pairs, "prediction double, label double").repartition(3)
    per_class, (wf1, wprec, wfpr) = brute_force(pairs)
    stats = metrics.with_class_metrics(metrics.class_stats(df)).collect()
    assert {r.label for r in stats} == set(per_class)
    for r in stats:
        s, p, tp, f1, prec, rec, fpr = per_class[r.label]
        assert (r.support, r.predicted, r.tp) == (s, p, tp)
        assert r.f1 == pytest.approx(f1) and r.precision == pytest.approx(prec) and r.recall == pytest.approx(rec)
        assert (r.fpr is None) == (fpr is None)
    cells = metrics.confusion_matrix(df).collect()
    assert sum(r.n for r in cells) == len(pairs)
    w = metrics.weighted_metrics(metrics.class_stats(df)).first()
    assert w.weighted_f1 == pytest.approx(wf1)
    assert w.weighted_precision == pytest.approx(wprec)
    assert w.weighted_recall == pytest.approx(w.accuracy)
    if wfpr is None:
        assert w.weighted_false_positive_rate is None
    else:
        assert w.weighted_false_positive_rate == pytest.approx(wfpr)


def test_shares_and_lift(spark):
    df = spark.createDataFrame(
        [(5.0, 5.0), (5.0, 5.0), (6.0, 5.0), (None, 6.0), (2.0, 6.0)], "prediction double, label double"
    )
    shares = {r["class"]: (r.true_share, r.predicted_share) for r in metrics.class_shares(df).collect()}
    assert shares == {5.0: (0.6, 0.4), 6.0: (0.4, 0.2), 2.0: (0.0, 0.2)}
    lift = metrics.lift_over_majority(df).first()
    assert lift.majority_label == 5.0
    assert lift.baseline_f1 == pytest.approx((3 / 5) * 6 / 8)
    assert lift.lift == pytest.approx(lift.weighted_f1 - lift.baseline_f1)
