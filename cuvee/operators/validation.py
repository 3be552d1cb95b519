"""Measuring a forest on wines it could not know: other producers, later quarters.

Every fold or quarter needs a forest of its own.  Fits run a few at a time, since each
keeps a compact copy of its training rows while it runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.operators import metrics, models
from cuvee.operators.distributions import running_counts
from cuvee.operators.profiling import utc_day
from cuvee.operators.scoring import score
from cuvee.schema import LABEL

FOLDS = 5


def fit_forests(training_sets: Sequence[DataFrame], at_once: int = 2) -> list[PipelineModel]:
    """A default forest for each of the training sets, none of which may be empty."""
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        return list(pool.map(lambda rows: models.fit(models.random_forest(), rows), training_sets))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def assign_folds(rows: DataFrame, group: str, folds: int = FOLDS) -> DataFrame:
    """Each ``group`` with its number of rows ``n`` and a ``fold`` from 1 on.

    Groups are dealt out in order of size, so folds hold equally many groups, give or
    take one, and similar numbers of rows.  Rows without a group are left out.
    """
    sizes = rows.where(F.col(group).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    ranked = running_counts(sizes.select(group, "n", F.struct("n", group).alias("place"), F.lit(1).alias("one")), (), "place", "one")
    return ranked.select(group, (F.col("below") % folds + 1).cast("int").alias("fold"), "n")


def cross_validate(rows: DataFrame, folds: DataFrame, group: str) -> DataFrame:
    """Per group: ``fold``, ``n``, and how many of its rows a forest fitted on the other folds gets right.

    ``rows`` are valid samples with a ``label``, ``folds`` comes from :func:`assign_folds`.
    ``correct`` and ``accuracy`` are null if no other fold has rows.
    """
    used = sorted(r["fold"] for r in folds.select("fold").distinct().collect())
    if len(used) < 2:
        unknown = F.lit(None)
        return folds.select(group, "fold", "n", unknown.cast("long").alias("correct"), unknown.cast("double").alias("accuracy"))
    placed = rows.join(folds.select(group, "fold"), group)
    forests = fit_forests([placed.where(F.col("fold") != fold) for fold in used])
    scored = _union([score(forest, placed.where(F.col("fold") == fold)) for fold, forest in zip(used, forests, strict=True)])
    return metrics.accuracy(scored, [group, "fold"]).select(group, "fold", "n", "correct", "accuracy")


def utc_quarter(ts: Column) -> Column:
    """First day of the UTC calendar quarter of a timestamp."""
    return F.trunc(utc_day(ts), "quarter")


def _rows_per_quarter(rows: DataFrame, ts: Column) -> dict[date, int]:
    """A number for every calendar quarter that has rows."""
    counts = rows.groupBy(utc_quarter(ts).alias("quarter")).agg(F.count(F.lit(1)).alias("n"))
    return {r["quarter"]: r["n"] for r in counts.where(F.col("quarter").isNotNull()).collect()}


def _start(quarter: date) -> Column:
    """The moment a quarter begins in UTC, as a constant that scans can filter by."""
    return F.timestamp_seconds(F.lit((quarter - date(1970, 1, 1)).days * 86_400))


def backtest_retraining(rows: DataFrame) -> DataFrame:
    """Per quarter, the weighted F1 of a forest fitted on all that was known by then, and of the first such forest.

    ``rows`` are valid samples with ``label``, ``measured_at`` and ``ingested_at``.  A sample is
    known in a quarter if it was measured and had arrived before the quarter began; without
    one of the two times it never is.  Quarters without known or without new samples
    are left out.
    """
    dated = rows.where(F.col("measured_at").isNotNull())
    tested = _rows_per_quarter(dated, F.col("measured_at"))
    arrived = _rows_per_quarter(dated.where(F.col("ingested_at").isNotNull()), F.greatest("measured_at", "ingested_at"))
    known = {q: sum(n for before, n in arrived.items() if before < q) for q in sorted(tested)}
    quarters = [q for q in known if known[q]]
    spark = rows.sparkSession
    sizes = spark.createDataFrame([(q, known[q], tested[q]) for q in quarters], "quarter date, training_rows long, test_rows long")
    if not quarters:
        return sizes.select("*", F.lit(None).cast("double").alias("retrained_f1"), F.lit(None).cast("double").alias("frozen_f1"))
    forests = fit_forests([dated.where((F.col("measured_at") < _start(q)) & (F.col("ingested_at") < _start(q))) for q in quarters])

    def graded(quarter: date, forest: PipelineModel) -> DataFrame:
        end = date(quarter.year + quarter.month // 10, (quarter.month + 2) % 12 + 1, 1)
        new = dated.where((F.col("measured_at") >= _start(quarter)) & (F.col("measured_at") < _start(end)))
        both = score(forests[0], score(forest, new, "retrained"), "frozen")
        return both.select(F.lit(quarter).alias("quarter"), LABEL, "retrained", "frozen")

    scored = _union([graded(q, forest) for q, forest in zip(quarters, forests, strict=True)])
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("prediction")) for k in ("retrained", "frozen")])
    stats = metrics.class_stats(scored.select("quarter", LABEL, F.inline(kinds)), ["quarter", "kind"])
    f1 = metrics.weighted_metrics(stats, ["quarter", "kind"]).groupBy("quarter").agg(
        *[F.max(F.when(F.col("kind") == k, F.col("weighted_f1"))).alias(f"{k}_f1") for k in ("retrained", "frozen")]
    )
    # The first quarter has one forest; sums taken in another order could differ in the last digit.
    frozen = F.when(F.col("quarter") == F.lit(quarters[0]), F.col("retrained_f1")).otherwise(F.col("frozen_f1"))
    return sizes.join(f1, "quarter").select(*sizes.columns, "retrained_f1", frozen.alias("frozen_f1"))
