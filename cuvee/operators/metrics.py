"""Multiclass evaluation as Spark aggregations.

All metrics derive from one aggregation: scored rows are counted by
``group columns + (label, prediction)``.  Spark computes it in two phases, so
each task ships at most (groups x classes^2) partial counts however many rows
it reads, and one run holding a third of the rows costs no more than any
other.  Everything after that runs on the small count table.

Definitions, per group (for example per run) and true class ``c``:

* ``support``   rows labeled ``c``
* ``predicted`` rows predicted ``c``
* ``tp``        rows both labeled and predicted ``c``
* ``N``         all rows of the group

A null prediction matches no class but counts in ``N`` and in its label's
support.  Only true classes get a metric row; rows predicted as a class that
is never true get no row of their own but still count as misses of their true
class.  ``f1 = 2 tp / (support + predicted)`` (0 when ``tp`` is 0), precision
``tp / predicted`` (0 when nothing is predicted), recall ``tp / support`` and
false positive rate ``(predicted - tp) / (N - support)`` (null when the group
has a single class).  Weighted metrics are ``sum(metric * support) / N``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.schema import LABEL

PREDICTION = "prediction"


def confusion_matrix(
    scored: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION
) -> DataFrame:
    """Rows per group, label and prediction (a null prediction is its own cell): column ``n``."""
    return scored.groupBy(*groups, label, prediction).agg(F.count(F.lit(1)).alias("n"))


def class_counts(cells: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """``support``, ``predicted`` and ``tp`` per group and class, from confusion cells.

    Every class seen as a label or a prediction gets a row, plus ``N`` for its group.
    """
    g = list(groups)
    n = F.col("n")
    hit = F.col(label) == F.col(prediction)
    parts = F.array(
        F.struct(
            F.col(label).alias("cls"),
            n.alias("support"),
            F.lit(0).cast("bigint").alias("predicted"),
            F.when(hit, n).otherwise(F.lit(0)).cast("bigint").alias("tp"),
        ),
        F.struct(
            F.col(prediction).alias("cls"),
            F.lit(0).cast("bigint").alias("support"),
            n.alias("predicted"),
            F.lit(0).cast("bigint").alias("tp"),
        ),
    )
    exploded = cells.select(*g, F.explode(parts).alias("c")).select(*g, "c.*").where(F.col("cls").isNotNull())
    counts = exploded.groupBy(*g, "cls").agg(
        F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp")
    )
    whole = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    return counts.withColumn("N", F.sum("support").over(whole))


def class_stats(scored: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Per group and **true** class: ``label``, ``support``, ``predicted``, ``tp`` and ``N``."""
    counts = class_counts(confusion_matrix(scored, groups, label, prediction), groups, label, prediction)
    return counts.where(F.col("support") > 0).withColumnRenamed("cls", label)


def f1_expr() -> Column:
    return F.when(F.col("tp") == 0, F.lit(0.0)).otherwise(2.0 * F.col("tp") / (F.col("support") + F.col("predicted")))


def precision_expr() -> Column:
    return F.when(F.col("predicted") == 0, F.lit(0.0)).otherwise(F.col("tp") / F.col("predicted"))


def recall_expr() -> Column:
    return F.col("tp") / F.col("support")


def fpr_expr() -> Column:
    return F.when(F.col("N") == F.col("support"), F.lit(None).cast("double")).otherwise(
        (F.col("predicted") - F.col("tp")) / (F.col("N") - F.col("support"))
    )


def with_class_metrics(stats: DataFrame) -> DataFrame:
    """Add ``f1``, ``precision``, ``recall`` and ``fpr`` to :func:`class_stats` rows."""
    return stats.select(
        "*",
        f1_expr().alias("f1"),
        precision_expr().alias("precision"),
        recall_expr().alias("recall"),
        fpr_expr().alias("fpr"),
    )


def _weighted(metric: str) -> Column:
    return F.sum(F.col(metric) * F.col("support")) / F.first("N")


def weighted_metrics(stats: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """One row per group: ``n``, ``accuracy`` and the support-weighted precision, recall, F1 and
    false positive rate.  The last is null when the group has a single class."""
    m = with_class_metrics(stats)
    return m.groupBy(*groups).agg(
        F.first("N").alias("n"),
        (F.sum("tp") / F.first("N")).alias("accuracy"),
        _weighted("precision").alias("weighted_precision"),
        _weighted("recall").alias("weighted_recall"),
        _weighted("f1").alias("weighted_f1"),
        F.when(F.count(F.lit(1)) > 1, _weighted("fpr")).alias("weighted_false_positive_rate"),
    )


def f1_by_class(scored: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Per group and true class: support, predicted, tp and f1."""
    stats = class_stats(scored, groups, label, prediction)
    return stats.select(*groups, label, "support", "predicted", "tp", f1_expr().alias("f1"))


def f1_table(scored: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Per group and true class: support, f1 and the group's weighted F1 on every row."""
    return f1_table_from_cells(confusion_matrix(scored, groups, label, prediction), groups, label, prediction)


def f1_table_from_cells(cells: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """:func:`f1_table` from confusion cells (``n`` per group, label and prediction), so a job
    that keeps its confusion counts derives the metrics from them without rescoring."""
    stats = class_counts(cells, groups, label, prediction).where(F.col("support") > 0).withColumnRenamed("cls", label)
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    f1 = stats.select(*groups, label, "support", "N", f1_expr().alias("f1"))
    return f1.select(
        *groups,
        label,
        "support",
        "f1",
        (F.sum(F.col("f1") * F.col("support")).over(whole) / F.col("N")).alias("weighted_f1"),
    )


def accuracy(scored: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Per group: ``n``, ``correct`` (a null prediction is never correct) and ``accuracy``."""
    hit = F.col(prediction).eqNullSafe(F.col(label)) & F.col(prediction).isNotNull()
    return (
        scored.groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(hit, F.lit(1))).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("n"))
    )


def dense_confusion(cells: DataFrame, groups: Sequence[str] = (), classes: int = 10, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row per group and true class with count columns ``c0`` .. ``c{classes-1}``.

    Column ``ck`` counts rows of this label predicted ``k`` when ``k`` is a true
    class of the group (0 if none), and is null otherwise.  Rows predicted a
    class that is never true, or with a null prediction, fall in no column.
    """
    g = list(groups)
    whole = Window.partitionBy(*g) if g else Window.partitionBy(F.lit(0))
    labeled = cells.withColumn("_classes", F.collect_set(label).over(whole))
    cols = []
    for k in range(classes):
        count_k = F.sum(F.when(F.col(prediction) == k, F.col("n")).otherwise(F.lit(0)))
        is_class = F.array_contains(F.first("_classes"), F.lit(float(k)))
        cols.append(F.when(is_class, count_k).cast("bigint").alias(f"c{k}"))
    return labeled.groupBy(*g, label).agg(*cols)


def class_shares(scored: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Per group and class seen as a label or non-null prediction: ``true_share`` and
    ``predicted_share`` of the group's rows."""
    counts = class_counts(confusion_matrix(scored, groups, label, prediction), groups, label, prediction)
    return counts.select(
        *groups,
        F.col("cls").alias("class"),
        (F.col("support") / F.col("N")).alias("true_share"),
        (F.col("predicted") / F.col("N")).alias("predicted_share"),
    )


def lift_over_majority(scored: DataFrame, groups: Sequence[str] = (), label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Per group: weighted F1, the majority label (largest support, ties to the smallest), the
    weighted F1 of always predicting it, ``(s/N) * 2s/(s+N)``, and the lift over that."""
    stats = class_stats(scored, groups, label, prediction).withColumn("f1", f1_expr())
    per = stats.groupBy(*groups).agg(
        (F.sum(F.col("f1") * F.col("support")) / F.first("N")).alias("weighted_f1"),
        F.min(F.struct((-F.col("support")).alias("neg"), F.col(label).alias("cls"), F.col("support").alias("s"))).alias("top"),
        F.first("N").alias("N"),
    )
    s = F.col("top.s")
    n = F.col("N")
    base = (s / n) * (2.0 * s) / (s + n)
    return per.select(
        *groups,
        "weighted_f1",
        F.col("top.cls").alias("majority_label"),
        base.alias("baseline_f1"),
        (F.col("weighted_f1") - base).alias("lift"),
    )


def regression_errors(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row: ``rmse``, ``mae`` and ``r2`` of a numeric prediction; ``r2`` is null if the label does not vary."""
    error = F.col(prediction) - F.col(label)
    squares = F.sum(error * error)
    spread = F.var_pop(label) * F.count(label)
    return scored.agg(
        F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"), F.when(spread > 0, 1 - squares / spread).alias("r2")
    )


def headline_f1(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> float | None:
    """The support-weighted F1 of all rows as a number, None without rows."""
    row = weighted_metrics(class_stats(scored, (), label, prediction)).first()
    return None if row is None else row["weighted_f1"]
