"""Text reports: prediction listings and F1 reports, as DataFrames of lines.

Reports stay distributed until they are written; ordering columns
(``section``, ``seq``) carry the line order instead of a driver-side list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions.text import double_text, fixed6
from cuvee.schema import LABEL

# Kinds of model as recorded in a run registry.
LOGISTIC_REGRESSION = "logistic_regression"
DECISION_TREE = "decision_tree"
RANDOM_FOREST = "random_forest"
KINDS = (LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST)

# Titles of the scoring programs' prediction listings, by model kind.
LISTING_TITLES = {
    LOGISTIC_REGRESSION: "Logicstic Regression Prediction for Wine Quality",
    DECISION_TREE: "Decision Tree Prediction for Wine Quality",
    RANDOM_FOREST: "Random Forest Prediction for Wine Quality",
}

# Model names in the scoring programs' F1 report banners.
SCORER_BANNER_NAMES = {
    LOGISTIC_REGRESSION: "Logicstic Regression",
    DECISION_TREE: "Decision Tree",
    RANDOM_FOREST: "Random Forest",
}

# Model names in the training program's combined F1 report banners.
TRAINER_BANNER_NAMES = {
    LOGISTIC_REGRESSION: "Logistical Regression",
    DECISION_TREE: "Decision Tree",
    RANDOM_FOREST: "Random Forest",
}

LISTING_HEADING = "Predicted : Expected"


def banner(name: str) -> str:
    """``********<name> Matrix***************``"""
    return f"********{name} Matrix***************"


def banner_col(name: Column) -> Column:
    return F.concat(F.lit("********"), name, F.lit(" Matrix***************"))


def kind_lookup(mapping: dict[str, str], kind: Column) -> Column:
    """Look a normalised model kind up in one of the tables above."""
    expr = None
    for key, value in mapping.items():
        expr = F.when(kind == key, F.lit(value)) if expr is None else expr.when(kind == key, F.lit(value))
    return expr


def normalized_kind(col: Column) -> Column:
    """Model kind compared after trimming white space and lower-casing."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def prediction_line(prediction: str = "prediction", label: str = LABEL) -> Column:
    """``P : L`` with both doubles in shortest form (``6.0 : 5.0``); a null prediction is ``null``."""
    return F.concat(double_text(F.col(prediction)), F.lit(" : "), double_text(F.col(label)))


def prediction_listing(
    scored: DataFrame,
    title: Column,
    groups: Sequence[str] = (),
    prediction: str = "prediction",
    label: str = LABEL,
    order_key: Column | None = None,
) -> DataFrame:
    """Per group: a title line (``seq`` 1), the heading (``seq`` 2), then one line per scored row
    (``seq`` 3, in no defined order).

    ``title`` is evaluated per row and must be constant within a group.
    ``order_key`` spreads the data lines of a large group over several tasks
    when the listing is sorted for writing; by default a hash of the line.
    """
    g = list(groups)
    key = order_key if order_key is not None else F.xxhash64(*[F.col(c) for c in scored.columns])
    body = scored.select(*g, F.lit(3).alias("seq"), key.alias("tiebreak"), prediction_line(prediction, label).alias("line"))
    heads = (
        scored.select(*g, title.alias("_title"))
        .distinct()
        .select(
            *g,
            F.explode(
                F.array(
                    F.struct(F.lit(1).alias("seq"), F.col("_title").alias("line")),
                    F.struct(F.lit(2).alias("seq"), F.lit(LISTING_HEADING).alias("line")),
                )
            ).alias("h"),
        )
        .select(*g, "h.seq", F.lit(0).cast("bigint").alias("tiebreak"), "h.line")
    )
    return heads.unionByName(body)


def metrics_report(
    table: DataFrame,
    banner_name: Column,
    groups: Sequence[str] = (),
    label: str = LABEL,
) -> DataFrame:
    """F1 report lines per group from an F1 table (``label``, ``f1``, ``weighted_f1``).

    ``seq`` 1 is the banner, then ``Class %f F1 score = %f`` per class
    ascending, and last ``Weighted F1 score = %f``.  ``banner_name`` is
    evaluated per row and must be constant within a group.
    """
    g = list(groups)
    by_class = Window.partitionBy(*g).orderBy(label) if g else Window.orderBy(label)
    classes = table.select(
        *g,
        (F.row_number().over(by_class) + 1).alias("seq"),
        F.format_string("Class %f F1 score = %f", F.col(label), F.col("f1")).alias("line"),
    )
    ends = (
        table.select(*g, banner_name.alias("_name"), F.col("weighted_f1").alias("w"))
        .groupBy(*g, "_name", "w")
        .agg(F.count(F.lit(1)).alias("k"))
        .select(
            *g,
            F.explode(
                F.array(
                    F.struct(F.lit(1).alias("seq"), banner_col(F.col("_name")).alias("line")),
                    F.struct(
                        (F.col("k") + 2).cast("int").alias("seq"),
                        F.concat(F.lit("Weighted F1 score = "), fixed6(F.col("w"))).alias("line"),
                    ),
                )
            ).alias("e"),
        )
        .select(*g, "e.seq", "e.line")
    )
    return ends.unionByName(classes.select(*g, F.col("seq").cast("int").alias("seq"), "line"))
