"""Typed samples: validity, status and the label-plus-features shape.

A sample is *valid* when its grade is an integer class in 0..9 and all eleven
features are present and not NaN.  Only valid samples are trained on or
scored; the others are counted and set aside with a status.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.schema import FEATURES, LABEL, NUM_CLASSES

OK = "ok"
NO_LABEL = "no_label"
BAD_LABEL = "bad_label"
BAD_FEATURES = "bad_features"


def is_class(col: Column, num_classes: int = NUM_CLASSES) -> Column:
    """True when the value is a whole number in 0..num_classes-1."""
    return col.isNotNull() & (col >= 0) & (col <= num_classes - 1) & (col == F.floor(col))


def usable(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col)


def features_usable(features=FEATURES) -> Column:
    """True when every feature is present and not NaN."""
    return reduce(lambda a, b: a & b, [usable(F.col(c)) for c in features])


def valid_sample(grade: str = "quality", features=FEATURES) -> Column:
    return is_class(F.col(grade)) & features_usable(features)


def sample_status(grade: str = "quality", features=FEATURES) -> Column:
    """The first status that applies: no_label, bad_label, bad_features, else ok."""
    g = F.col(grade)
    return (
        F.when(g.isNull(), F.lit(NO_LABEL))
        .when(~is_class(g), F.lit(BAD_LABEL))
        .when(~features_usable(features), F.lit(BAD_FEATURES))
        .otherwise(F.lit(OK))
    )


def labeled_samples(samples: DataFrame, keep=("sample_id", "dataset"), grade: str = "quality") -> DataFrame:
    """Valid samples as ``keep`` columns, the eleven features and ``label`` (a double)."""
    return samples.where(valid_sample(grade)).select(
        *keep, *FEATURES, F.col(grade).cast("double").alias(LABEL)
    )


def assemble_labeled_points(samples: DataFrame, keep=("sample_id", "dataset"), grade: str = "quality") -> DataFrame:
    """Valid samples as ``keep`` columns, ``label`` and ``features`` (array of eleven doubles)."""
    return samples.where(valid_sample(grade)).select(
        *keep,
        F.col(grade).cast("double").alias(LABEL),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )


def features_from_array(df: DataFrame, array_col: str = "features") -> DataFrame:
    """Spread an eleven-value array into the named feature columns."""
    return df.select(
        *[c for c in df.columns if c != array_col],
        *[F.get(F.col(array_col), i).alias(name) for i, name in enumerate(FEATURES)],
    )


def status_counts(samples: DataFrame, grade: str = "quality") -> DataFrame:
    """Rows per dataset and status: one scan with map-side partial counts."""
    return (
        samples.select("dataset", sample_status(grade).alias("status"))
        .groupBy("dataset", "status")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unusable_samples(samples: DataFrame, grade: str = "quality") -> DataFrame:
    """Every row whose status is not ok, with its status: the quarantine of a sample check."""
    return samples.withColumn("status", sample_status(grade)).where(F.col("status") != OK)
