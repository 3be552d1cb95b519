"""Leakage between the training split and the held-out splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators.samples import valid_sample
from cuvee.schema import FEATURES


def split_overlap(
    samples: DataFrame,
    train: str = "training",
    held_out: Sequence[str] = ("validation", "test"),
    grade: str = "quality",
    features=FEATURES,
) -> DataFrame:
    """For each held-out dataset: distinct (features, grade) vectors also found among valid
    training rows, the rows carrying them, and its valid row count.

    Rows are counted per vector and dataset in one pass, so a vector repeated
    many times is one partial count per task; a second, tiny step adds up the
    vectors that the training rows have too.
    """
    vector = [*features, grade]
    valid = samples.where(valid_sample(grade, features)).select("dataset", *vector)
    counts = valid.groupBy(*vector).agg(
        *[F.count(F.when(F.col("dataset") == name, F.lit(1))).alias(f"rows_{i}") for i, name in enumerate((train, *held_out))]
    )
    rows = [F.col(f"rows_{i}") for i in range(1, len(held_out) + 1)]
    trained = F.col("rows_0") > 0
    totals = counts.agg(
        *[
            F.struct(
                F.count(F.when(trained & (n > 0), F.lit(1))).alias("shared_vectors"),
                F.coalesce(F.sum(F.when(trained, n)), F.lit(0)).cast("bigint").alias("affected_rows"),
                F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
            ).alias(f"total_{i}")
            for i, n in enumerate(rows)
        ]
    )
    per_dataset = [F.struct(F.lit(d).alias("dataset"), F.col(f"total_{i}").alias("total")) for i, d in enumerate(held_out)]
    return totals.select(F.inline(F.array(*per_dataset))).select("dataset", "total.*")
