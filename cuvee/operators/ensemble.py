"""Recorded runs as voters on each sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scored_once(predictions: DataFrame) -> DataFrame:
    """One row per run and sample; repeated rows are copies."""
    return predictions.select("run_id", "sample_id", "prediction", "label").dropDuplicates(["sample_id", "run_id"])


def vote_results(scored: DataFrame) -> DataFrame:
    """Per ``sample_id`` the most frequent prediction of all runs as ``vote``, ties to the lowest.

    Null and NaN do not vote; a sample without votes has a null ``vote``.
    """
    cast = F.when(~F.isnan("prediction"), F.col("prediction")).alias("cast")
    counts = scored.select("sample_id", cast).groupBy("sample_id", "cast").agg(F.count("cast").alias("votes"))
    best = F.max(F.when(F.col("cast").isNotNull(), F.struct("votes", (-F.col("cast")).alias("minus"))))
    # Zero is added because minus 0.0 would be a value of its own.
    return counts.groupBy("sample_id").agg(best.alias("best")).select("sample_id", (0.0 - F.col("best.minus")).alias("vote"))


def compare_with_vote(scored: DataFrame, votes: DataFrame) -> DataFrame:
    """Per run: its ``samples``, its ``accuracy``, and the ``vote_accuracy`` on the same samples.

    A missing prediction or vote counts as wrong.
    """

    def share_right(column: str):
        return F.avg(F.when(F.col(column) == F.col("label"), 1.0).otherwise(0.0))

    rows = scored.join(votes, "sample_id")
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("samples"), share_right("prediction").alias("accuracy"), share_right("vote").alias("vote_accuracy")
    )
