"""Which measurements a model needs: its F1 when one of them is dealt out anew."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators import metrics
from cuvee.operators.distributions import running_counts
from cuvee.operators.scoring import score
from cuvee.schema import FEATURES, LABEL
from cuvee.sources.sinks import stored


def _numbered(rows: DataFrame, order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in the order of a random column."""
    counted = running_counts(rows.withColumn("one", F.lit(1)), [], order, "one")
    return counted.drop("one", order).withColumnRenamed("below", "place")


def feature_importance(model: PipelineModel, rows: DataFrame, shuffles: int = 5, seed: int = 17, features=FEATURES) -> DataFrame:
    """Per feature: the model's ``weighted_f1`` on ``rows``, its mean ``shuffled_f1``, and their difference.

    A shuffle pairs every row with a donor, each order being equally likely; one row is
    then scored once per feature, with that feature taken from its donor.  ``rows`` has
    the features and ``label``.
    """
    given = [F.struct(*features).alias("given"), LABEL]
    orders = [F.rand(seed + k).alias(f"order_{k}") for k in range(shuffles + 1)]
    # Stored, so that a repeated task does not draw other numbers.
    drawn = stored(rows.select(*given, *orders))
    receivers = _numbered(drawn.select("given", LABEL, "order_0"), "order_0")
    pairs = []
    for k in range(1, shuffles + 1):
        donors = _numbered(drawn.select(F.col("given").alias("donor"), f"order_{k}"), f"order_{k}")
        pairs.append(receivers.join(donors, "place").select(F.lit(k).alias("shuffle"), "given", "donor", LABEL))
    changed = [
        F.struct(F.lit(f).alias("feature"), *[F.col(f"{'donor' if c == f else 'given'}.{c}").alias(c) for c in features]) for f in features
    ]
    dealt = reduce(DataFrame.unionByName, pairs).select("shuffle", LABEL, F.inline(F.array(*changed)))
    by = ["feature", "shuffle"]
    shuffled = metrics.weighted_metrics(metrics.class_stats(score(model, dealt), by), by)
    whole = F.lit(metrics.headline_f1(score(model, rows))).cast("double")
    return shuffled.groupBy("feature").agg(
        F.first(whole).alias("weighted_f1"), F.avg("weighted_f1").alias("shuffled_f1"), F.avg(whole - F.col("weighted_f1")).alias("importance")
    )
