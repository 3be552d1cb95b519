"""Exact distributions of the measurements: running counts, medians, drift, correlations.

A measurement counts when it is a finite number of at least 0; labs report sensor
errors as negative numbers.

Ranks of a whole feature would need all its values in one sorted task.  Here equal
values are counted first, the counts are sorted across partitions, and every
partition starts from the total of the ones before it.  No task reads a whole
feature, and a value that fills half the rows is one count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.operators.profiling import utc_month
from cuvee.operators.samples import is_class
from cuvee.schema import FEATURES
from cuvee.sources.sinks import stored


def measured(col: Column) -> Column:
    """True when the value is a finite number of at least 0, false otherwise."""
    return F.coalesce((col >= 0) & (col < float("inf")), F.lit(False))


def measured_values(samples: DataFrame, keep: Sequence[str | Column] = (), features=FEATURES) -> DataFrame:
    """One row per measurement that counts: ``keep``, ``feature`` and ``value``."""
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in features])
    return samples.select(*keep, F.inline(cells)).where(measured(F.col("value")))


def running_counts(counts: DataFrame, groups: Sequence[str], value: str = "value", n: str = "n") -> DataFrame:
    """Add ``below``: how many rows of the group have a smaller value.

    ``counts`` has one row per group and ``value``, with its number of rows ``n``;
    groups must not be null.
    """
    part = F.spark_partition_id().alias("part")
    # Stored, so that a partition keeps its number and its rows.
    ranged = stored(counts.repartitionByRange(*groups, value).select("*", part))
    earlier = Window.unboundedPreceding, -1
    totals = ranged.groupBy(*groups, "part").agg(F.sum(n).alias("total"))
    before = F.sum("total").over(Window.partitionBy(*groups).orderBy("part").rowsBetween(*earlier))
    inside = F.sum(n).over(Window.partitionBy(*groups, "part").orderBy(value).rowsBetween(*earlier))
    starts = totals.select(*groups, "part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = ranged.withColumn("inside", F.coalesce(inside, F.lit(0))).join(starts, [*groups, "part"])
    return placed.select(*counts.columns, (F.col("before") + F.col("inside")).alias("below"))


def exact_medians(values: DataFrame) -> DataFrame:
    """The exact ``median`` of every ``feature``: its middle ``value``, or the mean of the two middle ones."""
    counted = running_counts(values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")), ["feature"])
    sizes = counted.groupBy("feature").agg(F.sum("n").alias("size"))
    reached = counted.join(F.broadcast(sizes), "feature")
    # The middle ranks, counted from 0; they are one and the same if the number of values is odd.
    lower, upper = F.floor((F.col("size") - 1) / 2), F.floor(F.col("size") / 2)
    middle = reached.where((F.col("below") <= upper) & (F.col("below") + F.col("n") > lower))
    ends = middle.groupBy("feature").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    return ends.select("feature", (F.col("low") / 2 + F.col("high") / 2).alias("median"))


def repair_samples(samples: DataFrame, baseline: str = "training", features=FEATURES) -> DataFrame:
    """One complete row per ``sample_id``: unusable measurements become the feature's median.

    Medians are exact, over the distinct samples of the ``baseline`` dataset; a feature
    without any usable value there stays null.  ``repaired`` counts the replaced
    measurements.  Rows with one ``sample_id`` are taken as copies of each other.
    """
    known = samples.where(F.col("dataset") == baseline).select("sample_id", *features).dropDuplicates(["sample_id"])
    # One number per feature.
    medians = {r["feature"]: r["median"] for r in exact_medians(measured_values(known, features=features)).collect()}
    bad = [F.when(measured(F.col(c)), 0).otherwise(1) for c in features]
    filled = [F.when(measured(F.col(c)), F.col(c)).otherwise(F.lit(medians.get(c)).cast("double")).alias(c) for c in features]
    unique = samples.select("sample_id", "dataset", *features, "quality").dropDuplicates(["sample_id"])
    return unique.select("sample_id", "dataset", *filled, "quality", sum(bad, F.lit(0)).alias("repaired"))


def feature_drift(samples: DataFrame, baseline: str = "training", new: Sequence[str] = ("validation", "test")) -> DataFrame:
    """How far each month's new measurements lie from the ``baseline`` dataset, per feature.

    ``drift`` is the largest gap between the two cumulative distributions (the
    two-sample Kolmogorov-Smirnov distance), null without a baseline.  Between two
    values of a month its own distribution is level, so the gap is largest at one of
    them or just below it.
    """
    month = F.when(F.col("dataset").isin(*new), utc_month(F.col("measured_at"))).alias("month")
    rows = measured_values(samples.where(F.col("dataset").isin(baseline, *new)), [month])
    cells = stored(rows.groupBy("feature", "value", "month").agg(F.count(F.lit(1)).alias("n")))
    in_baseline = F.coalesce(F.sum(F.when(F.col("month").isNull(), F.col("n"))), F.lit(0)).alias("n")
    base = running_counts(cells.groupBy("feature", "value").agg(in_baseline), ["feature"])
    base = base.select("feature", "value", F.col("n").alias("base_n"), F.col("below").alias("base_below"))
    monthly = running_counts(cells.where("month is not null"), ["feature", "month"])

    def totals(counts: DataFrame, keys: list[str], n: str, name: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum(n).alias(name))

    sized = (
        monthly.join(base, ["feature", "value"])
        .join(totals(cells.where("month is not null"), ["feature", "month"], "n", "size"), ["feature", "month"])
        .join(totals(cells.where("month is null"), ["feature"], "n", "base_size"), "feature", "left")
    )
    below = F.abs(F.col("below") / F.col("size") - F.col("base_below") / F.col("base_size"))
    through = F.abs((F.col("below") + F.col("n")) / F.col("size") - (F.col("base_below") + F.col("base_n")) / F.col("base_size"))
    drift = F.max(F.greatest(below, through)).alias("drift")
    return sized.groupBy("month", "feature").agg(F.sum("n").alias("n"), drift)


def feature_correlations(samples: DataFrame, grade: str = "quality", features=FEATURES) -> DataFrame:
    """Pearson correlation of every pair of measurements, and of each with the grade.

    A missing value takes a row out of the pairs that need it, and of no others.  A pair
    with fewer than two rows, or in which one side has a single value, has none.
    """
    names = [*features, grade]
    kept = [F.when(measured(F.col(c)), F.col(c).cast("double")).alias(c) for c in features]
    rows = samples.select(*kept, F.when(is_class(F.col(grade)), F.col(grade).cast("double")).alias(grade))
    pairs = list(combinations(names, 2))
    cells = F.array(*[F.struct(F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs])
    both = rows.select(F.posexplode(cells).alias("pair", "cell")).select("pair", "cell.*")
    x, y = F.col("x"), F.col("y")
    complete = x.isNotNull() & y.isNotNull()
    found = both.groupBy("pair").agg(
        F.count(F.when(complete, 1)).alias("n"),
        F.covar_pop("x", "y").alias("common"),
        (F.stddev_pop(F.when(complete, x)) * F.stddev_pop(F.when(complete, y))).alias("spread"),
        (F.min(F.when(complete, x)) < F.max(F.when(complete, x))).alias("x_varies"),
        (F.min(F.when(complete, y)) < F.max(F.when(complete, y))).alias("y_varies"),
    )
    every = samples.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair")).join(found, "pair", "left")
    named = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])[F.col("pair")]
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("common", "spread")))
    correlation = F.when(F.col("x_varies") & F.col("y_varies"), bounded).alias("correlation")
    return every.select(named.alias("pair"), F.coalesce("n", F.lit(0)).alias("n"), correlation).select("pair.*", "n", "correlation")
