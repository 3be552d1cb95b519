"""Profiles of the typed samples: class balance, feature statistics, quantiles.

Each profile is one grouped aggregation over the scan.  Per-feature results
are computed side by side in a single pass (eleven columns of aggregates) and
only the small aggregated result is unpivoted into one row per feature, so
the input is never multiplied by eleven before the shuffle.  Approximate
quantiles and distinct counts use mergeable sketches (Greenwald-Khanna
summaries and HyperLogLog++), so their partial states combine map-side and a
group holding most of the rows does not land on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.operators.samples import is_class, usable, valid_sample
from cuvee.schema import FEATURES

DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Accuracy of percentile_approx: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def _unpivot(agg: DataFrame, keys: Sequence[str], fields: Sequence[str], features=FEATURES) -> DataFrame:
    """Turn ``<feature>__<field>`` columns into one row per key and feature."""
    rows = F.array(
        *[
            F.struct(F.lit(name).alias("feature"), *[F.col(f"{name}__{fld}").alias(fld) for fld in fields])
            for name in features
        ]
    )
    return agg.select(*keys, F.inline(rows))


def class_distribution(samples: DataFrame, groups: Sequence[str] = ("dataset",), grade: str = "quality") -> DataFrame:
    """Rows per group and grade (null its own group) and their share of the group."""
    counts = samples.groupBy(*groups, grade).agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*groups)
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(whole))


def quality_share_by_month(samples: DataFrame, grade: str = "quality", ts: str = "measured_at") -> DataFrame:
    """Rows per dataset, UTC month of measurement and grade, with their share of the month."""
    dated = samples.select("dataset", utc_month(F.col(ts)).alias("month"), grade)
    return class_distribution(dated, ("dataset", "month"), grade)


def feature_summary(samples: DataFrame, groups: Sequence[str] = ("dataset",), features=FEATURES) -> DataFrame:
    """Per group and feature: rows, nulls, NaNs, and min, max, mean and sample standard deviation
    of the remaining values."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for name in features:
        c = F.col(name)
        kept = F.when(usable(c), c)
        aggs += [
            F.count(F.when(c.isNull(), F.lit(1))).alias(f"{name}__nulls"),
            F.count(F.when(F.isnan(c), F.lit(1))).alias(f"{name}__nans"),
            F.min(kept).alias(f"{name}__min"),
            F.max(kept).alias(f"{name}__max"),
            F.avg(kept).alias(f"{name}__mean"),
            F.stddev_samp(kept).alias(f"{name}__stddev"),
        ]
    agg = samples.groupBy(*groups).agg(*aggs)
    out = _unpivot(agg, [*groups, "rows"], ["nulls", "nans", "min", "max", "mean", "stddev"], features)
    return out.select(*groups, "feature", "rows", "nulls", "nans", "min", "max", "mean", "stddev")


def approx_feature_quantiles(
    samples: DataFrame,
    groups: Sequence[str] = ("dataset",),
    quantiles: Sequence[float] = DECILES,
    features=FEATURES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of every feature per group, over present, non-NaN values."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    aggs = [
        F.percentile_approx(F.when(usable(F.col(name)), F.col(name)), qs, accuracy).alias(f"{name}__values")
        for name in features
    ]
    agg = samples.groupBy(*groups).agg(*aggs)
    per_feature = _unpivot(agg, groups, ["values"], features)
    return per_feature.select(
        *groups,
        "feature",
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))),
    ).select(*groups, "feature", "q", "value")


def approx_median_by_class(samples: DataFrame, grade: str = "quality", features=FEATURES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per grade and feature over valid samples: the exact row count and an approximate median."""
    valid = samples.where(valid_sample(grade, features))
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.percentile_approx(F.col(name), F.lit(0.5), accuracy).alias(f"{name}__median") for name in features
    ]
    agg = valid.groupBy(grade).agg(*aggs)
    return _unpivot(agg, [grade, "n"], ["median"], features).select(grade, "feature", "n", "median")


def approx_distinct_vectors(samples: DataFrame, groups: Sequence[str] = ("dataset",), grade: str = "quality", features=FEATURES, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: exact count of valid rows and a HyperLogLog estimate of distinct
    (features, grade) vectors."""
    valid = samples.where(valid_sample(grade, features))
    vector = F.struct(*[F.col(c) for c in features], F.col(grade))
    return valid.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(vector, rsd).alias("distinct_vectors"),
    )


def winery_quality_profile(samples: DataFrame, wineries: DataFrame, grade: str = "quality") -> DataFrame:
    """Per winery seen in the samples: the winery's trimmed name, distinct samples, distinct graded
    samples and their mean grade.

    Repeated sample rows are identical, so samples are first reduced to one
    row per (winery, sample): that shuffle is keyed by sample and spreads a
    winery holding many of the rows over all tasks; the per-winery step then
    sees one small partial count per task.
    """
    per_sample = (
        samples.where(F.col("winery_id").isNotNull())
        .groupBy("winery_id", "sample_id")
        .agg(F.max(grade).alias("grade"))
    )
    graded = is_class(F.col("grade"))
    per_winery = per_sample.groupBy("winery_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count(F.when(graded, F.lit(1))).alias("graded"),
        F.avg(F.when(graded, F.col("grade"))).alias("mean_quality"),
    )
    names = wineries.select("winery_id", F.regexp_replace(F.col("name"), r"^\s+|\s+$", "").alias("name"))
    return per_winery.join(names, "winery_id", "left").select(
        "winery_id", "name", "samples", "graded", "mean_quality"
    )
