"""Approximate profiles against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cuvee.operators import profiling
from cuvee.operators.samples import valid_sample
from cuvee.schema import FEATURES
from cuvee.sources.tables import read_table


def test_quantiles_within_rank_bound(spark, small):
    data = read_table(spark, small, "wine_samples")
    got = profiling.approx_feature_quantiles(data).collect()
    pdf = data.select("dataset", *FEATURES).toPandas()
    assert len(got) == 3 * 11 * 9
    for r in got:
        values = sorted(v for v in pdf.loc[pdf.dataset == r.dataset, r.feature] if v is not None and not math.isnan(v))
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n


def test_quantiles_do_not_decrease(spark, small):
    got = profiling.approx_feature_quantiles(read_table(spark, small, "wine_samples")).collect()
    by = {}
    for r in got:
        by.setdefault((r.dataset, r.feature), []).append((r.q, r.value))
    for pairs in by.values():
        values = [v for _, v in sorted(pairs)]
        assert values == sorted(values)


def test_median_within_rank_bound(spark, small):
    data = read_table(spark, small, "wine_samples")
    got = profiling.approx_median_by_class(data).collect()
    pdf = data.where(valid_sample()).select("quality", *FEATURES).toPandas()
    for r in got:
        values = sorted(pdf.loc[pdf.quality == r.quality, r.feature])
        n = len(values)
        assert n == r.n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1


def test_distinct_vectors_within_five_percent(spark, small, odd):
    for folder in (small, odd):
        data = read_table(spark, folder, "wine_samples")
        got = {r.dataset: r for r in profiling.approx_distinct_vectors(data).collect()}
        valid = data.where(valid_sample())
        exact = {r.dataset: (r.rows, r.d) for r in valid.groupBy("dataset").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct(*FEATURES, "quality").alias("d")).collect()}
        assert got.keys() == exact.keys()
        for d, (rows, distinct) in exact.items():
            assert got[d].rows == rows
            assert abs(got[d].distinct_vectors - distinct) <= 0.05 * distinct


def test_utc_day_ignores_session_zone(spark):
    import datetime as dt

    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1,)], "x int").select(
            F.lit("2026-03-01 02:00:00+00:00").cast("timestamp").alias("ts")
        )
        row = df.select(profiling.utc_day(F.col("ts")).alias("d"), profiling.utc_month(F.col("ts")).alias("m")).first()
        assert (row.d, row.m) == (dt.date(2026, 3, 1), dt.date(2026, 3, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
