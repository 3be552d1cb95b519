"""One training table from samples that arrive in several forms.

Each source is judged by its own loading rules and brought to the same columns:
``source``, ``id``, ``dataset``, the features, ``label`` and ``reason``, which is null
for rows that count.  Merging groups equal samples, so that none of them can be
trained on in one dataset and tested on in another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.operators.samples import OK, sample_status
from cuvee.schema import FEATURES, LABEL, NUM_CLASSES
from cuvee.sources.delimited import FIELD_COLUMNS, classify_lines, drop_text_lines, is_class_label
from cuvee.sources.libsvm import classify_libsvm

LINES = "lines"
SPARSE = "sparse"
SAMPLES = "samples"
SOURCES = (LINES, SPARSE, SAMPLES)

# A sample found in several datasets goes to the first of these.
DATASETS = ("test", "validation", "training")


def _judged(rows: DataFrame, source: str, row_id: str, features: list[Column], label: Column, reason: Column) -> DataFrame:
    known = F.coalesce(F.col("dataset").isin(*DATASETS), F.lit(False))
    return rows.select(
        F.lit(source).alias("source"),
        F.col(row_id).cast("long").alias("id"),
        "dataset",
        *[c.cast("double").alias(name) for c, name in zip(features, FEATURES, strict=True)],
        label.cast("double").alias(LABEL),
        F.coalesce(reason, F.when(~known, F.lit("unknown_dataset"))).alias("reason"),
    )


def judged_lines(lines: DataFrame) -> DataFrame:
    """Lab lines without the text lines, which are headers and no samples."""
    rows = classify_lines(drop_text_lines(lines.select("line_id", "dataset", "value")), classes=NUM_CLASSES)
    *features, label = [F.col(c) for c in FIELD_COLUMNS]
    return _judged(rows, LINES, "line_id", features, label, F.col("reason"))


def judged_sparse_lines(lines: DataFrame) -> DataFrame:
    """Sparse lines without blank lines and comments."""
    rows = classify_libsvm(lines.select("line_id", "dataset", "value")).where(F.col("status") != "skipped")
    wrong = F.when(~is_class_label(F.col(LABEL), NUM_CLASSES), F.lit("bad_label"))
    features = [F.get("features", i) for i in range(len(FEATURES))]
    return _judged(rows, SPARSE, "line_id", features, F.col(LABEL), F.coalesce("reason", wrong))


def judged_samples(samples: DataFrame) -> DataFrame:
    """Typed samples, with their grade as label."""
    status = sample_status()
    return _judged(samples, SAMPLES, "sample_id", [F.col(c) for c in FEATURES], F.col("quality"), F.when(status != OK, status))


def merge_samples(judged: DataFrame) -> DataFrame:
    """One row per distinct sample: features, ``label``, ``dataset`` and its rows per source.

    Samples are equal if all features and the label are equal as numbers; 0 and -0 are.
    One that occurs in several datasets is kept for testing or else for validation.
    Only rows without a ``reason`` take part.
    """
    found_in = [F.when(F.bool_or(F.col("dataset") == name), F.lit(name)) for name in DATASETS]
    counts = [F.count_if(F.col("source") == source).alias(f"from_{source}") for source in SOURCES]
    return judged.where(F.col("reason").isNull()).groupBy(*FEATURES, LABEL).agg(F.coalesce(*found_in).alias("dataset"), *counts)
