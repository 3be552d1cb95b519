"""Per-file audits of delivered lab lines.

Both audits first count each distinct (file, line text) pair: that shuffle is
keyed by the text as well as the file, so one bulk file holding a large share
of all lines is spread over many tasks.  Classification then runs once per
distinct text instead of once per line, and the per-file totals are a second,
tiny aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.sources.delimited import ACCEPTED, DROPPED, REJECTED, classify_lines


def _distinct_values(lines: DataFrame) -> DataFrame:
    # A file sits in one dataset folder, so the dataset is a grouping key here:
    # string aggregates would force a sort-based aggregation.
    return lines.groupBy("file_path", "dataset", "value").agg(F.count(F.lit(1)).alias("copies"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Per file: lines, distinct line texts, and lines that repeat an earlier one."""
    per_value = lines.groupBy("file_path", "value").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_value.groupBy("file_path")
        .agg(F.sum("copies").alias("lines"), F.count(F.lit(1)).alias("distinct_values"))
        .withColumn("repeated", F.col("lines") - F.col("distinct_values"))
    )


def file_ingest_audit(lines: DataFrame) -> DataFrame:
    """Per file and its dataset: lines, and how many were dropped as text, rejected and accepted,
    plus the number of distinct accepted texts."""
    classified = classify_lines(_distinct_values(lines)).select("file_path", "dataset", "copies", "status")
    copies = F.col("copies")
    return classified.groupBy("file_path", "dataset").agg(
        F.sum(copies).alias("lines"),
        F.sum(F.when(F.col("status") == DROPPED, copies).otherwise(F.lit(0))).alias("dropped"),
        F.sum(F.when(F.col("status") == REJECTED, copies).otherwise(F.lit(0))).alias("rejected"),
        F.sum(F.when(F.col("status") == ACCEPTED, copies).otherwise(F.lit(0))).alias("accepted"),
        F.count(F.when(F.col("status") == ACCEPTED, F.lit(1))).alias("distinct_accepted"),
    )


def rejection_reasons(lines: DataFrame) -> DataFrame:
    """Per dataset and rejection reason: rejected lines (repeats counted) and the files they
    come from, so labs can be told which rule their files break most."""
    classified = classify_lines(_distinct_values(lines)).where(F.col("status") == REJECTED)
    per_file = classified.groupBy("dataset", "reason", "file_path").agg(F.sum("copies").alias("lines"))
    return per_file.groupBy("dataset", "reason").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files")
    )
