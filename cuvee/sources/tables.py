"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("wineries", "model_runs", "wine_samples", "wine_lines", "libsvm_lines", "libsvm_deliveries", "predictions")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; Catalyst prunes columns and pushes filters into it."""
    return spark.read.parquet(table_path(folder, name))
