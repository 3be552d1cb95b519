"""Scanning text files as one record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Scan ``path`` as text: ``value`` (the line without its ending) and ``source_file``.

    Partition folders such as ``dataset=test/`` come back as columns.  Lines
    keep leading and trailing spaces; an empty line is an empty string.

    With ``recursive``, folders are only searched for files and give no columns.  Use it for
    tens of thousands of folders: making columns of them takes time with the square of their number.
    """
    df = spark.read.text(path, recursiveFileLookup=recursive)
    return df.select("*", F.col("_metadata.file_path").alias("source_file"))
