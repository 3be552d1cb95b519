"""Helpers that the corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.config import shared_dir
from cuvee.sources.sinks import stored

__all__ = ["id_remainder", "stored", "text_of", "written"]


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder as compressed Parquet and read back.

    For large tables that later jobs read by column.  The files go when the session's
    process ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.parquet(path)


def text_of(column: str = "text") -> Column:
    """The column's text; a null counts as empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def id_remainder(key: Column, modulus: int) -> Column:
    """crc32 of the key written as text, modulo ``modulus`` (-1 for a null key)."""
    return F.coalesce(F.crc32(key.cast("string")) % modulus, F.lit(-1))
