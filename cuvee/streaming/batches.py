"""Idempotent per-batch output folders for ``foreachBatch`` sinks, merged block by block.

A stream that runs for months would leave its readers with a folder of small files per
batch.  So the first batch past every block of ``BLOCK`` batches also writes that block's
rows once more, as one folder of fewer and larger files, and readers take these instead.
The folders of merged batches are read no more and may be deleted; nothing here does so.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from cuvee.operators.runs import committed_versions, version_folder, write_version

BATCH_COLUMN = "batch_id"
# So many batches are merged into one folder.  Tables already written rely on it.
BLOCK = 100


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_COLUMN}={batch_id:012d}"


def _blocks(path: str) -> str:
    return f"{path}/_blocks"


def with_batch(schema: StructType) -> StructType:
    """``schema`` and the batch column."""
    return StructType([*schema.fields, StructField(BATCH_COLUMN, LongType())])


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch to its own folder, replacing it if the batch is replayed.

    Once a batch begins, those before it are final, so this is when a full block is merged.
    """
    if batch_id and batch_id % BLOCK == 0:
        _merge_block(df.sparkSession, path, batch_id // BLOCK, with_batch(df.schema), partition_by)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(batch_folder(path, batch_id))


def _merge_block(spark: SparkSession, path: str, block: int, schema: StructType, partition_by: Sequence[str]) -> None:
    """Merge the batches of ``block`` (from 1), unless that is done already."""
    if block in committed_versions(spark, _blocks(path)):
        return
    rows = _read_folders(spark, path, [b for b in _batches(spark, path) if b // BLOCK + 1 == block], schema)
    if rows is not None:
        write_version(rows, _blocks(path), block, partition_by)


def _batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches that have a folder."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)]
    return sorted(int(n.removeprefix(f"{BATCH_COLUMN}=")) for n in names if n.startswith(f"{BATCH_COLUMN}="))


def _read_folders(spark: SparkSession, path: str, batches: Sequence[int], schema: StructType) -> DataFrame | None:
    if not batches:
        return None
    folders = [batch_folder(path, b) for b in batches]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows written so far under ``path``; ``schema`` includes the batch column."""
    merged = committed_versions(spark, _blocks(path))
    single = _read_folders(spark, path, [b for b in _batches(spark, path) if b // BLOCK + 1 not in merged], schema)
    parts = [] if single is None else [single]
    if merged:
        folders = [version_folder(_blocks(path), block) for block in merged]
        parts.append(spark.read.schema(schema).option("basePath", _blocks(path)).parquet(*folders).select(*schema.names))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
