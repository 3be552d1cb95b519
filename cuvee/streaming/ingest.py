"""Continuous ingest of lab lines.

Every arriving line is dropped, rejected or accepted by exactly the rules of
:func:`cuvee.sources.delimited.read_labeled_delimited`, so once every line has
arrived the accepted table equals the batch load of the whole table.
Parsing is stateless, so late lines need no special handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cuvee.sources.delimited import OUTCOME, LoadResult, outcome_table, split_outcomes
from cuvee.streaming.batches import read_batches, with_batch, write_batch

KEEP = ("line_id", "dataset")


def ingest_lines_stream(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    keep: tuple[str, ...] = KEEP,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start parsing a stream of lab lines, appending accepted rows and rejected lines (with a
    reason) to one Parquet table, which :func:`read_ingested` reads.

    Each micro-batch is scanned once and written once, partitioned by outcome.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(outcome_table(batch, keep), path, batch_id, (OUTCOME,))

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, path: str, lines: StructType, keep: tuple[str, ...] = KEEP) -> LoadResult:
    """Accepted samples and rejected lines written so far, from a stream of lines with the schema ``lines``."""
    written = outcome_table(spark.createDataFrame([], lines), keep).schema
    return split_outcomes(read_batches(spark, path, with_batch(written)), keep)
