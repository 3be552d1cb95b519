"""Passing every arriving sample on once, although labs re-send some.

Copies of a sample carry the same arrival time.  Once the stream is further than the
stated delay past that time, no copy can come any more and the sample is forgotten, so
what is remembered does not grow with the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def unique_samples_stream(
    samples: DataFrame,
    out_path: str,
    checkpoint: str,
    key: str = "sample_id",
    arrived: str = "ingested_at",
    delay: str = "1 hour",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each sample to a Parquet table when it first arrives, all columns unchanged.

    Rows must come in the order of ``arrived``, give or take ``delay``: a row that is
    further behind the batches before it is taken for a copy and left out.
    """
    unique = samples.withWatermark(arrived, delay).dropDuplicates([key, arrived])
    writer = unique.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()
