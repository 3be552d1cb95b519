"""Continuous scoring of arriving samples with a model fitted once.

Scoring is a stateless projection, so the built-in Parquet file sink gives
exactly-once output by itself: its commit log in the output folder and the
source offsets in the checkpoint make a restarted query skip batches already
written.  Late samples are scored like any other.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuvee.operators.samples import labeled_samples
from cuvee.operators.scoring import score
from cuvee.schema import LABEL


def score_samples_stream(
    samples: DataFrame,
    model: PipelineModel,
    out_path: str,
    checkpoint: str,
    datasets=("validation", "test"),
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start scoring valid samples of ``datasets`` from a stream, appending
    ``sample_id, dataset, label, prediction`` to a Parquet table."""
    rows = labeled_samples(samples.where(F.col("dataset").isin(*datasets)))
    scored = score(model, rows).select("sample_id", "dataset", LABEL, "prediction")
    writer = scored.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.outputMode("append").start()
