"""Running daily accuracy per run over a stream of scored rows.

The per-(run, UTC day) counts live in the streaming state store inside the
checkpoint.  No watermark is set, because a row arriving late must still be
counted in its day; the state holds one small row per run and day.  Each
micro-batch emits only the keys it changed (update mode) into its own batch
folder, and the current table is the newest row per key across folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cuvee.operators.profiling import utc_day
from cuvee.streaming.batches import BATCH_COLUMN, read_batches, with_batch, write_batch

DAILY_SCHEMA = StructType().add("run_id", "long").add("day", "date").add("rows", "long").add("correct", "long")


def daily_accuracy_stream(
    scored: DataFrame,
    out_path: str,
    checkpoint: str,
    ts: str = "scored_at",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting rows and correct rows per run and UTC day of ``ts``."""
    hit = F.col("prediction").eqNullSafe(F.col("label")) & F.col("prediction").isNotNull()
    counts = scored.groupBy("run_id", utc_day(F.col(ts)).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(hit, F.lit(1))).alias("correct")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_daily_accuracy(spark: SparkSession, out_path: str) -> DataFrame:
    """Current running counts: for each run and day the row of the newest batch, with accuracy."""
    changes = read_batches(spark, out_path, with_batch(DAILY_SCHEMA))
    newest = changes.groupBy("run_id", "day").agg(F.max(F.struct(BATCH_COLUMN, "rows", "correct")).alias("top"))
    return newest.select(
        "run_id",
        "day",
        F.col("top.rows").alias("rows"),
        F.col("top.correct").alias("correct"),
        (F.col("top.correct") / F.col("top.rows")).alias("accuracy"),
    )
