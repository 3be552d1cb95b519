"""Start a streaming job on a landing folder of Parquet files.

    python -m cuvee.streaming ingest-lines  /landing/lines   --output /shared/cuvee
    python -m cuvee.streaming score-samples /landing/samples --model /shared/models/forest --output /shared/cuvee
    python -m cuvee.streaming daily-accuracy /landing/scored  --output /shared/cuvee
    python -m cuvee.streaming unique-samples /landing/samples --output /shared/cuvee

The source schema is read from the files already in the landing folder.
Outputs and the checkpoint go below ``--output/<job>``; restarting with the
same folders resumes where the job stopped.  ``--once`` processes what is
there now and stops; otherwise the job runs every ``--every`` interval.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cuvee.operators.models import load_model
from cuvee.streaming.ingest import ingest_lines_stream
from cuvee.streaming.metrics import daily_accuracy_stream
from cuvee.streaming.scoring import score_samples_stream
from cuvee.streaming.unique import unique_samples_stream

JOBS = ("ingest-lines", "score-samples", "daily-accuracy", "unique-samples")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cuvee.streaming", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("landing", help="folder that receives Parquet files")
    parser.add_argument("--output", required=True, help="root folder for outputs and checkpoints")
    parser.add_argument("--model", help="saved model to score with (score-samples)")
    parser.add_argument("--files-per-batch", type=int, default=100)
    parser.add_argument("--once", action="store_true", help="process the files present now, then stop")
    parser.add_argument("--every", default="1 minute", help="trigger interval when running continuously")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cuvee-{args.job}").getOrCreate()
    schema = spark.read.parquet(args.landing).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", args.files_per_batch).parquet(args.landing)
    root = f"{args.output.rstrip('/')}/{args.job}"
    timing = {"available_now": True} if args.once else {"processing_time": args.every}
    if args.job == "ingest-lines":
        query = ingest_lines_stream(stream, f"{root}/lines", f"{root}/checkpoint", **timing)
    elif args.job == "score-samples":
        if not args.model:
            parser.error("score-samples needs --model")
        query = score_samples_stream(stream, load_model(args.model), f"{root}/scored", f"{root}/checkpoint", **timing)
    elif args.job == "unique-samples":
        query = unique_samples_stream(stream, f"{root}/samples", f"{root}/checkpoint", **timing)
    else:
        query = daily_accuracy_stream(stream, f"{root}/daily", f"{root}/checkpoint", **timing)
    query.awaitTermination()


if __name__ == "__main__":
    main()
