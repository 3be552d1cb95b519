"""Run a named job or query over a folder of Parquet tables.

    python -m cuvee compare_models /data/wine --output /shared/cuvee
    spark-submit cuvee/__main__.py metrics_by_run /data/wine --result /shared/metrics

``--output`` sets where jobs write models, quarantines and reports (the
session's ``spark.cuvee.output.dir``); ``--result`` writes the returned table
as Parquet, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cuvee.config import OUTPUT_DIR_KEY
from cuvee.plans.catalog import named_queries


def main(argv: list[str] | None = None) -> None:
    queries = named_queries()
    parser = argparse.ArgumentParser(prog="cuvee", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="root folder for models, quarantines and reports")
    parser.add_argument("--result", help="write the returned table here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --result is not given")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"cuvee-{args.query}")
    if args.output:
        builder = builder.config(OUTPUT_DIR_KEY, args.output)
    spark = builder.getOrCreate()
    result = queries[args.query](spark, args.tables)
    if args.result:
        result.write.mode("overwrite").parquet(args.result)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
