"""Writers: tables, ordered text reports and delimited exports.

Every writer overwrites its target, so a job rerun after a stop replaces its
outputs instead of adding to them.  Ordered text is written after a global
sort: range partitioning gives part files whose order follows the sort key,
so a reader taking the parts in name order sees the lines in order, and no
single task has to hold a whole report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.config import shared_dir
from cuvee.functions.text import plain_number
from cuvee.schema import DELIMITER, FEATURES, HEADER_TITLES


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    Used where a small derived table serves several later jobs: they read the
    files instead of repeating the work, also after an executor is lost.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession) + "/checkpoints")
    return df.checkpoint()


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_lines(
    df: DataFrame,
    path: str,
    order: Sequence[str],
    line: str = "line",
    partition_by: Sequence[str] = (),
) -> str:
    """Write the ``line`` column as text in ``order``, replacing earlier output.

    With ``partition_by`` each value gets its own folder, still ordered inside.
    """
    ordered = df.orderBy(*partition_by, *order).select(*partition_by, line)
    writer = ordered.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def delimited_fields(samples: DataFrame, grade: str, features: Sequence[str], folder_by: str) -> DataFrame:
    """``folder_by`` and the fields of a lab file as text, named by their column titles.

    A value without an exact plain form fails the job.
    """
    texts = []
    for name, title in zip([*features, grade], HEADER_TITLES):
        text = plain_number(F.col(name).cast("double"))
        checked = F.when(
            text.isNull() | (text.try_cast("double") != F.col(name).cast("double")),
            F.raise_error(F.concat(F.lit(f"cannot write {name} exactly: "), F.col(name).cast("string"))),
        ).otherwise(text)
        texts.append(checked.alias(f'"{title}"'))
    return samples.select(folder_by, *texts)


def export_delimited(
    samples: DataFrame,
    path: str,
    grade: str = "quality",
    features: Sequence[str] = FEATURES,
    folder_by: str = "dataset",
) -> str:
    """Write samples as ``;``-delimited lab files, one folder per ``folder_by`` value.

    Each file starts with a quoted header line of column titles; each row
    gives the features then the grade, every number in shortest decimal form
    without exponent and whole numbers without a dot (``11``, ``0``,
    ``0.9978``, ``-1``), so the line loader reads the same values back.  A
    value that cannot be written that way fails the job instead of being
    written wrongly.
    """
    (
        delimited_fields(samples, grade, features, folder_by)
        .write.mode("overwrite")
        .partitionBy(folder_by)
        .option("sep", DELIMITER)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )
    return path
