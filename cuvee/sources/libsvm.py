"""Loading sparse ``LABEL INDEX:VALUE ...`` lines as labeled samples.

Rules: a line that is empty, only white space, or whose first non-blank
character is ``#`` is skipped.  Otherwise tokens are separated by runs of
spaces or tabs; the first token is the label and each further token is
``INDEX:VALUE`` with ``INDEX`` an integer in ``1..num_features``, indices
strictly ascending.  Labels and values are decimals with optional sign and
exponent.  Any other shape rejects the line with a reason.  Accepted lines
give an array of ``num_features`` doubles, 0.0 where an index is absent.

Spark's own ``libsvm`` source needs files and fails the whole job on a bad
line; this loader works on a column of lines, keeps row keys and quarantines
bad lines instead.  It is built from array higher-order functions, so no row
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import NUMBER_PATTERN
from cuvee.schema import LABEL, NUM_FEATURES
from cuvee.sources.delimited import OUTCOME, LoadResult, is_class_label

_TOKEN = r"^[0-9]+:" + NUMBER_PATTERN[1:]


def _reason(label: Column, pairs: Column, indices: Column, num_features: int) -> Column:
    shaped = F.forall(pairs, lambda t: t.rlike(_TOKEN))
    in_range = F.forall(indices, lambda i: i.isNotNull() & (i >= 1) & (i <= num_features))
    ascending = F.aggregate(
        indices,
        F.struct(F.lit(0).alias("prev"), F.lit(True).alias("ok")),
        lambda acc, i: F.struct(i.alias("prev"), (acc["ok"] & (i > acc["prev"])).alias("ok")),
    )["ok"]
    return (
        F.when(~label.rlike(NUMBER_PATTERN), F.lit("bad_label"))
        .when(~shaped, F.lit("bad_token"))
        .when(~in_range, F.lit("index_out_of_range"))
        .when(~ascending, F.lit("index_not_ascending"))
    )


def classify_libsvm(lines: DataFrame, value: str = "value", num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``status`` (skipped, rejected or accepted), ``reason``, ``label`` and ``features``.

    Every step is a column of its own, so a line is split once.
    """
    v = F.col(value)
    row = F.struct(*lines.columns).alias("row")
    trimmed = F.when(~(v.rlike(r"^\s*$") | v.rlike(r"^\s*#")), F.regexp_replace(v, r"^[ \t]+|[ \t]+$", ""))
    tokens = lines.select(row, F.split(trimmed, r"[ \t]+").alias("tokens"))
    pairs = tokens.select("row", F.get("tokens", 0).alias("first"), F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0))).alias("pairs"))
    indexed = pairs.select("*", F.transform("pairs", lambda t: F.substring_index(t, ":", 1).try_cast("int")).alias("indices"))
    reason = _reason(F.col("first"), F.col("pairs"), F.col("indices"), num_features)
    verdict = F.when(F.col("pairs").isNotNull(), F.coalesce(reason, F.lit("")))
    # Exploding an array of one keeps later filters from being moved, with all of this, before it.
    judged = indexed.select("*", F.explode(F.array(verdict)).alias("verdict"))
    accepted = F.col("verdict") == ""
    # Accepted indices are distinct, so a map finds each value at once.
    numbers = F.transform("pairs", lambda t: F.substring_index(t, ":", -1).try_cast("double"))
    mapped = judged.select("*", F.when(accepted, F.map_from_arrays("indices", numbers)).alias("values"))
    dense = F.array(*[F.coalesce(F.try_element_at("values", F.lit(k)), F.lit(0.0)) for k in range(1, num_features + 1)])
    return mapped.select(
        "row.*",
        F.when(accepted, F.lit("accepted")).when(F.col("verdict").isNull(), F.lit("skipped")).otherwise(F.lit("rejected")).alias("status"),
        F.when(~accepted, F.col("verdict")).alias("reason"),
        F.when(accepted, F.col("first").try_cast("double")).alias(LABEL),
        F.when(accepted, dense).alias("features"),
    )


def read_libsvm(lines: DataFrame, keep=("line_id",), value: str = "value", num_features: int = NUM_FEATURES) -> LoadResult:
    """Accepted lines as ``keep``, ``label`` and ``features``; rejected lines with a reason."""
    classified = classify_libsvm(lines.select(*keep, value), value, num_features)
    accepted = classified.where(F.col("status") == "accepted").select(*keep, LABEL, "features")
    rejected = classified.where(F.col("status") == "rejected").select(*keep, value, "reason")
    return LoadResult(accepted, rejected)


def ingest_libsvm(
    lines: DataFrame, path: str, keep: tuple[str, ...] = ("line_id",), classes: int | None = None
) -> LoadResult:
    """Load sparse lines and write accepted rows and rejected lines in one pass, by ``outcome``.

    With ``classes``, a label that is not a whole number below it rejects the line as
    ``bad_label``.  Replaces an earlier load at ``path``; returns both sides as read back.
    """
    table = classify_libsvm(lines.select(*keep, "value")).where(F.col("status") != "skipped")
    if classes is not None:
        wrong = (F.col("status") == "accepted") & ~is_class_label(F.col(LABEL), classes)
        table = table.withColumns(
            {
                "status": F.when(wrong, F.lit("rejected")).otherwise(F.col("status")),
                "reason": F.when(wrong, F.lit("bad_label")).otherwise(F.col("reason")),
            }
        )
    table = table.withColumnRenamed("status", OUTCOME)
    table.write.mode("overwrite").partitionBy(OUTCOME).parquet(path)
    written = lines.sparkSession.read.schema(table.schema).parquet(path)
    return LoadResult(
        written.where(F.col(OUTCOME) == "accepted").select(*keep, LABEL, "features"),
        written.where(F.col(OUTCOME) == "rejected").select(*keep, "value", "reason"),
    )
