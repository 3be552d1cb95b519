"""Loading ``;``-delimited lab lines as labeled samples.

A lab line holds eleven features and a grade.  The rules, applied in order:

1. A line holding any ASCII letter is *dropped*: this is how header lines,
   wherever they stand, are skipped (and also ``NaN``, exponents, text fields).
2. Trailing ``;`` characters are removed and the line is split on ``;``.
   Fewer than twelve fields *rejects* the line.
3. Each of the first twelve fields gets ``.0`` appended when it has no ``.``,
   is trimmed of characters up to U+0020, and must then read as a plain
   decimal.  An empty field therefore reads as 0.0, ``' 2'`` as 2.0, while
   ``'2 '`` (which becomes ``'2 .0'``), ``'1,5'`` and quoted numbers reject the
   line.  Fields after the twelfth are ignored.

Everything is a narrow projection: one split with a limit of thirteen (so a
line with thousands of extra fields never becomes a large array) and twelve
regular-expression checks, all inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import (
    control_trim,
    has_ascii_letter,
    is_decimal,
    strip_trailing,
    with_decimal_point,
)
from cuvee.schema import DELIMITER, FEATURES, LABEL, NUM_FIELDS

FIELD_COLUMNS = tuple(f"field_{i:02d}" for i in range(1, NUM_FIELDS + 1))

# Working column with the fields of a line.
PARTS = "_parts"

DROPPED = "dropped"
REJECTED = "rejected"
ACCEPTED = "accepted"


def drop_text_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines without an ASCII letter; blank lines are kept."""
    return lines.where(~has_ascii_letter(F.col(value)))


def normalized_text(value: Column) -> Column:
    """Remove trailing empty fields, append ``.0`` to fields without a dot, rejoin.

    An empty line gives ``.0`` and a line of only delimiters gives ``''``, as
    Java's ``split`` and ``join`` do.
    """
    stripped = strip_trailing(value, DELIMITER)
    joined = F.array_join(F.transform(F.split(stripped, DELIMITER), with_decimal_point), DELIMITER)
    return F.when((value != "") & (stripped == ""), F.lit("")).otherwise(joined)


def normalize_decimals(lines: DataFrame, value: str = "value", out: str = "normalized") -> DataFrame:
    """Add the normalised text of every line as column ``out``."""
    return lines.withColumn(out, normalized_text(F.col(value)))


def parse_numeric_fields(lines: DataFrame, normalized: str = "normalized") -> DataFrame:
    """Add ``field_01`` .. ``field_12`` from normalised text (see :func:`normalize_decimals`).

    Each of the first twelve ``;``-separated fields is trimmed of characters
    up to U+0020 and read as a plain decimal; a missing or unreadable field
    (``2 .0``, ``1,5.0``, a quoted number, ``.``) is null.
    """
    parts = F.split(F.col(normalized), DELIMITER, NUM_FIELDS + 1)
    texts = [f"_t{i:02d}" for i in range(1, NUM_FIELDS + 1)]
    staged = lines.select("*", *[control_trim(F.get(parts, i)).alias(t) for i, t in enumerate(texts)])
    return staged.select(
        *lines.columns,
        *[F.when(is_decimal(F.col(t)), F.col(t).try_cast("double")).alias(name) for t, name in zip(texts, FIELD_COLUMNS)],
    )


# One field of a raw line that reads as a decimal once ".0" is appended (when
# it has no dot) and characters up to U+0020 are trimmed: without a dot, edge
# characters may only lead, since ".0" lands after anything trailing; with a
# dot they may surround the number.
_EDGE = r"[\x{0000}-\x{0020}]"
_FIELD = _EDGE + r"*[+-]?(?:[0-9]*|[0-9]+\.[0-9]*" + _EDGE + r"*|\.[0-9]+" + _EDGE + r"*)"

# A whole line (trailing delimiters removed) whose first twelve fields all read.
LINE_PATTERN = "(?s)^" + _FIELD + "(?:" + DELIMITER + _FIELD + "){" + str(NUM_FIELDS - 1) + "}(?:" + DELIMITER + ".*)?\\z"


def _parts(value: Column) -> Column:
    """The first twelve fields, the rest of the line in a thirteenth element."""
    return F.split(strip_trailing(value, DELIMITER), DELIMITER, NUM_FIELDS + 1)


def _field_text(parts: Column, i: int) -> Column:
    return control_trim(with_decimal_point(F.get(parts, i)))


def _field_value(parts: Column, i: int) -> Column:
    return _field_text(parts, i).try_cast("double")


def _values(parts: Column) -> list[Column]:
    """All twelve fields of a line that loads, as doubles, from its :func:`_parts`."""
    return [_field_value(parts, i) for i in range(NUM_FIELDS)]


def is_class_label(label: Column, classes: int) -> Column:
    return (label >= 0) & (label <= classes - 1) & (label == F.floor(label))


def accepted_condition(value: Column, classes: int | None = None) -> Column:
    """True for a line that loads: no ASCII letter and twelve readable fields (and, with
    ``classes``, a label that is a class).  One regular expression per line, cheap enough
    for Spark to evaluate inside the scan's filter."""
    ok = ~has_ascii_letter(value) & strip_trailing(value, DELIMITER).rlike(LINE_PATTERN)
    if classes is not None:
        label = F.split_part(value, F.lit(DELIMITER), F.lit(NUM_FIELDS))
        ok = ok & is_class_label(control_trim(with_decimal_point(label)).try_cast("double"), classes)
    return ok


def rejection_reason(value: Column, classes: int | None = None, parts: Column | None = None) -> Column:
    """The first rule a letter-free line breaks: ``too_few_fields``, ``bad_field_NN`` or, with
    ``classes``, ``bad_label``; null for a line that loads.  Meant for lines already known
    to fail, so the per-field checks run only on those; ``parts`` are the line's fields where
    they are at hand."""
    parts = _parts(value) if parts is None else parts
    reason = F.when(F.size(parts) < NUM_FIELDS, F.lit("too_few_fields"))
    for i, name in enumerate(FIELD_COLUMNS):
        reason = reason.when(~is_decimal(_field_text(parts, i)), F.lit("bad_" + name))
    if classes is not None:
        reason = reason.when(~is_class_label(_field_value(parts, NUM_FIELDS - 1), classes), F.lit("bad_label"))
    return reason


def classify_lines(lines: DataFrame, value: str = "value", classes: int | None = None) -> DataFrame:
    """Add ``status`` (dropped, rejected or accepted), ``reason`` and the twelve parsed fields.

    ``reason`` names the first rule a rejected line breaks: ``too_few_fields``
    or ``bad_field_NN``; with ``classes`` set, a label that is not a whole
    number in ``0..classes-1`` rejects the line as ``bad_label``.  The parsed
    fields are null unless the line is accepted.
    """
    v = F.col(value)
    status = (
        F.when(has_ascii_letter(v), F.lit(DROPPED))
        .when(accepted_condition(v, classes), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    # The fields are a column of their own, so that each line is split once.
    staged = lines.select("*", status.alias("status"), _parts(v).alias(PARTS))
    accepted = F.col("status") == ACCEPTED
    return staged.select(
        *lines.columns,
        "status",
        F.when(F.col("status") == REJECTED, rejection_reason(v, classes, F.col(PARTS))).alias("reason"),
        *[F.when(accepted, c).alias(name) for c, name in zip(_values(F.col(PARTS)), FIELD_COLUMNS)],
    )


@dataclass(frozen=True)
class LoadResult:
    """Accepted samples and quarantined lines of one load."""

    accepted: DataFrame
    rejected: DataFrame


def read_labeled_delimited(
    lines: DataFrame,
    keep: tuple[str, ...] = ("line_id", "dataset"),
    value: str = "value",
    classes: int | None = None,
    strict: bool = False,
) -> LoadResult:
    """Load lab lines as ``keep`` columns, the eleven features and ``label``.

    Accepted lines become rows with every field a double; repeated lines are
    kept, each as its own row.  Rejected lines go to ``rejected`` with their
    ``keep`` columns, the raw ``value`` and a ``reason``.  Dropped text lines
    appear in neither.  Labels are kept as read unless ``classes`` is given,
    in which case lines whose label is not a class are rejected too.

    With ``strict``, a malformed line fails the job instead, naming the line
    and the rule it breaks.  The check sits in the filter of the accepted
    rows, so it runs whatever is later asked of them, even a bare count.
    """
    v = F.col(value)
    ok = accepted_condition(v, classes)
    if strict:
        bad = ~has_ascii_letter(v) & ~ok
        key = F.col(keep[0]).cast("string") if keep else F.lit("?")
        message = F.concat_ws("", F.lit("malformed line "), key, F.lit(" ("), rejection_reason(v, classes), F.lit("): "), v)
        ok = F.when(bad, F.raise_error(message).cast("boolean")).otherwise(ok)
    accepted = lines.where(ok).select(*keep, _parts(v).alias(PARTS)).select(
        *keep,
        *[c.alias(name) for c, name in zip(_values(F.col(PARTS)), (*FEATURES, LABEL))],
    )
    rejected = lines.where(~has_ascii_letter(v) & ~ok).select(*keep, value, rejection_reason(v, classes).alias("reason"))
    return LoadResult(accepted, rejected)


OUTCOME = "outcome"


def outcome_table(lines: DataFrame, keep: tuple[str, ...], classes: int | None = None) -> DataFrame:
    """Accepted and rejected lines in one table, told apart by ``outcome``, so that one write takes both."""
    v = F.col("value")
    classified = classify_lines(lines.select(*keep, "value").where(~has_ascii_letter(v)), "value", classes)
    return classified.select(
        *keep,
        F.col("status").alias(OUTCOME),
        F.when(F.col("status") != ACCEPTED, v).alias("value"),
        "reason",
        *[F.col(f).alias(name) for f, name in zip(FIELD_COLUMNS, (*FEATURES, LABEL))],
    )


def split_outcomes(table: DataFrame, keep: tuple[str, ...]) -> LoadResult:
    """The accepted samples and rejected lines of an :func:`outcome_table`."""
    return LoadResult(
        table.where(F.col(OUTCOME) == ACCEPTED).select(*keep, *FEATURES, LABEL),
        table.where(F.col(OUTCOME) == REJECTED).select(*keep, "value", "reason"),
    )


def ingest_lines(
    lines: DataFrame,
    path: str,
    keep: tuple[str, ...] = ("line_id", "dataset"),
    classes: int | None = None,
    partition_by: tuple[str, ...] = ("dataset",),
) -> LoadResult:
    """Load lab lines and write both outcomes in one pass, replacing an earlier load at ``path``.

    Accepted rows and rejected lines land in one Parquet table partitioned
    by ``outcome`` (``accepted`` or ``rejected``) and then ``partition_by``:
    the raw text, the largest input, is scanned and matched once, and readers
    of either side prune to their own folders.  Accepted rows carry the parsed
    doubles and no text; rejected lines carry the text and the reason.

    Returns both sides as read back, so later steps (training, scoring) start
    from columnar doubles instead of re-parsing text, and a lost executor
    recomputes from the written table rather than from the raw lines.
    """
    spark = lines.sparkSession
    table = outcome_table(lines, keep, classes)
    parts = [OUTCOME, *[c for c in partition_by if c in keep]]
    table.write.mode("overwrite").partitionBy(*parts).parquet(path)
    written = spark.read.schema(table.schema).parquet(path)
    return split_outcomes(written, keep)
