"""String predicates and number formats used by the loaders and reports.

Every helper returns a ``Column`` built from ``pyspark.sql.functions``, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, the very end of the text: Java's $ would also match
# before a final line break.

# A plain decimal after normalisation: optional sign, digits, one dot, digits,
# with at least one digit somewhere.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"

# A number with optional sign, optional fraction and optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters U+0000..U+0020, which Java's String.trim removes at both ends.
CONTROL_CHARS = "".join(chr(c) for c in range(0x21))


def has_ascii_letter(col: Column) -> Column:
    """True when the text holds any of A-Z or a-z; accented letters do not count."""
    return col.rlike("[A-Za-z]")


def control_trim(col: Column) -> Column:
    """Remove characters up to U+0020 from both ends, like ``String.trim``."""
    return F.btrim(col, F.lit(CONTROL_CHARS))


def with_decimal_point(col: Column) -> Column:
    """Append ``.0`` to a field that has no ``.``; other fields pass unchanged."""
    return F.when(col.contains("."), col).otherwise(F.concat(col, F.lit(".0")))


def strip_trailing(col: Column, delimiter: str = ";") -> Column:
    """Drop every trailing delimiter, the way Java's split drops trailing empty fields."""
    return F.rtrim(col, F.lit(delimiter))


def is_decimal(col: Column) -> Column:
    return col.rlike(DECIMAL_PATTERN)


def double_text(col: Column) -> Column:
    """A double in Java's shortest form (``6.0``, ``5.5``); null prints as ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def plain_number(col: Column) -> Column:
    """A double in shortest decimal form without exponent; whole numbers lose the dot.

    ``11.0`` becomes ``11``, ``0.9978`` stays, ``-1.0`` becomes ``-1`` and
    ``1.0E-4`` becomes ``0.0001``.  Spark's double-to-decimal cast starts from
    the same shortest representation, so the digits are exact; a value too
    large or too small to write this way gives null.
    """
    text = col.cast("string")
    small = F.abs(col) < 1
    expanded = F.when(small, col.try_cast("decimal(38,37)")).otherwise(col.try_cast("decimal(38,10)")).cast("string")
    from_exponent = F.regexp_replace(F.regexp_replace(expanded, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    # Few numbers have an exponent, so the others are trimmed without regular expressions.
    trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return F.when(text.contains("E"), from_exponent).when(text == "-0.0", F.lit("0")).otherwise(trimmed)


def fixed6(col: Column) -> Column:
    """``%f`` text: six decimals, rounded half up as Java's formatter does."""
    return F.format_string("%f", col)
