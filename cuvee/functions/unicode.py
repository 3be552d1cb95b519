"""Unicode normalisation, which Spark SQL has no built-in for.

The UDF is Arrow-batched and meant for already aggregated, low-cardinality
columns (such as a handful of colour spellings), never for a full table scan.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def clean_label_text(col: Column) -> Column:
    """NFC form, trimmed of white space and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(nfc(col), r"^\s+|\s+$", ""))
