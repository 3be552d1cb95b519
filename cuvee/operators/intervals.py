"""How far a run's weighted F1 may differ by chance."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators.metrics import confusion_matrix
from cuvee.schema import LABEL

RESAMPLES = 4000


def weighted_f1_of(cells: np.ndarray) -> np.ndarray:
    """Weighted F1 of square confusion tables (resample, true class, predicted class).

    The last predicted class stands for everything that is no true class.
    """
    support, hits = cells.sum(axis=2), np.diagonal(cells, axis1=1, axis2=2)
    counted = support + cells.sum(axis=1)[:, :-1]
    f1 = np.divide(2.0 * hits, counted, out=np.zeros(hits.shape), where=counted > 0)
    return (f1 * support).sum(axis=1) / support.sum(axis=1)


def weighted_f1_interval(scored: DataFrame, run: str = "run_id", middle: float = 0.95, resamples: int = RESAMPLES) -> DataFrame:
    """Per run: ``weighted_f1``, and ``low`` and ``high`` around the ``middle`` part of its resamples.

    A resample draws as many rows as the run has, with replacement.  Only how many fall
    into each cell of the confusion table matters, so they are drawn from the run's counts
    at once, however many rows it has.  The draw depends on the run alone.
    """
    cells = confusion_matrix(scored, [run])
    known = cells.groupBy(run).agg(F.collect_set(LABEL).alias("labels"))
    # Predictions that are no true class of the run only take rows away from the others.
    named = F.when(F.array_contains("labels", F.col("prediction")), F.col("prediction")).alias("prediction")
    table = cells.join(known, run).select(run, LABEL, named, "n").groupBy(run, LABEL, "prediction").agg(F.sum("n").alias("n"))
    tails: Sequence[float] = ((1 - middle) / 2, (1 + middle) / 2)

    def interval(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        labels = np.unique(rows[LABEL])
        other = len(labels)
        column = np.where(rows["prediction"].isna(), other, np.searchsorted(labels, rows["prediction"].fillna(labels[0])))
        place = np.searchsorted(labels, rows[LABEL]) * (other + 1) + column
        counts = rows["n"].to_numpy()
        drawn = np.random.default_rng(zlib.crc32(str(key[0]).encode())).multinomial(counts.sum(), counts / counts.sum(), resamples)
        tables = np.zeros((resamples + 1, other * (other + 1)), dtype=np.int64)
        tables[0, place], tables[1:, place] = counts, drawn
        f1 = weighted_f1_of(tables.reshape(-1, other, other + 1))
        low, high = np.quantile(f1[1:], tails, method="inverted_cdf")
        return pd.DataFrame({run: [key[0]], "weighted_f1": [f1[0]], "low": [low], "high": [high]})

    schema = f"{run} {dict(scored.dtypes)[run]}, weighted_f1 double, low double, high double"
    return table.groupBy(run).applyInPandas(interval, schema)
