"""Mixing sources to target weights by iterative proportional fitting.

Tokens are summed per combination of source, language and topic.  Raking scales
the combinations' weights in turn until every dimension has its target shares.
A document is then kept with a probability in proportion to the ratio of its
combination's raked to its present weight.  A stated share of all tokens fixes the
scale: combinations too small for their part are kept whole and the others make up
for it, so a stray document of a rare source does not shrink the whole sample.

The combinations stay a distributed table, since a crawl can have a source per web
site.  Only sums over it reach the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.common import stored, written

LOG = logging.getLogger(__name__)
# Raking ends when a round leaves more than this part of the gap to the targets.
SETTLED = 0.95


@dataclass(frozen=True)
class Dimension:
    """A column to balance, every category with a target of its own.

    ``tempering`` raises the present shares to this power to get the targets: 1
    keeps them, 0 makes all categories equal.  ``targets`` gives shares outright.
    """

    column: str
    tempering: float = 0.7
    targets: Mapping[str, float] | None = None


def _with_targets(cells: DataFrame, name: str, dimension: Dimension) -> DataFrame:
    """``cells`` with the category's target, not yet scaled to a sum of 1, in ``to_<name>``.

    Combinations without a target lose their ``fitted`` weight; targets that none
    of the remaining combinations has are ignored.
    """
    to = f"to_{name}"
    present = cells.groupBy(name).agg(F.sum("tokens").alias("present"))
    if dimension.targets is not None:
        given = cells.sparkSession.createDataFrame([(c, float(t)) for c, t in dimension.targets.items()], f"{name} string, {to} double")
        aimed = cells.join(F.broadcast(given), name, "left").withColumn(to, F.coalesce(to, F.lit(0.0)))
        if not aimed.where((F.col("fitted") > 0) & (F.col(to) > 0)).isEmpty():
            return stored(aimed.withColumn("fitted", F.when(F.col(to) > 0, F.col("fitted")).otherwise(0.0)))
    power = 1.0 if dimension.targets is not None else dimension.tempering
    return stored(cells.join(present.select(name, F.pow("present", F.lit(power)).alias(to)), name))


def rake(cells: DataFrame, dimensions: Mapping[str, Dimension], rounds: int = 200, tolerance: float = 1e-7) -> DataFrame:
    """``cells`` with ``fitted`` weights, whose sums per category are the target shares.

    ``cells`` has a row per combination: its categories in columns that the keys of
    ``dimensions`` name, and its ``tokens``, more than 0.  Targets of categories that
    do not occur go to the others.  Raking ends when no share is further than
    ``tolerance`` from its target, or when a round hardly brings them nearer: some targets
    exclude each other, as when a language occurs in one source only.  What is left of the
    gap is logged.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    fitted = cells.withColumn("fitted", F.col("tokens") / F.lit(total))
    for name, dimension in dimensions.items():
        fitted = _with_targets(fitted, name, dimension)
    sums = {}
    for name in dimensions:
        wanted = fitted.where("fitted > 0").groupBy(name).agg(F.max(f"to_{name}").alias("to"))
        sums[name] = wanted.agg(F.sum("to")).first()[0]
    gap = float("inf")
    for _ in range(rounds):
        fitted = fitted.withColumn("off", F.lit(0.0))
        for name in dimensions:
            wanted = F.col(f"to_{name}") / F.lit(sums[name])
            margins = fitted.groupBy(name).agg(F.sum("fitted").alias("margin"))
            off = F.when(F.col("margin") > 0, F.abs(wanted - F.col("margin")))
            scaled = F.coalesce(F.try_divide(F.col("fitted") * wanted, F.col("margin")), F.lit(0.0))
            fitted = fitted.join(margins, name).withColumns({"fitted": scaled, "off": F.greatest("off", off)}).drop("margin")
        fitted = stored(fitted)
        before, gap = gap, fitted.agg(F.max("off")).first()[0]
        if gap < tolerance or gap > before * SETTLED:
            break
    if gap >= tolerance:
        LOG.warning("after raking, a share is still %.2g away from its target", gap)
    return fitted.select(*cells.columns, "fitted")


def keep_scale(cells: DataFrame, share: float) -> float:
    """The factor with which ``weight``, cut at 1, keeps ``share`` of all ``tokens``, or all there are with a target."""
    scale = 0.0
    while True:
        part = F.col("weight") * F.lit(scale) < 1
        every, whole, rest = cells.agg(
            F.sum("tokens"), F.sum(F.when(part, 0.0).otherwise(F.col("tokens"))), F.sum(F.when(part, F.col("tokens") * F.col("weight")))
        ).first()
        following = (share * every - whole) / rest if rest else scale
        if following <= scale:
            return scale
        scale = following


def _category(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def keep_probabilities(docs: DataFrame, tokens: Column, dimensions: list[Dimension], share: float | None = None) -> DataFrame:
    """``keep`` and ``weight`` per combination of categories ``c0``, ``c1`` ... that has tokens."""
    names = {f"c{i}": d for i, d in enumerate(dimensions)}
    keys = [_category(d.column).alias(n) for n, d in names.items()]
    cells = docs.select(*keys, tokens.cast("double").alias("tokens")).groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells.where("tokens > 0"))
    count, total = cells.agg(F.count("*"), F.sum("tokens")).first()
    if not count:
        return cells.select(*names, F.lit(1.0).alias("keep"), F.lit(1.0).alias("weight"))
    weighted = rake(cells, names).withColumn("weight", F.col("fitted") / F.col("tokens") * F.lit(total))
    scale = 1 / weighted.agg(F.max("weight")).first()[0] if share is None else keep_scale(weighted, share)
    kept = weighted.select(*names, F.least(F.lit(1.0), F.col("weight") * F.lit(scale)).alias("keep"), "weight")
    # As files it has a known size, by which Spark chooses how to join it.
    return written(kept)


def mix(docs: DataFrame, tokens: Column, dimensions: list[Dimension], seed: int = 11, share: float | None = None) -> DataFrame:
    """The documents kept, all columns, in a column ``row``, with ``keep`` and ``weight``.

    ``keep`` is the document's sampling probability, ``weight`` the ratio of target to
    present weight.  ``share`` is the part of all tokens to keep: combinations that have
    fewer tokens than their part of it are kept whole, for ``weight`` to repeat them.
    Without it the sample has the target shares exactly, and the scarcest combination
    limits its size.  The draw depends on ``doc_id`` and ``seed`` alone, so a repeated
    run or row draws alike.  Null categories form one of their own; documents of
    combinations without any tokens are kept.
    """
    probabilities = keep_probabilities(docs, tokens, dimensions, share)
    names = [f"c{i}" for i in range(len(dimensions))]
    keys = [_category(d.column).alias(n) for d, n in zip(dimensions, names, strict=True)]
    rows = docs.select(F.struct(*docs.columns).alias("row"), *keys)
    draw = F.xxhash64("row.doc_id", F.lit(seed)).bitwiseAND((1 << 53) - 1) / float(1 << 53)
    kept = rows.join(probabilities, names, "left").where(draw < F.coalesce("keep", F.lit(1.0)))
    return kept.select("row", F.coalesce("keep", F.lit(1.0)).alias("keep"), F.coalesce("weight", F.lit(1.0)).alias("weight"))
