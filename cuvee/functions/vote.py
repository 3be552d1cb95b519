"""Hard majority vote over per-tree predictions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuvee.schema import NUM_CLASSES


def majority_vote(votes: Sequence[Column], num_classes: int = NUM_CLASSES) -> Column:
    """The class most voters give; ties go to the smallest class.

    Votes are whole numbers below ``num_classes``.  The counts of several classes share
    one long number, each in a few bits of its own, so a vote adds one term and the
    expression grows with the voters plus the classes.  Null votes do not count; if
    every vote is null the result is null.
    """
    bits = len(votes).bit_length()
    together = 62 // bits
    ranked = []
    for first in range(0, num_classes, together):
        classes = range(first, min(first + together, num_classes))
        ones = [
            F.when(v.between(classes[0], classes[-1]), F.call_function("shiftleft", F.lit(1).cast("long"), ((v - first) * bits).cast("int"))).otherwise(0)
            for v in votes
        ]
        counts = reduce(add, ones)
        for c in classes:
            count = F.shiftright(counts, (c - first) * bits).bitwiseAND((1 << bits) - 1)
            ranked.append(count * num_classes + (num_classes - 1 - c))
    best = F.greatest(*ranked) if len(ranked) > 1 else ranked[0]
    return F.when(best >= num_classes, (num_classes - 1 - best % num_classes).cast("double"))
