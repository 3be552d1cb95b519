"""Choosing a forest's size and depth by its F1 on validation samples."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product
from math import prod

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from cuvee.operators import metrics, models
from cuvee.operators.scoring import score

TREES = (3, 10, 30)
DEPTHS = (5, 10)

# Trees deeper than this are fitted sooner if each row's place in them is kept.
SHALLOW = 5


@dataclass(frozen=True)
class Candidate:
    """A fitted forest and its weighted F1 on the validation samples, None without such samples."""

    num_trees: int
    max_depth: int
    model: PipelineModel
    validation_f1: float | None

    @property
    def order(self) -> tuple[float, int, int]:
        """Smaller is better: F1 first, then fewer trees, then less depth."""
        return -(self.validation_f1 or 0.0), self.num_trees, self.max_depth


def fit_candidates(train: DataFrame, validation: DataFrame, trees=TREES, depths=DEPTHS, at_once: int = 2) -> list[Candidate]:
    """Fit and measure a forest for every size and depth, ``at_once`` of them side by side.

    Every fit keeps its own compact copy of the training rows while it runs, which is
    why they do not all run together.  The largest forest starts first: the smaller ones
    then use the cores it leaves idle, and it does not run alone at the end.
    """

    def candidate(size: tuple[int, int]) -> Candidate:
        forest = models.random_forest(num_trees=size[0], max_depth=size[1], keep_places=size[1] > SHALLOW)
        model = models.fit(forest, train)
        return Candidate(*size, model, metrics.headline_f1(score(model, validation)))

    sizes = list(product(trees, depths))
    largest_first = sorted(sizes, key=prod, reverse=True)
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        found = dict(zip(largest_first, pool.map(candidate, largest_first)))
    return [found[size] for size in sizes]


def best_candidate(candidates: list[Candidate]) -> Candidate:
    return min(candidates, key=lambda c: c.order)
