"""Exact top-k inner products by the threshold algorithm.

Vectors are kept in blocks, each with one sorted list per dimension.  The lists are
read from both ends, all to the same depth, and every vector met is scored in full.
No vector further in can score more than the query's components times the values at
that depth; once this bound cannot beat the kth best score, the block is done.

All queries read the lists in the same way and meet the vectors in the same order.  So a
block is read once and its vectors are laid out in that order: a search scores one slice
after the other.

Queries and vectors meet block by block: every block of queries with every block
of vectors, so vectors are copied once per block of queries.  Each task returns at
most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP = 16  # how much deeper the lists are read before the bound is checked


def _highest(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids, ties to the smaller id."""
    if len(ids) > k:
        near = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[near], scores[near]
    best = np.lexsort((ids, -scores))[:k]
    return ids[best], scores[best]


class SortedLists:
    """A block of vectors, in the order in which reading a sorted list per dimension meets them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        n = len(ids)
        self.values = np.empty_like(vectors)
        from_end = np.minimum(np.arange(n), np.arange(n)[::-1])
        depths = np.full(n, n)
        for values, component in zip(self.values.T, vectors.T, strict=True):
            order = np.argsort(component)
            values[:] = component[order]
            depths[order] = np.minimum(depths[order], from_end)
        met = np.argsort(depths, kind="stable")
        self.ids, self.vectors, self.depths = ids[met], vectors[met], depths[met]

    def best(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors, ties to the smaller id."""
        n = len(self.ids)
        rising, falling = np.maximum(query, 0), np.minimum(query, 0)
        top, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=self.vectors.dtype)
        start, depth, step = 0, 0, STEP
        while start < n:
            depth, step = depth + step, step * 2
            end = np.searchsorted(self.depths, depth)
            new, found = self.ids[start:end], self.vectors[start:end] @ query
            near = found >= scores[-1] if len(top) == k else np.ones(len(new), dtype=bool)
            if without is not None:
                near &= new != without
            top, scores = _highest(np.r_[top, new[near]], np.r_[scores, found[near]], k)
            start = end
            if start < n and len(top) == k:
                bound = self.values[n - 1 - depth] @ rising + self.values[depth] @ falling
                # A vector at the bound could still win a tie, so only a lower bound ends the search.
                if bound < scores[-1]:
                    break
        return top, scores


def _quick(vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both as doubles, which multiply faster, if these hold every score exactly; else as they are."""
    quick, asked = vectors.astype(np.float64), queries.astype(np.float64)
    exact = np.abs(quick).max() * np.abs(asked).sum(axis=1).max() < 2**53
    return (quick, asked) if exact else (vectors, queries)


def _search(k: int):
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        queries, vectors = rows[rows["asks"]], rows[~rows["asks"]]
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        out = [(np.zeros(0, dtype=np.int64),) * 3]
        for size, block in vectors.groupby(vectors["vector"].map(len)):
            same = queries[queries["vector"].map(len) == size]
            if same.empty:
                continue
            listed, asked = _quick(*(np.stack(part["vector"].to_numpy()).astype(np.int64) for part in (block, same)))
            lists = SortedLists(block["id"].to_numpy(), listed)
            for query_id, vector in zip(same["id"], asked, strict=True):
                ids, scores = lists.best(vector, k, without=query_id)
                out.append((np.full(len(ids), query_id), ids, scores.astype(np.int64)))
        return pd.DataFrame({name: np.concatenate(c) for name, c in zip(("query_id", "vec_id", "score"), zip(*out), strict=True)})

    return search


def scaled(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of every component; null unless all components are finite."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * factor))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(finite, whole)


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, block_rows: int = 8192, query_rows: int = 4096
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for every query row.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers; rows without
    either take no part, and of rows with one id the smallest vector does.  A query
    meets vectors of its own length, except itself.  Ties go to the smaller id.
    """
    rows = vectors.where(F.col("id").isNotNull() & (F.size("vector") > 0))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"), F.min(is_query).alias("is_query"))
    total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("is_query").cast("int")), F.lit(0))).first()
    blocks, query_blocks = -(-total[0] // block_rows) or 1, -(-total[1] // query_rows) or 1
    spread = F.xxhash64("id")

    def every(count: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))

    def own(count: int) -> Column:
        return F.array(F.pmod(spread, F.lit(count).cast("long")))

    # A vector goes to its own block for every block of queries, a query also to every block of vectors
    # for its own block of queries.  Dealing both from one table reads and groups the rows once.
    roles = F.when(F.col("is_query"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    asks = F.col("asks")
    dealt = (
        rows.select("id", "vector", F.explode(roles).alias("asks"))
        .select("*", F.explode(F.when(asks, own(query_blocks)).otherwise(every(query_blocks))).alias("queries"))
        .select("*", F.explode(F.when(asks, every(blocks)).otherwise(own(blocks))).alias("block"))
    )
    found = dealt.groupBy("queries", "block").applyInPandas(_search(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
