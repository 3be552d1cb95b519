"""Near-duplicate groups by SimHash and a binary-trie self-join.

A document's 64-bit fingerprint takes the majority of its shingles' hash bits.
Documents are linked when their fingerprints differ in at most three bits, and
a group is everything reachable over links.

The join works on distinct fingerprints.  Of four equal bit blocks two linked
fingerprints agree in one at least, so the fingerprints are dealt by block
value.  Each task then builds the binary tries of its values and walks pairs of
trie nodes together from the top: a pair whose paths already differ in too many
bits is dropped with everything below it, and so is a pair that lies within one
group already.  What a task returns is a spanning forest, never all pairs of a
group.  A block value with very many fingerprints is dealt again by further
blocks of the remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cuvee.llm.common import stored, text_of

BITS = 64
MAX_DISTANCE = 3
SHINGLE_WORDS = 3
SEED = 42
PAIRS_AT_ONCE = 1 << 18


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Majority of the XXH64 bits of all word shingles, repeats included; 0 without words.

    Words are runs between ASCII white space, with A-Z in lower case; a text
    with fewer words than a shingle has one shingle.
    """
    tokens = text.encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    k = min(words, len(tokens))
    first, last = starts[: len(tokens) - k + 1].tolist(), ends[k - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(first), 1 << 16):
        spans = zip(first[at : at + (1 << 16)], last[at : at + (1 << 16)], strict=True)
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << i for i in np.flatnonzero(2 * ones > len(first)).tolist())


@F.pandas_udf(LongType())
def simhash_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``simhash`` of whole texts as a signed 64-bit number."""
    for texts in batches:
        yield pd.Series(np.array([simhash(t or "") for t in texts], dtype=np.uint64).view(np.int64))


# --- the trie join within a task ------------------------------------------------------------


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels (each the smallest index of its group) after linking ``left`` with ``right``."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels[labels] != labels).any():
            labels = labels[labels]


def link_within(group: np.ndarray, prints: np.ndarray, distance: int = MAX_DISTANCE) -> np.ndarray:
    """For each fingerprint the index of its group's first member.

    ``prints`` (unsigned, no repeats within a group) is sorted by ``group``, then
    value, so that every trie node is a contiguous range.  Close pairs are linked
    first, which lets the walk with the full distance skip most of a dense group.
    """
    n = len(prints)
    labels = np.arange(n)
    edges = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if n else labels
    sizes = np.diff(np.r_[edges, n])
    roots = np.c_[edges, edges + sizes][sizes > 1]
    ones = {}

    def ones_before(depth: int) -> np.ndarray:
        if depth not in ones:
            bit = (prints >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.r_[0, np.cumsum(bit, dtype=np.int64)]
        return ones[depth]

    for budget in sorted({min(1, distance), distance}):
        # depth, ranges [a, b) and [c, d) of the two nodes, differing bits still allowed
        stack = [(0, np.c_[roots, roots, np.full(len(roots), budget)])]
        while stack:
            depth, pairs = stack.pop()
            changes = np.r_[0, np.cumsum(labels[1:] != labels[:-1])] if n else labels
            a, b, c, d, _ = pairs.T
            joined = (labels[a] == labels[c]) & (changes[b - 1] == changes[a]) & (changes[d - 1] == changes[c])
            pairs = pairs[~joined]
            single = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
            if single.any():
                left, right = pairs[single, 0], pairs[single, 2]
                # Bits above this depth are already counted in the budget.
                below = np.uint64((1 << (BITS - depth)) - 1)
                close = np.bitwise_count((prints[left] ^ prints[right]) & below) <= pairs[single, 4]
                labels = _merge(labels, left[close], right[close])
                pairs = pairs[~single]
            if not len(pairs) or depth == BITS:
                continue
            if len(pairs) > PAIRS_AT_ONCE:
                half = len(pairs) // 2
                stack += [(depth, pairs[half:]), (depth, pairs[:half])]
                continue
            a, b, c, d, left_over = pairs.T
            before = ones_before(depth)
            m, k = b - (before[b] - before[a]), d - (before[d] - before[c])
            same = a == c  # a node with itself: its two halves meet once
            children = np.concatenate(
                [
                    np.c_[a, m, c, k, left_over],
                    np.c_[m, b, k, d, left_over],
                    np.c_[a, m, k, d, left_over - 1],
                    np.c_[m, b, c, k, left_over - 1][~same],
                ]
            )
            a, b, c, d, left_over = children.T
            alive = (b > a) & (d > c) & (left_over >= 0) & ~((a == c) & (b - a == 1))
            stack.append((depth + 1, children[alive]))
    return labels


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links to each group's first member, for rows sorted by mask, key and fingerprint."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        if rows.empty:
            continue
        last = (rows["mask"] == rows["mask"].iat[-1]) & (rows["key"] == rows["key"].iat[-1])
        rest = rows[last]
        yield from _links_of(rows[~last])
    if rest is not None:
        yield from _links_of(rest)


def _links_of(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    if len(rows) < 2:
        return
    mask, key = rows["mask"].to_numpy(), rows["key"].to_numpy()
    group = np.r_[0, np.cumsum((mask[1:] != mask[:-1]) | (key[1:] != key[:-1]))]
    prints = rows["print"].to_numpy().view(np.uint64)
    order = np.lexsort((prints, group))
    prints = prints[order]
    first = link_within(group, prints)
    linked = first != np.arange(len(first))
    signed = prints.view(np.int64)
    yield pd.DataFrame({"a": signed[linked], "b": signed[first[linked]]})


# --- dealing the fingerprints ---------------------------------------------------------------


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(m)) for m in masks])


def narrower(mask: int) -> list[int]:
    """The mask joined with each of four blocks of the bits it leaves free.

    Two fingerprints within three bits of each other that agree under ``mask``
    agree under one of these as well.
    """
    free = [i for i in reversed(range(BITS)) if not mask >> i & 1]
    blocks = np.array_split(free, MAX_DISTANCE + 1)
    return [mask | sum(1 << int(i) for i in block) for block in blocks]


def fingerprint_links(prints: DataFrame, group_rows: int = 1 << 20) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within three bits of each other.

    ``prints`` has one distinct ``print`` per row.  Values with more than
    ``group_rows`` fingerprints are dealt again, twice if need be.
    """
    key = F.col("print").bitwiseAND(F.col("mask"))
    masks = narrower(0)
    rows = prints.select("print", F.explode(_masks(masks)).alias("mask"))
    for _ in range(2):
        heavy = rows.groupBy("mask", key.alias("key")).count().where(F.col("count") > group_rows)
        heavy = heavy.select(F.col("mask").alias("heavy_mask"), F.col("key").alias("heavy_key"))
        again = F.create_map(*[x for m in masks for x in (F.lit(_signed(m)), _masks(narrower(m)))])
        found = (F.col("mask") == F.col("heavy_mask")) & (key == F.col("heavy_key"))
        kept = F.when(F.col("heavy_mask").isNull(), F.array("mask")).otherwise(again[F.col("mask")])
        # Each heavy value stands for more than group_rows rows, so its table is tiny beside them.
        rows = rows.join(heavy, found, "left").select("print", F.explode(kept).alias("mask"))
        masks = masks + [n for m in masks for n in narrower(m)]
    dealt = rows.select("mask", key.alias("key"), "print").repartition("mask", "key")
    return dealt.sortWithinPartitions("mask", "key").mapInPandas(_links, "a long, b long")


def _rank(node: str, turn: int) -> Column:
    """First unsigned order, in which the trie join's links point to the smallest; then hashes."""
    value = F.col(node).bitwiseXOR(F.lit(-(1 << 63))) if turn == 1 else F.xxhash64(node, F.lit(turn))
    return F.struct(value.alias("rank"), F.col(node).alias("node"))


def connected(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with a ``root`` that is the same throughout its component.

    Every round points each node at the first of its neighbours and itself in a
    random order and contracts the links accordingly.  That removes a constant
    share of the nodes on average, so the rounds grow with their logarithm.
    """
    ends = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = stored(ends.distinct())
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    roots = nodes.select("node", F.col("node").alias("root"))
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min(_rank("b", turn)).alias("first"))
        step = stored(nearest.select("a", F.least("first", _rank("a", turn))["node"].alias("to")))
        roots = roots.join(step, F.col("root") == F.col("a"), "left")
        roots = stored(roots.select("node", F.coalesce("to", "root").alias("root")))
        ends = edges.join(step, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        ends = ends.join(step, "a").where("x <> to")
        edges = stored(ends.select(F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b")).distinct())
    return roots


def near_duplicates(docs: DataFrame, group_rows: int = 1 << 20) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's group, its own where nothing
    is linked.  Rows without text have fingerprint zero and are linked like any
    other; a null id takes part but names no group unless all its ids are null.
    """
    rows = stored(docs.select("doc_id", simhash_of(text_of()).alias("print")))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = connected(fingerprint_links(prints.select("print"), group_rows))
    members = prints.join(roots, F.col("print") == F.col("node"))
    named = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    grouped = members.join(named, "root").select("print", "component_id")
    known = prints.join(grouped, "print", "left")
    # Read from files, so that Spark may split the rows of a much copied text in the last join.
    known = stored(known.select("print", F.coalesce("component_id", "first_id").alias("component_id")))
    return rows.join(known, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of ``docs`` that name their group in ``groups``, all columns kept.

    A repeated ``doc_id`` stays once, with the text that hashes lowest.
    """
    leaders = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    leaders = leaders.select(F.col("doc_id").alias("leader")).distinct().hint("shuffle_hash")
    kept = docs.join(leaders, docs["doc_id"].eqNullSafe(F.col("leader")), "left_semi")
    turn = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    numbered = kept.select(F.struct(*kept.columns).alias("row"), "doc_id", "text")
    numbered = numbered.select("row", F.row_number().over(turn).alias("turn"))
    return numbered.where("turn = 1").select("row.*")
