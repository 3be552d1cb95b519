"""Periodic runs: stretches of words that repeat with a period at least three times.

Short periods are found by comparing the text with itself, shifted.  Longer ones go
by scales 4, 8, 16 ...: at each scale, a string synchronising set picks a few
positions by the hashes of the blocks around them.  Equal contexts pick equal
positions, so two neighbouring picks with one context propose their distance as a
period, and the proposal is extended as far as it holds.  Blocks that lie in a run
of a much shorter period are left out of the choice; those runs are known by then.

Blocks are compared by exact names, given to ever longer blocks by pairing the names
of their halves, and only blocks that repeat get further.  Most texts repeat no long
block and are done after a few steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The first scale; periods below twice this are found by shifting.
FIRST = 4
# Texts are examined together until they have so many words, to spare calls; the result does not depend on it.
CHUNK = 1 << 18
NONE = np.iinfo(np.uint64).max

RESULT = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, n_words: bigint, text: string>"


def _block_names(ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For blocks of 1, 2, 4 ... words: each position's name, and whether the name occurs again.

    Equal blocks have equal names.  The last entry has no repeated names.
    """
    size = len(ids)
    position = np.arange(size + 1)
    again = np.append(np.bincount(ids, minlength=size)[ids] > 1, False)
    levels = [(np.append(ids, size), again)]
    width = 1
    while again.any():
        names, old = levels[-1]
        at = np.flatnonzero(old[: max(size + 1 - width, 0)])
        at = at[old[at + width]]
        _, first, group, counts = np.unique(
            names[at] * (size + 1) + names[at + width], return_index=True, return_inverse=True, return_counts=True
        )
        names, again = position.copy(), np.zeros(size + 1, dtype=bool)
        names[at], again[at] = at[first][group], counts[group] > 1
        levels.append((names, again))
        width *= 2
    return levels


def _mixed(names: np.ndarray) -> np.ndarray:
    """Names in a fixed random order."""
    x = names.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(1)


def _covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change)[:size] > 0


def synchronising_set(names: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose context of two blocks has its smallest hash at its start or middle.

    Blocks inside a run with a period of at most a third of the block do not count.
    """
    size = len(names)
    hashes = _mixed(names)
    short = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] >= scale)]
    hashes[_covered(size, short[:, 0], short[:, 0] + short[:, 1] - scale + 1)] = NONE
    lowest, width = hashes, 1
    while width < scale:
        lowest = np.minimum(lowest[: len(lowest) - width], lowest[width:])
        width *= 2
    last = size - 2 * scale
    if last < 0:
        return np.zeros(0, dtype=np.int64)
    here, middle = hashes[: last + 1], hashes[scale : scale + last + 1]
    lowest = np.minimum(lowest[: last + 1], middle)
    return np.flatnonzero((lowest != NONE) & ((here == lowest) | (middle == lowest)))


def _extended(levels: list, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) around positions ``a`` < ``b`` that lie one period apart."""
    left, right = a.copy(), b.copy()
    for k in reversed(range(len(levels))):
        names = levels[k][0]
        right += (names[a + right - b] == names[right]) << k
        back = left - (1 << k)
        inside = back >= 0
        left = np.where(inside & (names[np.where(inside, back, 0)] == names[np.where(inside, back + b - a, 1)]), back, left)
    return np.stack([left, right - left, b - a], axis=1)


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its smallest period, in order."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def find_runs(ids: np.ndarray) -> np.ndarray:
    """All runs (start, length, period) of at least three periods; ``ids`` are below their own count."""
    size = len(ids)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for period in range(1, min(2 * FIRST, size)):
        same = np.concatenate(([False], ids[:-period] == ids[period:], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2)
        length = edges[:, 1] - edges[:, 0] + period
        long = length >= 3 * period
        found.append(np.stack([edges[long, 0], length[long], np.full(long.sum(), period)], axis=1))
    runs = _smallest_periods(np.concatenate(found))
    levels = _block_names(ids)
    for k in range(FIRST.bit_length() - 1, len(levels) - 1):
        scale = 1 << k
        contexts, again = levels[k + 1]
        picked = synchronising_set(levels[k][0][:size], scale, runs)
        picked = picked[again[picked]]
        picked = picked[np.lexsort((picked, contexts[picked]))]
        proposals = [runs]
        for lag in range(1, len(picked)):
            a, b = picked[:-lag], picked[lag:]
            near = (contexts[a] == contexts[b]) & (b - a < 4 * scale)
            if not near.any():
                break
            near &= b - a >= 2 * scale
            extended = _extended(levels, a[near], b[near])
            proposals.append(extended[extended[:, 1] >= 3 * extended[:, 2]])
        runs = _smallest_periods(np.concatenate(proposals))
    return runs


def _examined(texts: list[list[bytes]], least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """Each text's runs of ``least`` words or more, and the text without their repetitions."""
    ids: list[int] = []
    for words in texts:
        # A word's number is its last place in its own text, so texts share no numbers.
        last = dict(zip(words, range(len(ids), len(ids) + len(words)), strict=True))
        ids.extend(map(last.__getitem__, words))
    runs = find_runs(np.array(ids, dtype=np.int64))
    runs = runs[runs[:, 1] >= least]
    repeated = _covered(len(ids), runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1])
    begin = 0
    for words in texts:
        end = begin + len(words)
        own = runs[slice(*np.searchsorted(runs[:, 0], (begin, end)))] - (begin, 0, 0)
        kept = (words[i] for i in np.flatnonzero(~repeated[begin:end])) if len(own) else words
        yield own, b" ".join(kept)
        begin = end


def _chunks(texts: Iterable[list[bytes]]) -> Iterator[list[list[bytes]]]:
    chunk, size = [], 0
    for words in texts:
        chunk.append(words)
        size += len(words)
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    yield chunk


def periodic_runs(text: Column, least: int = 24) -> Column:
    """``runs`` of a text's words, its ``n_words``, and its ``text`` without the repetitions.

    Words are what lies between spaces, tabs and line ends, numbered from 0.  A run is a
    stretch with smallest ``period`` that is at least three periods and ``least`` words
    long and cannot be extended; runs come by start, then period.  Every word of a run
    after its first period is left out of ``text``, the others are joined by one space.
    A null or empty text has no words.
    """

    @F.arrow_udf(RESULT)
    def examined(column: pa.Array) -> pa.Array:
        counts: list[int] = []

        def words() -> Iterator[list[bytes]]:
            for value in column:
                split = (value.as_py() or "").encode().split()
                counts.append(len(split))
                yield split

        results = list(chain.from_iterable(_examined(c, least) for c in _chunks(words())))
        offsets = np.cumsum([0, *(len(r) for r, _ in results)]).astype(np.int32)
        flat = np.concatenate([np.zeros((0, 3), dtype=np.int64), *(r for r, _ in results)])
        spans = pa.StructArray.from_arrays([pa.array(c) for c in flat.T.copy()], names=["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(offsets), spans)
        texts = pa.array([t for _, t in results], pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays([runs, pa.array(counts, pa.int64()), texts], names=["runs", "n_words", "text"])

    return examined(text)
