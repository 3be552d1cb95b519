"""Aligning the tokens of two tokenizers over the same bytes.

Each tokenizer gives a sparse incidence matrix of tokens and bytes.  The product of
one with the other's transpose links the tokens that share bytes, and the entry says
how many.  Bytes at which tokens of both end cut the text into groups; the incidence
matrices of tokens and groups give the links through a shared group in the same way.
Matrices are kept as compressed sparse rows and multiplied row by row (Gustavson).

Corpus counts of linked id pairs come from one aggregation.  They go back to the
documents in two ways: the most frequent pairs, a fixed number, are looked up where
the documents lie; only rows with rarer pairs are shuffled and joined.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.common import stored, text_of, written
from cuvee.llm.packing import ByteLevelEncoder

# So many frequent pairs are looked up without a join; 17 bytes each.
FREQUENT = 1 << 17
# How sentencepiece writes a space.
SPACE = "\u2581"
CUT = re.compile(r"(?<=[^ ]) (?=\S)")


@dataclass(frozen=True)
class Rows:
    """A sparse matrix: row i has its columns at ``columns[starts[i]:starts[i + 1]]``, with their ``values``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @property
    def row_of(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    @staticmethod
    def from_entries(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, shape: tuple[int, int]) -> Rows:
        """Entries in any order; those of one place are added up."""
        place = rows * shape[1] + columns
        if len(place) and (place[1:] < place[:-1]).any():
            order = np.argsort(place, kind="stable")
            place, values = place[order], values[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        added = np.add.reduceat(values, first) if len(first) else values[:0]
        rows, columns = np.divmod(place[first], shape[1]) if len(first) else (place, place)
        return Rows(np.searchsorted(rows, np.arange(shape[0] + 1)), columns, added, shape[1])

    def followed_by(self, other: Rows) -> Rows:
        """The rows of both, one below the other."""
        starts = np.concatenate([self.starts, other.starts[1:] + self.starts[-1]])
        columns, values = np.concatenate([self.columns, other.columns]), np.concatenate([self.values, other.values])
        return Rows(starts, columns, values, self.width)

    def transposed(self) -> Rows:
        return Rows.from_entries(self.columns, self.row_of, self.values, (self.width, len(self.starts) - 1))

    def times(self, other: Rows) -> Rows:
        """Row i of the product adds up the rows of ``other`` that row i names."""
        sizes = np.diff(other.starts)[self.columns]
        entry = np.repeat(np.arange(len(self.columns)), sizes)
        within = np.arange(len(entry)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        taken = other.starts[self.columns][entry] + within
        products = self.values[entry] * other.values[taken]
        return Rows.from_entries(self.row_of[entry], other.columns[taken], products, (len(self.starts) - 1, other.width))


def token_bytes(lengths: np.ndarray) -> Rows:
    """Tokens and the bytes they stand for."""
    ends = np.cumsum(lengths)
    size = int(ends[-1]) if len(ends) else 0
    return Rows(np.concatenate(([0], ends)), np.arange(size), np.ones(size, dtype=np.int64), size)


def token_groups(lengths: np.ndarray, cuts: np.ndarray) -> Rows:
    """Tokens and the group they lie in; ``cuts`` are the groups' ends."""
    size = len(lengths)
    return Rows(np.arange(size + 1), np.searchsorted(cuts, np.cumsum(lengths)), np.ones(size, dtype=np.int64), len(cuts))


@dataclass(frozen=True)
class Alignment:
    """``links``: tokens of both sides and their common bytes.  ``left`` and ``right``: the sides' tokens and groups."""

    links: Rows
    left: Rows
    right: Rows

    @property
    def group_links(self) -> Rows:
        """Tokens of both sides that lie in one group."""
        return self.left.times(self.right.transposed())

    def group_link_count(self) -> int:
        """How many links :attr:`group_links` has, without making them."""
        ones = np.ones(self.right.width, dtype=np.int64)
        sizes = np.bincount(self.right.columns, minlength=self.right.width)
        totals = Rows(np.arange(len(ones) + 1), np.zeros(len(ones), dtype=np.int64), sizes, 1)
        return int(self.left.times(totals).values.sum())


def align(left: np.ndarray, right: np.ndarray) -> Alignment:
    """Align tokens of ``left`` and ``right`` byte lengths, which cover the same bytes."""
    cuts = np.intersect1d(np.cumsum(left), np.cumsum(right), assume_unique=True)
    links = token_bytes(left).times(token_bytes(right).transposed())
    return Alignment(links, token_groups(left, cuts), token_groups(right, cuts))


def parts_of(text: str) -> list[str]:
    """Cut ``text`` at the spaces that both sides start a token with, whatever comes before.

    A byte-level BPE starts a token at a space that a visible character follows; a
    ``sentencepiece`` model, whose pieces do not go on over a space, at the first of
    several spaces.  Parts come without the space in front of them.
    """
    return CUT.split(text) if text else []


class ByteLevelTokens(ByteLevelEncoder):
    """Ids of a byte-level BPE file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        super().__init__(path)
        self._exact.encode_special_tokens = True
        self.pieces = [b""] * self._exact.get_vocab_size()
        for i in range(len(self.pieces)):
            try:
                self.pieces[i] = self._fast.decode_single_token_bytes(i)
            except KeyError:
                continue

    def __call__(self, text: str) -> list[int]:
        try:
            return self._fast.encode_ordinary(text)
        except ValueError:
            return self._exact.encode(text, add_special_tokens=False).ids

    def encode(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part with a space in front."""
        return [self(" " + p) for p in parts]


class SentencePieces:
    """Ids of a ``sentencepiece`` model, which itself puts a space in front.

    ``by_part`` says that no piece goes on over a space, so the parts of a text are encoded independently.
    """

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.pieces = [
            bytes([int(n[1:-1], 16)]) if self._model.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)
        ]
        self.by_part = not any(re.search(f"[^{SPACE}]{SPACE}", n) for n in names)

    def __call__(self, text: str) -> np.ndarray:
        parts = parts_of(text) if self.by_part else [text]
        return np.fromiter(chain.from_iterable(self.encode(parts)), dtype=np.int64)

    def encode(self, parts: list[str]) -> list[list[int]]:
        return self._model.encode(parts, num_threads=1)


class AlignedTexts:
    """Aligns the tokens of many texts at once.

    Links and groups lie within the parts of a text.  A part that came before, most often a
    frequent word, is not aligned again: the matrix of texts and their parts times that of
    parts and their linked pairs gives the pairs of the texts.
    """

    # Known parts hold about so many characters; beyond that, the rare ones are dropped.
    KNOWN = 1 << 19

    def __init__(self, byte_level: str, sentence_pieces: str):
        self.left, self.right = ByteLevelTokens(byte_level), SentencePieces(sentence_pieces)
        self.codes = len(self.right.pieces)
        self._lengths = [np.array([len(p) for p in side.pieces]) for side in (self.left, self.right)]
        # Decimal ids followed by what comes after them in the groups' text.
        self._written = [
            {mark: np.array([f"{i}{mark}" for i in range(len(side.pieces))], dtype=object) for mark in ("," + last)}
            for side, last in ((self.left, "|"), (self.right, ";"))
        ]
        # The known parts' places in the lists and matrices below, and their characters.
        self._places: dict[str, int] = {}
        self._characters = 0
        self._groups: list[str] = []
        # Tokens of both sides, groups and links.
        self._sizes = np.zeros((0, 4), dtype=np.int64)
        none = np.zeros(0, dtype=np.int64)
        self._uses = none
        self._pairs = Rows(np.zeros(1, dtype=np.int64), none, none, len(self.left.pieces) * self.codes)

    def _forget(self) -> None:
        """Keep only parts that were used more than most, at most half of them."""
        kept, parts = np.flatnonzero(self._uses > np.median(self._uses)), list(self._places)
        self._places = {parts[i]: at for at, i in enumerate(kept.tolist())}
        self._characters = sum(map(len, self._places))
        self._groups = [self._groups[i] for i in kept.tolist()]
        self._sizes, self._uses = self._sizes[kept], self._uses[kept]
        self._pairs = Rows(np.arange(len(kept) + 1), kept, np.ones(len(kept), dtype=np.int64), len(parts)).times(self._pairs)

    def tokens(self, parts: list[str]) -> list[list[list[int]]]:
        """Ids of each part on both sides, none if either side's bytes differ from it."""
        both, whole = [side.encode(parts) for side in (self.left, self.right)], [b" " + p.encode() for p in parts]
        for side, found in zip((self.left, self.right), both, strict=True):
            given = [b"".join(map(side.pieces.__getitem__, ids)) for ids in found]
            for at in [] if given == whole else [i for i, w in enumerate(whole) if given[i] != w]:
                both[0][at] = both[1][at] = []
        return both

    def _groups_text(self, ids: list[np.ndarray], made: Alignment) -> np.ndarray:
        """Ids and marks in the order of the groups' text."""
        groups = made.left.columns, made.right.columns
        sizes = [np.bincount(g, minlength=made.left.width) for g in groups]
        before = np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])
        out = np.empty(len(ids[0]) + len(ids[1]), dtype=object)
        for side, last in ((0, "|"), (1, ";")):
            ends = np.diff(groups[side], append=-1) != 0
            place = np.arange(len(ids[side])) + before[side][groups[side]]
            out[place] = np.where(ends, self._written[side][last][ids[side]], self._written[side][","][ids[side]])
        return out

    def _learn(self, parts: list[str]) -> None:
        """Align ``parts``, none of which is known."""
        both, size = self.tokens(parts), len(parts)
        counts = np.array([np.fromiter(map(len, ids), dtype=np.int64, count=size) for ids in both])
        left, right = ids = [np.fromiter(chain.from_iterable(found), dtype=np.int64) for found in both]
        made = align(self._lengths[0][left], self._lengths[1][right])
        part = np.repeat(np.arange(size), counts[0])
        n_groups = np.bincount(part[np.unique(made.left.columns, return_index=True)[1]], minlength=size)
        linked = made.links.row_of
        codes = left[linked] * self.codes + right[made.links.columns]
        pairs = Rows.from_entries(part[linked], codes, np.ones(len(codes), dtype=np.int64), (size, self._pairs.width))
        words, ends = self._groups_text(ids, made).tolist(), [0, *np.cumsum(counts.sum(axis=0)).tolist()]
        self._groups += ["".join(words[a:b])[:-1] for a, b in zip(ends, ends[1:], strict=False)]
        self._sizes = np.concatenate([self._sizes, np.stack([*counts, n_groups, np.bincount(part[linked], minlength=size)], axis=1)])
        self._uses = np.concatenate([self._uses, np.zeros(size, dtype=np.int64)])
        self._pairs = self._pairs.followed_by(pairs)
        self._places.update(zip(parts, range(len(self._places), len(self._places) + size), strict=True))
        self._characters += sum(map(len, parts))

    def batch(self, texts: list[str]) -> list[pa.Array]:
        """The columns of :data:`ALIGNED` after the first, for ``texts``."""
        parts = [parts_of(t) if self.right.by_part else [t] * bool(t) for t in texts]
        while self._characters > self.KNOWN:
            self._forget()
        self._learn(list(set().union(*parts).difference(self._places)))
        places = [list(map(self._places.__getitem__, p)) for p in parts]
        text = np.repeat(np.arange(len(texts)), [len(p) for p in places])
        part = np.fromiter(chain.from_iterable(places), dtype=np.int64, count=len(text))
        self._uses += np.bincount(part, minlength=len(self._uses))
        # A text with a part that is not given back has no tokens.
        whole = np.bincount(text[self._sizes[part, 0] == 0], minlength=len(texts)) == 0
        text, part = text[whole[text]], part[whole[text]]
        held = Rows.from_entries(text, part, np.ones(len(part), dtype=np.int64), (len(texts), len(self._sizes)))
        pairs = held.times(self._pairs)
        sizes = np.zeros((len(texts), 4), dtype=np.int64)
        np.add.at(sizes, held.row_of, self._sizes[held.columns] * held.values[:, None])
        groups = [";".join(map(self._groups.__getitem__, p)) if w else "" for p, w in zip(places, whole.tolist(), strict=True)]
        offsets = pa.array(pairs.starts, pa.int32())
        return [
            *(pa.array(c, pa.int64()) for c in sizes.T),
            pa.array(groups, pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(pairs.columns, pa.int64())),
            pa.ListArray.from_arrays(offsets, pa.array(pairs.values, pa.int32())),
        ]


@cache
def aligner(byte_level: str, sentence_pieces: str) -> AlignedTexts:
    return AlignedTexts(byte_level, sentence_pieces)


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
# Texts are aligned together up to so many characters, which bounds the matrices; the result does not depend on it.
TOGETHER = 1 << 18


def align_documents(docs: DataFrame, byte_level: str, sentence_pieces: str) -> DataFrame:
    """Align each text's tokens of a byte-level BPE file (a) and a ``sentencepiece`` model (b).

    Both read the text with a space in front.  ``groups`` lists the ids of both sides
    between common token ends, as in ``a1,a2|b1;a3|b2,b3``.  ``pairs`` are the distinct
    linked id pairs, each as one number, and ``times`` their links.  A text that is null,
    empty, or that either side does not give back byte for byte has no tokens.  Rows
    stand for themselves, whatever their ids.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = aligner(byte_level, sentence_pieces)
        names = [c.split()[0] for c in ALIGNED.split(", ")]
        for batch in batches:
            texts, size, begin = [], 0, 0
            for at, value in enumerate(batch.column(1), 1):
                texts.append(value.as_py())
                size += len(texts[-1])
                if size >= TOGETHER or at == len(batch):
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), *make.batch(texts)], names)
                    texts, size, begin = [], 0, at

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(aligned, ALIGNED)


def _frequent(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Looks up a document's pairs: sums over the known ones, and the rest."""
    order = np.argsort(pairs)
    # A closing entry that no pair equals.
    pairs = np.append(pairs[order], -1)
    counts, best = np.append(counts[order], 0), np.append(best[order], False)

    @F.arrow_udf("struct<count_sum: bigint, n_best: bigint, rare: array<struct<pair: bigint, times: int>>>")
    def looked_up(codes: pa.Array, times: pa.Array) -> pa.Array:
        flat, n = codes.flatten().to_numpy(zero_copy_only=False), times.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        row = np.repeat(np.arange(len(codes)), codes.value_lengths().to_numpy(zero_copy_only=False))
        at = np.searchsorted(pairs[:-1], flat)
        known = pairs[at] == flat
        sums = np.zeros((2, len(codes)), dtype=np.int64)
        np.add.at(sums[0], row, n * counts[at] * known)
        np.add.at(sums[1], row, n * best[at] * known)
        offsets = np.searchsorted(row[~known], np.arange(len(codes) + 1)).astype(np.int32)
        rare = pa.StructArray.from_arrays([pa.array(flat[~known]), pa.array(n[~known].astype(np.int32))], names=["pair", "times"])
        columns = [pa.array(sums[0]), pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(offsets), rare)]
        return pa.StructArray.from_arrays(columns, names=["count_sum", "n_best", "rare"])

    return looked_up


def with_corpus_counts(aligned: DataFrame, codes: int, frequent: int = FREQUENT) -> DataFrame:
    """Add how common each document's links are in the whole corpus.

    A pair's count is the number of links that hold it, in all documents.  ``count_sum``
    adds the counts of a document's links; ``n_best`` is how many of them have the
    highest count of their b id, ties included.  ``codes`` is the size of b's vocabulary.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    rows = written(aligned.withColumn("row", F.monotonically_increasing_id()))
    entries = rows.select(F.inline(F.arrays_zip("pairs", "times")))
    counts = stored(entries.groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count")))
    right = F.pmod("pair", F.lit(codes)).alias("b")
    highest = counts.groupBy(right).agg(F.max("count").alias("highest"))
    known = stored(counts.withColumn("b", right).join(highest, "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    top = known.orderBy(F.desc("count"), "pair").limit(frequent).toPandas()
    look_up = _frequent(*(top[c].to_numpy(dtype=t) for c, t in (("pair", "int64"), ("count", "int64"), ("best", "bool"))))
    found = rows.select("row", *kept, look_up("pairs", "times").alias("found"))
    rare = found.select("row", F.inline("found.rare")).join(known, "pair").groupBy("row")
    rare = rare.agg(F.sum(F.col("times") * F.col("count")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("better"))
    added = {"n_best": F.col("found.n_best") + F.coalesce("better", F.lit(0)), "count_sum": F.col("found.count_sum") + F.coalesce("more", F.lit(0))}
    return found.join(rare, "row", "left").select(*kept, *[c.cast("long").alias(n) for n, c in added.items()])
