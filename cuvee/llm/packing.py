"""Packing token sequences into context windows of several lengths.

Documents are tokenised and packed by the task that reads them, so no text or
token is shuffled.  A document longer than the largest window fills whole
windows first.  What is left is routed to the shortest context tier that holds
it, each tier is packed longest first, and gaps in long windows are filled from
the shorter tiers.  Where no whole document fits, one is cut, so every window is
full except the last of a task, which is split into powers of two.  Windows of a
tier are grouped into steps of equal token counts.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from cuvee.llm.common import text_of

TIERS = (256, 512, 1024)
END = 0  # the id that closes every document
# The split that byte-level BPE vocabularies of this family are trained with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level BPE files write for each byte: itself if printable, else from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Token ids of a ``tokenizers`` file with a byte-level BPE vocabulary.

    The vocabulary is handed to ``tiktoken``, which finds the same ids several
    times faster; texts that it refuses are encoded by ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = file.read()
        self._exact = Tokenizer.from_str(content)
        parsed = json.loads(content)
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special
        }
        self._fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            ids = self._exact.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=np.uint32)


@cache
def encoder(path: str) -> ByteLevelEncoder:
    return ByteLevelEncoder(path)


class Packer:
    """Packs pieces ``(length, document, start)`` into full windows, a batch of documents at a time."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.largest = self.tiers[-1]
        self.waiting: list[tuple[int, int, int]] = []  # ascending

    def _window(self, size: int) -> list[tuple[int, int, int]]:
        """Take pieces for one window: the longest first, then the longest that fits, else a cut."""
        window, gap = [], size
        while gap and self.waiting:
            at = bisect_right(self.waiting, gap, key=lambda p: p[0]) - 1
            if at >= 0:
                piece = self.waiting.pop(at)
            else:
                length, document, start = self.waiting.pop(0)
                piece = (gap, document, start)
                insort(self.waiting, (length - gap, document, start + gap))
            window.append(piece)
            gap -= piece[0]
        return window

    def add(self, lengths: Iterable[tuple[int, int]]) -> Iterator[tuple[int, list]]:
        """Windows ``(size, pieces)`` that documents ``(document, length)`` fill; the rest waits."""
        for document, length in lengths:
            whole = length - length % self.largest
            for start in range(0, whole, self.largest):
                yield self.largest, [(self.largest, document, start)]
            if length > whole:
                self.waiting.append((length - whole, document, whole))
        self.waiting.sort()
        total = sum(p[0] for p in self.waiting)
        for tier, below in zip(reversed(self.tiers), [*reversed(self.tiers[:-1]), 0], strict=True):
            # Windows of a tier open as long as documents are waiting that need this tier.
            while total >= tier and self.waiting and self.waiting[-1][0] > below:
                yield tier, self._window(tier)
                total -= tier

    def finish(self) -> Iterator[tuple[int, list]]:
        """The last windows, whose lengths are powers of two, so none has padding."""
        total = sum(p[0] for p in self.waiting)
        while total > 0:
            size = min(self.largest, 1 << (total.bit_length() - 1))
            yield size, self._window(size)
            total -= size


PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "window long, step_group long"
)


def pack_documents(
    docs: DataFrame, tokenizer: str, tiers: tuple[int, ...] = TIERS, step_tokens: int = 1 << 16
) -> DataFrame:
    """One row per piece of a document in a packed window.

    ``start`` is the piece's place in its document's ids (closed by id 0, so an
    empty or null text has one), ``offset`` its place in the sequence, ``window``
    the sequence's context length and ``step_group`` a set of sequences of one
    length that hold ``step_tokens`` tokens.  Rows with one ``doc_id`` are packed as
    separate documents.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        packer = Packer(tiers)
        ids: dict[int, np.ndarray] = {}
        names: dict[int, object] = {}
        first = TaskContext.get().partitionId() << 32
        sequence, groups, filled, number = first, first, {}, 0

        def rows(windows: Iterable[tuple[int, list]]) -> pd.DataFrame:
            nonlocal sequence, groups
            out = []
            for size, pieces in windows:
                if filled.get(size, (0, 0))[1] < size:
                    filled[size] = (groups, step_tokens)
                    groups += 1
                group, room = filled[size]
                filled[size] = (group, room - size)
                offset = 0
                for length, document, start in pieces:
                    all_ids = ids[document]
                    crc = zlib.crc32(all_ids[start : start + length].tobytes())
                    out.append(
                        (names[document], start, length, crc, len(all_ids), sequence, offset, size, group)
                    )
                    offset += length
                sequence += 1
            return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

        for batch in batches:
            lengths = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids[number] = np.append(encode(text), np.uint32(END)).astype("<u4")
                names[number] = None if pd.isna(doc_id) else int(doc_id)
                lengths.append((number, len(ids[number])))
                number += 1
            yield rows(packer.add(lengths))
            waiting = {p[1] for p in packer.waiting}
            ids = {d: ids[d] for d in waiting}
            names = {d: names[d] for d in waiting}
        yield rows(packer.finish())

    return docs.select("doc_id", text_of().alias("text")).mapInPandas(pack, PIECES)
