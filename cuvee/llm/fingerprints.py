"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, the polynomial hash of all
code points before it, modulo a prime.  The hash of any span follows from two
entries, so spans of one or two texts are compared in constant time, and the
longest common extension from two positions is found by binary search.

The fingerprint joins the hash of the whole text, under two bases, with the
smallest hashes among all spans of a fixed length.  Equal texts have equal
fingerprints, and the share of smallest hashes that two fingerprints have in
common estimates how many spans the texts share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.common import text_of

PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 771_231_113)
SPAN = 12
KEPT = 48
MIXER = np.uint64(0x9E3779B97F4A7C15)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo the prime, by doubling."""
    powers = np.ones(1, dtype=np.uint64)
    while len(powers) < size:
        step = np.uint64(pow(base, len(powers), int(PRIME)))
        powers = np.r_[powers, powers * step % PRIME]
    return powers


def _powers_for(base: int, size: int) -> np.ndarray:
    """At least ``size`` powers; sizes are rounded up so that few tables are kept."""
    return _powers(base, 1 << max(size, 1 << 14).bit_length())


class PrefixHashes:
    """Prefix hashes of one text, under one base."""

    def __init__(self, text: str, base: int = BASES[0]):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        self.base, self.size = base, len(codes)
        self._up = _powers_for(base, self.size + 1)
        terms = (codes + np.uint64(1)) * self._up[: self.size] % PRIME
        self.prefix = np.zeros(self.size + 1, dtype=np.uint64)
        # Terms stay below 2**31, so the running sum of up to 2**33 of them is exact.
        np.cumsum(terms, out=self.prefix[1:])
        self.prefix %= PRIME

    def _shifted(self, start: int, end: int) -> int:
        return (int(self.prefix[end]) - int(self.prefix[start])) % int(PRIME)

    def whole(self) -> int:
        return int(self.prefix[-1])

    def equal(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether two spans hold the same code points (up to hash collisions)."""
        if max(start + length - self.size, other_start + length - other.size) > 0:
            return False
        left = self._shifted(start, start + length) * pow(self.base, other_start, int(PRIME))
        right = other._shifted(other_start, other_start + length) * pow(self.base, start, int(PRIME))
        return (left - right) % int(PRIME) == 0

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest equal spans that begin at the two positions."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.equal(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def spans(self, length: int = SPAN) -> np.ndarray:
        """Position-free hashes of all spans of ``length`` (of the whole text, if shorter)."""
        length = min(length, self.size)
        n = self.size - length + 1
        shifted = (self.prefix[length:] + PRIME - self.prefix[:n]) % PRIME
        # Raising every span to the same power makes equal spans equal numbers.
        inverse = _powers_for(pow(self.base, -1, int(PRIME)), n)
        return shifted * inverse[:n] % PRIME


def _smallest(hashes: np.ndarray, count: int) -> np.ndarray:
    mixed = hashes * MIXER >> np.uint64(32)
    few = np.unique(np.partition(mixed, 4 * count)[: 4 * count]) if len(mixed) > 8 * count else np.unique(mixed)
    if len(few) < count and len(mixed) > 8 * count:
        few = np.unique(mixed)  # a repetitive text: the smallest values were mostly one span
    return few[:count]


def fingerprint(hashes: PrefixHashes, text: str) -> str:
    """Length, two whole-text hashes and the smallest span hashes, in hex."""
    second = PrefixHashes(text, BASES[1]).whole()
    sketch = "".join(f"{v:08x}" for v in _smallest(hashes.spans(), KEPT).tolist()) if hashes.size else ""
    return f"{hashes.size:08x}-{hashes.whole():08x}{second:08x}-{sketch}"


def likeness(left: str, right: str) -> float:
    """Estimated share of spans that two fingerprinted texts have in common, 0 to 1."""
    if left == right:
        return 1.0
    a, b = ({s[i : i + 8] for i in range(0, len(s), 8)} for s in (left.rpartition("-")[2], right.rpartition("-")[2]))
    union = sorted(a | b)[:KEPT]
    return sum(v in a and v in b for v in union) / len(union) if union else 0.0


def with_next_row(docs: DataFrame, order: str, columns: list[str], partitions: int) -> DataFrame:
    """Rows dealt into ascending ranges of ``order``; each range ends with a copy of the next row.

    Adds ``part`` (the range, one per task) and ``borrowed`` (true for the copy).
    The last range borrows the first row of all.  Only one id per range reaches
    the driver.  Nulls come first.
    """
    key = F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63)))
    rows = docs.select(*columns).withColumn("place", key.cast("double"))
    shares = [i / partitions for i in range(1, partitions)]
    cuts = sorted(set(rows.approxQuantile("place", shares, 0.2 / partitions))) if shares else []
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="place", outputCol="part").transform(rows)
    dealt = dealt.withColumn("part", F.col("part").cast("int"))
    firsts = sorted(tuple(r) for r in dealt.groupBy("part").agg(F.min(key)).collect())
    borrowers = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    spark = docs.sparkSession
    lent = spark.createDataFrame(list(borrowers.items()), "lent long, borrower int")
    copies = F.array(
        F.struct(F.col("part"), F.lit(False).alias("borrowed")),
        F.struct(F.col("borrower").alias("part"), F.lit(True).alias("borrowed")),
    )
    joined = dealt.join(F.broadcast(lent), key == F.col("lent"), "left")
    copies = F.when(F.col("borrower").isNull(), F.slice(copies, 1, 1)).otherwise(copies)
    spread = joined.select(*columns, F.explode(copies).alias("copy")).select(*columns, "copy.*")
    ordered = spread.repartitionById(len(splits) - 1, F.col("part"))
    return ordered.sortWithinPartitions("borrowed", order, F.xxhash64(*columns))


FINGERPRINTS = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, kept_prefix long"
)


def spliced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the beginning of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None  # the row that waits for its successor: id, text, hashes, fingerprint
    done = False
    for rows in batches:
        out = []
        for doc_id, text, borrowed in zip(rows["doc_id"], rows["text"], rows["borrowed"], strict=True):
            if done:  # of equal borrowed ids only the first follows
                break
            hashes = PrefixHashes(text)
            now = (doc_id, text, hashes, fingerprint(hashes, text))
            if held is not None:
                edited = spliced(held[1], text)
                edited_hashes = PrefixHashes(edited)
                changed = fingerprint(edited_hashes, edited)
                out.append(
                    (
                        None if pd.isna(held[0]) else int(held[0]),
                        held[2].size,
                        sha256(edited.encode("utf-8", "replace")).hexdigest(),
                        held[3],
                        changed,
                        likeness(held[3], changed),
                        likeness(held[3], now[3]),
                        held[2].common_extension(0, edited_hashes, 0),
                    )
                )
            held, done = now, bool(borrowed)
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in FINGERPRINTS.split(", ")])
        yield frame.astype({"doc_id": "Int64"})


def fingerprint_documents(docs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fingerprints of every text and of its edited text, with their likeness.

    The edited text ends with the beginning of the next document by ascending
    ``doc_id`` (the first follows the last).  Null text counts as empty; rows with
    one id follow each other in the order of their hashes.  ``kept_prefix`` is the
    longest common beginning of a text and its edited form.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", text_of().alias("text"))
    return with_next_row(texts, "doc_id", ["doc_id", "text"], partitions).mapInPandas(_compare, FINGERPRINTS)
