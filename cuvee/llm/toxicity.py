"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on the vocabulary of ordinary
text, one on what toxic text adds to it.  A document is cut at white space
into windows of up to 64 bytes, and every window is compressed with both.
Where the toxic dictionary wins by several bytes, the window repeats toxic
wording.  A logistic regression fitted on other labelled documents turns the
counts of such windows into a probability.

What toxic text adds is found by word beginnings, so that inflected forms
count together, and by the number of different neighbouring words a beginning
is seen with.  Wording that is merely copied from document to document always
has the same neighbours and is left out, however often it is copied.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
WINDOW = re.compile(rb"(?s)\s.{1,63}(?=\s|\Z)|.{1,64}")
# The compressor does not look for matches in the last eight bytes of its input.
TAIL = bytes(range(1, 9))
FILLER = b"\x00"
SAVINGS = (2, 3, 4, 5, 6)
# Log-likelihood that a word beginning needs to count as toxic wording.
EVIDENCE = 40


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=4,
        window_log=15,
        hash_log=15,
        chain_log=15,
        search_log=8,
        write_content_size=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    trained = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=trained, compression_params=parameters)


class WindowSavings:
    """Bytes that the toxic dictionary saves over the ordinary one, per window of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self._ordinary = _compressor(ordinary)
        self._toxic = _compressor(toxic)

    def __call__(self, text: str) -> np.ndarray:
        ordinary, toxic = self._ordinary.compress, self._toxic.compress
        windows = WINDOW.findall(b" " + text.lower().encode("utf-8", "replace"))
        return np.array([len(ordinary(w + TAIL)) - len(toxic(w + TAIL)) for w in windows])

    def features(self, text: str) -> list[float]:
        """Numbers and shares of windows by bytes saved; all near zero where nothing is saved."""
        saved = self(text)
        counts = [int((saved >= s).sum()) for s in SAVINGS]
        return [
            float(np.clip(saved.max(), 0, 10)),
            float(10 * saved.sum() / (len(saved) + 3)),
            float(np.log(len(saved) + 20)),
            *[np.log1p(200 * c / (len(saved) + 3)) for c in counts],
            *[np.log1p(c) for c in counts],
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration; without examples of both classes only the base rate."""

    base_rate: float
    ordinary: bytes = b""
    toxic: bytes = b""
    center: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: np.ndarray | None = None

    def scorer(self):
        if self.weights is None:
            return lambda text: self.base_rate
        savings = WindowSavings(self.ordinary, self.toxic)

        def score(text: str) -> float:
            # Texts unlike all examples, such as very long ones, count as the nearest usual ones.
            x = np.clip((np.array(savings.features(text)) - self.center) / self.scale, -3, 3)
            return float(1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30))))

        return score


def _beginnings(texts: Iterable[str]) -> tuple[Counter, int]:
    """How many different (word before, word, word after) each word beginning occurs in."""
    seen, words = set(), 0
    for text in texts:
        w = WORD.findall(text.lower())
        words += len(w)
        seen.update(x for x in zip(["", *w[:-1]], w, [*w[1:], ""], strict=True) if len(x[1]) >= 4)
    counts: Counter = Counter()
    for word, n in Counter(word for _, word, _ in seen).items():
        for end in range(4, min(len(word), 12) + 1):
            counts[word[:end]] += n
    return counts, words


def train_dictionaries(toxic: list[str], ordinary: list[str], common_words: int = 1500) -> tuple[bytes, bytes]:
    """Dictionaries for ordinary and for toxic text; both hold the common words.

    A word beginning belongs to toxic text when it is at least ten times as
    frequent there as in ordinary text and there are enough occurrences to tell.
    Of nested beginnings the longest that still covers most occurrences is taken.
    """
    bad, bad_words = _beginnings(toxic)
    good, good_words = _beginnings(ordinary)
    chosen = {}
    for beginning, n in bad.items():
        ratio = n * max(good_words, 1) / ((good[beginning] + 1) * max(bad_words, 1))
        if n >= 4 and ratio >= 10 and n * np.log(ratio) >= EVIDENCE:
            chosen[beginning] = n
    longest = []
    for b in sorted(chosen):
        longer = any(o != b and o.startswith(b) and chosen[o] >= 0.8 * chosen[b] for o in chosen)
        shorter = any(chosen.get(b[:n], 0) > 1.25 * chosen[b] for n in range(4, len(b)))
        if not longer and not shorter:
            longest.append(b)
    words = Counter(w for text in ordinary for w in text.lower().split())
    usual = (w for w, _ in words.most_common() if not w.startswith(tuple(longest)))
    common = " ".join(islice(usual, common_words)).encode("utf-8", "replace") or b" the and "
    # The end of a dictionary is the cheapest to refer to, but its last eight bytes are not
    # searched.  Filler keeps the common words equally far away in both.
    wording = (" " + "  ".join(longest) + " ").encode() + FILLER * 8
    return common + FILLER * len(wording), common + wording


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    z = np.c_[np.ones(len(x)), x]
    ridge = penalty * np.eye(z.shape[1])
    ridge[0, 0] = 1e-6
    w = np.zeros(z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        slope = (z * (weight * p * (1 - p) + 1e-9)[:, None]).T @ z + ridge
        step = np.linalg.solve(slope, z.T @ (weight * (y - p)) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(toxic: list[str], ordinary: list[str], base_rate: float, folds: int = 3) -> ToxicityModel:
    """Train on example texts; ``base_rate`` is the share of toxic documents overall.

    The calibration sees every example as dictionaries from the other folds see it;
    the dictionaries that are kept come from all examples.
    """
    toxic, ordinary = list(dict.fromkeys(toxic)), list(dict.fromkeys(ordinary))
    if min(len(toxic), len(ordinary)) < folds:
        return ToxicityModel(base_rate)
    x, y = [], []
    for fold in range(folds):
        others = [[t for i, t in enumerate(texts) if i % folds != fold] for texts in (toxic, ordinary)]
        savings = WindowSavings(*train_dictionaries(*others))
        for label, texts in ((1, toxic), (0, ordinary)):
            x += [savings.features(t) for t in texts[fold::folds]]
            y += [label] * len(texts[fold::folds])
    x, y = np.array(x), np.array(y)
    rate = min(max(base_rate, 1e-3), 1 - 1e-3)
    weight = len(y) * np.where(y == 1, rate / len(toxic), (1 - rate) / len(ordinary))
    center, scale = x.mean(0), x.std(0) + 1e-6
    weights = _logistic(np.clip((x - center) / scale, -3, 3), y, weight)
    return ToxicityModel(base_rate, *train_dictionaries(toxic, ordinary), center, scale, weights)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000, seed: int = 7
) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values and nulls are
    ignored).  At most ``per_class`` documents of each class are fetched, those
    with the smallest hashed ids, and texts over ``max_chars`` are not used as
    examples.  The base rate comes from all labels.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    total = sum(counts.values())
    if not total:
        return ToxicityModel(0.0)
    order = F.xxhash64("doc_id", F.lit(seed))
    picked = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class ids, so the broadcast is bounded by a parameter.
    sample = F.broadcast(picked[0].unionByName(picked[1]))
    rows = (
        docs.select("doc_id", "text")
        .where(F.length("text") <= max_chars)
        .join(sample, "doc_id")
        .select("doc_id", "toxic", "text")
        .collect()
    )
    rows.sort(key=lambda r: (hash((r["doc_id"], seed)), r["text"]))
    return fit(
        [r["text"] for r in rows if r["toxic"] == 1],
        [r["text"] for r in rows if r["toxic"] == 0],
        counts.get(1, 0) / total,
    )


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, over the whole text; nulls count as empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in batches:
            yield pd.Series([one(t or "") for t in texts], dtype="float64")

    return score(text)
