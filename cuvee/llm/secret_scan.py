"""Secret scanning with a ledger of text blobs.

Every version of a document is addressed by the SHA-256 of its text.  The
ledger remembers which rule versions have seen which blob, so a text is scanned
once per rule version, however many documents, copies or later deliveries hold
it.  Findings are joined back to every document that has the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuvee.llm.common import stored, text_of

SPANS = "array<struct<rule:string,start:int,end:int>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count when ``group`` has ``least`` characters or more."""

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1
    flags: int = re.ASCII

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


# Runs of 24 or more hex digits and keys of 20 or more characters are the same
# matches as those of the open-ended patterns, filtered by length.  An assignment
# that fails its length still uses up its text, so there the filter comes last.
RULES = (
    Rule(
        "assign",
        1,
        r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=6,
        flags=re.ASCII | re.IGNORECASE,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)


def scan_text(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[str, int, int]]:
    """(rule name, start, end) in code points, by start, then in the order of the rules."""
    found = []
    for order, (rule, pattern) in enumerate(rules):
        for match in pattern.finditer(text):
            if match.end(rule.group) - match.start(rule.group) >= rule.least:
                found.append((match.start(), order, rule.name, match.end()))
    return [(name, start, end) for start, _, name, end in sorted(found)]


def _scanner(rules: tuple[Rule, ...]):
    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        compiled = {r.key: (r, re.compile(r.pattern, r.flags)) for r in rules}
        for texts, wanted in batches:
            spans = [
                [
                    {"rule": name, "start": start, "end": end}
                    for name, start, end in scan_text(text, [compiled[k] for k in compiled if k in set(keys)])
                ]
                for text, keys in zip(texts, wanted, strict=True)
            ]
            yield pd.Series(spans, dtype="object")

    return scan


def blob_address(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def scan_new_blobs(
    versions: DataFrame, addressed: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Ledger rows (``blob``, ``rules``, ``spans``) for what the ledger has not seen.

    ``versions`` has ``doc_id`` and ``text``; ``addressed`` has the ``doc_id`` and
    ``blob`` of the same rows.  One document stands for each blob, so a text that
    a third of all documents share is moved and scanned once.
    """
    wanted = F.array(*[F.lit(r.key) for r in rules])
    holders = addressed.groupBy("blob").agg(F.min(F.struct("doc_id")).alias("holder"))
    if ledger is not None:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        holders = holders.join(seen, "blob", "left")
        wanted = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = holders.select("blob", F.col("holder.doc_id").alias("holder_id"), wanted.alias("rules"))
    unseen = unseen.where(F.size("rules") > 0).hint("shuffle_hash")
    texts = versions.select(F.col("doc_id"), text_of().alias("text"))
    same = F.col("doc_id").eqNullSafe(F.col("holder_id"))
    rows = texts.join(unseen, same).where(blob_address(F.col("text")) == F.col("blob"))
    scanned = rows.select("blob", "rules", _scanner(rules)("text", "rules").alias("spans"))
    return scanned


def find_secrets(
    docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES
) -> tuple[DataFrame, DataFrame]:
    """Findings per document and the ledger rows that this run adds.

    The findings have one row per row of ``docs``: ``doc_id`` and ``spans``
    (empty where nothing was found).  Null text counts as empty text.
    """
    addressed = stored(docs.select("doc_id", blob_address(text_of()).alias("blob")))
    new = stored(scan_new_blobs(docs, addressed, ledger, rules))
    known = new if ledger is None else ledger.unionByName(new)
    current = F.array(*[F.lit(r.name) for r in rules])
    # A ledger row may come from older versions of some rules; their findings no longer count.
    keys = F.create_map(*[F.lit(x) for r in rules for x in (r.name, r.key)])
    valid = F.filter("spans", lambda s: F.array_contains("rules", keys[s["rule"]]))
    hits = known.select("blob", valid.alias("spans")).where(F.size("spans") > 0)
    spans = F.array_distinct(F.flatten(F.collect_list("spans")))
    hits = hits.groupBy("blob").agg(spans.alias("spans"))
    ordered = F.array_sort(
        F.transform(
            F.coalesce("spans", F.array().cast(SPANS)),
            lambda s: F.struct(
                s["start"].alias("start"), F.array_position(current, s["rule"]).alias("order"), s["end"].alias("end"), s["rule"].alias("rule")
            ),
        )
    )
    spans = F.transform(ordered, lambda s: F.struct(s["rule"].alias("rule"), s["start"].alias("start"), s["end"].alias("end")))
    return addressed.join(hits, "blob", "left").select("doc_id", spans.alias("spans")), new


def spans_as_text(spans: Column) -> Column:
    """``rule:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["rule"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``[secret]``; overlapping spans become one."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series, found: pd.Series) -> pd.Series:
        done = []
        for text, places in zip(texts, found, strict=True):
            if text is None or places is None:
                done.append(text)
                continue
            parts, at = [], 0
            for start, end in sorted((p["start"], p["end"]) for p in places):
                if start >= at:
                    parts += [text[at:start], "[secret]"]
                at = max(at, end)
            done.append("".join([*parts, text[at:]]))
        return pd.Series(done, dtype="object")

    return redact(text, spans)
