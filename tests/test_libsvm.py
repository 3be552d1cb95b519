"""LIBSVM line loading against a plain-Python reading of the same rules."""

from __future__ import annotations

import re

from cuvee.sources.libsvm import read_libsvm
from cuvee.sources.tables import read_table

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def parse(value: str):
    """None for a skipped line, 'rejected', or (label, features)."""
    if not value.strip() or value.strip(" \t\n\r\f\v").startswith("#"):
        return None
    tokens = re.split(r"[ \t]+", value.strip(" \t"))
    if not NUMBER.fullmatch(tokens[0]):
        return "rejected"
    features = [0.0] * 11
    prev = 0
    for tok in tokens[1:]:
        m = re.fullmatch(r"([0-9]+):(.*)", tok)
        if not m or not NUMBER.fullmatch(m.group(2)):
            return "rejected"
        i = int(m.group(1))
        if not 1 <= i <= 11 or i <= prev:
            return "rejected"
        prev = i
        features[i - 1] = float(m.group(2))
    return float(tokens[0]), features


def check(spark, lines):
    loaded = read_libsvm(lines)
    got = {r.line_id: (r.label, list(r.features)) for r in loaded.accepted.collect()}
    bad = {r.line_id for r in loaded.rejected.collect()}
    for r in lines.collect():
        want = parse(r.value)
        if want is None:
            assert r.line_id not in got and r.line_id not in bad, r.value
        elif want == "rejected":
            assert r.line_id in bad, r.value
        else:
            assert got[r.line_id] == want, r.value


def test_edge_cases(spark):
    # Made-up lines covering each rule.
    values = ["6 1:8.3 2:0.68 11:9.7", "5 1:6.6 2:0.66 4:2  ", "", "  ", "# comment", "5\t1:1\t3:2", "5 1:1 12:3",
              "5 2:1 1:3", "x 1:2", "5 1:abc", "7", "6 1:1e2 3:-2.5E-1", " 5 1:1", "5 1:1 1:2", "5 0:1", "-1 1:.5"]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    check(spark, lines)


def test_table(spark, small, odd):
    for folder in (small, odd):
        check(spark, read_table(spark, folder, "libsvm_lines"))
