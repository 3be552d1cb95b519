"""Lab-line loading rules, one case per edge case of the delimited format."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cuvee.schema import FEATURES
from cuvee.sources import delimited

# Made-up lab lines for the test, malformed on purpose:
# (line, outcome, expected label or reason, expected first three features)
CASES = [
    ("1;2;3;4;5;6;7;8;9;10;11;5", "accepted", 5.0, (1.0, 2.0, 3.0)),
    ("-1;.5;3.;4;5;6;7;8;9;10;11;5", "accepted", 5.0, (-1.0, 0.5, 3.0)),
    ('"a";"b";"c"', "dropped", None, None),
    ("1e-3;2;3;4;5;6;7;8;9;10;11;5", "dropped", None, None),
    ("NaN;2;3;4;5;6;7;8;9;10;11;5", "dropped", None, None),
    ("1;;3;4;5;6;7;8;9;10;11;5", "accepted", 5.0, (1.0, 0.0, 3.0)),
    ("1;2;3;4;5;6;7;8;9;10;11;5;99", "accepted", 5.0, (1.0, 2.0, 3.0)),
    ("1;2;3;4;5;6;7;8;9;10;11;5;x", "dropped", None, None),
    ("1;2;3;4;5;6;7;8;9;10;11;5;", "accepted", 5.0, (1.0, 2.0, 3.0)),
    ("1; 2;3;4;5;6;7;8;9;10;11;5", "accepted", 5.0, (1.0, 2.0, 3.0)),
    ("1;2 ;3;4;5;6;7;8;9;10;11;5", "rejected", "bad_field_02", None),
    ("1;2;3;4;5;6;7;8;9;10;11;", "rejected", "too_few_fields", None),
    ("1;2;3", "rejected", "too_few_fields", None),
    ("", "rejected", "too_few_fields", None),
    ("1,5;2;3;4;5;6;7;8;9;10;11;5", "rejected", "bad_field_01", None),
    ('"1";2;3;4;5;6;7;8;9;10;11;5', "rejected", "bad_field_01", None),
    ("1;2;3;4;5;6;7;8;9;10;11;5.5", "accepted", 5.5, (1.0, 2.0, 3.0)),
    (";;;", "rejected", "too_few_fields", None),
    ("1;2;3;4;5;6;7;8;9;10;11;5" + ";7" * 3000, "accepted", 5.0, (1.0, 2.0, 3.0)),
    ("+1;2.5 ;3;4;5;6;7;8;9;10;11;6", "accepted", 6.0, (1.0, 2.5, 3.0)),
    ("1;2.2.2;3;4;5;6;7;8;9;10;11;6", "rejected", "bad_field_02", None),
    ("1;.;3;4;5;6;7;8;9;10;11;6", "rejected", "bad_field_02", None),
    ("1;2;3;4;5;6;7;8;9;10;11;é", "rejected", "bad_field_12", None),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(i, c) for i, (c, *_) in enumerate(CASES)], "line_id long, value string")
    rows = delimited.classify_lines(df).orderBy("line_id").collect()
    return rows


@pytest.mark.parametrize("i", range(len(CASES)))
def test_line_outcome(classified, i):
    line, outcome, expected, firsts = CASES[i]
    row = classified[i]
    assert row["status"] == outcome, line
    if outcome == "accepted":
        assert row["reason"] is None
        assert row["field_12"] == expected
        assert (row["field_01"], row["field_02"], row["field_03"]) == firsts
    elif outcome == "rejected":
        assert row["reason"] == expected
        assert row["field_01"] is None
    else:
        assert row["reason"] is None


def test_read_labeled_delimited_shapes(spark):
    lines = spark.createDataFrame(
        [(1, "training", "1;2;3;4;5;6;7;8;9;10;11;5"), (2, "training", "1;2;3"), (3, "test", '"h";"x"'),
         (4, "test", "1;2;3;4;5;6;7;8;9;10;11;5")],
        "line_id long, dataset string, value string",
    )
    loaded = delimited.read_labeled_delimited(lines)
    assert loaded.accepted.columns == ["line_id", "dataset", *FEATURES, "label"]
    assert sorted(r.line_id for r in loaded.accepted.collect()) == [1, 4]
    rejected = loaded.rejected.collect()
    assert [(r.line_id, r.reason) for r in rejected] == [(2, "too_few_fields")]


def test_class_check_rejects_bad_labels(spark):
    lines = spark.createDataFrame(
        [(1, "t", "1;2;3;4;5;6;7;8;9;10;11;5.5"), (2, "t", "1;2;3;4;5;6;7;8;9;10;11;10"),
         (3, "t", "1;2;3;4;5;6;7;8;9;10;11;-1"), (4, "t", "1;2;3;4;5;6;7;8;9;10;11;9")],
        "line_id long, dataset string, value string",
    )
    loaded = delimited.read_labeled_delimited(lines, classes=10)
    assert [r.line_id for r in loaded.accepted.collect()] == [4]
    assert sorted((r.line_id, r.reason) for r in loaded.rejected.collect()) == [
        (1, "bad_label"), (2, "bad_label"), (3, "bad_label")
    ]


@pytest.mark.parametrize(
    "value, normalized",
    [
        ("1;2;;", "1.0;2.0"),
        ("", ".0"),
        (";;;", ""),
        ("1;;3", "1.0;.0;3.0"),
        ("2 ;x", "2 .0;x.0"),
        ("1;2;3;4;5;6;7;8;9;10;11;12;13", "1.0;2.0;3.0;4.0;5.0;6.0;7.0;8.0;9.0;10.0;11.0;12.0;13.0"),
    ],
)
def test_normalize_decimals(spark, value, normalized):
    df = spark.createDataFrame([(value,)], "value string")
    assert delimited.normalize_decimals(df).first()["normalized"] == normalized


def test_parse_numeric_fields_nulls(spark):
    df = spark.createDataFrame([("1.0;2 .0;1,5.0;\"1\".0; 5.0;.;.0",), ("",)], "normalized string")
    row, empty = delimited.parse_numeric_fields(df).collect()
    assert [row[f] for f in delimited.FIELD_COLUMNS[:8]] == [1.0, None, None, None, 5.0, None, 0.0, None]
    assert all(empty[f] is None for f in delimited.FIELD_COLUMNS)


def test_drop_text_lines_keeps_accents_and_blanks(spark):
    df = spark.createDataFrame([("é;1",), ("",), ("a",), ("1;2",)], "value string")
    kept = [r.value for r in delimited.drop_text_lines(df).collect()]
    assert sorted(kept) == ["", "1;2", "é;1"]


def test_loader_plan_stays_in_codegen(spark):
    df = spark.createDataFrame([(1, "t", "1;2")], "line_id long, dataset string, value string")
    plan = delimited.read_labeled_delimited(df).accepted._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


field = st.text(alphabet="0123456789.+- \t,\"\n\x00x", max_size=5)
line = st.lists(field, min_size=0, max_size=15).map(";".join)


@settings(max_examples=20, deadline=None)
@given(st.lists(line, min_size=1, max_size=60))
def test_fast_accept_agrees_with_field_rules(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    rows = df.select(
        "value",
        delimited.accepted_condition(F.col("value")).alias("fast"),
        delimited.rejection_reason(F.col("value")).alias("reason"),
        delimited.has_ascii_letter(F.col("value")).alias("letter"),
    ).collect()
    for r in rows:
        assert r.fast == (not r.letter and r.reason is None), repr(r.value)


def test_strict_mode_fails_on_a_malformed_line(spark):
    # Made-up lines: one header, one good, one with a decimal comma.
    lines = spark.createDataFrame(
        [(1, "t", '"a";"b"'), (2, "t", "1;2;3;4;5;6;7;8;9;10;11;5"), (3, "t", "1,5;2;3;4;5;6;7;8;9;10;11;5")],
        "line_id long, dataset string, value string",
    )
    with pytest.raises(Exception, match="malformed line 3 \\(bad_field_01\\)"):
        delimited.read_labeled_delimited(lines, strict=True).accepted.count()
    assert delimited.read_labeled_delimited(lines.where("line_id < 3"), strict=True).accepted.count() == 1


def test_rejection_reasons_add_up(spark, small, odd):
    from cuvee.operators.lines_audit import file_ingest_audit, rejection_reasons
    from cuvee.sources.tables import read_table

    for folder in (small, odd):
        lines = read_table(spark, folder, "wine_lines")
        by_reason = {}
        for r in rejection_reasons(lines).collect():
            by_reason[r.dataset] = by_reason.get(r.dataset, 0) + r.lines
            assert r.reason.startswith(("too_few_fields", "bad_field_")) and r.files >= 1
        by_file = {}
        for r in file_ingest_audit(lines).collect():
            by_file[r.dataset] = by_file.get(r.dataset, 0) + r.rejected
        assert by_reason == {d: n for d, n in by_file.items() if n}
