"""Report rendering: listing lines, F1 report lines and their order."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuvee.functions.text import fixed6, plain_number
from cuvee.operators import metrics, reports


def test_metrics_report_lines(spark):
    pairs = [(5.0, 5.0)] * 44 + [(6.0, 5.0)] * 22 + [(6.0, 6.0)] * 3 + [(5.0, 3.0)]
    df = spark.createDataFrame(pairs, "prediction double, label double")
    table = metrics.f1_table(df)
    lines = reports.metrics_report(table, F.lit("Random Forest")).orderBy("seq").collect()
    text = [r.line for r in lines]
    assert [r.seq for r in lines] == [1, 2, 3, 4, 5]
    assert text[0] == "********Random Forest Matrix***************"
    assert text[1] == "Class 3.000000 F1 score = 0.000000"
    assert text[2].startswith("Class 5.000000 F1 score = ")
    assert text[-1].startswith("Weighted F1 score = ")


def test_listing_lines(spark):
    df = spark.createDataFrame([(6.0, 5.0), (None, 7.0), (5.5, 5.0)], "prediction double, label double")
    lines = reports.prediction_listing(df, F.lit("Decision Tree Prediction for Wine Quality")).orderBy("seq").collect()
    assert [r.line for r in lines[:2]] == ["Decision Tree Prediction for Wine Quality", "Predicted : Expected"]
    assert sorted(r.line for r in lines[2:]) == ["5.5 : 5.0", "6.0 : 5.0", "null : 7.0"]


def test_half_up_six_places(spark):
    row = spark.range(1).select(
        fixed6(F.lit(0.0078125)).alias("a"), fixed6(F.lit(0.5807625)).alias("b"), fixed6(F.lit(5.0)).alias("c")
    ).first()
    assert (row.a, row.b, row.c) == ("0.007813", "0.580763", "5.000000")


def test_plain_number(spark):
    values = [11.0, 0.0, 0.9978, -1.0, 1e-4, 12345678.9, 0.0005, -0.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(plain_number(F.col("x")).alias("t")).collect()]
    assert got == ["11", "0", "0.9978", "-1", "0.0001", "12345678.9", "0.0005", "0"]


def test_plain_number_of_unusual_values(spark):
    values = [None, float("nan"), float("inf"), -0.001, 100.0, 1200.5, 10.010, 2e7, -3.25e8, 1.5e-7, 1e300]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = [r.t for r in df.orderBy("i").select(plain_number(F.col("x")).alias("t")).collect()]
    assert got == [None, "NaN", "Infinity", "-0.001", "100", "1200.5", "10.01", "20000000", "-325000000", "0.00000015", None]


def test_exported_fields_stay_compiled(spark):
    """Java only interprets methods of over 8000 bytes, which makes the export many times slower."""
    import contextlib
    import io
    import re

    from cuvee.schema import FEATURES
    from cuvee.sources.sinks import delimited_fields

    columns = ", ".join(f"{c} double" for c in FEATURES)
    rows = spark.createDataFrame([("test", *[1.5] * len(FEATURES), 5)], f"dataset string, {columns}, quality int")
    code = io.StringIO()
    with contextlib.redirect_stdout(code):
        delimited_fields(rows, "quality", FEATURES, "dataset").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code.getvalue())]
    assert sizes and max(sizes) <= 8000


def test_write_lines_in_order(spark, tmp_path):
    from cuvee.sources.sinks import write_lines

    df = spark.createDataFrame([(2, 1, "c"), (1, 2, "b"), (1, 1, "a"), (2, 2, "d")], "section int, seq int, line string")
    path = str(tmp_path / "report")
    write_lines(df.repartition(4), path, order=["section", "seq"])
    import glob

    text = "".join(open(p).read() for p in sorted(glob.glob(path + "/part-*")))
    assert text.split() == ["a", "b", "c", "d"]


# The combined comparison report expected for the recorded confusion tables of
# tests/test_metrics.py, one line per record.
GOLDEN_REPORT = """\
********Logistical Regression Matrix***************
Class 3.000000 F1 score = 0.000000
Class 4.000000 F1 score = 0.000000
Class 5.000000 F1 score = 0.656716
Class 6.000000 F1 score = 0.569343
Class 7.000000 F1 score = 0.571429
Class 8.000000 F1 score = 0.000000
Weighted F1 score = 0.580763
********Decision Tree Matrix***************
Class 3.000000 F1 score = 0.000000
Class 4.000000 F1 score = 0.000000
Class 5.000000 F1 score = 0.598639
Class 6.000000 F1 score = 0.357143
Class 7.000000 F1 score = 0.509804
Class 8.000000 F1 score = 0.000000
Weighted F1 score = 0.462126
********Random Forest Matrix***************
Class 3.000000 F1 score = 0.000000
Class 4.000000 F1 score = 0.000000
Class 5.000000 F1 score = 0.606897
Class 6.000000 F1 score = 0.545455
Class 7.000000 F1 score = 0.240000
Class 8.000000 F1 score = 0.000000
Weighted F1 score = 0.504936
"""


def test_golden_comparison_report(spark, tmp_path):
    import glob

    from cuvee.plans import jobs
    from cuvee.sources.sinks import write_lines
    from tests.test_metrics import golden_pairs

    scored = spark.createDataFrame(golden_pairs(), "model string, prediction double, label double")
    table = metrics.f1_table(scored, ["model"])
    lines = jobs.f1_report_lines(table, reports.TRAINER_BANNER_NAMES, {"linear": 1, "tree": 2, "forest": 3})
    path = str(tmp_path / "report")
    write_lines(lines, path, order=["section", "seq"])
    text = "".join(open(p).read() for p in sorted(glob.glob(path + "/part-*")))
    assert text == GOLDEN_REPORT


def test_export_refuses_values_it_cannot_write_exactly(spark, tmp_path):
    import pytest

    from cuvee.schema import FEATURES
    from cuvee.sources.sinks import export_delimited

    # A made-up sample with an absurd measurement no lab reports.
    row = {c: 1.0 for c in FEATURES}
    row["density"] = 1e300
    df = spark.createDataFrame([dict(row, dataset="test", quality=5)])
    with pytest.raises(Exception, match="cannot write density exactly"):
        export_delimited(df, str(tmp_path / "out"))
