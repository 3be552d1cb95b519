"""Training and scoring from text files, in separate runs of the command line."""

from __future__ import annotations

from cuvee.text_files import main

HEADER = '"fixed acidity";"volatile acidity";"quality"'


def lab_lines(count: int, shift: int) -> list[str]:
    """Made-up lab lines whose grade follows from the first measurement."""
    rows = [(i * 7 + shift) % 40 for i in range(count)]
    return [";".join([f"{v}", *[f"0.{(v * k) % 10}" for k in range(2, 12)], f"{5 + (v > 19)}"]) for v in rows]


def test_train_then_score_graded_and_ungraded_files(spark, tmp_path):
    files = {"training": lab_lines(200, 0), "validation": lab_lines(60, 3), "new": lab_lines(50, 5)}
    files["ungraded"] = [line.rpartition(";")[0] for line in files["new"]] + ["1;2;3", "1,5" + ";1" * 10]
    for name, lines in files.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "lab.csv").write_text("\n".join([HEADER, *lines]) + "\n")
    at = {name: str(tmp_path / name) for name in (*files, "out", "scored", "graded")}
    main(["train", at["training"], "--validation", at["validation"], "--output", at["out"]])
    metrics = spark.read.parquet(at["out"] + "/metrics").where("model = 'forest'").first()
    assert metrics["weighted_f1"] == 1.0
    model = at["out"] + "/models/RandomForestModel"

    main(["score", at["new"], "--model", model, "--output", at["graded"]])
    scored = spark.read.parquet(at["graded"] + "/scored").collect()
    assert len(scored) == 50 and all(r["prediction"] == r["label"] for r in scored)
    report = [r["value"] for r in spark.read.text(at["graded"] + "/report").collect()]
    assert "Predicted : Expected" in report and "Weighted F1 score = 1.000000" in report

    main(["score", at["ungraded"], "--ungraded", "--model", model, "--output", at["scored"]])
    rows = {(r["value"], r["prediction"]) for r in spark.read.parquet(at["scored"] + "/scored").collect()}
    assert rows == {(line.rpartition(";")[0], float(line.rpartition(";")[2])) for line in files["new"]}
    rejected = spark.read.parquet(at["scored"] + "/loaded").where("outcome = 'rejected'").collect()
    assert {(r["line"], r["reason"]) for r in rejected} == {("1;2;3", "too_few_fields"), ("1,5" + ";1" * 10, "bad_field_01")}
