"""Queries with reference SQL, compared with DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cuvee.plans import line_queries, run_queries, sample_queries
from tests.conftest import as_bag, duck

# (query function, reference SQL)
ORACLES = {
    "drop_text_lines": (line_queries.drop_text_lines, line_queries.DROP_TEXT_LINES_SQL),
    "normalize_decimals": (line_queries.normalize_decimals, line_queries.NORMALIZE_DECIMALS_SQL),
    "parse_numeric_fields": (line_queries.parse_numeric_fields, line_queries.PARSE_NUMERIC_FIELDS_SQL),
    "read_labeled_delimited": (line_queries.read_labeled_delimited, line_queries.READ_LABELED_DELIMITED_SQL),
    "file_ingest_audit": (line_queries.file_ingest_audit, line_queries.FILE_INGEST_AUDIT_SQL),
    "repeated_lines": (line_queries.repeated_lines, line_queries.REPEATED_LINES_SQL),
    "rejection_reasons": (line_queries.rejection_reasons, line_queries.REJECTION_REASONS_SQL),
    "read_libsvm": (line_queries.read_libsvm, line_queries.READ_LIBSVM_SQL),
    "assemble_labeled_points": (sample_queries.assemble_labeled_points, sample_queries.ASSEMBLE_LABELED_POINTS_SQL),
    "validate_samples": (sample_queries.validate_samples, sample_queries.VALIDATE_SAMPLES_SQL),
    "export_samples_delimited": (sample_queries.export_samples_delimited, sample_queries.EXPORT_SAMPLES_DELIMITED_SQL),
    "split_overlap": (sample_queries.split_overlap, sample_queries.SPLIT_OVERLAP_SQL),
    "majority_class_baseline": (sample_queries.majority_class_baseline, sample_queries.MAJORITY_CLASS_BASELINE_SQL),
    "class_distribution": (sample_queries.class_distribution, sample_queries.CLASS_DISTRIBUTION_SQL),
    "feature_summary": (sample_queries.feature_summary, sample_queries.FEATURE_SUMMARY_SQL),
    "quality_share_by_month": (sample_queries.quality_share_by_month, sample_queries.QUALITY_SHARE_BY_MONTH_SQL),
    "winery_quality_profile": (sample_queries.winery_quality_profile, sample_queries.WINERY_QUALITY_PROFILE_SQL),
    "confusion_matrix": (run_queries.confusion_matrix, run_queries.CONFUSION_MATRIX_SQL),
    "confusion_matrix_dense": (run_queries.confusion_matrix_dense, run_queries.CONFUSION_MATRIX_DENSE_SQL),
    "class_labels": (run_queries.class_labels, run_queries.CLASS_LABELS_SQL),
    "f1_by_class": (run_queries.f1_by_class, run_queries.F1_BY_CLASS_SQL),
    "weighted_f1": (run_queries.weighted_f1, run_queries.WEIGHTED_F1_SQL),
    "accuracy": (run_queries.accuracy, run_queries.ACCURACY_SQL),
    "precision_by_class": (run_queries.precision_by_class, run_queries.PRECISION_BY_CLASS_SQL),
    "recall_by_class": (run_queries.recall_by_class, run_queries.RECALL_BY_CLASS_SQL),
    "weighted_precision": (run_queries.weighted_precision, run_queries.WEIGHTED_PRECISION_SQL),
    "weighted_recall": (run_queries.weighted_recall, run_queries.WEIGHTED_RECALL_SQL),
    "weighted_false_positive_rate": (
        run_queries.weighted_false_positive_rate,
        run_queries.WEIGHTED_FALSE_POSITIVE_RATE_SQL,
    ),
    "metrics_by_winery_region": (run_queries.metrics_by_winery_region, run_queries.METRICS_BY_WINERY_REGION_SQL),
    "metrics_by_color": (run_queries.metrics_by_color, run_queries.METRICS_BY_COLOR_SQL),
    "predicted_vs_true_share": (run_queries.predicted_vs_true_share, run_queries.PREDICTED_VS_TRUE_SHARE_SQL),
    "misclassified_rows": (run_queries.misclassified_rows, run_queries.MISCLASSIFIED_ROWS_SQL),
    "prediction_listing": (run_queries.prediction_listing, run_queries.PREDICTION_LISTING_SQL),
    "metrics_by_run": (run_queries.metrics_by_run, run_queries.METRICS_BY_RUN_SQL),
    "metrics_report": (run_queries.metrics_report, run_queries.METRICS_REPORT_SQL),
    "combine_reports": (run_queries.combine_reports, run_queries.COMBINE_REPORTS_SQL),
    "upsert_run_metrics": (run_queries.upsert_run_metrics, run_queries.UPSERT_RUN_METRICS_SQL),
    "current_model_per_path": (run_queries.current_model_per_path, run_queries.CURRENT_MODEL_PER_PATH_SQL),
    "run_agreement": (run_queries.run_agreement, run_queries.RUN_AGREEMENT_SQL),
    "run_lift_over_majority": (run_queries.run_lift_over_majority, run_queries.RUN_LIFT_OVER_MAJORITY_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name, folder_name):
    from tests.conftest import data_dir

    folder = f"{data_dir()}/{folder_name}"
    fn, sql = ORACLES[name]
    got = fn(spark, folder)
    expected = duck(folder).execute(sql)
    assert [d[0] for d in expected.description] == got.columns
    assert as_bag(got.collect()) == as_bag(expected.fetchall())


@pytest.mark.parametrize(
    "name", ["read_labeled_delimited", "parse_numeric_fields", "f1_by_class", "weighted_false_positive_rate", "feature_summary"]
)
def test_matches_reference_sql_without_ansi(spark, name):
    from tests.conftest import data_dir

    folder = f"{data_dir()}/odd"
    fn, sql = ORACLES[name]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = as_bag(fn(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert got == as_bag(duck(folder).execute(sql).fetchall())
