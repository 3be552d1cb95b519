"""Queries over delivered lab lines: the ``wine_lines`` and ``libsvm_lines`` tables.

Loading rules are those of :mod:`cuvee.sources.delimited` and
:mod:`cuvee.sources.libsvm`.  Jobs write their tables, quarantines, models and
reports below ``cuvee.config.output_root`` and replace them on a rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.config import job_path
from cuvee.operators import lines_audit, merging, models
from cuvee.operators.samples import features_from_array
from cuvee.plans import jobs
from cuvee.plans.jobs import JobPaths
from cuvee.schema import FEATURES, LABEL, NUM_CLASSES
from cuvee.sources import delimited
from cuvee.sources.libsvm import ingest_libsvm
from cuvee.sources.sinks import write_table
from cuvee.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "wine_lines")


# One row per line without an ASCII letter.
DROP_TEXT_LINES_SQL = """
SELECT line_id, value FROM wine_lines WHERE NOT regexp_matches(value, '[A-Za-z]')
"""


def drop_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every lab line without an ASCII letter, unchanged: headers and text fields are skipped."""
    return delimited.drop_text_lines(_lines(spark, folder)).select("line_id", "value")


# Kept lines with '.0' appended to each field that has no dot.
NORMALIZE_DECIMALS_SQL = """
SELECT line_id,
  CASE WHEN value <> '' AND regexp_replace(value, ';+$', '') = '' THEN ''
       ELSE array_to_string(list_transform(string_split(regexp_replace(value, ';+$', ''), ';'),
                                           lambda x: CASE WHEN contains(x, '.') THEN x ELSE x || '.0' END), ';')
  END AS normalized
FROM wine_lines WHERE NOT regexp_matches(value, '[A-Za-z]')
"""


def normalize_decimals(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept lab line with every field lacking a decimal point given ``.0``."""
    kept = delimited.drop_text_lines(_lines(spark, folder))
    return delimited.normalize_decimals(kept).select("line_id", "normalized")


def _field_sql(i: int) -> str:
    trimmed = f"regexp_replace(list_extract(parts, {i}), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+\\.[0-9]*|\\.[0-9]+)') "
        f"THEN CAST({trimmed} AS DOUBLE) END AS field_{i:02d}"
    )


# The first twelve fields of each normalised kept line as doubles, null when missing or unreadable.
PARSE_NUMERIC_FIELDS_SQL = (
    "WITH n AS (" + NORMALIZE_DECIMALS_SQL + "), s AS (SELECT line_id, string_split(normalized, ';') AS parts FROM n)\n"
    "SELECT line_id,\n  " + ",\n  ".join(_field_sql(i) for i in range(1, 13)) + "\nFROM s"
)


def parse_numeric_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The first twelve fields of each normalised kept line as doubles (null when unreadable)."""
    kept = delimited.normalize_decimals(delimited.drop_text_lines(_lines(spark, folder)))
    return delimited.parse_numeric_fields(kept).select("line_id", *delimited.FIELD_COLUMNS)


# Accepted lines as labeled samples.
READ_LABELED_DELIMITED_SQL = (
    "WITH p AS (" + PARSE_NUMERIC_FIELDS_SQL + "),\n"
    "k AS (SELECT line_id, dataset, value FROM wine_lines WHERE NOT regexp_matches(value, '[A-Za-z]')\n"
    "      AND len(string_split(regexp_replace(value, ';+$', ''), ';')) >= 12\n"
    "      AND regexp_replace(value, ';+$', '') <> '')\n"
    "SELECT k.line_id, k.dataset, "
    + ", ".join(f"field_{i:02d} AS {name}" for i, name in enumerate(delimited.FEATURES, start=1))
    + ", field_12 AS label\nFROM k JOIN p ON k.line_id = p.line_id\nWHERE "
    + " AND ".join(f"field_{i:02d} IS NOT NULL" for i in range(1, 13))
)


def read_labeled_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Load every lab line as a labeled sample, writing accepted rows as a table and rejected
    lines, with a reason, as its quarantine partition."""
    paths = JobPaths(job_path(spark, "read_labeled_delimited", folder))
    loaded = delimited.ingest_lines(_lines(spark, folder), paths.loaded)
    return loaded.accepted


# Per file: lines dropped, rejected and accepted.
FILE_INGEST_AUDIT_SQL = (
    "WITH a AS (" + READ_LABELED_DELIMITED_SQL + "),\n"
    "c AS (SELECT w.file_path, w.dataset, w.value,\n"
    "        CASE WHEN regexp_matches(w.value, '[A-Za-z]') THEN 'dropped'\n"
    "             WHEN a.line_id IS NULL THEN 'rejected' ELSE 'accepted' END AS status\n"
    "      FROM wine_lines w LEFT JOIN a ON w.line_id = a.line_id)\n"
    "SELECT file_path, min(dataset) AS dataset, count(*) AS lines,\n"
    "  count(*) FILTER (WHERE status = 'dropped') AS dropped,\n"
    "  count(*) FILTER (WHERE status = 'rejected') AS rejected,\n"
    "  count(*) FILTER (WHERE status = 'accepted') AS accepted,\n"
    "  count(DISTINCT value) FILTER (WHERE status = 'accepted') AS distinct_accepted\n"
    "FROM c GROUP BY file_path"
)


def file_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines that are text, rejected, accepted, and distinct accepted texts."""
    return lines_audit.file_ingest_audit(_lines(spark, folder))


# Per file: lines, distinct texts and repeats.
REPEATED_LINES_SQL = """
SELECT file_path, count(*) AS lines, count(DISTINCT value) AS distinct_values,
       count(*) - count(DISTINCT value) AS repeated
FROM wine_lines GROUP BY file_path
"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines that repeat an earlier line, none removed."""
    return lines_audit.repeated_lines(_lines(spark, folder))


# Rejected lines per dataset and first broken rule, with the files they come from.
REJECTION_REASONS_SQL = (
    "WITH p AS (" + PARSE_NUMERIC_FIELDS_SQL + "),\n"
    "k AS (SELECT line_id, dataset, file_path,\n"
    "        len(string_split(regexp_replace(value, ';+$', ''), ';')) AS n\n"
    "      FROM wine_lines WHERE NOT regexp_matches(value, '[A-Za-z]')),\n"
    "r AS (SELECT k.dataset, k.file_path, CASE WHEN k.n < 12 THEN 'too_few_fields'\n"
    + "\n".join(f"        WHEN p.field_{i:02d} IS NULL THEN 'bad_field_{i:02d}'" for i in range(1, 13))
    + " END AS reason\n"
    "      FROM k JOIN p ON k.line_id = p.line_id)\n"
    "SELECT dataset, reason, count(*) AS lines, count(DISTINCT file_path) AS files\n"
    "FROM r WHERE reason IS NOT NULL GROUP BY dataset, reason"
)


def rejection_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and rejection reason: rejected lab lines and the number of files they come from."""
    return lines_audit.rejection_reasons(_lines(spark, folder))


_NUMBER_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Accepted sparse lines: label and eleven features, 0.0 where an index is absent.
READ_LIBSVM_SQL = f"""
WITH t AS (
  SELECT line_id,
         regexp_split_to_array(regexp_replace(value, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS tokens
  FROM libsvm_lines
  WHERE NOT regexp_full_match(value, '\\s*') AND NOT regexp_matches(value, '^\\s*#')),
p AS (
  SELECT line_id, tokens[1] AS label_text, tokens[2:] AS pairs,
         list_transform(tokens[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx
  FROM t)
SELECT line_id, TRY_CAST(label_text AS DOUBLE) AS label,
       list_transform(range(1, 12), lambda k: coalesce(list_max(list_transform(pairs,
         lambda x: CASE WHEN TRY_CAST(split_part(x, ':', 1) AS INTEGER) = k
                        THEN TRY_CAST(split_part(x, ':', 2) AS DOUBLE) END)), 0.0)) AS features
FROM p
WHERE regexp_full_match(label_text, '{_NUMBER_RE}')
  AND coalesce(list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '[0-9]+:{_NUMBER_RE}'))), true)
  AND coalesce(list_bool_and(list_transform(idx, lambda i: i BETWEEN 1 AND 11)), true)
  AND idx = list_sort(idx) AND len(list_distinct(idx)) = len(idx)
"""


def read_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    """Load sparse ``LABEL INDEX:VALUE`` lines as labeled samples; malformed lines go to a
    quarantine table with a reason."""
    lines = read_table(spark, folder, "libsvm_lines")
    return ingest_libsvm(lines, job_path(spark, "read_libsvm", folder)).accepted


def train_validate_libsvm(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all three models on the training samples delivered as sparse lines, report their F1 on
    the validation ones and save the models; malformed lines go to a quarantine table."""
    lines = read_table(spark, folder, "libsvm_deliveries").where(F.col("dataset").isin("training", "validation"))
    paths = JobPaths(job_path(spark, "train_validate_libsvm", folder))
    loaded = ingest_libsvm(lines, paths.loaded, keep=("line_id", "dataset"), classes=NUM_CLASSES)
    return jobs.compare_loaded(spark, features_from_array(loaded.accepted), paths)


def _train_validate(spark: SparkSession, folder: str, model: str, name: str) -> DataFrame:
    return jobs.train_and_validate(spark, _lines(spark, folder), model, JobPaths(job_path(spark, name, folder)))


def train_validate_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the logistic regression on training lines, report per-class and weighted F1 on
    validation lines and save the model."""
    return _train_validate(spark, folder, models.LINEAR, "train_validate_linear")


def train_validate_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the decision tree on training lines, report per-class and weighted F1 on validation
    lines and save the model."""
    return _train_validate(spark, folder, models.TREE, "train_validate_tree")


def train_validate_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the random forest on training lines, report per-class and weighted F1 (hard vote) on
    validation lines and save the model."""
    return _train_validate(spark, folder, models.FOREST, "train_validate_forest")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """The main job: fit all three models on the same training lines, evaluate each on the
    validation lines, save them and write one combined report."""
    return jobs.compare_models(spark, _lines(spark, folder), JobPaths(job_path(spark, "compare_models", folder)))


def compare_models_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Run the comparison job and return its confusion counts: validation rows by model, true
    class and predicted class, the table behind its F1 report."""
    paths = JobPaths(job_path(spark, "compare_models_confusion", folder))
    jobs.compare_models(spark, _lines(spark, folder), paths)
    return spark.read.parquet(paths.confusion).select("model", "label", "prediction", "n")


def _batch_score(spark: SparkSession, folder: str, model: str, name: str) -> DataFrame:
    lines = _lines(spark, folder)
    paths = JobPaths(job_path(spark, name, folder))
    training = jobs.load_split_lines(lines, JobPaths(paths.of("training")), datasets=("training",)).accepted
    fitted = models.fit(models.estimator_for(model), training)
    model_path = models.save_model(fitted, paths.model(model))
    return jobs.batch_score(spark, lines, model_path, jobs.KIND_OF_MODEL[model], JobPaths(paths.of("scoring")))


def batch_score_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Reload a saved decision tree (fitted first on training lines), score the test lines and
    write the prediction listing followed by the F1 report."""
    return _batch_score(spark, folder, models.TREE, "batch_score_tree")


def batch_score_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Reload a saved random forest (fitted first on training lines), score the test lines by hard
    vote and write the prediction listing followed by the F1 report."""
    return _batch_score(spark, folder, models.FOREST, "batch_score_forest")


def batch_score_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Reload a saved logistic regression (fitted first on training lines), score the test lines
    and write the prediction listing followed by the F1 report."""
    return _batch_score(spark, folder, models.LINEAR, "batch_score_linear")



_SAMPLE = ", ".join((*FEATURES, "label"))

# Distinct samples of all three sources; adding 0 makes -0 equal to 0.
MERGE_TRAINING_SOURCES_SQL = (
    "WITH l AS (" + READ_LABELED_DELIMITED_SQL + "),\n"
    "v AS (" + READ_LIBSVM_SQL.replace("libsvm_lines", "libsvm_deliveries") + "),\n"
    "a AS (SELECT 'lines' AS source, dataset, " + _SAMPLE + " FROM l\n"
    "  UNION ALL SELECT 'sparse', dataset, " + ", ".join(f"features[{i}]" for i in range(1, 12)) + ", label\n"
    "    FROM v JOIN libsvm_deliveries USING (line_id)\n"
    "  UNION ALL SELECT 'samples', dataset, " + ", ".join(FEATURES) + ", CAST(quality AS DOUBLE) FROM wine_samples\n"
    "    WHERE " + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES) + "),\n"
    "n AS (SELECT source, dataset, " + ", ".join(f"{c} + 0.0 AS {c}" for c in (*FEATURES, "label")) + " FROM a\n"
    "  WHERE label BETWEEN 0 AND 9 AND label = floor(label) AND dataset IN ('training', 'validation', 'test'))\n"
    "SELECT " + _SAMPLE + ",\n"
    "  CASE WHEN bool_or(dataset = 'test') THEN 'test' WHEN bool_or(dataset = 'validation') THEN 'validation' ELSE 'training' END AS dataset,\n"
    "  " + ", ".join(f"count(*) FILTER (WHERE source = '{s}') AS from_{s}" for s in merging.SOURCES) + "\n"
    "FROM n GROUP BY " + _SAMPLE
)


def merge_training_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Merge lab lines, sparse lines and typed samples into one table of distinct labeled samples,
    none of them in two datasets.

    The table has a folder per dataset.  Rows that cannot be used are set aside with their
    source, id and reason.
    """
    judged = (
        merging.judged_lines(_lines(spark, folder))
        .unionByName(merging.judged_sparse_lines(read_table(spark, folder, "libsvm_deliveries")))
        .unionByName(merging.judged_samples(read_table(spark, folder, "wine_samples")))
        .withColumn("usable", F.col("reason").isNull())
    )
    # Text is parsed once: both outcomes are written together and read by folder.
    parsed = write_table(judged, job_path(spark, "merge_training_sources", folder, "judged"), ["usable"])
    merged = merging.merge_samples(spark.read.schema(judged.schema).parquet(parsed).where("usable"))
    path = write_table(merged, job_path(spark, "merge_training_sources", folder, "merged"), ["dataset"])
    counts = [f"from_{source}" for source in merging.SOURCES]
    return spark.read.schema(merged.schema).parquet(path).select(*FEATURES, LABEL, "dataset", *counts)
