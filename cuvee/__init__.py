"""cuvee: multiclass classification of wine lab data on Spark.

The library loads lab measurements delivered as delimited or LIBSVM text,
cleans and validates them, trains a logistic regression, a decision tree and
a three-tree random forest with ``pyspark.ml``, scores held-out rows (the
forest by hard majority vote), and evaluates recorded or fresh predictions
with confusion counts and per-class and weighted metrics computed as ordinary
Spark aggregations.  Every function takes and returns DataFrames; nothing is
collected to the driver except fitted models and single scalars.

Sub-packages:

* ``cuvee.sources``   -- scans and sinks: text lines, delimited and LIBSVM
  loaders, report and table writers.
* ``cuvee.functions`` -- column expressions shared by the operators.
* ``cuvee.operators`` -- the data work: sample validation, model training and
  scoring, metrics, reports, profiles and run bookkeeping.
* ``cuvee.plans``     -- end-to-end jobs and the named queries over a folder of
  Parquet tables.
* ``cuvee.streaming`` -- Structured Streaming versions of ingest, scoring and
  running accuracy.
"""

__version__ = "0.1.0"
