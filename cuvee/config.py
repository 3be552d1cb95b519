"""Where jobs keep their outputs and lineage cuts.

Jobs write models, reports, quarantine tables and checkpoints below one root.
On a cluster that root must be shared storage, so it is taken from the
session: ``spark.cuvee.output.dir`` when set, otherwise a ``cuvee`` folder in the
directory named by ``spark.checkpoint.dir``.  A local session that names neither
gets a folder in its SQL warehouse; on a cluster that would be a disk of one
machine, so there the job fails and says which setting to make.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.cuvee.output.dir"
CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def is_local(master: str) -> bool:
    """Whether a session with this master runs in one process."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints."""
    value = _conf(spark, CHECKPOINT_DIR_KEY)
    if value is None:
        if not is_local(spark.sparkContext.master):
            raise ValueError(f"set {OUTPUT_DIR_KEY} or {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares")
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared"
    return value.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for everything the named jobs write."""
    value = _conf(spark, OUTPUT_DIR_KEY)
    if value is None:
        value = shared_dir(spark) + "/cuvee"
    return value.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`output_root`."""
    return "/".join([output_root(spark), *parts])


def job_path(spark: SparkSession, job: str, folder: str, *parts: str) -> str:
    """Where ``job`` writes what it makes from the tables in ``folder``.

    Every job and input has a folder of its own, so a result stays readable when
    the job runs on other tables; a rerun on the same ones replaces it.
    """
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return output_path(spark, job, tag, *parts)
