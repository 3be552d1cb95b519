"""From raw documents to packed training sequences, in five stages.

Every stage takes what the one before it kept.  ``run`` writes each stage's result
as Parquet below the session's output folder and reads it back, so a lost executor
repeats one stage at most.  A stage's files go once the next stage is written.

Every stage takes missing and repeated ids, null and empty texts, and a table without
rows.  A null text counts as empty: it is not toxic, and all such texts are near-duplicates
of each other, so one row of them stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.config import output_path
from cuvee.llm import toxicity
from cuvee.llm.common import text_of
from cuvee.llm.packing import pack_documents
from cuvee.llm.queries import TOXIC_FROM, balanced_mix, tokenizer_file
from cuvee.llm.secret_scan import blob_address, find_secrets, redacted
from cuvee.llm.simhash import near_duplicates, one_per_group
from cuvee.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, does not reject."""
    model = toxicity.fit_from_labels(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(text_of(), model) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Ids may be missing or repeated, so the text's hash is part of the key.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("hash"))
    keyed = docs.select(key.alias("doc_id"), "text", F.struct(*docs.columns).alias("document"))
    return one_per_group(keyed, near_duplicates(keyed)).select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark.

    Findings belong to a text, not to an id, which may be missing or repeated.
    """
    _, scanned = find_secrets(docs)
    hits = scanned.where(F.size("spans") > 0).groupBy("blob")
    hits = hits.agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("hit_spans"))
    row = F.struct(*docs.columns).alias("row")
    joined = docs.select(row).join(hits, blob_address(text_of("row.text")) == F.col("blob"), "left")
    text = F.when(F.col("hit_spans").isNull(), F.col("row.text")).otherwise(redacted(F.col("row.text"), F.col("hit_spans")))
    changed = joined.select("row", "hit_spans", text.alias("new_text"))
    new = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("hit_spans").isNull(), F.col("row.n_chars")).otherwise(F.length("new_text")).cast("long")
    return changed.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which sources, languages and topics are nearer to equal shares."""
    return balanced_mix(docs).select("row.document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 1024 tokens, one row per piece of a document."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; only the last stage's files are left."""
    docs = read_table(spark, sf_dir, "documents")
    root = output_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if number:
            # This run made the folder itself, under a name of its own.
            made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{number - 1}")
            made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
    return docs
