"""Named queries of the corpus operators over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.llm import quality, toxicity
from cuvee.llm.common import id_remainder, stored, text_of
from cuvee.llm.fingerprints import fingerprint_documents
from cuvee.llm.mixing import Dimension, mix
from cuvee.llm.packing import pack_documents
from cuvee.llm.pages import main_text
from cuvee.llm.periodic_runs import periodic_runs
from cuvee.llm.reply_trees import best_paths, format_conversations, formatted_text, read_turns, trained_texts
from cuvee.llm.secret_scan import find_secrets, spans_as_text
from cuvee.llm.simhash import near_duplicates
from cuvee.llm.token_alignment import SentencePieces, align_documents, with_corpus_counts
from cuvee.llm.topk import scaled, top_inner_products
from cuvee.sources.tables import read_table

TOXIC_FROM = 0.3
QUALITY_FROM = 0.5
QUERY_EVERY = 100
KEPT_WORDS = 0.5
BALANCED = [Dimension("source", 0.7), Dimension("lang", 0.85), Dimension("topic", 0.85)]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is of good quality, from a discriminant fitted on two thirds of the labels.

    ``held_out`` marks the documents whose labels were not used; ``predicted`` is 1
    from a score of one half on.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    size = len(quality.STATISTICS)
    measured = stored(docs.select("doc_id", quality.statistics_of(text_of()).alias("statistics")))
    known = labels.where(~held_out & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    moments = quality.class_moments(measured.join(known, "doc_id"), "statistics", "quality", size)
    model = quality.fit(moments.collect(), size)
    scored = measured.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_FROM).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is toxic, from dictionaries trained on three quarters of the labels.

    ``held_out`` marks the documents whose labels were not used; ``predicted`` is 1
    from a score of 0.3 on.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = toxicity.fit_from_labels(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(text_of(), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them."""
    return fingerprint_documents(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector, exactly."""
    vectors = read_table(spark, folder, "embeddings")
    rows = vectors.select(F.col("vec_id").alias("id"), scaled(F.col("embedding"), 1024).alias("vector"))
    return top_inner_products(rows, F.col("id") % QUERY_EVERY == 0, k=10)


def topic_of(text: Column) -> Column:
    """A coarse topic from marks in the text: contacts, licences, tables, else by length."""
    return (
        F.when(text.contains("@"), "contacts")
        .when(text.contains("License"), "licences")
        .when(text.contains(" | "), "tables")
        .when(F.length(text) < 1000, "notes")
        .otherwise("articles")
    )


def word_count(text: Column) -> Column:
    return F.size(F.split(F.trim(text), r"\s+"))


def balanced_mix(docs: DataFrame) -> DataFrame:
    """Documents sampled so that sources, languages and topics come nearer to equal shares of words.

    Half of all words are kept, however small the smallest source is.
    """
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "source", "lang", topic_of(text_of()).alias("topic"))
    return mix(rows, word_count(F.coalesce("document.text", F.lit(""))), BALANCED, share=KEPT_WORDS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the balanced mix draws, with their sampling probability and weight."""
    kept = balanced_mix(read_table(spark, folder, "documents"))
    return kept.select("row.doc_id", "row.source", "row.lang", "row.topic", "keep", "weight")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(read_table(spark, folder, "pages"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of full token sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per rule and their places in the text.

    The documents come as two deliveries, by id.  Texts that the first one had are not
    scanned again for the second.
    """
    docs = read_table(spark, folder, "documents")
    late = F.coalesce(F.col("doc_id") % 2 != 0, F.lit(False))
    first, ledger = find_secrets(docs.where(~late))
    second, _ = find_secrets(docs.where(late), ledger)
    found = first.unionByName(second)

    def count(rule: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rule"] == rule)).cast("long").alias(f"n_{rule}")

    places = spans_as_text(F.col("spans"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places, 256).alias("base_sha256"), places.alias("spans")
    )


def token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Align every document's tokens of two tokenizers and say how usual the links are in the corpus."""
    pieces = tokenizer_file("piece_bpe_32k.model")
    aligned = align_documents(read_table(spark, folder, "documents"), tokenizer_file(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    rows = aligned.withColumn("groups_sha256", digest).drop("groups")
    return with_corpus_counts(rows, len(SentencePieces(pieces).pieces))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the one with most periods, and digests of all runs and of the text without repetitions."""
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    top = F.aggregate("runs", F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>"), better)
    digests = [F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")]
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), *digests)
    exponent = F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long")
    return rows.select("doc_id", "n_runs", "top.*", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def chat_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation for training, read it back, and give its size and digests.

    Every turn answers the one before it, so a conversation is a tree with one path.
    """
    key = F.struct("conv_id", "turn").alias("id")
    before = F.lag(F.struct("conv_id", "turn")).over(Window.partitionBy("conv_id").orderBy("turn"))
    replies = conversations.select("conv_id", "turn").distinct().select(key, before.alias("parent_id"), F.lit(0.0).alias("score"))
    made = format_conversations(conversations.select(key, "role", "text"), best_paths(replies))
    text = made.select("root.conv_id", formatted_text(F.col("pieces")).alias("formatted"), F.array_join(trained_texts(F.col("pieces")), "").alias("trained"))
    read = text.select("*", read_turns(F.col("formatted")).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
