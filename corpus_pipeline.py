"""Clean a document corpus and pack it for training.

The stages run in order, each over all that the one before it kept:

1. drop toxic documents,
2. keep one document of each group of near copies,
3. drop documents that hold benchmark items,
4. replace secrets in texts by a mark,
5. tokenize and pack what is left into training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, jaccard, jobs, packing, secret_scan, toxicity
from ledgerlens.llm.tables import checkpointed, shared_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half; null and empty texts are judged as empty ones."""
    rows = docs.select(F.struct("*").alias("row"), "text")  # whatever columns the documents have
    return toxicity.toxicity_scores(rows, jobs.toxicity_model(spark, sf_dir)).where("toxicity < 0.5").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group, and one row of repeated rows.

    Documents without words and rows without doc_id all stay.  Different texts under one doc_id
    are different documents.
    """
    keyed = docs.withColumn("_key", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = checkpointed(jaccard.similar_documents(keyed.select(F.col("_key").alias("doc_id"), "text"))
                          .where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_key"), "component_id").count())
    ids = keyed.where("_key IS NOT NULL").select("_key", "doc_id").distinct()
    first = groups.join(ids, "_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
    copies = checkpointed(groups.join(first.select("first._key"), "_key", "left_anti").select("_key"))
    repeated = groups.where("count > 1").select("_key")
    single = keyed.join(copies.union(repeated), "_key", "left_anti")
    one_of_each = keyed.join(repeated.join(copies, "_key", "left_anti"), "_key", "left_semi").dropDuplicates(["_key"])
    return single.select(*docs.columns).union(one_of_each.select(*docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs, not even slightly edited."""
    return decontamination.uncontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced; n_chars follows where the text has changed."""
    clean = secret_scan.redact_secrets(docs.withColumn("_before", F.col("text")))
    n_chars = F.when(F.col("text") != F.col("_before"), F.length("text")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most 2048 tokens."""
    return packing.packed_documents(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is kept in the shared folder."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
