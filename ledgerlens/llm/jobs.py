"""Corpus jobs: each applies one operator to the tables of a data folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (decontamination, filter_audit, jaccard, licences, line_dedup, neighbours, packing, secret_scan,
                            sharding, toxicity, whitening)
from ledgerlens.llm.tables import shared_folder

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packing.packed_documents(_table(spark, source_dir, "documents"), tokenizer_path())


def licence_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents with its family."""
    return licences.licence_notices(_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return decontamination.contaminated(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by near-equal wording."""
    return jaccard.similar_documents(_table(spark, source_dir, "documents"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = _table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by at most one."""
    return (sharding.document_shards(_table(spark, source_dir, "documents"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document, with a digest of those of known formats."""
    found = secret_scan.find_secrets(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known_spans", 256).alias("base_sha256"), "spans")


def toxicity_model(spark: SparkSession, source_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the held-out fifth."""
    labels = _table(spark, source_dir, "labels").where(~held_out())
    return toxicity.train(toxicity.labelled_sample(_table(spark, source_dir, "documents"), labels))


def held_out():
    """Whether a document belongs to the fifth whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(docs, toxicity_model(spark, source_dir))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All valid vectors on the first four principal components, scaled to variance 1."""
    whitened = whitening.whitened_vectors(_table(spark, source_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def filter_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """What five text filters remove per source, in every order of running them."""
    cells = filter_audit.failure_cells(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))
    return filter_audit.order_steps(cells)


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses because ten documents or more share them, and a digest of the rest."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    index = line_dedup.LineIndex(spark, f"{shared_folder(spark)}/lines-{uuid.uuid4().hex}")
    index.add(docs)
    return index.cleaned(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
