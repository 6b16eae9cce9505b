"""From raw documents to token ids: five stages, each working on what the one before it kept.

Every stage takes ``(spark, docs, data_dir)``. All but the last return the
columns of ``documents``; each result is written as Parquet and read back, so a
stage can be run again by itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm import benchmarks, pieces, quality, repeats, simhash
from loadcast.llm.storage import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.good_documents(docs, quality.trained(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates.

    Rows with the same ``doc_id`` are one document and stay or go together, but
    of rows equal in all columns one stays; rows without an id go.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    # Fewer documents go than stay, so these ids can often be broadcast, and then no text is shuffled.
    later = groups.where("doc_id is not null").groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("component_id")).alias("is_first")).where("not is_first")
    kept = docs.where("doc_id is not null").join(stored(later.select("doc_id"), "later-documents"), "doc_id", "left_anti")
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    return kept.join(repeated, "doc_id", "left_anti").union(kept.join(repeated, "doc_id", "left_semi").distinct())


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more where an earlier document has them too."""
    passages = stored(repeats.repeated_passages(docs, min_words=50), "passages")
    return repeats.without_copies(docs, passages)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = stored(benchmarks.benchmark_matches(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document left, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encoded(docs, model).select("doc_id", "ids", "decoded")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
