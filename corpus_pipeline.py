"""Clean and encode a document corpus in five stages.

Each stage takes (spark, docs, root) and returns the documents it keeps; its
result is written as Parquet and read again before the next stage. Every stage
but the last returns the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.llm import byte_bpe, decontamination, jaccard, jobs, language, toxicity
from priorline.session import new_output_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that score below the toxicity cutoff."""
    score = toxicity.toxicity(spark, jobs.fit_toxicity(spark, root))
    return docs.withColumn("_toxicity", score).where(F.col("_toxicity.score") < toxicity.CUTOFF).select(COLUMNS)


def settle_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter; fill in the language where it is not known but can be told."""
    jobs.work_dir(spark)
    found = docs.withColumn("_language", language.language(spark, language.learn_languages(docs)).getField("lang"))
    return found.where(~F.col("_language").eqNullSafe(language.UNKNOWN)).withColumn("lang", F.coalesce("lang", "_language")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    jobs.work_dir(spark)
    return jaccard.one_of_each_group(docs).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that hold no benchmark passage."""
    # Ids may be missing or repeat, so each document is searched under a hash of its id and text.
    hashed = docs.withColumn("_hash", F.xxhash64("doc_id", "text"))
    leaks = decontamination.benchmark_overlaps(hashed.selectExpr("_hash AS doc_id", "text"), jobs.read(spark, root, "benchmark"))
    return hashed.join(leaks.selectExpr("doc_id AS _hash").distinct(), "_hash", "left_anti").select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace each text by its token ids."""
    codec = byte_bpe.ByteBpe(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.encode_documents(docs, codec).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", settle_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table in ``root``; returns the encoded documents."""
    docs = jobs.read(spark, root, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, f"pipeline-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
