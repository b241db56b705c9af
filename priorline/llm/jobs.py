"""The training-data jobs: each reads its whole table from a folder and returns one row per result.

Vocabulary files come from ``tokenizers``, a folder that defaults to the
TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from priorline.llm import alignment, byte_bpe, decontamination, jaccard, language, sharding, simhash, token_files, topk, toxicity
from priorline.session import join_path, new_output_path, work_dir

#: A quarter of the documents, by a checksum of their id, is never learned from.
HELD_OUT = "crc32(encode(string(doc_id), 'UTF-8')) % 4 <=> 2"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One input table; jobs may checkpoint, so the shared work folder is set up first."""
    work_dir(spark)
    return spark.read.parquet(join_path(root, f"{table}.parquet"))


def embedding_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding by integer inner product."""
    vectors = read(spark, root, "embeddings").select(
        F.col("vec_id").alias("id"), topk.finite_scaled("embedding", 1024).alias("vector")
    )
    return topk.exact_top_k(vectors, vectors.where("id % 100 = 0")).withColumnRenamed("item_id", "vec_id")


def token_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; digests prove the ids and the round trip."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    codec = byte_bpe.ByteBpe(spark, ranks)
    encoded = byte_bpe.encode_documents(read(spark, root, "documents").select("doc_id", "text"), codec).drop("text")
    return encoded.withColumn("decoded", codec.decode("token_ids")).selectExpr(
        "doc_id", "n_tokens", "sha2(token_ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )


def balanced_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Spread all documents over shards of near equal bytes."""
    records = sharding.record_sizes(read(spark, root, "documents")).checkpoint()
    store = new_output_path(spark, "slot-map")
    sharding.even_map(spark, shards).write.partitionBy("version").parquet(store)
    first = spark.read.parquet(store)
    sharding.rebalance(first, sharding.slot_sizes(records), shards).write.mode("append").partitionBy("version").parquet(store)
    latest = spark.read.parquet(store).where("version = 2").drop("version")
    return sharding.assign(records, latest).selectExpr(
        "doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard", "virtual_slot"
    )


def fit_toxicity(spark: SparkSession, root: str) -> dict[str, float]:
    """The toxicity lexicon, learned from labelled documents that are not held out."""
    labels = read(spark, root, "labels").where(f"NOT {HELD_OUT}")
    return toxicity.learn_lexicon(read(spark, root, "documents"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document for toxicity."""
    lexicon = fit_toxicity(spark, root)
    scored = read(spark, root, "documents").select("doc_id", toxicity.toxicity(spark, lexicon).alias("t"))
    return scored.selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "t.score", f"int(t.score >= {toxicity.CUTOFF}) AS predicted", "t.entries"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language and the language spans of every document."""
    docs = read(spark, root, "documents")
    model = language.learn_languages(docs.where(f"NOT {HELD_OUT}"))
    found = docs.select("doc_id", language.language(spark, model).alias("l"))
    return found.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "l.lang AS lang_pred", "l.score", "l.spans")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the item and how much of it agrees."""
    return decontamination.benchmark_overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that every document belongs to, and how many documents it is linked to."""
    return jaccard.similarity_groups(read(spark, root, "documents"))


def token_file_contents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token-id files and list what the files hold."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = new_output_path(spark, "token-files")
    manifest = token_files.write_token_files(read(spark, root, "documents"), vocabulary, folder)
    return token_files.read_token_files(manifest, folder).selectExpr(
        "doc_id", "start", "bigint(length(token_ids) div 4) AS n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def tokenizer_alignment(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a SentencePiece tokenizer over all documents."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return alignment.align_documents(read(spark, root, "documents"), *files)


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    found = simhash.fingerprint_groups(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
