"""Ready-made jobs over a folder of Parquet tables: documents, labels, pages and conversations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import byte_bpe, chat, exact_duplicates, fingerprints, mixing, near_duplicates, quality, sharding, token_alignment, token_files, toxicity, web_archives
from featurelab.plans.tables import read_table
from featurelab.session import scratch_path, spread

#: Documents that score lower are not worth training on.
QUALITY_LIMIT = 0.3
#: Documents that score higher count as toxic.
TOXIC_LIMIT = 0.7


def _file(name: str, folder: str | None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """I-Match fingerprints of all documents, and how alike they stay when half a document changes."""
    documents = read_table(spark, tables_dir, "documents")
    return fingerprints.half_edited(documents, "doc_id", "text", int(spark.conf.get("spark.sql.shuffle.partitions")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    documents = spread(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    mix = mixing.mix_sources(documents, "doc_id", "source", mixing.word_count(F.col("text")))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")


def chat_training_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations rendered as training texts, without those that a longer log begins with."""
    return chat.chat_texts(read_table(spark, tables_dir, "conversations"), "conv_id", "turn", "role", "text")


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 16, map_root: str | None = None) -> DataFrame:
    """Documents dealt into shards with nearly equal bytes, by a versioned map of virtual slots."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    size = F.octet_length(text).cast("long") + F.lit(1)
    placed = sharding.sharded(
        read_table(spark, tables_dir, "documents"), "doc_id", size, shards, map_root or scratch_path(spark, "shard-map"), {"text_crc32": F.crc32(text)}
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def exact_document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group whose texts differ in white space only."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def document_token_files(spark: SparkSession, tables_dir: str, path: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of all documents written to Parquet files and read back: offsets, lengths and checksums."""
    path = path or scratch_path(spark, "token-files")
    tokenizer = _file("byte_bpe_50k.json", tokenizer_dir).decode()
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), "doc_id", "text", path, tokenizer)
    return token_files.with_checksums(token_files.read_tokens(spark, path)).withColumnRenamed("id", "doc_id")


def page_archives(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """All pages written as web archives and read back: payload sizes, digests and revisits."""
    path = path or scratch_path(spark, "web-archives")
    web_archives.write_archives(read_table(spark, tables_dir, "pages"), "page_id", "url", "html", path)
    pages = web_archives.read_archives(spark, path)
    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to")
    )


def _learnable(id_: str):
    """Labels of a fifth of the documents are never learned from, so they can test the model."""
    return F.crc32(F.col(id_).cast("string").cast("binary")) % F.lit(5) != 0


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, by a classifier fitted on four fifths of the labels."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = quality.fit_quality(documents, "doc_id", "text", labels.where(_learnable("doc_id")), "quality")
    scores = quality.score_quality(documents, "doc_id", "text", model)
    return scores.select("doc_id", (~_learnable("doc_id")).alias("held_out"), "score", (F.col("score") >= QUALITY_LIMIT).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with at least three quarters of their five-word shingles in common."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"), "doc_id", "text")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of all documents, decoded again: lengths and digests of both."""
    return token_digests(read_table(spark, tables_dir, "documents"), tokenizer_dir)


def token_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``document_tokens`` of the given documents."""
    ranks = _file("byte_bpe_50k.tiktoken", tokenizer_dir)
    decoded = byte_bpe.encode_and_decode(documents, "doc_id", "text", ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_link_usage(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer group in all documents, and how usual their links are."""
    documents = read_table(spark, tables_dir, "documents")
    tokenizers = _file("byte_bpe_50k.json", tokenizer_dir).decode(), _file("piece_bpe_32k.model", tokenizer_dir)
    return token_alignment.link_usage(documents, "doc_id", "text", *tokenizers)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, by a classifier fitted on two thirds of the labels."""
    documents, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % F.lit(3) == 1
    model = toxicity.fit_toxicity(documents, "doc_id", "text", labels.where(~held_out), "toxic")
    scores = toxicity.score_toxicity(documents, "doc_id", "text", model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_LIMIT).cast("int").alias("predicted"))
