"""From raw documents to training tokens: five stages, each written as Parquet and read by the next.

Null texts count as empty. Rows may lack an id or share one: each is judged by itself. All columns of the
documents, whatever their names, stay until the last stage. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import exact_duplicates, jobs, mixing, near_duplicates, quality
from featurelab.llm.storage import by_size, free_name, stored, with_row_keys
from featurelab.plans.tables import read_table


def _placed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a stored key of its own for each row, and the key's name."""
    key = free_name(docs, "row_key")
    return with_row_keys(docs, "keyed-documents", key), key


def _texts(docs: DataFrame, key: str) -> DataFrame:
    """(row_key, place, text): rows have a ``place`` by id, null last; no two share one, even if they share an id."""
    row_key = F.col(key).alias("row_key")
    return docs.select(row_key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", row_key).alias("place"), "text")


def _without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose places ``dropped`` has, and without their keys."""
    keys = stored(dropped.select(F.col("place.row_key").alias(key)), "dropped-documents")
    return docs.join(by_size(keys), key, "left_anti").drop(key)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, does not reject."""
    model = quality.fit_quality(docs, "doc_id", "text", read_table(spark, sf_dir, "labels"), "quality")
    return quality.good_texts(docs, "text", model, jobs.QUALITY_LIMIT)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group whose texts differ in white space only."""
    docs, key = _placed(docs)
    return _without(docs, key, exact_duplicates.exact_duplicates(_texts(docs, key), "place", "text").where("not kept"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, with the smallest id, of every group of near duplicates."""
    docs, key = _placed(docs)
    groups = near_duplicates.near_duplicate_groups(_texts(docs, key), "place", "text", key_col="row_key")
    return _without(docs, key, groups.where("place.row_key != component_id.row_key"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a mix of sources by weight takes, repeated as often as it takes them."""
    docs, key = _placed(docs)
    mix = mixing.mix_sources(docs, key, "source", mixing.word_count(F.col("text")), order_col="doc_id")
    return mixing.repeated_documents(docs, mix, key).drop(key)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document of the mix."""
    return jobs.token_digests(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("mixing sources to target weights", mixed_documents),
    ("byte-level BPE encoding and decoding", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
