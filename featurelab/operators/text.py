"""Text features as long tables: tokens, term counts, hashed counts, IDF weights and vocabularies.

Results are ``(doc, term or bucket, value)`` rows rather than wide vectors, so a large vocabulary
never has to be densified and every step is an ordinary grouping or join that Spark can spread
over the cluster. Terms are counted inside each document's row before any shuffle, and the join on
the term splits hot terms (a word in a third of all documents) by document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions import text as T
from featurelab.functions.vectors import vector_entries
from featurelab.session import ensure_checkpoint_dir

#: The rows of one term are joined with its document frequency in this many parts.
TERM_PARTS = 16


def token_rows(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token: ``(id, pos, token)``; empty inner tokens kept, null text gives nothing."""
    return df.select(id_col, F.posexplode(T.tokenize(F.col(text_col))).alias("pos", "token")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "token"
    )


def term_counts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Occurrences of each non-empty term in each document: ``(id, term, tf)``.

    Terms are counted inside their row, so nothing is shuffled; rows that repeat an id are counted
    each.
    """
    ordered = df.select(id_col, F.sort_array(T.terms(F.col(text_col))).alias("_terms"))
    # equal terms are neighbours now; a run starts where a term differs from the one before
    is_start = lambda term, i: (i == 0) | (term != F.get("_terms", i - 1))
    starts = F.array_compact(F.transform("_terms", lambda term, i: F.when(is_start(term, i), i)))
    runs = F.transform(
        "_starts",
        lambda start, k: F.struct(
            F.get("_terms", start).alias("term"),
            (F.coalesce(F.get("_starts", k + 1), F.size("_terms")) - start).cast("bigint").alias("tf"),
        ),
    )
    # explode_outer for the same reason as in _entry_rows
    return (
        ordered.withColumn("_starts", starts)
        .select(id_col, F.explode_outer(runs).alias("run"))
        .where(F.col("run.term").isNotNull())
        .select(id_col, "run.term", "run.tf")
    )


def _hashed_documents(df: DataFrame, id_col: str, text_col: str, num_features: int) -> DataFrame:
    """``(id, entries)``: each document's non-zero hashed counts as ``array<struct<index, value>>``.

    Documents with null text are dropped before hashing (the hashing function does not accept
    null), so the filter cannot be reordered after it.
    """
    present = df.where(F.col(text_col).isNotNull())
    tokens = present.select(id_col, F.coalesce(T.tokenize(F.col(text_col)), F.array().cast("array<string>")).alias("_tokens"))
    hashed = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features).transform(tokens)
    return hashed.select(id_col, vector_entries(F.col("_tf")).alias("_entries"))


def _entry_rows(hashed_docs: DataFrame, id_col: str) -> DataFrame:
    # explode_outer, then drop the null row of an empty document: a plain explode makes Spark add a
    # "non-empty" filter that would evaluate the whole hashing expression a second time
    return (
        hashed_docs.select(id_col, F.explode_outer("_entries").alias("e"))
        .where(F.col("e.value") > 0)
        .select(id_col, F.col("e.index").cast("int").alias("bucket"), F.col("e.value").cast("bigint").alias("tf"))
    )


def hashed_term_counts(df: DataFrame, id_col: str, text_col: str, num_features: int) -> DataFrame:
    """Token counts folded into ``num_features`` buckets by 32-bit MurmurHash3 (seed 42).

    Returns ``(id, bucket, tf)`` for non-zero buckets; tokens as in :func:`token_rows`, empty ones
    included. The hashing is Spark's ``HashingTF`` so buckets equal those of a fitted pipeline;
    only the stored entries of each sparse vector are exploded.
    """
    return _entry_rows(_hashed_documents(df, id_col, text_col, num_features), id_col)


def hashed_tf_idf(df: DataFrame, id_col: str, text_col: str, num_features: int) -> DataFrame:
    """Hashed counts weighted by IDF learned from the same documents: ``(id, bucket, tf_idf)``.

    The documents are tokenised and hashed once and their sparse entries checkpointed (a compact
    table, smaller than the text), cutting the lineage so neither pass reads or tokenises the
    text again. One aggregation pass counts the documents (non-null text) and, per bucket, the
    documents using it; the ``num_features`` weights (a bound fixed by the caller) are then
    applied as a literal array in a map-only pass, with no join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    docs = _hashed_documents(df, id_col, text_col, num_features).checkpoint()
    # each document contributes a marker (-1) plus each bucket it uses
    marks = docs.select(F.explode_outer(F.concat(F.array(F.lit(-1)), F.transform("_entries", lambda e: e["index"]))).alias("b"))
    counts = {r["b"]: r["count"] for r in marks.groupBy("b").count().collect()}
    n_docs = counts.pop(-1, 0)
    weights = [math.log((n_docs + 1) / (counts.get(b, 0) + 1)) for b in range(num_features)]
    idf = F.array(*[F.lit(w) for w in weights])
    return _entry_rows(docs, id_col).select(id_col, "bucket", (F.col("tf") * idf[F.col("bucket")]).alias("tf_idf"))


def idf_weight(n_docs: F.Column, doc_freq: F.Column) -> F.Column:
    """Smoothed inverse document frequency ``ln((N + 1) / (df + 1))``."""
    return F.log((n_docs + F.lit(1)) / (doc_freq + F.lit(1)))


def tf_idf(tf_rows: DataFrame, id_col: str, term_col: str, n_docs: int) -> DataFrame:
    """Weight ``tf`` rows by IDF learned from the same rows: ``(id, term, tf_idf)``.

    Document frequencies are counted per term with a pre-aggregated grouping and joined back with
    a shuffle join (the term table grows with the vocabulary, so it is not broadcast blindly).
    Each frequency is repeated for ``TERM_PARTS`` parts of the documents, so the rows of a term
    that most documents use are joined by several tasks.
    """
    doc_freq = tf_rows.groupBy(term_col).agg(F.count(F.lit(1)).alias("_df"))
    parts = F.explode(F.sequence(F.lit(0), F.lit(TERM_PARTS - 1)))
    part = F.pmod(F.xxhash64(id_col), F.lit(TERM_PARTS)).cast("int")
    return tf_rows.withColumn("_part", part).join(doc_freq.withColumn("_part", parts), [term_col, "_part"]).select(
        id_col, term_col, (F.col("tf") * idf_weight(F.lit(float(n_docs)), F.col("_df"))).alias("tf_idf")
    )


def top_terms(weights: DataFrame, id_col: str, term_col: str, weight_col: str, k: int) -> DataFrame:
    """The ``k`` highest-weighted terms per document, ties by term: ``(id, rank, term, weight)``.

    ``row_number() <= k`` lets Spark insert a partial per-group limit before the shuffle, so a
    document with many distinct terms sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(id_col).orderBy(F.col(weight_col).desc(), F.col(term_col).asc())
    return (
        weights.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(id_col, F.col("rank").cast("int").alias("rank"), term_col, weight_col)
    )


def learn_vocabulary(tf_rows: DataFrame, term_col: str, vocab_size: int, min_df: float, n_docs: int | None = None) -> list[str]:
    """The ``vocab_size`` most frequent terms among those in at least ``min_df`` documents.

    ``min_df`` below 1 is a fraction of ``n_docs`` (required then). Ties in total count go to the
    smaller term in code-point order, so the vocabulary does not depend on partitioning. Only the
    vocabulary (``vocab_size`` strings) reaches the driver.
    """
    if min_df < 1.0 and n_docs is None:
        raise ValueError("a fractional min_df needs the number of documents")
    min_docs = min_df if min_df >= 1.0 else min_df * n_docs
    stats = tf_rows.groupBy(term_col).agg(F.count_if(F.col("tf") > 0).alias("_df"), F.sum("tf").alias("_total"))
    top = (
        stats.where(F.col("_df") >= F.lit(min_docs))
        .orderBy(F.col("_total").desc(), F.col(term_col).asc())
        .limit(vocab_size)
        .select(term_col)
        .collect()
    )
    return [r[0] for r in top]


def vectorize_with_vocabulary(tf_rows: DataFrame, id_col: str, term_col: str, vocabulary: Sequence[str]) -> DataFrame:
    """Counts of the vocabulary's terms per document: ``(id, term_index, term, tf)``.

    The vocabulary is a driver-side list of at most ``vocab_size`` terms, so it is broadcast as a
    small table and hash-joined (constant time per row); the filter on the term also moves below
    the per-document grouping, so only vocabulary terms are shuffled. Tokens match only when
    equal to a term.
    """
    spark = tf_rows.sparkSession
    vocab = spark.createDataFrame(
        [(t, i) for i, t in enumerate(vocabulary)], f"{term_col} string, term_index int"
    )
    return (
        tf_rows.where(F.col(term_col).isin(list(vocabulary)))
        .join(F.broadcast(vocab), term_col)
        .select(id_col, "term_index", term_col, F.col("tf").cast("bigint").alias("tf"))
    )


def word_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Case-sensitive counts of whitespace-separated words: ``(word, count)``."""
    pieces = F.split(F.col(text_col), T.WHITESPACE_CLASS + "+", -1)
    return (
        df.select(F.explode(pieces).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def line_counts(df: DataFrame, text_col: str) -> DataFrame:
    """Counts of identical whole lines: ``(line, count)``."""
    return (
        df.select(F.explode(T.lines(F.col(text_col))).alias("line"))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def pair_lines(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Render ``(key, count)`` rows as ``(key,count)`` text lines in a ``value`` column."""
    return df.select(F.format_string("(%s,%d)", F.col(key_col), F.col(count_col)).alias("value"))


def parse_pair_lines(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    """Inverse of :func:`pair_lines`; the key may itself contain commas and parentheses."""
    pattern = "(?s)^\\((.*),(-?[0-9]+)\\)\\z"
    return df.select(
        F.regexp_extract("value", pattern, 1).alias(key_col),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias(count_col),
    )
