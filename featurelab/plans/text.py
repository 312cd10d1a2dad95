"""Review text jobs: tokens, hashed and vocabulary counts, TF-IDF, word counts and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions import text as T
from featurelab.operators import embeddings as E
from featurelab.operators import text as X
from featurelab.plans.tables import read_table
from featurelab.session import scratch_path, spread
from featurelab.sources import files

HASH_BUCKETS = 20
VOCAB_SIZE = 3
VOCAB_MIN_DF = 2
TOP_TERMS = 5
# Vocabulary counted by the fixed-vocabulary job, in term-index order.
REVIEW_VOCABULARY = ["stellar", "dull", "plot"]
EMBEDDING_SIZE = 3
EMBEDDING_SEED = 42


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "reviews").select("review_id", "text"))


def _documents(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    """Reviews with text, and their number (counted on the scan itself, before any reshuffle)."""
    n_docs = read_table(spark, tables_dir, "reviews").where(F.col("text").isNotNull()).count()
    return _reviews(spark, tables_dir).where(F.col("text").isNotNull()), n_docs


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's lower-cased tokens with their positions: (review_id, pos, token)."""
    return X.token_rows(_reviews(spark, tables_dir), "review_id", "text")


def hashing_tf_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's token counts folded into 20 hash buckets: (review_id, bucket, tf)."""
    return X.hashed_term_counts(_reviews(spark, tables_dir), "review_id", "text", HASH_BUCKETS)


def tf_idf_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashed counts weighted by IDF learned over all reviews: (review_id, bucket, tf_idf)."""
    return X.hashed_tf_idf(_reviews(spark, tables_dir), "review_id", "text", HASH_BUCKETS)


def count_vectorize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a learned three-term vocabulary (terms in 2+ reviews, most frequent first)."""
    counts = X.term_counts(_reviews(spark, tables_dir), "review_id", "text")
    vocabulary = X.learn_vocabulary(counts, "term", VOCAB_SIZE, VOCAB_MIN_DF)
    return X.vectorize_with_vocabulary(counts, "review_id", "term", vocabulary)


def fixed_vocab_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a given vocabulary's terms in each review."""
    counts = X.term_counts(_reviews(spark, tables_dir), "review_id", "text")
    return X.vectorize_with_vocabulary(counts, "review_id", "term", REVIEW_VOCABULARY)


def top_terms_per_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most distinctive terms of each review by TF-IDF: (review_id, rank, term, tf_idf)."""
    docs, n_docs = _documents(spark, tables_dir)
    weights = X.tf_idf(X.term_counts(docs, "review_id", "text"), "review_id", "term", n_docs)
    return X.top_terms(weights, "review_id", "term", "tf_idf", TOP_TERMS)


def word_count_export(spark: SparkSession, tables_dir: str, out_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Case-sensitive word counts over all reviews, exported as '(word,count)' text lines.

    Returns the counts read back from the exported folder.
    """
    out = out_path or scratch_path(spark, "word-counts")
    counts = X.word_counts(_reviews(spark, tables_dir), "text")
    files.write_text_lines(X.pair_lines(counts, "word", "count"), out, mode=mode)
    return X.parse_pair_lines(spark.read.text(out), "word", "count")


def word_count_lines(spark: SparkSession, tables_dir: str, out_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Counts of identical whole lines over all reviews, exported as '(line,count)' text lines."""
    out = out_path or scratch_path(spark, "line-counts")
    counts = X.line_counts(_reviews(spark, tables_dir), "text")
    files.write_text_lines(X.pair_lines(counts, "line", "count"), out, mode=mode)
    return X.parse_pair_lines(spark.read.text(out), "line", "count")


def _review_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Read in file-split order (no round-robin spread): Word2Vec deals sentences to its training
    # partitions by their order, so a repeatable input layout gives repeatable vectors.
    reviews = read_table(spark, tables_dir, "reviews").select("review_id", "text")
    return reviews.where(F.col("text").isNotNull()).select("review_id", T.terms(F.col("text")).alias("terms"))


def word_embeddings_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-dimensional skip-gram vectors for every review term: (word, vector)."""
    model = E.train_word_vectors(_review_terms(spark, tables_dir), "terms", vector_size=EMBEDDING_SIZE, seed=EMBEDDING_SEED)
    return E.word_vector_rows(model)


def document_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review as the average of its terms' word vectors: (review_id, vector)."""
    terms = _review_terms(spark, tables_dir)
    model = E.train_word_vectors(terms, "terms", vector_size=EMBEDDING_SIZE, seed=EMBEDDING_SEED)
    return E.model_document_vectors(model, terms, "review_id", "terms")


# SQL (DuckDB dialect, tables registered as views by name) stating what the jobs return; the tests
# compare each job with it.
_TOKENS_CTE = r"""
WITH low AS (
    SELECT review_id, lower(text) AS low FROM reviews WHERE text IS NOT NULL
), trimmed AS (
    SELECT review_id, low, regexp_replace(low, '[ \t\n\x0B\f\r]+$', '') AS kept FROM low
), token_lists AS (
    SELECT review_id,
           CASE WHEN kept = '' AND low <> '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(kept, '[ \t\n\x0B\f\r]') END AS toks
    FROM trimmed
), tokens AS (
    SELECT review_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
    FROM token_lists
), term_freq AS (
    SELECT review_id, token AS term, count(*) AS tf FROM tokens WHERE token <> '' GROUP BY review_id, token
)"""

TOKENS_SQL = _TOKENS_CTE + "\nSELECT review_id, pos, token FROM tokens"

VOCABULARY_COUNTS_SQL = _TOKENS_CTE + """,
vocab AS (
    SELECT term, CAST(row_number() OVER (ORDER BY sum(tf) DESC, term) - 1 AS INTEGER) AS term_index
    FROM term_freq GROUP BY term HAVING count(*) >= 2
    ORDER BY sum(tf) DESC, term LIMIT 3
)
SELECT review_id, term_index, term, CAST(tf AS BIGINT) AS tf FROM term_freq JOIN vocab USING (term)"""

FIXED_VOCABULARY_COUNTS_SQL = _TOKENS_CTE + """,
vocab(term, term_index) AS (VALUES ('stellar', 0), ('dull', 1), ('plot', 2))
SELECT review_id, CAST(term_index AS INTEGER) AS term_index, term, CAST(tf AS BIGINT) AS tf
FROM term_freq JOIN vocab USING (term)"""

TOP_TERMS_SQL = _TOKENS_CTE + """,
n_docs AS (SELECT count(*) AS n FROM reviews WHERE text IS NOT NULL),
doc_freq AS (SELECT term, count(*) AS df FROM term_freq GROUP BY term),
weights AS (
    SELECT review_id, term, tf * ln((n + 1.0) / (df + 1.0)) AS tf_idf
    FROM term_freq JOIN doc_freq USING (term) CROSS JOIN n_docs
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY tf_idf DESC, term) AS rank FROM weights
)
SELECT review_id, CAST(rank AS INTEGER) AS rank, term, tf_idf FROM ranked WHERE rank <= 5"""

WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\n\x0B\f\r]+')) AS word FROM reviews WHERE text IS NOT NULL)
WHERE word <> ''
GROUP BY word"""

LINE_COUNTS_SQL = r"""
WITH parts AS (
    SELECT regexp_split_to_array(text, '\r\n|\r|\n') AS p FROM reviews WHERE text IS NOT NULL
), kept AS (
    SELECT CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS ls FROM parts
)
SELECT line, count(*) AS count FROM (SELECT unnest(ls) AS line FROM kept) GROUP BY line"""


# MurmurHash3 (x86, 32-bit, seed 42) of each token's UTF-8 bytes in DuckDB SQL, for checking the
# hashed jobs; values are unsigned 32-bit integers held in UBIGINT.
_M32 = "4294967296"


def _mix_block(k: str) -> str:
    k1 = f"(({k}) * 3432918353) % {_M32}"
    k2 = f"((({k1}) << 15) % {_M32}) | (({k1}) >> 17)"
    return f"((({k2}) * 461845907) % {_M32})"


def _step(h: str, k: str) -> str:
    x = f"xor({h}, {_mix_block(k)})"
    r = f"((({x}) << 13) % {_M32}) | (({x}) >> 19)"
    return f"((({r}) * 5 + 3864292196) % {_M32})"


def _byte(i: str) -> str:
    return f"CAST('0x' || substr(hx, 2 * ({i}) + 1, 2) AS UBIGINT)"


_BLOCK = " | ".join(f"({_byte(f'4 * i + {j}')} << {8 * j})" for j in range(4))
_TAIL = " + ".join(
    f"CASE WHEN n % 4 > {j} THEN {_byte(f'4 * (n // 4) + {j}')} << {8 * j} ELSE 0 END" for j in range(3)
)

HASHED_COUNTS_SQL = _TOKENS_CTE + f""",
token_bytes AS (
    SELECT review_id, hex(encode(token)) AS hx, octet_length(encode(token)) AS n FROM tokens
), blocks AS (
    SELECT review_id, hx, n,
        list_reduce(list_transform(range(n // 4), lambda i: {_BLOCK}), lambda h, k: {_step('h', 'k')}, CAST(42 AS UBIGINT)) AS hb,
        CAST({_TAIL} AS UBIGINT) AS tail
    FROM token_bytes
), mixed AS (
    SELECT review_id, xor(CASE WHEN n % 4 > 0 THEN xor(hb, {_mix_block('tail')}) ELSE hb END, CAST(n AS UBIGINT)) AS h0 FROM blocks
), f1 AS (SELECT review_id, (xor(h0, h0 >> 16) * 2246822507) % {_M32} AS h1 FROM mixed
), f2 AS (SELECT review_id, (xor(h1, h1 >> 13) * 3266489909) % {_M32} AS h2 FROM f1
), signed AS (
    SELECT review_id, CAST(xor(h2, h2 >> 16) AS BIGINT) AS u FROM f2
), buckets AS (
    SELECT review_id, CAST((((CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END) % 20) + 20) % 20 AS INTEGER) AS bucket
    FROM signed
)"""

HASHING_TF_SQL = HASHED_COUNTS_SQL + """
SELECT review_id, bucket, CAST(count(*) AS BIGINT) AS tf FROM buckets GROUP BY review_id, bucket"""

TF_IDF_SQL = HASHED_COUNTS_SQL + """,
tf AS (SELECT review_id, bucket, count(*) AS tf FROM buckets GROUP BY review_id, bucket),
n_docs AS (SELECT count(*) AS n FROM reviews WHERE text IS NOT NULL),
doc_freq AS (SELECT bucket, count(*) AS df FROM tf GROUP BY bucket)
SELECT review_id, bucket, tf * ln((n + 1.0) / (df + 1.0)) AS tf_idf FROM tf JOIN doc_freq USING (bucket) CROSS JOIN n_docs"""
