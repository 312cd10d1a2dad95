"""Skip-gram word vectors and document vectors averaged from them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def train_word_vectors(
    sentences: DataFrame,
    tokens_col: str,
    vector_size: int = 3,
    window_size: int = 5,
    step_size: float = 0.025,
    max_iter: int = 1,
    min_count: int = 0,
    seed: int = 42,
    num_partitions: int = 1,
) -> Word2VecModel:
    """Fit skip-gram vectors with Spark's Word2Vec, one sentence per row.

    Vocabulary counting is distributed; the gradient passes run in ``num_partitions`` tasks. With
    one (the default) the same seed and input layout give the same vectors. More partitions train
    faster, but Spark's trainer lets concurrent tasks of an executor update one shared weight
    array, so vectors then differ from run to run.
    """
    longest = sentences.agg(F.max(F.size(tokens_col))).first()[0] or 1
    w2v = Word2Vec(
        maxSentenceLength=max(1, longest),
        vectorSize=vector_size,
        windowSize=window_size,
        stepSize=step_size,
        maxIter=max_iter,
        minCount=min_count,
        seed=seed,
        numPartitions=num_partitions,
        inputCol=tokens_col,
        outputCol="_doc_vector",
    )
    # two passes (vocabulary, then training) read the sentences; keep them for the fit only
    cached = sentences.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return w2v.fit(cached)
    finally:
        cached.unpersist()


def word_vector_rows(model: Word2VecModel) -> DataFrame:
    """The fitted vocabulary as ``(word, vector array<double>)`` rows."""
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def model_document_vectors(model: Word2VecModel, terms: DataFrame, id_col: str, terms_col: str) -> DataFrame:
    """Average word vector per document from a fitted model: ``(id, vector)``."""
    return document_vectors(terms, id_col, terms_col, word_vector_rows(model), model.getVectorSize())


def document_vectors(terms: DataFrame, id_col: str, terms_col: str, vectors: DataFrame, vector_size: int) -> DataFrame:
    """Average of the word vectors of each document's terms, repeats counted: ``(id, vector)``.

    Word vectors are joined to the exploded terms (a shuffle join: the vocabulary grows with the
    corpus and is not broadcast), summed per document and divided by the document's term count.
    A document without terms gets a zero vector. Unknown terms count in the denominator.
    """
    counts = terms.select(id_col, F.size(terms_col).alias("_n"))
    exploded = terms.select(id_col, F.explode(terms_col).alias("word"))
    sums = (
        exploded.join(vectors, "word")
        .groupBy(id_col)
        .agg(*[F.sum(F.col("vector")[i]).alias(f"_s{i}") for i in range(vector_size)])
    )
    joined = counts.join(sums, id_col, "left")
    vec = F.array(
        *[
            F.when(F.col("_n") > 0, F.coalesce(F.col(f"_s{i}"), F.lit(0.0)) / F.col("_n")).otherwise(F.lit(0.0))
            for i in range(vector_size)
        ]
    )
    return joined.select(id_col, vec.alias("vector"))
