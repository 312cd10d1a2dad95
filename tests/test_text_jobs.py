import pytest

from featurelab.plans import text as P
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize(
    "job, sql",
    [
        (P.tokenize_reviews, P.TOKENS_SQL),
        (P.count_vectorize_reviews, P.VOCABULARY_COUNTS_SQL),
        (P.fixed_vocab_vectorize, P.FIXED_VOCABULARY_COUNTS_SQL),
        (P.top_terms_per_review, P.TOP_TERMS_SQL),
        (P.word_count_export, P.WORD_COUNTS_SQL),
        (P.word_count_lines, P.LINE_COUNTS_SQL),
        (P.hashing_tf_reviews, P.HASHING_TF_SQL),
        (P.tf_idf_reviews, P.TF_IDF_SQL),
    ],
)
def test_text_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
