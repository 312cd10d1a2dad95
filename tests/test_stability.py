import pytest

from featurelab.plans import observations as O
from featurelab.plans import ratings as R
from featurelab.plans import text as T
from tests.conftest import rows_of


@pytest.mark.parametrize(
    "job",
    [O.quantile_bins_exact, O.spearman_matrix, O.pearson_matrix, T.top_terms_per_review, T.count_vectorize_reviews, R.ratings_feed_upsert],
)
def test_closed_form_jobs_do_not_depend_on_partitioning(spark, sf0001, job):
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(rows_of(job(spark, sf0001), digits=9))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
