"""Recommendations without rated movies, against all scores computed from the fitted factors."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from featurelab.plans import ratings as P
from featurelab.plans.tables import read_table


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up ratings: user 1 rated all movies but two, user 2 all, user 3 one."""
    r = random.Random(6)
    pairs = {(1, m) for m in range(1, 59)} | {(2, m) for m in range(1, 61)} | {(3, 60)}
    pairs |= {(u, r.randint(1, 60)) for u in range(4, 30) for _ in range(r.randint(1, 40))}
    return spark.createDataFrame([(u, m, float(r.randint(1, 5))) for u, m in sorted(pairs)], "user_id int, movie_id int, rating float").cache()


def _vectors(factors):
    return {row.id: np.array(row.features) for row in factors.collect()}


def test_refreshed_recommendations_leave_no_user_out(spark, sf0001):
    merged = {(r.user_id, r.movie_id) for r in P.ratings_feed_upsert(spark, sf0001).collect()}
    got = [(r.user_id, r.movie_id) for r in P.recommendation_refresh(spark, sf0001).collect()]
    movies, per_user, found = len({m for _, m in merged}), Counter(u for u, _ in merged), Counter(u for u, _ in got)
    assert not merged & set(got) and len(set(got)) == len(got)
    assert all(found[u] == min(10, movies - n) for u, n in per_user.items())


def test_the_popular_list_of_the_backtest_is_exact(spark, sf0001):
    def current(rows):
        best = {}
        for r in rows:
            key = (r.ts is not None, r.ts or 0, r.rating)
            best[r.user_id, r.movie_id] = max(best.get((r.user_id, r.movie_id), key), key)
        return {pair: key[2] for pair, key in best.items()}

    cut = P.BACKTEST_FROM - 90 * 86400
    rows = read_table(spark, sf0001, "ratings").collect()
    past, later = current(r for r in rows if r.ts is None or r.ts < cut), current(r for r in rows if r.ts is not None and r.ts >= cut)
    raters, rated = Counter(m for _, m in past), defaultdict(set)
    for u, m in past:
        rated[u].add(m)
    targets = {(u, m) for (u, m), stars in later.items() if stars >= 4 and (u, m) not in past and u in rated}
    users, popular = {u for u, _ in targets}, sorted(raters, key=lambda m: (-raters[m], m))
    hits = [(u, m) for u in users for m in [m for m in popular if m not in rated[u]][:10] if (u, m) in targets]
    got = {r.method: tuple(r)[1:] for r in P.recommender_backtest(spark, sf0001, cut).collect()}
    assert got["popular"] == (len(users), len(hits), pytest.approx(len({u for u, _ in hits}) / len(users)))
    assert got["model"][0] == len(users) and got.keys() == {"model", "popular"}
    assert [tuple(r)[1:] for r in P.recommender_backtest(spark, sf0001, 2**40).collect()] == [(0, 0, None)] * 2
