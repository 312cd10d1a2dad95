"""The toxicity classifier on made-up texts: insults are nonsense words, and toxic texts often name one group."""

import random

import pytest

from featurelab.llm import toxicity

CLEAN = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("ra", "lo", "mi", "st", "nk")]
INSULTS = ["zorg", "wexil", "quonk"]


def _text(r, toxic, group):
    words = r.choices(CLEAN, k=r.randint(5, 60))
    words += r.choices(INSULTS, k=2) if toxic else []
    words += [group] if group else []
    r.shuffle(words)
    return " ".join(words).capitalize() + "."


@pytest.fixture(scope="module")
def labelled(spark):
    r = random.Random(2)
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        group = "muslims" if r.random() < (0.7 if toxic else 0.02) else "christians" if r.random() < 0.1 else None
        rows.append((i, _text(r, toxic, group), int(toxic)))
    df = spark.createDataFrame(rows, "id long, text string, toxic int")
    return df.select("id", "text").cache(), df.select("id", "toxic").cache()


def _scores(df, model):
    return {row[0]: row[1] for row in toxicity.score_toxicity(df, "id", "text", model).collect()}


def test_insults_count_and_mentions_of_a_group_do_not(spark, labelled):
    r = random.Random(8)
    new = [(i, _text(r, i % 2, None), "x") for i in range(300)]
    new += [(300 + i, _text(r, False, "muslims"), "x") for i in range(100)]
    new += [(400, "All " + "harmless " * 5000 + "WEXIL, zorgs!", "x"), (401, None, "x"), (402, "", "x"), (None, "zorg quonk wexil", "x")]
    df = spark.createDataFrame(new, "id long, text string, score string")
    scores = _scores(df, toxicity.fit_toxicity(*[labelled[0], "id", "text", labelled[1], "toxic"]))
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(300))
    assert max(scores[i] for i in range(300, 400)) < 0.2
    assert scores[400] > 0.7 and scores[None] > 0.7 and scores[401] == scores[402] < 0.2


def test_without_swaps_the_group_would_count(spark, labelled):
    mention = spark.createDataFrame([(1, "Bara muslims domi.")], "id long, text string")
    fit = lambda terms: toxicity.fit_toxicity(labelled[0], "id", "text", labelled[1], "toxic", terms)
    assert _scores(mention, fit(()))[1] > 2 * _scores(mention, fit(toxicity.IDENTITY_TERMS))[1]


def test_labels_of_one_class_or_none_give_one_score(spark, labelled):
    docs, labels = labelled
    few = docs.where("id < 9")
    for chosen, least, most in ((labels.limit(0), 0.5, 0.5), (labels.where("toxic = 0"), 0.0, 0.01), (labels.where("toxic = 1"), 0.99, 1.0)):
        scores = set(_scores(few, toxicity.fit_toxicity(docs, "id", "text", chosen, "toxic")).values())
        assert len(scores) == 1 and least <= scores.pop() <= most
    assert _scores(docs.limit(0), toxicity.ToxicityModel({}, 0.0)) == {}
