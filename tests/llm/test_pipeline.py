"""The whole pipeline on small tables made up here."""

import hashlib
import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in "bdfgklmn" for b in "aeiou" for c in ("ra", "lo", "mi", "st", "nk")]
COLUMNS = "doc_id long, text string, source string, place string, row_key int, Row_Key_ int"


def _tables(spark, folder, rows):
    docs = spark.createDataFrame([(*row, f"p{k}", k, -k) for k, row in enumerate(rows)], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int("!!" not in (text or ""))) for k, text, _ in rows if k is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return docs


def _prose(r):
    return " ".join(r.choices(WORDS, k=r.randint(30, 90)))


def test_bad_texts_and_copies_go_and_the_rest_becomes_tokens(spark, tmp_path):
    r = random.Random(3)
    good = [_prose(r) for _ in range(60)]
    rows = [(k, text, "web") for k, text in enumerate(good)]
    rows += [(100 + k, text + " end", "web") for k, text in enumerate(good[:9])] + [(200 + k, text.replace(" ", "\n"), "web") for k, text in enumerate(good[:9])]
    rows += [(300 + k, _prose(r).upper().replace(" ", "!! "), "web") for k in range(60)] + [(None, _prose(r), None), (400, None, "web")]
    _tables(spark, str(tmp_path), rows)
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    digests = {hashlib.sha256((text or "").encode()).hexdigest() for _, text, _ in rows if "!!" not in (text or "")}
    assert {row.decoded_sha256 for row in got} <= digests
    assert {row.doc_id for row in got} - {400} <= {*range(60), *range(100, 109), *range(200, 209), None} and len({row.doc_id for row in got}) <= 62
    assert len({row.doc_id for row in got}) >= 55


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    _tables(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_documents, corpus_pipeline.dissimilar_documents, corpus_pipeline.mixed_documents])
def test_columns_with_the_stages_own_names_stay(spark, tmp_path, stage):
    docs = _tables(spark, str(tmp_path), [(k, _prose(random.Random(k)), "s") for k in range(8)])
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns and set(kept.collect()) == set(docs.collect())
