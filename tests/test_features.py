"""Hashed TF-IDF on a five-document corpus computed by hand."""

import math

import pytest

from wordloom.functions.vectors import vector_nonzeros, vector_norm
from wordloom.operators import features as feat
from wordloom.operators import search

CORPUS = [(0, "the apple banana apple fruit"), (1, "banana cherry fruit"),
          (2, "Apple, cherry; cherry FRUIT"), (3, "fruit"), (4, "durian fruit")]


@pytest.fixture(scope="module")
def fitted(spark):
    docs = spark.createDataFrame(CORPUS, "doc_id long, text string")
    return feat.fit_hashing_tfidf(docs, keep=("doc_id", "words", "filtered_words"))


def test_buckets(spark):
    terms = spark.createDataFrame([(t,) for t in ["a", "bbq", "class", "missoula", "café", "中文"]],
                                  "term string")
    got = {r["term"]: r["feature"] for r in feat.term_buckets(terms).collect()}
    assert got == {"a": 6467, "bbq": 264, "class": 14007, "missoula": 3557, "café": 18061, "中文": 5824}
    small = {r["term"]: r["feature"] for r in feat.term_buckets(
        spark.createDataFrame([(t,) for t in ["apple", "banana", "cherry", "durian", "fruit"]], "term string"),
        num_features=4).collect()}
    assert small == {"apple": 1, "banana": 0, "cherry": 3, "durian": 2, "fruit": 3}


def test_idf_weights(spark, fitted):
    rows = {r["feature"]: (r["doc_freq"], r["idf"]) for r in fitted.idf_weights(spark).collect()}
    assert rows[18493] == (2, pytest.approx(math.log(6 / 3)))
    assert rows[1318] == (1, pytest.approx(math.log(6 / 2)))
    assert rows[13955] == (5, pytest.approx(0.0))


def test_norms_and_nonzeros(fitted):
    got = {r["doc_id"]: (r["nz"], r["norm"], r["unit"]) for r in fitted.docs.select(
        "doc_id", vector_nonzeros("raw_features").alias("nz"), vector_norm("raw_features").alias("norm"),
        vector_norm("features").alias("unit")).collect()}
    assert got[0][0] == 2 and got[0][1] == pytest.approx(1.549924, abs=1e-6)
    assert got[1][1] == pytest.approx(0.980258, abs=1e-6)
    assert got[3] == (0, 0.0, 0.0)
    assert got[4][1] == pytest.approx(1.098612, abs=1e-6)
    assert all(abs(v[2] - 1.0) < 1e-9 or v[2] == 0.0 for v in got.values())


def test_postings_keep_zero_weight_entries(fitted):
    rows = fitted.unit_postings().filter("doc_id = 3").collect()
    assert [(r["feature"], r["weight"]) for r in rows] == [(13955, 0.0)]


def test_cosine_and_ranking(fitted):
    docs = fitted.docs
    scores = {r["doc_id"]: r["cosine_similarity"]
              for r in search.cosine_scores(docs, 0).collect()}
    assert scores[1] == pytest.approx(0.316228, abs=1e-6)
    assert scores[2] == pytest.approx(0.4, abs=1e-6)
    assert scores[3] == 0.0 and scores[4] == 0.0
    top = search.top_k(search.cosine_scores(docs, 0), 10, exclude_id=0)
    assert [r["doc_id"] for r in top.orderBy("rank").collect()] == [2, 1, 3, 4]
    assert search.cosine_scores(docs, 99).count() == 0
    assert [search.doc_id_at_position(docs, n) for n in (0, 4, 5, -1)] == [0, 4, None, None]


def test_results_do_not_depend_on_partitioning(spark):
    docs = spark.createDataFrame(CORPUS * 1, "doc_id long, text string")
    one = feat.fit_hashing_tfidf(docs.coalesce(1)).unit_postings().collect()
    many = feat.fit_hashing_tfidf(docs.repartition(5)).unit_postings().collect()
    def key(r):
        return (r["doc_id"], r["feature"])

    assert [(key(r), round(r["weight"], 12)) for r in sorted(one, key=key)] == \
           [(key(r), round(r["weight"], 12)) for r in sorted(many, key=key)]
