"""Vocabulary, revisions, feed validation, ids and search on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from wordloom.functions.text import regex_words, without_words
from wordloom.operators import ids, search, stats
from wordloom.operators.tokens import default_stop_words

CORPUS = [(0, "the apple banana apple fruit"), (1, "banana cherry fruit"),
          (2, "Apple, cherry; cherry FRUIT"), (3, "fruit"), (4, "durian fruit")]


def _docs(spark, rows=CORPUS):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return (df.withColumn("words", regex_words("text"))
              .withColumn("filtered_words", without_words(F.col("words"), default_stop_words())))


def test_term_occurrences_positions(spark):
    occ = stats.term_occurrences(_docs(spark)).filter("doc_id = 0").orderBy("position").collect()
    assert [(r["position"], r["word"]) for r in occ] == [(0, "apple"), (1, "banana"), (2, "apple"), (3, "fruit")]


def test_dense_positions_do_not_depend_on_partitioning(spark):
    rows = [(i * 7 % 101,) for i in range(101)]
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "doc_id long").repartition(parts)
        got = sorted((r["doc_id"], r["position"]) for r in ids.dense_positions(df, num_partitions=parts).collect())
        assert got == [(i, i) for i in range(101)]


def test_first_n_and_sample(spark):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(1000)], "doc_id long, text string")
    assert sorted(r[0] for r in ids.first_n(df, 5).collect()) == [0, 1, 2, 3, 4]
    a = {r[0] for r in ids.bernoulli_sample(df.repartition(3), 0.1, seed=7).collect()}
    b = {r[0] for r in ids.bernoulli_sample(df.repartition(5), 0.1, seed=7).collect()}
    assert a == b and abs(len(a) - 100) <= 4 * (1000 * 0.1 * 0.9) ** 0.5 + 1


def test_multi_query_fill_and_exclusion(spark):
    postings = spark.createDataFrame([(1, 5, 1.0), (2, 5, 0.6), (2, 6, 0.8), (4, 6, 1.0)],
                                     "doc_id long, feature int, weight double")
    doc_ids = spark.createDataFrame([(i,) for i in range(1, 7)], "doc_id long")
    queries = spark.createDataFrame([(100, 3, 1), (200, 4, None)], "qid long, k int, exclude_id long")
    qp = spark.createDataFrame([(100, 5, 1.0), (200, 7, 1.0)], "qid long, feature int, qweight double")
    got = search.multi_query_top_k(queries, qp, postings, doc_ids).orderBy("qid", "rank").collect()
    assert [(r["qid"], r["rank"], r["doc_id"]) for r in got] == [
        (100, 1, 2), (100, 2, 3), (100, 3, 4),
        (200, 1, 1), (200, 2, 2), (200, 3, 3), (200, 4, 4)]
    assert got[0]["cosine_similarity"] == pytest.approx(0.6)


def test_term_statistics_count_occurrences_and_documents(spark):
    found = {r["term"]: (r["term_count"], r["doc_freq"]) for r in stats.term_document_frequency(_docs(spark)).collect()}
    assert found == {"apple": (3, 2), "banana": (2, 2), "cherry": (3, 2), "fruit": (5, 5), "durian": (1, 1)}


def test_read_json_corpus_round_trip(spark, tmp_path):
    import gzip
    import json

    from wordloom.sources.corpus import read_json_corpus

    # Records made up for the test; one lacks text, one has an extra field.
    records = [{"text": "café one", "timestamp": "2021-03-01T00:00:00Z", "url": "http://a.example"},
               {"timestamp": "2021-03-02T00:00:00Z", "url": "http://b.example"},
               {"text": "three", "lang": "en", "url": None, "timestamp": None}]
    path = tmp_path / "feed.jsonl.gz"
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        for rec in records:
            fh.write(json.dumps(rec) + "\n")
    rows = [tuple(r) for r in read_json_corpus(spark, str(path)).collect()]
    assert rows == [("café one", "2021-03-01T00:00:00Z", "http://a.example"),
                    (None, "2021-03-02T00:00:00Z", "http://b.example"), ("three", None, None)]


def test_heavy_hitters_bounds(spark):
    import random as rnd_mod

    from wordloom.operators.heavy_hitters import reduce_summary, top_terms_bounded

    rnd = rnd_mod.Random(5)
    # A Zipf-like token stream made up for the test.
    tokens = [f"t{min(int(rnd.paretovariate(1.1)), 5000)}" for _ in range(50_000)]
    df = spark.createDataFrame([(t,) for t in tokens], "term string").repartition(7)
    got = {r["term"]: r["estimated_count"] for r in top_terms_bounded(df, k=20, epsilon=0.001).collect()}
    true = {}
    for t in tokens:
        true[t] = true.get(t, 0) + 1
    ranked = sorted(true.values(), reverse=True)
    kth, slack = ranked[19], 0.001 * len(tokens)
    assert len(got) <= 20
    assert all(true[t] <= c <= true[t] + slack for t, c in got.items())
    assert all(t in got for t, c in true.items() if c > kth + slack)
    import pandas as pd
    reduced = reduce_summary(pd.Series({"a": 5, "b": 3, "c": 1, "d": 1}), 2)
    assert reduced.to_dict() == {"a": 4, "b": 2}


def test_replace_rows_rewrites_only_touched_buckets(spark, tmp_path):
    import os

    from wordloom.operators import tables

    path = str(tmp_path / "table")
    base = spark.createDataFrame([(i, f"v{i}") for i in range(40)], "doc_id long, value string")
    tables.write_bucketed(base, path, buckets=8)
    before = {b: os.path.getmtime(os.path.join(path, b)) for b in os.listdir(path) if b.startswith("bucket=")}
    changed = spark.createDataFrame([(3,), (5,), (100,)], "doc_id long")
    replacement = spark.createDataFrame([(3, "new3"), (100, "new100")], "doc_id long, value string")
    tables.replace_rows(spark, path, changed, replacement, buckets=8)
    got = {r["doc_id"]: r["value"] for r in tables.read_bucketed(spark, path).collect()}
    want = {i: f"v{i}" for i in range(40) if i not in (3, 5)}
    want.update({3: "new3", 100: "new100"})
    assert got == want
    touched = {r[0] for r in changed.select(tables.bucket_of("doc_id", 8)).collect()}
    for b, t in before.items():
        if int(b.split("=")[1]) not in touched:
            assert os.path.getmtime(os.path.join(path, b)) == t
    # Deleting every row of a bucket removes the bucket.
    one_bucket = [r["doc_id"] for r in tables.read_bucketed(spark, path)
                  .filter("bucket = 0").select("doc_id").collect()]
    keys = spark.createDataFrame([(i,) for i in one_bucket], "doc_id long")
    tables.replace_rows(spark, path, keys, replacement.limit(0), buckets=8)
    assert tables.read_bucketed(spark, path).filter("bucket = 0").count() == 0


def test_stop_words_lose_all_surrounding_whitespace(spark):
    from wordloom.sources.corpus import custom_stop_words

    words = spark.createDataFrame([("\tThe \n",), ("the",), (None,)], "word string")
    assert [r.word for r in custom_stop_words(words).collect()] == ["the"]
