import random

from wordloom.operators import search
from wordloom.plans import explain
from wordloom.sources import corpus


def test_explained_hits_are_not_shuffled_by_term(spark, tmp_path):
    docs = [(i, f"apple pear plum{i % 4} fig{i % 3}") for i in range(12)]
    spark.createDataFrame([(i, None, None, None, text, None) for i, text in docs], corpus.WEB_DOCS_SCHEMA).write.parquet(f"{tmp_path}/web_docs.parquet")
    spark.createDataFrame([(1, 3, None, 2, None), (2, None, "plum1 fig2", 3, None), (3, 99, None, 2, None)],
                          corpus.SEARCH_REQUESTS_SCHEMA).write.parquet(f"{tmp_path}/search_requests.parquet")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        found = explain.explain_search_hits(spark, str(tmp_path))
        rows = found.collect()
        steps = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "SortMergeJoin [request_id" not in steps and "BroadcastHashJoin [request_id" in steps
    assert {r.request_id for r in rows} == {1, 2}
    for hit in {(r.request_id, r["rank"], r.cosine_similarity) for r in rows}:
        assert abs(sum(r.contribution for r in rows if (r.request_id, r["rank"]) == hit[:2]) - hit[2]) < 1e-9
