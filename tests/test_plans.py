"""Physical-plan properties that matter at scale."""

import io
import re
from contextlib import redirect_stdout

from wordloom.operators import search
from wordloom.plans import hashed, text_stats
from wordloom.sources import corpus
from wordloom.sources.corpus import load_corpus

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


def test_repeated_records_are_dropped_as_they_are_read(spark, sf001):
    text = plan(load_corpus(spark, sf001, ["text"]))
    assert re.search("ReadSchema: struct<doc_id:bigint,text:string,\\w*row_index:bigint>", text)
    for job in (text_stats.text_previews, text_stats.length_labels, text_stats.filtered_tokens, text_stats.term_document_frequency,
                hashed.hashed_term_counts):
        steps = plan(job(spark, sf001)).split("== Physical Plan ==")[1]
        assert "SortAggregate" not in steps and "SortMergeJoin" not in steps, job
        # a file of one row group is dealt out as it was read, before texts become tokens
        assert re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", steps)[-1].startswith("doc_id"), job


def test_many_repeated_records_are_joined(spark, sf001, monkeypatch):
    want = sorted(load_corpus(spark, sf001, ["url"]).collect())
    monkeypatch.setattr(corpus, "BROADCAST_RECORDS", 0)
    assert sorted(load_corpus(spark, sf001, ["url"]).collect()) == want


def test_featurizer_stays_in_the_jvm(spark, sf001):
    fitted = hashed.hashed_corpus(spark, sf001)
    text = plan(fitted.unit_postings())
    assert not any(p in text for p in PYTHON + FORBIDDEN)


def test_search_shuffles_nothing_before_the_top_k(spark, sf001):
    fitted = hashed.hashed_corpus(spark, sf001)
    query = search.smallest_doc_id(fitted.docs)
    text = plan(search.top_k(search.cosine_scores(fitted.docs, query), 10, exclude_id=query))
    above_the_cache = text.split("== Physical Plan ==")[1].split("InMemoryRelation")[0]
    assert "TakeOrderedAndProject" in above_the_cache and "hashpartitioning" not in above_the_cache
    assert not any(p in text for p in PYTHON + FORBIDDEN)


def test_per_host_top_k_limits_before_the_shuffle(spark, sf001):
    text = plan(text_stats.top_terms_per_host(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert not any(p in text for p in FORBIDDEN)


def test_term_statistics_aggregate_partially(spark, sf001):
    text = plan(text_stats.term_document_frequency(spark, sf001))
    assert "partial_sum" in text
    assert len(re.findall(r"hashpartitioning\(term", text)) == 1
