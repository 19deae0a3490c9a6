"""Token-level jobs: tokens, stop words, term statistics and previews.

These jobs need no vectors, so they tokenize with column expressions
(``regexp_extract_all`` and a hash-set stop-word filter) that stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import (
    body, n_chars, normalized_host, regex_words, text_preview, token_preview, without_words,
)
from wordloom.operators import stats
from wordloom.operators.features import term_buckets as bucket_terms
from wordloom.operators.search import top_k_per_group
from wordloom.operators.tokens import (
    default_stop_words, remove_custom_stop_words, remove_stop_words, tokenize,
)
from wordloom.sources.corpus import custom_stop_words, load_corpus, read_table


def token_docs(spark: SparkSession, data_dir: str, extra=()) -> DataFrame:
    """Documents with ``words`` and ``filtered_words`` (null text is empty)."""
    return (load_corpus(spark, data_dir, ["text", *extra]).withColumn("words", regex_words("text"))
                   .withColumn("filtered_words", without_words(F.col("words"), default_stop_words())))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, n_chars, n_tokens)``; tokens without stop words."""
    return token_docs(spark, data_dir).select(
        "doc_id", n_chars("text").alias("n_chars"), F.size("filtered_words").alias("n_tokens"))


def regex_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, words)``: lower-cased ASCII word runs of every document."""
    return token_docs(spark, data_dir).select("doc_id", "words")


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, words)``: the text lower-cased and split at each whitespace."""
    return tokenize(load_corpus(spark, data_dir, ["text"]), "whitespace").select("doc_id", "words")


def filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, filtered_words)``: tokens without the default English stop words."""
    return token_docs(spark, data_dir).select("doc_id", "filtered_words")


def custom_stop_word_filter(spark: SparkSession, data_dir: str,
                            list_name: str | None = None) -> DataFrame:
    """``(doc_id, filtered_words)``: tokens without the words of a stop-word table."""
    words = custom_stop_words(read_table(spark, data_dir, "stop_words"), list_name)
    docs = token_docs(spark, data_dir).select("doc_id", "words")
    return remove_custom_stop_words(docs, words).select("doc_id", "filtered_words")


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, position, word)``: one row per filtered token occurrence."""
    return stats.term_occurrences(token_docs(spark, data_dir))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, term_count, doc_freq)`` for every distinct filtered term."""
    return stats.term_document_frequency(token_docs(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``(rank, term, term_count, doc_freq)`` of the k most frequent terms."""
    return stats.top_terms(stats.term_document_frequency(token_docs(spark, data_dir)), k)


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100,
                     epsilon: float = 0.001) -> DataFrame:
    """``(term, estimated_count)`` for the most frequent terms, found with
    mergeable Misra-Gries summaries in bounded memory and counted exactly."""
    from wordloom.operators.heavy_hitters import top_terms_bounded

    tokens = token_docs(spark, data_dir).select(F.explode("filtered_words").alias("term"))
    return top_terms_bounded(tokens, k, epsilon)


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents``: distinct ``doc_id`` values."""
    ids = load_corpus(spark, data_dir, [])
    return ids.agg(F.count("*").cast("bigint").alias("documents"))


def vocabulary_size(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    """Distinct filtered tokens with at least ``min_length`` characters."""
    return stats.vocabulary_size_of(token_docs(spark, data_dir), min_length=min_length)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the vocabulary size."""
    return stats.approx_vocabulary_size_of(token_docs(spark, data_dir))


def vocabulary_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents``, ``vocabulary_size`` and their ratio."""
    n_docs = document_count(spark, data_dir).first()[0]
    vocab = vocabulary_size(spark, data_dir)
    return vocab.select(F.lit(n_docs).cast("bigint").alias("documents"), "vocabulary_size",
                        F.try_divide(F.col("vocabulary_size").cast("double"), F.lit(n_docs))
                        .alias("density"))


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size under the regex and under the whitespace tokenizer."""
    regex = vocabulary_size(spark, data_dir)
    ws_docs = remove_stop_words(tokenize(load_corpus(spark, data_dir, ["text"]), "whitespace"))
    ws = stats.vocabulary_size_of(ws_docs)
    return (regex.select(F.lit("regex").alias("tokenizer"), "vocabulary_size")
                 .unionByName(ws.select(F.lit("whitespace").alias("tokenizer"), "vocabulary_size")))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` documents by ``doc_id``: text, tokens and filtered tokens."""
    from wordloom.operators.ids import first_n

    docs = first_n(load_corpus(spark, data_dir, ["text"]), n)
    docs = docs.withColumn("words", regex_words("text"))
    return docs.select("doc_id", body("text").alias("text"), "words",
                       without_words(F.col("words"), default_stop_words()).alias("filtered_words"))


def text_previews(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` code points of each text followed by ``...``."""
    return load_corpus(spark, data_dir, ["text"]).select("doc_id", text_preview("text", n).alias("preview"))


def token_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and the first ten tokens, before and after stop words."""
    return token_docs(spark, data_dir).select(
        "doc_id", F.size("words").cast("int").alias("token_count"), token_preview("words").alias("token_preview"),
        F.size("filtered_words").cast("int").alias("filtered_count"),
        token_preview("filtered_words").alias("filtered_preview"))


def length_labels(spark: SparkSession, data_dir: str, threshold: int = 500) -> DataFrame:
    """``(doc_id, n_chars, label)``: label 1.0 for texts longer than ``threshold``."""
    docs = load_corpus(spark, data_dir, ["text"]).select("doc_id", n_chars("text").cast("int").alias("n_chars"))
    return docs.withColumn("label", (F.col("n_chars") > threshold).cast("double"))


def document_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per power-of-two bin of filtered-token count."""
    return stats.length_histogram(document_lengths(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.5 / 0.9 / 0.99 quantiles of characters and filtered tokens."""
    return stats.length_quantiles(document_lengths(spark, data_dir))


def featureless_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with no filtered token, and why."""
    return stats.featureless(token_docs(spark, data_dir))


def host_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: documents, filtered tokens, vocabulary size and corpus share."""
    records = token_docs(spark, data_dir, extra=["host"]).withColumn("host", normalized_host("host"))
    total = document_count(spark, data_dir).first()[0]
    per_host = (records.select("host", F.size("filtered_words").alias("n_tokens"))
                .groupBy("host").agg(F.count("*").cast("bigint").alias("documents"),
                                     F.sum("n_tokens").cast("bigint").alias("filtered_tokens")))
    vocab = (records.select(F.col("host").alias("_vh"), F.explode("filtered_words").alias("term"))
                 .filter(F.length("term") >= 2)
                 .distinct()
                 .groupBy("_vh").agg(F.count("*").cast("bigint").alias("vocabulary_size")))
    joined = per_host.join(vocab, per_host["host"].eqNullSafe(vocab["_vh"]), "left")
    return joined.select("host", "documents", "filtered_tokens",
                         F.coalesce("vocabulary_size", F.lit(0)).cast("bigint").alias("vocabulary_size"),
                         F.try_divide(F.col("documents").cast("double"), F.lit(total)).alias("share"))


def top_terms_per_host(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent filtered terms of each host.

    Counting is keyed on ``(host, term)``; ranking is per host with a
    partial per-host limit before the shuffle, so one dominant host sends
    at most ``k`` terms per map task to its ranking task.
    """
    docs = (token_docs(spark, data_dir, extra=["host"])
            .withColumn("host", normalized_host("host"))
            .filter(F.col("host").isNotNull()))
    counts = (docs.select("host", F.explode("filtered_words").alias("term"))
                  .groupBy("host", "term").agg(F.count("*").cast("bigint").alias("term_count")))
    order = [F.col("term_count").desc(), F.col("term").asc()]
    return top_k_per_group(counts, "host", order, k).select("host", "rank", "term", "term_count")


def term_buckets(spark: SparkSession, data_dir: str, num_features: int = 20_000) -> DataFrame:
    """``(term, feature)``: the hash bucket of every distinct filtered term."""
    terms = stats.distinct_terms(token_docs(spark, data_dir))
    return bucket_terms(terms, num_features).select("term", "feature")


def _bucket_sizes(spark: SparkSession, data_dir: str, num_features: int) -> tuple[DataFrame, DataFrame]:
    buckets = term_buckets(spark, data_dir, num_features)
    sizes = buckets.groupBy("feature").agg(F.count("*").cast("bigint").alias("terms_in_bucket"))
    return buckets, sizes


def colliding_terms(spark: SparkSession, data_dir: str, num_features: int = 1000) -> DataFrame:
    """Terms whose bucket holds at least one other term."""
    buckets, sizes = _bucket_sizes(spark, data_dir, num_features)
    # At most num_features bucket rows: a bounded broadcast.
    crowded = F.broadcast(sizes.filter(F.col("terms_in_bucket") > 1))
    return buckets.join(crowded, "feature").select("term", "feature", "terms_in_bucket")


def hash_size_comparison(spark: SparkSession, data_dir: str, sizes=(20_000, 1_000)) -> DataFrame:
    """Per hash size: distinct terms, occupied buckets, colliding terms and
    the largest bucket."""
    out = None
    terms = stats.distinct_terms(token_docs(spark, data_dir)).persist()
    for n in sizes:
        per_bucket = (bucket_terms(terms, n).groupBy("feature")
                      .agg(F.count("*").alias("c")))
        row = per_bucket.agg(
            F.lit(n).cast("int").alias("num_features"),
            F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("distinct_terms"),
            F.count("*").cast("bigint").alias("occupied_buckets"),
            F.coalesce(F.sum(F.when(F.col("c") > 1, F.col("c"))), F.lit(0)).cast("bigint")
            .alias("colliding_terms"),
            F.coalesce(F.max("c"), F.lit(0)).cast("bigint").alias("max_terms_per_bucket"))
        out = row if out is None else out.unionByName(row)
    return out


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts held by two or more documents: smallest id, copies, ids, length.

    Grouping is on a SHA-256 digest plus the length of the text instead of
    the text itself, so the shuffle carries 40 bytes per document rather
    than whole pages.
    """
    from wordloom.functions.text import is_blank

    docs = load_corpus(spark, data_dir, ["text"]).filter(~is_blank("text"))
    keyed = docs.select("doc_id", F.sha2(F.col("text"), 256).alias("digest"), n_chars("text").alias("n_chars"))
    groups = keyed.groupBy("digest", "n_chars").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").cast("bigint").alias("copies"),
        F.array_sort(F.collect_list("doc_id")).alias("doc_ids"))
    return groups.filter(F.col("copies") >= 2).select(
        "keep_id", "copies", "doc_ids", F.col("n_chars").cast("int"))

