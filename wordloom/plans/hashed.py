"""Jobs built on the hashed TF-IDF featurizer.

Each job takes a session and the folder holding the corpus tables and
returns a DataFrame. Jobs that must leave something behind (a model, a
postings table, a report) write it under a fresh run folder (see
``workspace``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import text_preview, token_preview
from wordloom.functions.vectors import vector_nonzeros, vector_norm, vector_size, vector_sparsity
from wordloom.operators import features as feat
from wordloom.operators import search
from wordloom.workspace import new_run_dir
from wordloom.sources.corpus import load_corpus, read_json_corpus, texts_of


def hashed_corpus(spark: SparkSession, data_dir: str, num_features: int = feat.NUM_FEATURES,
                  tokenizer: str = "regex", keep=("doc_id",), derive=None) -> feat.Featurized:
    """Fit and apply the hashed TF-IDF featurizer on the corpus."""
    cols = ["text"] + [c for c in keep if c not in ("doc_id", "text", "words", "filtered_words")]
    return feat.fit_hashing_tfidf(load_corpus(spark, data_dir, cols), num_features, tokenizer, keep=keep, derive=derive)


def store_featurized(fitted: feat.Featurized, run: str) -> DataFrame:
    """Save the model, the IDF weights and the postings; return the postings as stored.

    Postings are sorted by ``doc_id`` within files so that fetching one
    document later skips all row groups but one.
    """
    spark = fitted.docs.sparkSession
    feat.save_model(fitted.model, f"{run}/model")
    fitted.idf_weights(spark).coalesce(1).write.parquet(f"{run}/idf_weights")
    fitted.unit_postings().sortWithinPartitions("doc_id", "feature").write.parquet(f"{run}/postings")
    fitted.release()
    return spark.read.parquet(f"{run}/postings")


def featurize_corpus_hashing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job: unit TF-IDF postings ``(doc_id, feature, weight)``.

    Tokens (ASCII word runs), default English stop words removed, 20,000
    hashed buckets, IDF, L2 normalization. Saves the fitted pipeline and the
    IDF weights per bucket for later transforms, and the postings table.
    """
    return store_featurized(hashed_corpus(spark, data_dir), new_run_dir(spark, "featurize_corpus_hashing"))


def featurize_corpus_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main job with whitespace tokens (punctuation stays attached)."""
    return store_featurized(hashed_corpus(spark, data_dir, tokenizer="whitespace"), new_run_dir(spark, "featurize_corpus_whitespace"))


def featurize_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """The main job on a folder of JSON Lines files, gzip included.

    Each object has a ``doc_id`` and a ``text`` (absent or null is empty). A
    compressed file is read by one task; its records are dealt to all tasks
    before their texts are tokenized, which also drops repeated deliveries.
    """
    records = read_json_corpus(spark, folder, "doc_id bigint, text string").filter("doc_id is not null")
    docs = records.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).distinct()
    return store_featurized(feat.fit_hashing_tfidf(docs), new_run_dir(spark, "featurize_json_files"))


def hashed_term_counts(spark: SparkSession, data_dir: str,
                       num_features: int = feat.NUM_FEATURES) -> DataFrame:
    """Raw term frequencies: ``(doc_id, feature, count)``; no IDF needed."""
    return feat.hashed_counts(feat.count_only(load_corpus(spark, data_dir, ["text"]), num_features))


def idf_weights_hashed(spark: SparkSession, data_dir: str, min_doc_freq: int = 0) -> DataFrame:
    """``(feature, doc_freq, idf)`` per bucket seen in the corpus."""
    fitted = feat.fit_hashing_tfidf(load_corpus(spark, data_dir, ["text"]), min_doc_freq=min_doc_freq)
    return fitted.idf_weights(spark)


def tfidf_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, feature, count, weight)``, weight = count x idf (not normalized)."""
    return hashed_corpus(spark, data_dir).raw_postings()


def vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 norm of each TF-IDF vector before and after normalizing."""
    docs = hashed_corpus(spark, data_dir).docs
    return docs.select("doc_id", vector_norm("raw_features").alias("tfidf_norm"),
                       vector_norm("features").alias("unit_norm"))


def vector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, entries that are not 0, and sparsity of each TF-IDF vector."""
    docs = hashed_corpus(spark, data_dir).docs
    return docs.select("doc_id", vector_size("raw_features").cast("int").alias("size"),
                       vector_nonzeros("raw_features").cast("int").alias("nonzeros"),
                       vector_sparsity("raw_features").alias("sparsity"))


def lookup_document(spark: SparkSession, data_dir: str, doc_id=None) -> DataFrame:
    """One document's text and unit vector entries, the query side of a search.

    A featureless document gives one row with null feature and weight; an
    unknown id gives no rows. Only this document's text is read back.
    """
    fitted = hashed_corpus(spark, data_dir)
    docs = fitted.docs
    if doc_id is None:
        doc_id = search.smallest_doc_id(docs)
    if not search.contains_doc(docs, doc_id):
        return spark.createDataFrame([], "doc_id bigint, text string, feature int, weight double")
    one = docs.filter(F.col("doc_id") == F.lit(doc_id)).join(texts_of(spark, data_dir, [doc_id]), "doc_id")
    raw = F.unwrap_udt("features")
    entries = F.arrays_zip(raw["indices"].alias("feature"), raw["values"].alias("weight"))
    return (one.select("doc_id", "text", F.explode_outer(entries).alias("_e"))
               .select("doc_id", "text", F.col("_e.feature").cast("int").alias("feature"),
                       F.col("_e.weight").alias("weight")))


def document_cosine_scores(spark: SparkSession, data_dir: str, query_id=None) -> DataFrame:
    """Cosine similarity of every document to one query document."""
    fitted = hashed_corpus(spark, data_dir)
    docs = fitted.docs
    if query_id is None:
        query_id = search.smallest_doc_id(docs)
    return search.cosine_scores(docs, query_id)


def similar_documents(spark: SparkSession, data_dir: str, query_id=None, k: int = 10,
                      num_features: int = feat.NUM_FEATURES) -> tuple[DataFrame, object, DataFrame]:
    """``(rank, doc_id, text, cosine_similarity)`` of the k documents closest
    to the query, plus the query id and ``(doc_id, text)`` of the query.

    Only ids and vectors are cached; the texts of the query and its ``k``
    hits are read back by id afterwards.
    """
    fitted = hashed_corpus(spark, data_dir, num_features)
    docs = fitted.docs
    if query_id is None:
        query_id = search.smallest_doc_id(docs)
    schema = f"rank int, doc_id bigint, text string, {search.SCORE} double"
    if not search.contains_doc(docs, query_id) or k <= 0:
        return spark.createDataFrame([], schema), query_id, spark.createDataFrame([], "doc_id bigint, text string")
    scores = search.cosine_scores(docs, query_id)
    best = search.top_k(scores, k, exclude_id=query_id).collect()
    fitted.release()
    texts = texts_of(spark, data_dir, [r["doc_id"] for r in best] + [query_id]).persist()
    ranked = spark.createDataFrame([(r["rank"], r["doc_id"], r[search.SCORE]) for r in best],
                                   f"rank int, doc_id bigint, {search.SCORE} double")
    hits = ranked.join(texts, "doc_id").select("rank", "doc_id", "text", search.SCORE)
    return hits, query_id, texts.filter(F.col("doc_id") == F.lit(query_id))


def similar_documents_top10(spark: SparkSession, data_dir: str, query_id=None,
                            k: int = 10) -> DataFrame:
    """The k documents most similar to one query, and a written report."""
    from wordloom.plans.reports import write_similarity_report

    hits, query_id, query = similar_documents(spark, data_dir, query_id, k)
    run = new_run_dir(spark, "similar_documents_top10")
    write_similarity_report(query, hits, f"{run}/report")
    return hits.orderBy("rank")


def corpus_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record: documents, vocabulary size, dimensions, density and the
    vector norms of the document with the smallest id; written as JSON."""
    from wordloom.operators.stats import vocabulary_size_of
    from wordloom.plans.reports import write_corpus_stats

    fitted = hashed_corpus(spark, data_dir, keep=("doc_id", "filtered_words"))
    docs = fitted.docs
    vocab = vocabulary_size_of(docs).first()[0]
    stats = corpus_stats(docs, vocab, fitted.num_features)
    run = new_run_dir(spark, "corpus_profile")
    written = write_corpus_stats(spark, stats, f"{run}/stats")
    fitted.release()
    return written


def corpus_stats(docs: DataFrame, vocabulary_size: int, num_features: int) -> DataFrame:
    """One-row corpus statistics from featurized documents.

    Every figure is an aggregate; the first document's norms come from a
    ``min`` over ``(doc_id, norms)`` structs, so nothing is ranked or joined.
    """
    first = F.min(F.struct("doc_id", vector_norm("raw_features").alias("t"),
                           vector_norm("features").alias("u")))
    agg = docs.agg(F.count("*").alias("documents"), first.alias("_first"))
    vocab = F.lit(vocabulary_size).cast("bigint")
    return agg.select(F.col("documents").cast("bigint"),
                      vocab.alias("vocabulary_size"),
                      F.lit(num_features).cast("int").alias("dimensions"),
                      F.try_divide(vocab.cast("double"), F.col("documents")).alias("density"),
                      F.col("_first.t").alias("tfidf_norm"),
                      F.col("_first.u").alias("unit_norm"))


def report_columns() -> dict:
    """Small per-document report values, computed before caching."""
    return {
        "preview": text_preview("text", 100),
        "token_count": F.size("words").cast("int"),
        "first_tokens": token_preview("words"),
        "filtered_count": F.size("filtered_words").cast("int"),
        "first_filtered": token_preview("filtered_words"),
    }


def feature_report_rows(docs: DataFrame) -> DataFrame:
    """Per-document report columns from featurized documents that carry
    ``report_columns``."""
    return docs.select(
        "doc_id", "preview", "token_count", "first_tokens", "filtered_count", "first_filtered",
        vector_size("raw_features").cast("int").alias("size"),
        vector_nonzeros("raw_features").cast("int").alias("tfidf_nonzeros"),
        vector_norm("raw_features").alias("tfidf_norm"),
        vector_nonzeros("features").cast("int").alias("unit_nonzeros"),
        vector_norm("features").alias("unit_norm"),
    )


def document_feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-document preview, token previews and vector statistics; also
    written as text lines, one record per document."""
    from wordloom.plans.reports import write_feature_report

    fitted = hashed_corpus(spark, data_dir, derive=report_columns())
    rows = feature_report_rows(fitted.docs)
    run = new_run_dir(spark, "document_feature_report")
    rows.write.parquet(f"{run}/table")
    fitted.release()
    table = spark.read.parquet(f"{run}/table")
    write_feature_report(table, f"{run}/report")
    return table
