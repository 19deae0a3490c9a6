"""Ready-made jobs: each runs one operator over the tables of a folder.

All take ``(spark, data_dir)``, where ``data_dir`` holds ``documents``,
``benchmark``, ``pages``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import with_labels
from . import (decontamination, language_model, near_duplicates, near_vectors, repeated_passages, secret_scan,
               site_quality, source_mix, toxicity, url_filter, whitening)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int):
    """A fixed fold of every document, from its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model of four fifths of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _fold(5) == 1)
    return language_model.score_texts(docs)


def scan_documents_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the common kinds and all spans."""
    common = ("assign", "access", "hex")
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    listed = ", ".join(f"'{kind}'" for kind in common)
    return found.select(
        "doc_id", *(F.expr(f"bigint(size(filter(secrets, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in common),
        F.sha2(F.expr(spans.format(f"filter(secrets, s -> s.kind in ({listed}))")), 256).alias("base_sha256"),
        F.expr(spans.format("secrets")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark, in words and items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _table(spark, data_dir, "benchmark"))
    hit = F.expr("aggregate(hit_words, 0L, (n, r) -> n + r.end - r.start)")
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document under a similarity of 0.85 on three-word shingles."""
    like = near_duplicates.Likeness(shingle=3, percent=85)
    classes = near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"), like)
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    A page's url ends in the number of the document taken from it, whose
    label (of low quality or toxic) is that of the page.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    unwanted = _table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    of_page = url_filter.with_host_and_path(pages).select("page_id", document_number("path"))
    return url_filter.judge_urls(pages, of_page.join(unwanted, "doc_id").select("page_id", "unwanted"))


def document_number(path: str):
    """The document number that ends a page's path, as ``doc_id``."""
    return F.expr(f"try_cast(nullif(regexp_extract({path}, '/([0-9]+)(/|[.]html)?$', 1), '') as bigint)").alias("doc_id")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    found = repeated_passages.find_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", F.expr("aggregate(repeats, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
                        F.size("repeats").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones.

    ``flagged`` applies the threshold of the document's language; the score
    itself depends on the text only.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    labels = _table(spark, data_dir, "labels").filter(_fold(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    labelled = with_labels(docs, labels).persist()
    # thresholds need scores from a network that has not seen the document: each half is scored by the other's
    half = F.crc32(F.concat(F.lit("half"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))) % 2 == 0
    unseen = [toxicity.score_toxicity(labelled.filter(mine), toxicity.train_network(labelled.filter(~mine))) for mine in (half, ~half)]
    thresholds = toxicity.language_thresholds(unseen[0].unionByName(unseen[1]))
    network = toxicity.train_network(labelled)
    limits = {r.lang: r.threshold for r in thresholds.collect()}
    labelled.unpersist()
    limit = F.coalesce(*(F.when(F.col("lang").eqNullSafe(lang), value) for lang, value in limits.items()), F.lit(0.7))
    return toxicity.score_toxicity(docs, network).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"),
        (F.col("score") >= limit).alias("flagged"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return source_mix.describe_mix(_table(spark, data_dir, "documents"))


def judge_documents_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document from its text, its host and its section there.

    Documents without a page stand under their source and language.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = site_quality.train_classifier(with_labels(docs, labels))
    pages = url_filter.with_host_and_path(_table(spark, data_dir, "pages").select("url"))
    places = (pages.select(document_number("path"), F.struct("host", F.get(F.split("path", "/"), F.lit(1)).alias("section")).alias("place"))
                   .filter("doc_id is not null").groupBy("doc_id").agg(F.min("place").alias("place")).select("doc_id", "place.*"))
    return site_quality.judge_by_site(docs, weights, places)


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every embedding under links of a cosine of at least 0.9."""
    classes = near_vectors.near_vector_classes(_table(spark, data_dir, "embeddings"))
    return classes.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, a row for each."""
    vectors = _table(spark, data_dir, "embeddings")
    fit = whitening.fit_whitening(vectors)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(share)) for share in fit.explained))
    return (whitening.whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"), F.lit(fit.identity_error).alias("identity_error")))
