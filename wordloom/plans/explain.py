"""Why a search found what it found, and what the raters' labels reward."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.vectors import to_postings
from wordloom.operators import vocabulary as voc
from wordloom.operators.block_search import vectors_of
from wordloom.operators.search import SCORE
from wordloom.plans.models import keep_labels
from wordloom.plans.searches import corpus_blocks, search_by_document, search_by_text
from wordloom.plans.text_stats import token_docs
from wordloom.plans.vocab import vocabulary_features
from wordloom.sources.corpus import read_table

#: So many weights of query terms are sent to all tasks at most; more are joined.
BROADCAST_WEIGHTS = 1_000_000


def explain_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(request_id, rank, doc_id, cosine_similarity, term, contribution)``: the
    terms that each hit of every search request shares with the query.

    Searches run on the learned vocabulary, whose features are words. A hit's
    contributions add up to its similarity.
    """
    fv = vocabulary_features(spark, data_dir)
    blocks = corpus_blocks(fv.vectors(), "count_normalized_features")
    model = PipelineModel([voc.vocabulary_pipeline(fv.vocab), SQLTransformer(statement="SELECT *, count_normalized_features AS features FROM __THIS__")])
    requests = read_table(spark, data_dir, "search_requests")
    hits = search_by_document(requests, blocks).union(search_by_text(requests, model, blocks)).persist()
    fv.docs.unpersist()  # the blocks are packed by now
    # only documents that were found or asked about are taken apart
    involved = vectors_of(blocks, hits.select("doc_id").union(requests.filter("doc_id is not null").select("doc_id")))
    postings = involved.select("doc_id", F.inline("entries")).toDF("doc_id", "feature", "weight").persist()

    texts = model.transform(requests.filter("doc_id is null").select("request_id", F.col("query_text").alias("text")))
    asked = (requests.select("request_id", "doc_id").join(postings, "doc_id").drop("doc_id")
                     .union(to_postings(texts, "features", "request_id")).toDF("request_id", "feature", "qweight").persist())
    if asked.limit(BROADCAST_WEIGHTS + 1).count() <= BROADCAST_WEIGHTS:
        asked = F.broadcast(asked)  # terms that a hit does not share are dropped where they are
    shared = hits.join(postings, "doc_id").join(asked, ["request_id", "feature"]).withColumnRenamed("feature", "term_index")
    return fv.name_terms(shared).select("request_id", "rank", "doc_id", SCORE, "term", (F.col("weight") * F.col("qweight")).alias("contribution"))


def label_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(term, kept_documents, dropped_documents, keep_rate, chi_square)`` of
    every term of the judged documents.

    ``chi_square`` tells how far a term's presence depends on the label
    (Pearson's statistic, without a correction for small numbers).
    """
    labels = keep_labels(read_table(spark, data_dir, "doc_labels"))
    judged = token_docs(spark, data_dir).select("doc_id", F.array_distinct("filtered_words").alias("terms")).join(labels, "doc_id").persist()
    n, kept = judged.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    found = (judged.select("label", F.explode("terms").alias("term")).groupBy("term")
                   .agg(F.count_if(F.col("label") == 1).alias("kept_documents"), F.count_if(F.col("label") == 0).alias("dropped_documents")))
    a, b = F.col("kept_documents").cast("double"), F.col("dropped_documents").cast("double")
    c, d = F.lit(kept) - a, F.lit(float(n - kept)) - b
    chi_square = F.try_divide(n * F.pow(a * d - b * c, F.lit(2)), (a + b) * (c + d) * (a + c) * (b + d))
    return found.select("term", "kept_documents", "dropped_documents", (a / (a + b)).alias("keep_rate"), chi_square.alias("chi_square"))
