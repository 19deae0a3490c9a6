"""Cosine-similarity search over unit TF-IDF vectors.

Cosine similarity of unit vectors is their dot product. One query is scored
inside each document's row. Many queries at once are multiplied with blocks of
documents (see ``block_search``).

Ranking is deterministic: score rounded to 6 decimals descending, then
``doc_id`` ascending. Documents that share no feature with the query score
0 and still fill a list that would otherwise be shorter than ``k``.
"""

from __future__ import annotations

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators import block_search

SCORE = "cosine_similarity"


def ranking_order(score: str = SCORE, key: str = "doc_id"):
    return [F.round(F.col(score), 6).desc(), F.col(key).asc()]


def smallest_doc_id(corpus: DataFrame):
    """The smallest ``doc_id`` (a single aggregate value), or None."""
    return corpus.agg(F.min("doc_id")).first()[0]


def doc_id_at_position(corpus: DataFrame, position: int):
    """``doc_id`` at a 0-based position in ascending order, or None.

    Only ``position + 1`` ids are ever ranked; one value is returned.
    """
    if position < 0:
        return None
    first = corpus.select("doc_id").orderBy("doc_id").limit(position + 1)
    n, last = first.agg(F.count("*"), F.max("doc_id")).first()
    return last if n > position else None


def contains_doc(corpus: DataFrame, doc_id) -> bool:
    if doc_id is None:
        return False
    return corpus.filter(F.col("doc_id") == F.lit(doc_id)).limit(1).count() > 0


def cosine_scores(docs: DataFrame, query_id, vec: str = "features") -> DataFrame:
    """``(doc_id, cosine_similarity)`` of every document, the query included.

    ``vec`` holds unit vectors. The query's vector has a fixed number of
    dimensions; each row is multiplied with it where it lies, so nothing is
    shuffled. An unknown query gives no rows.
    """
    query = docs.filter(F.col("doc_id") == F.lit(query_id)).select(vec).first()
    if query is None:
        return docs.limit(0).select("doc_id", F.lit(0.0).alias(SCORE))
    product = ElementwiseProduct(scalingVec=Vectors.dense(query[0].toArray()), inputCol=vec, outputCol="_products")
    dot = F.aggregate(F.unwrap_udt("_products")["values"], F.lit(0.0), lambda total, x: total + x)
    return product.transform(docs.select("doc_id", vec)).select("doc_id", dot.alias(SCORE))


def top_k(scores: DataFrame, k: int, exclude_id=None, key: str = "doc_id",
          score: str = SCORE) -> DataFrame:
    """The ``k`` best rows with ``rank`` 1..k (``TakeOrderedAndProject``)."""
    if k <= 0:
        return scores.limit(0).withColumn("rank", F.lit(0))
    if exclude_id is not None:
        scores = scores.filter(F.col(key) != F.lit(exclude_id))
    best = scores.orderBy(*ranking_order(score, key)).limit(k)
    # The window below sees at most k rows.
    rank = F.row_number().over(Window.orderBy(*ranking_order(score, key)))
    return best.withColumn("rank", rank.cast("int"))


def top_k_per_group(df: DataFrame, group_cols, order_cols, k, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group under ``order_cols`` with a 1-based rank.

    With the constant ``k`` Spark plans a partial per-group limit before
    the shuffle, so a huge group sends at most ``k`` rows per map task to
    the task that ranks it.
    """
    group_cols = [group_cols] if isinstance(group_cols, str) else list(group_cols)
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank_col) <= F.lit(int(k)))


def first_docs(doc_ids: DataFrame, n: int) -> DataFrame:
    """``(pos, doc_id)`` of the ``n`` smallest ids, ``pos`` 0-based."""
    best = doc_ids.select("doc_id").orderBy("doc_id").limit(n)
    return best.withColumn("pos", (F.row_number().over(Window.orderBy("doc_id")) - 1).cast("int"))


def grouped_entries(postings: DataFrame, key: str, weight: str = "weight") -> DataFrame:
    """``key`` and its ``entries`` from one row per entry."""
    entry = F.struct(F.col("feature").cast("int").alias("index"), F.col(weight).alias("value"))
    return postings.groupBy(key).agg(F.collect_list(entry).alias("entries"))


def multi_query_top_k(queries: DataFrame, query_postings: DataFrame, postings: DataFrame,
                      doc_ids: DataFrame, fill: bool = True) -> DataFrame:
    """``search_blocks`` for documents given as ``doc_ids`` and ``postings``."""
    docs = doc_ids.select("doc_id").join(grouped_entries(postings, "doc_id"), "doc_id", "left")
    return search_blocks(queries, query_postings, block_search.document_blocks(docs).persist(), fill)


def search_blocks(queries: DataFrame, query_postings: DataFrame, blocks: DataFrame, fill: bool = True) -> DataFrame:
    """Top-k documents for many queries at once.

    ``queries``: ``(qid, k, exclude_id)``, one row per query, ``k > 0``;
    ``exclude_id`` (nullable) is left out of that query's list.
    ``query_postings``: ``(qid, feature, qweight)`` unit query vectors
    (featureless queries have none). ``blocks``: the documents' unit vectors
    as ``block_search.document_blocks`` packs them. Returns ``(qid, rank,
    doc_id, cosine_similarity)``.

    Documents that score 0 fill lists that would be shorter than ``k``, the
    smallest ids first; with ``fill=False`` only positive scores are listed.
    """
    asked = queries.select("qid", "k", "exclude_id").join(grouped_entries(query_postings, "qid", "qweight"), "qid", "left")
    return search_vectors(asked, blocks, fill)


def search_vectors(queries: DataFrame, blocks: DataFrame, fill: bool = True) -> DataFrame:
    """``search_blocks`` for queries that have their own ``entries``."""
    found = block_search.best_documents(queries, blocks, positive=not fill)
    kmax = queries.agg(F.max("k")).first()[0] or 0
    ranked = top_k_per_group(found.join(queries.select("qid", "k"), "qid"), "qid", ranking_order(), int(kmax))
    return ranked.filter(F.col("rank") <= F.col("k")).select("qid", "rank", "doc_id", SCORE)


def zero_fill(queries: DataFrame, doc_ids: DataFrame, kmax: int) -> DataFrame:
    """``(qid, doc_id, 0.0)`` candidates that complete short lists.

    Each query takes positions ``0..k`` of the ``kmax + 1`` smallest ids
    (an equi-join on position, never a cross product): after leaving out
    the query itself and its positive-scoring documents, at least the
    missing number of ids remains among them.
    """
    pool = first_docs(doc_ids, kmax + 1)
    return (queries.select("qid", F.explode(F.sequence(F.lit(0), F.col("k"))).alias("pos"))
                   .join(pool, "pos")
                   .select("qid", "doc_id", F.lit(0.0).alias(SCORE)))
