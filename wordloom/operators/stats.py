"""Corpus and vocabulary statistics.

All statistics are aggregations with a partial (map-side) step, so the
shuffle carries at most one row per key per map task: a term that occurs a
billion times costs as much as a term that occurs once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import is_blank


def term_occurrences(docs: DataFrame, words: str = "filtered_words") -> DataFrame:
    """``(doc_id, position, word)``: one row per token occurrence, 0-based."""
    return docs.select("doc_id", F.posexplode(words).alias("position", "word")).select(
        "doc_id", F.col("position").cast("int"), "word")


def occurrences_and_documents(docs: DataFrame, values: str, name: str, count: str) -> DataFrame:
    """``name``, ``count`` and ``doc_freq`` of every distinct element of the array column ``values``.

    Each document lists its elements once per occurrence and once more for
    itself, so one aggregation by element gives both figures.
    """
    def entries(elements, occurrences: int, documents: int):
        return F.transform(elements, lambda element: F.struct(
            element.alias(name), F.lit(occurrences).alias("n"), F.lit(documents).alias("d")))

    listed = F.concat(entries(F.col(values), 1, 0), entries(F.array_distinct(values), 0, 1))
    return docs.select(F.inline(listed)).groupBy(name).agg(F.sum("n").alias(count), F.sum("d").alias("doc_freq"))


def term_document_frequency(docs: DataFrame, words: str = "filtered_words") -> DataFrame:
    """``(term, term_count, doc_freq)`` for every distinct term."""
    return occurrences_and_documents(docs, words, "term", "term_count")


def vocabulary_size_of(docs: DataFrame, words: str = "filtered_words",
                       min_length: int = 2) -> DataFrame:
    """One row: distinct terms with at least ``min_length`` characters.

    Each document contributes its distinct terms only, so the rows that
    reach the distinct aggregation shrink before the shuffle.
    """
    return distinct_terms(docs, words, min_length).agg(
        F.count("*").cast("bigint").alias("vocabulary_size"))


def distinct_terms(docs: DataFrame, words: str = "filtered_words", min_length: int = 0) -> DataFrame:
    """``(term)``: every distinct term of the corpus (optionally only those
    with at least ``min_length`` characters)."""
    kept = F.array_distinct(F.col(words))
    if min_length > 0:
        kept = F.filter(kept, lambda w: F.length(w) >= min_length)
    return docs.select(F.explode(kept).alias("term")).distinct()


def approx_vocabulary_size_of(docs: DataFrame, words: str = "filtered_words",
                              min_length: int = 2, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size (relative error ``rsd``).

    Each task keeps a fixed-size sketch, so memory does not grow with the
    vocabulary and no term is shuffled.
    """
    per_doc = F.filter(F.array_distinct(F.col(words)), lambda w: F.length(w) >= min_length)
    terms = docs.select(F.explode(per_doc).alias("term"))
    return terms.agg(F.approx_count_distinct("term", rsd).cast("bigint")
                     .alias("vocabulary_size_estimate"))


def top_terms(term_stats: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, term, term_count, doc_freq)`` of the k most frequent terms."""
    from wordloom.operators.search import top_k

    ranked = top_k(term_stats, k, key="term", score="term_count")
    return ranked.select("rank", "term", "term_count", "doc_freq")


def length_histogram(lengths: DataFrame, n_tokens: str = "n_tokens") -> DataFrame:
    """Documents per power-of-two bin of their token count.

    Bin 0 holds empty documents; bin b >= 1 holds counts in [2^(b-1), 2^b - 1].
    """
    n = F.col(n_tokens)
    bin_ = F.when(n == 0, F.lit(0)).otherwise(F.floor(F.log2(n)).cast("int") + 1)
    hist = (lengths.select(n.alias("n"), bin_.alias("bin"))
                   .groupBy("bin").agg(F.count("*").alias("documents"),
                                       F.sum("n").cast("bigint").alias("total_tokens")))
    lo = F.when(F.col("bin") == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, bin - 1)"))
    hi = F.when(F.col("bin") == 0, F.lit(0)).otherwise(F.expr("shiftleft(1L, bin) - 1"))
    return hist.select(F.col("bin").cast("int"), lo.cast("bigint").alias("min_tokens"),
                       hi.cast("bigint").alias("max_tokens"),
                       F.col("documents").cast("bigint"), "total_tokens")


def featureless(docs: DataFrame) -> DataFrame:
    """Documents without filtered tokens and why: ``no_text``, ``no_tokens``
    or ``stop_words_only``."""
    reason = (F.when(is_blank("text"), F.lit("no_text"))
               .when(F.size("words") == 0, F.lit("no_tokens"))
               .otherwise(F.lit("stop_words_only")))
    return (docs.filter(F.size("filtered_words") == 0)
                .select("doc_id", F.size("words").cast("int").alias("token_count"),
                        reason.alias("reason")))


def length_quantiles(lengths: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``n_chars`` and ``n_tokens`` per document.

    ``percentile_approx`` keeps a bounded sketch per task (rank error about
    ``1 / accuracy``), so no document list is ever gathered in one place.
    """
    qs = list(quantiles)
    agg = lengths.agg(F.percentile_approx("n_chars", qs, accuracy).alias("c"),
                      F.percentile_approx("n_tokens", qs, accuracy).alias("t"))
    return (agg.select(F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                                 F.col("c").alias("c"), F.col("t").alias("t"))))
               .select(F.col("col.q").cast("double").alias("q"),
                       F.col("col.c").cast("bigint").alias("chars_q"),
                       F.col("col.t").cast("bigint").alias("tokens_q")))
