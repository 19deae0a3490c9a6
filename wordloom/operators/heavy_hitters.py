"""Most frequent terms in bounded memory (Misra-Gries summaries).

A Misra-Gries summary with ``m`` counters keeps every term that occurs
more than ``M / (m + 1)`` times in a stream of ``M`` tokens. Summaries are
mergeable: add two summaries, then subtract the ``(m + 1)``-th largest
count from every counter and drop those that fall to zero or below.

Each partition counts its own tokens with pandas (vectorized, inside the
task) and reduces them to ``m`` counters; Spark merges the partition
summaries into at most ``m`` candidate terms; a second pass counts exactly
those candidates. No stage holds more than ``m`` counters per partition
beyond the partition's own token counts, and the reported counts are
exact for the candidates returned.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reduce_summary(counts: pd.Series, m: int) -> pd.Series:
    """Misra-Gries reduction of term counts to at most ``m`` counters."""
    if len(counts) <= m:
        return counts
    ordered = counts.sort_values(ascending=False)
    kept = ordered.iloc[:m] - ordered.iloc[m]
    return kept[kept > 0]


def _partition_summaries(m: int):
    """The per-partition step for ``mapInPandas``.

    Self-contained (it refers to nothing in this package), so the Python
    workers need only pandas, not this library, to run it.
    """
    def summarize(batches):
        import pandas

        def reduce(counts):
            if len(counts) <= m:
                return counts
            ordered = counts.sort_values(ascending=False)
            kept = ordered.iloc[:m] - ordered.iloc[m]
            return kept[kept > 0]

        total = pandas.Series(dtype="int64")
        for batch in batches:
            counts = batch["term"].value_counts()
            total = counts if total.empty else total.add(counts, fill_value=0).astype("int64")
            if len(total) > 4 * m:
                total = reduce(total)
        total = reduce(total)
        yield pandas.DataFrame({"term": total.index.astype(str),
                                "count": total.values.astype("int64")})
    return summarize


def candidate_terms(tokens: DataFrame, m: int) -> DataFrame:
    """``(term)``: at most ``m`` terms, including every term occurring more
    than ``M / (m + 1)`` times among ``M`` tokens."""
    partial = tokens.select("term").mapInPandas(_partition_summaries(m), "term string, count long")
    merged = partial.groupBy("term").agg(F.sum("count").alias("count"))
    # The union of partition summaries has at most partitions x m rows.
    ranked = merged.withColumn("_r", F.row_number().over(Window.orderBy(F.col("count").desc(), "term")))
    cut = ranked.filter(F.col("_r") == m + 1).select(F.col("count").alias("_cut"))
    threshold = cut.first()
    kept = ranked.filter(F.col("_r") <= m)
    if threshold is not None:
        kept = kept.filter(F.col("count") > F.lit(threshold[0]))
    return kept.select("term")


def top_terms_bounded(tokens: DataFrame, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """``(term, estimated_count)`` for up to ``k`` most frequent terms.

    With ``m = ceil(1 / epsilon)`` counters every term whose count exceeds
    the ``k``-th largest by more than ``epsilon * M`` is a candidate, and
    candidates are counted exactly.
    """
    m = max(k, int(-(-1 // epsilon)))
    candidates = candidate_terms(tokens, m)
    # At most m candidate terms: a bounded broadcast.
    counted = (tokens.join(F.broadcast(candidates), "term", "left_semi")
                     .groupBy("term").agg(F.count("*").cast("bigint").alias("estimated_count")))
    return (counted.orderBy(F.col("estimated_count").desc(), F.col("term")).limit(k)
                   .select("term", "estimated_count"))
