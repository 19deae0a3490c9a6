"""How fast a fitted vocabulary ages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.text import crawl_time, utc_date
from wordloom.operators.search import top_k_per_group
from wordloom.operators.vocabulary import VOCAB_SIZE
from wordloom.plans.text_stats import token_docs
from wordloom.workspace import new_run_dir


def daily_terms(docs: DataFrame) -> DataFrame:
    """``(day, term, n, d)``: occurrences and documents of each term on each
    day. The row of the null term has the number of the day's documents."""
    def entries(terms, occurrences: int, documents: int):
        return F.transform(terms, lambda term: F.struct(term.alias("term"), F.lit(occurrences).alias("n"), F.lit(documents).alias("d")))

    itself = F.array(F.lit(None).cast("string"))
    listed = F.concat(entries(F.col("filtered_words"), 1, 0), entries(F.array_distinct("filtered_words"), 0, 1), entries(itself, 0, 1))
    return docs.select("day", F.inline(listed)).groupBy("day", "term").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))


def vocabulary_drift_by_day(spark: SparkSession, data_dir: str, vocab_size: int = VOCAB_SIZE, min_df: int = 2,
                            max_df: float = 0.95) -> DataFrame:
    """Per crawl day, how many of its tokens a vocabulary fitted on all earlier days lacks.

    Texts are read once. A term's counts so far only change on days on which
    it occurs, and hold until the next one; each day's vocabulary is picked
    from the counts that hold on it.
    """
    run = new_run_dir(spark, "vocabulary_drift_by_day")
    docs = token_docs(spark, data_dir, ["timestamp"]).select(utc_date(crawl_time("timestamp")).alias("day"), "filtered_words")
    daily_terms(docs.filter("day is not null")).write.parquet(f"{run}/daily_terms")
    daily = spark.read.parquet(f"{run}/daily_terms")
    per_day = daily.groupBy("day").agg(F.sum(F.when(F.col("term").isNull(), F.col("d"))).alias("documents"), F.sum("n").alias("tokens"))

    # one row per crawl day reaches the driver
    days, earlier = [], 0
    for row in per_day.orderBy("day").collect():
        days.append((row.day, earlier))
        earlier += row.documents
    schema = "day date, documents bigint, tokens bigint, vocabulary_size bigint, unknown_tokens bigint, unknown_share double"
    if not days:
        return spark.createDataFrame([], schema)
    fits = F.array(*(F.struct(F.lit(day).alias("day"), F.lit(n).cast("long").alias("n")) for day, n in days))

    of_term = Window.partitionBy("term").orderBy("day")
    so_far = of_term.rowsBetween(Window.unboundedPreceding, 0)
    states = (daily.filter("term is not null")
                   .select("term", "day", F.sum("n").over(so_far).alias("term_count"), F.sum("d").over(so_far).alias("doc_freq"),
                           F.lead("day").over(of_term).alias("until")))
    holds = F.filter(fits, lambda fit: (fit["day"] > F.col("day")) & (F.col("until").isNull() | (fit["day"] <= F.col("until")))
                     & (F.col("doc_freq") <= max_df * fit["n"]))
    known = top_k_per_group(states.filter(F.col("doc_freq") >= min_df).select("term", "term_count", F.explode(holds).alias("fit"))
                                  .select(F.col("fit.day").alias("day"), "term", "term_count"),
                            "day", [F.desc("term_count"), F.asc("term")], vocab_size)
    used = (known.join(daily.select("day", "term", "n"), ["day", "term"], "left").groupBy("day")
                 .agg(F.count("*").alias("vocabulary_size"), F.coalesce(F.sum("n"), F.lit(0)).alias("known_tokens")))
    unknown = F.col("tokens") - F.coalesce("known_tokens", F.lit(0))
    return per_day.join(used, "day", "left").select(
        "day", "documents", "tokens", F.coalesce("vocabulary_size", F.lit(0)).alias("vocabulary_size"), unknown.alias("unknown_tokens"),
        F.try_divide(unknown.cast("double"), F.col("tokens")).alias("unknown_share"))
