"""Jobs on crawl records: cleaning, timing, revisions, feed ingest and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.text import (
    crawl_time, n_chars, normalized_host, regex_words, utc_date,
)
from wordloom.operators import ids, revisions, tables
from wordloom.sources import feed
from wordloom.sources.corpus import load_corpus, read_table
from wordloom.workspace import new_run_dir


def dedupe_crawl_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean corpus table: one row per record, host normalized, crawl time parsed.

    Writes the clean table, and beside it the records whose timestamp does
    not parse, with the raw value.
    """
    records = load_corpus(spark, data_dir)
    clean = records.select("doc_id", "url", normalized_host("host").alias("host"), "text",
                           crawl_time("timestamp").alias("crawled_at"), "fetched_at",
                           F.col("timestamp").alias("_raw"))
    run = new_run_dir(spark, "dedupe_crawl_records")
    clean.write.parquet(f"{run}/all")
    written = spark.read.parquet(f"{run}/all")
    (written.filter(F.col("crawled_at").isNull())
            .select("doc_id", F.col("_raw").alias("timestamp"))
            .write.parquet(f"{run}/invalid_timestamps"))
    written.drop("_raw").write.parquet(f"{run}/clean")
    return spark.read.parquet(f"{run}/clean")


def daily_crawl_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, characters and tokens per UTC crawl day; invalid times
    form the row with a null day."""
    docs = load_corpus(spark, data_dir, ["timestamp", "text"])
    day = utc_date(crawl_time("timestamp"))
    return (docs.select(day.alias("day"), n_chars("text").alias("c"),
                        F.size(regex_words("text")).alias("t"))
                .groupBy("day")
                .agg(F.count("*").cast("bigint").alias("documents"),
                     F.sum("c").cast("bigint").alias("n_chars"),
                     F.sum("t").cast("bigint").alias("tokens")))


def crawl_arrival_lag(spark: SparkSession, data_dir: str, late_seconds: int = 86_400) -> DataFrame:
    """Per crawl day: documents, the largest arrival lag, and records later
    than ``late_seconds``. Records without a valid crawl time are left out."""
    docs = load_corpus(spark, data_dir, ["timestamp", "fetched_at"])
    crawled = crawl_time("timestamp")
    lag = F.unix_timestamp("fetched_at") - F.unix_timestamp(crawled)
    return (docs.select(utc_date(crawled).alias("day"), lag.alias("lag"))
                .filter(F.col("day").isNotNull())
                .groupBy("day")
                .agg(F.count("*").cast("bigint").alias("documents"),
                     F.max("lag").cast("bigint").alias("max_lag_seconds"),
                     F.count(F.when(F.col("lag") > late_seconds, True)).cast("bigint")
                     .alias("late_documents")))


def first_n_documents(spark: SparkSession, data_dir: str, n: int = 30_000) -> DataFrame:
    """The ``n`` documents with the smallest ids, all columns unchanged."""
    return ids.first_n(load_corpus(spark, data_dir), n)


def sample_documents(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                     seed: int = 42) -> DataFrame:
    """Each document kept independently with probability ``fraction``."""
    return ids.bernoulli_sample(load_corpus(spark, data_dir), fraction, seed)


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(doc_id, position)``: 0-based rank of each id, with no gaps."""
    return ids.dense_positions(load_corpus(spark, data_dir, []), "doc_id", "position")


def ingest_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw JSON Lines: write valid records as a corpus table and
    quarantine invalid lines with their reason."""
    raw = read_table(spark, data_dir, "crawl_feed")
    parsed = feed.parse_feed_lines(feed.first_deliveries(raw))
    run = new_run_dir(spark, "ingest_json_feed")
    parsed.write.parquet(f"{run}/parsed")
    parsed = spark.read.parquet(f"{run}/parsed")
    feed.quarantined_lines(parsed).write.parquet(f"{run}/quarantine")
    feed.valid_records(parsed).write.parquet(f"{run}/corpus")
    return spark.read.parquet(f"{run}/corpus")


def apply_revisions_upsert(spark: SparkSession, data_dir: str, buckets: int = 64) -> DataFrame:
    """Merge revisions into the corpus table in place: the table is stored
    in doc_id hash buckets and only buckets with revised documents are
    rewritten. Invalid revisions are set aside for review."""
    base = load_corpus(spark, data_dir, ["url", "text"]).withColumn(
        "updated_at", F.lit(None).cast("timestamp"))
    revs = read_table(spark, data_dir, "doc_revisions")
    run = new_run_dir(spark, "apply_revisions_upsert")
    table = f"{run}/corpus"
    tables.write_bucketed(base, table, buckets)
    revisions.invalid_revisions(revs).write.parquet(f"{run}/invalid_revisions")
    latest = revisions.latest_revisions(revs).persist()
    replacement = latest.filter(F.col("op") == "upsert").select(
        "doc_id", "url", "text", F.col("revised_at").alias("updated_at"))
    tables.replace_rows(spark, table, latest.select("doc_id"), replacement, buckets)
    return tables.read_bucketed(spark, table).select("doc_id", "url", "text", "updated_at")


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judged documents with disagreeing labels, or unknown to the corpus."""
    labels = read_table(spark, data_dir, "doc_labels").filter(F.col("label").isNotNull())
    per_doc = labels.groupBy("doc_id").agg(
        F.count("*").cast("bigint").alias("judgements"),
        F.count(F.when(F.col("label") == 1.0, True)).cast("bigint").alias("positives"),
        (F.min("label") != F.max("label")).alias("_conflict"))
    known = load_corpus(spark, data_dir, []).withColumn("_known", F.lit(True))
    joined = per_doc.join(known, "doc_id", "left")
    issue = (F.when(F.col("_known").isNull(), F.lit("unknown_document"))
              .when(F.col("_conflict"), F.lit("conflict")))
    return (joined.withColumn("issue", issue).filter(F.col("issue").isNotNull())
                  .select("doc_id", "judgements", "positives", "issue"))


def length_rule_accuracy(spark: SparkSession, data_dir: str, threshold: int = 500) -> DataFrame:
    """How well "longer than 500 characters" predicts the raters' keep label."""
    labels = read_table(spark, data_dir, "doc_labels").filter(F.col("label").isNotNull())
    docs = load_corpus(spark, data_dir, ["text"])
    judged = labels.join(docs, "doc_id")
    pred = (n_chars("text") > threshold).cast("double")
    agg = judged.agg(F.count("*").alias("n"),
                     F.sum((pred == F.col("label")).cast("long")).alias("hits"),
                     F.sum((F.col("label") == 1.0).cast("long")).alias("ones"))
    n = F.col("n")
    return agg.select(n.cast("bigint").alias("judgements"),
                      F.try_divide(F.col("hits").cast("double"), n).alias("accuracy"),
                      F.try_divide(F.greatest(F.col("ones"), n - F.col("ones")).cast("double"), n)
                      .alias("majority_rate"))
