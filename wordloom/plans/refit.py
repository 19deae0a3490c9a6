"""Refitting the featurizer on a changed corpus without featurizing all of it again."""

from __future__ import annotations

from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.vectors import to_postings
from wordloom.operators import features as feat
from wordloom.operators import revisions, tables
from wordloom.sources.corpus import load_corpus, read_table
from wordloom.workspace import new_run_dir


def bucket_frequencies(counts: DataFrame) -> DataFrame:
    """``(feature, doc_freq)``: documents that have each hash bucket."""
    return to_postings(counts, "tf_features", "doc_id").groupBy("feature").agg(F.count("*").alias("doc_freq"))


def refit_after_revisions(spark: SparkSession, data_dir: str, num_features: int = feat.NUM_FEATURES) -> DataFrame:
    """Unit TF-IDF postings of the revised corpus under a model refitted on it.

    The first fit leaves every document's term counts and the document
    frequencies. Only new and revised texts are tokenized: their counts, and
    those they replace, change the frequencies; then all stored counts are
    weighted anew. Saves the refitted IDF weights and the postings.
    """
    run = new_run_dir(spark, "refit_after_revisions")
    stored = f"{run}/counts"
    tables.write_bucketed(feat.count_only(load_corpus(spark, data_dir, ["text"]), num_features).select("doc_id", "tf_features"), stored)
    bucket_frequencies(tables.read_bucketed(spark, stored)).write.parquet(f"{run}/first_frequencies")

    latest = revisions.latest_revisions(read_table(spark, data_dir, "doc_revisions")).select("doc_id", "op", "text").persist()
    feat.count_only(latest.filter("op = 'upsert'"), num_features).select("doc_id", "tf_features").write.parquet(f"{run}/new_counts")
    tables.read_bucketed(spark, stored).join(latest, "doc_id", "left_semi").select("doc_id", "tf_features").write.parquet(f"{run}/old_counts")
    new, old = (spark.read.parquet(f"{run}/{name}_counts") for name in ("new", "old"))
    changes = bucket_frequencies(new).union(bucket_frequencies(old).withColumn("doc_freq", -F.col("doc_freq")))
    tables.replace_rows(spark, stored, latest.select("doc_id"), new)
    latest.unpersist()

    counts = tables.read_bucketed(spark, stored)
    n_docs = counts.count()
    (spark.read.parquet(f"{run}/first_frequencies").union(changes).groupBy("feature").agg(F.sum("doc_freq").alias("doc_freq"))
          .filter("doc_freq > 0").withColumn("idf", F.log((F.lit(n_docs) + 1.0) / (F.col("doc_freq") + 1.0)))
          .coalesce(1).write.parquet(f"{run}/idf_weights"))
    # at most num_features weights reach the driver
    weights = {row.feature: row.idf for row in spark.read.parquet(f"{run}/idf_weights").collect()}
    weighted = ElementwiseProduct(scalingVec=Vectors.dense([weights.get(k, 0.0) for k in range(num_features)]),
                                  inputCol="tf_features", outputCol="raw_features").transform(counts)
    unit = Normalizer(inputCol="raw_features", outputCol="features", p=2.0).transform(weighted)
    to_postings(unit, "features", "doc_id").write.parquet(f"{run}/postings")
    return spark.read.parquet(f"{run}/postings")
