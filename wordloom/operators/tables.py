"""Tables keyed by ``doc_id`` that can be updated in place.

A table is written partitioned by ``bucket = pmod(xxhash64(doc_id), n)``.
Updating it rewrites only the buckets holding changed documents (dynamic
partition overwrite), so applying a batch of revisions costs the touched
buckets, not the whole corpus. The replacement rows are checkpointed before
the overwrite, because they are computed from the very files being
replaced. Only use ``replace_rows`` on tables the same job wrote with
``write_bucketed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.workspace import ensure_checkpoint_dir

BUCKET = "bucket"


def bucket_of(key: str = "doc_id", buckets: int = 64):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, buckets: int = 64, key: str = "doc_id") -> None:
    """Write ``df`` partitioned by the hash bucket of ``key``."""
    (df.withColumn(BUCKET, bucket_of(key, buckets))
       .repartition(BUCKET)
       .sortWithinPartitions(key)
       .write.partitionBy(BUCKET).parquet(path))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def replace_rows(spark: SparkSession, path: str, changed_keys: DataFrame, replacement: DataFrame,
                 buckets: int = 64, key: str = "doc_id") -> None:
    """Remove every row whose key is in ``changed_keys`` and add
    ``replacement`` (rows for those keys), rewriting only touched buckets."""
    ensure_checkpoint_dir(spark)
    touched = changed_keys.select(bucket_of(key, buckets).alias(BUCKET)).distinct()
    current = read_bucketed(spark, path).join(F.broadcast(touched), BUCKET, "left_semi")
    kept = current.join(changed_keys.select(key).distinct(), key, "left_anti")
    fresh = replacement.withColumn(BUCKET, bucket_of(key, buckets)).select(*kept.columns)
    rows = kept.unionByName(fresh).checkpoint()
    (rows.repartition(BUCKET).sortWithinPartitions(key)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(path))
    emptied = touched.join(rows.select(BUCKET).distinct(), BUCKET, "left_anti").collect()
    for row in emptied:
        _drop_partition(spark, f"{path.rstrip('/')}/{BUCKET}={row[BUCKET]}")


def _drop_partition(spark: SparkSession, folder: str) -> None:
    """Remove a bucket folder whose last rows were deleted; dynamic
    overwrite only replaces buckets that still have rows."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)
