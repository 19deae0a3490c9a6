"""Row positions, capping and sampling of the corpus.

None of these gathers the corpus in one place:

* dense positions come from a range partitioning plus one count per
  partition (a list as long as the number of partitions);
* the first ``n`` documents are found through their ``doc_id`` cutoff, so
  only ids are ranked and the documents are then filtered in parallel;
* sampling decides per document from a hash of its id and the seed, so the
  same seed gives the same sample whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.workspace import ensure_checkpoint_dir


def dense_positions(df: DataFrame, key="doc_id", out: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based rank of ``key`` (unique; a column name or a
    list of them) in ascending order.

    The rows are range-partitioned and sorted on ``key`` and checkpointed,
    so partition contents are fixed; each row's position is its partition's
    offset (the sizes of all earlier partitions) plus its index within the
    partition. Only one count per partition reaches the driver.
    """
    keys = [key] if isinstance(key, str) else list(key)
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id())
                 .checkpoint(eager=True))
    sizes = ordered.groupBy("_pid").count().collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    offset_table = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    # One row per partition: a bounded table.
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ordered.join(F.broadcast(offset_table), "_pid")
                   .withColumn(out, (F.col("_offset") + within).cast("bigint"))
                   .drop("_pid", "_mid", "_offset"))


def key_cutoff(df: DataFrame, n: int, key: str = "doc_id"):
    """The ``n``-th smallest distinct key (or the largest, if fewer)."""
    if n <= 0:
        return None
    keys = df.select(key).distinct().orderBy(key).limit(n)
    return keys.agg(F.max(key)).first()[0]


def first_n(df: DataFrame, n: int, key: str = "doc_id") -> DataFrame:
    """Rows whose key is among the ``n`` smallest (ties on key all kept)."""
    cutoff = key_cutoff(df, n, key)
    if cutoff is None:
        return df.limit(0)
    return df.filter(F.col(key) <= F.lit(cutoff))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int = 42,
                     key: str = "doc_id") -> DataFrame:
    """Keep each key independently with probability ``fraction``.

    The decision is a hash of (key, seed) mapped to [0, 1), so copies of a
    record share it and the result does not depend on partitioning.
    """
    mask = (1 << 53) - 1
    u = (F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit(mask))) / float(1 << 53)
    return df.filter(u < F.lit(float(fraction)))

