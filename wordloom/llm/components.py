"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import new_run_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least(edges: DataFrame) -> DataFrame:
    """The smallest of each node ``a`` and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Larger neighbours of every node move to its smallest neighbour."""
    around = _both_ways(edges)
    return (around.filter("b > a").join(_least(around), "a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Smaller neighbours of every node, and itself, move to the smallest."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    joined = down.join(_least(down), "a")
    return (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                  .union(joined.select("a", F.col("least").alias("b")))
                  .filter("a != b").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node ``a`` has one edge to a smaller ``b``, and no ``b`` is an ``a``."""
    ends = edges.select(F.col("a").alias("node"), F.lit(True).alias("outer")).union(edges.select("b", F.lit(False)))
    outer = F.count_if("outer")
    return not ends.groupBy("node").agg(outer.alias("outer"), F.count("*").alias("n")).filter("outer > 1 or outer = 1 and n > 1").limit(1).count()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with the smallest node ``b`` that each linked node ``a`` reaches.

    ``edges`` has the columns ``a`` and ``b``. The smallest node of a
    component and nodes without an edge have no row. Each step is written to
    the job's folder, which cuts its lineage.
    """
    spark = edges.sparkSession
    stars = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while not _all_stars(stars):
        path = new_run_dir(spark, "components")
        _small_star(_large_star(stars)).write.parquet(path)
        stars = spark.read.parquet(path)
    return stars
