"""Where jobs write their tables, models and reports.

Jobs write under one shared root folder, taken from the session:

1. ``spark.wordloom.output.dir`` when set;
2. else a ``wordloom`` folder under the cluster's ``spark.checkpoint.dir``;
3. else, only when Spark runs in local mode, a fresh temporary folder
   (which then also becomes the checkpoint folder).

On a cluster without either setting the job stops with an error instead of
writing to a machine-local folder that other executors cannot see. Every
run writes into a new sub-folder, so nothing existing is overwritten.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.wordloom.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if one is configured."""
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return configured or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    ckpt = checkpoint_dir(spark)
    if ckpt:
        root = ckpt.rstrip("/") + "/wordloom"
    elif _is_local(spark):
        root = tempfile.mkdtemp(prefix="wordloom-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "_checkpoints"))
    else:
        raise RuntimeError(
            f"set {OUTPUT_DIR_KEY} or spark.checkpoint.dir to a folder shared by the cluster")
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder for ``DataFrame.checkpoint``; set only when unset."""
    ckpt = checkpoint_dir(spark)
    if ckpt:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(ckpt)
        return ckpt
    output_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(output_root(spark) + "/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"
