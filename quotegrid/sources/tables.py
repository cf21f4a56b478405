"""Dataset layout: one Parquet table per name under a data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKET_SNAPSHOTS = "market_snapshots"
PRICE_HISTORY = "price_history"
LANDING_FILES = "landing_files"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a DataFrame (scan is lazy and pruned)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's outputs, under the cluster's shared folder.

    The shared folder is the session's ``spark.checkpoint.dir``, which every
    executor can reach; each call gets its own sub-folder, so runs never
    overwrite each other.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder for job outputs: set spark.checkpoint.dir "
            "or pass explicit output paths"
        )
    return f"{base.rstrip('/')}/quotegrid/{purpose}-{uuid.uuid4().hex}"
