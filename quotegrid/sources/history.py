"""The date-partitioned processed history and the analytics tables.

A table that is replaced as a whole gets a new version in a folder of its own,
``_versions/<number>`` beside the dates.  An empty file marks it as finished, and
readers take the newest finished one.  A run that dies while writing so leaves
the old rows in place.  Older versions stay until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotegrid.schema import PARTITION_COLUMN, PROCESSED_COLUMNS, PROCESSED_SCHEMA
from quotegrid.sources.storage import Storage

VERSIONS = "_versions"
FINISHED = "_FINISHED"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder with a table's rows: its newest finished version, or ``path`` itself."""
    found = Storage(spark, path).find(f"{path.rstrip('/')}/{VERSIONS}/*/{FINISHED}")
    return found[-1].rsplit("/", 1)[0] if found else path


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The processed history with its fixed schema; the date comes from folders."""
    return spark.read.schema(PROCESSED_SCHEMA).parquet(current_version(spark, path)).select(*PROCESSED_COLUMNS)


def _balanced(df: DataFrame, column: str) -> DataFrame:
    # Rebalance by the partition column before a partitioned write: few
    # files per date, and adaptive execution splits a date that is much
    # larger than the rest instead of writing it from one task.
    return df.hint("rebalance", column)


def append_partitioned(df: DataFrame, path: str, column: str = PARTITION_COLUMN) -> None:
    """Append rows into ``column`` partitions; a re-run appends again."""
    _balanced(df, column).write.mode("append").partitionBy(column).parquet(current_version(df.sparkSession, path))


def overwrite_partitioned(df: DataFrame, path: str, column: str = PARTITION_COLUMN) -> None:
    """Replace the whole partitioned table, dates absent from ``df`` included.

    The rows go to a new version; ``df`` may read from the table itself.
    """
    storage, versions = Storage(df.sparkSession, path), f"{path.rstrip('/')}/{VERSIONS}"
    started = [int(found.rsplit("/", 1)[1]) for found in storage.find(f"{versions}/*")]
    version = f"{versions}/{max(started, default=0) + 1:010d}"
    _balanced(df, column).write.partitionBy(column).parquet(version)
    storage.create_empty(f"{version}/{FINISHED}")


def replace_partitions(df: DataFrame, path: str, column: str = PARTITION_COLUMN) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Right for tables whose rows for a date are always rewritten together,
    such as the current-date rankings; never for the history itself, where
    one late row would erase the rest of its date.
    """
    (
        _balanced(df, column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(current_version(df.sparkSession, path))
    )


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace an unpartitioned table."""
    df.write.mode("overwrite").parquet(path)
