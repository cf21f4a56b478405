"""Tables that are published together.

A run writes its tables into folders of its own, ``<root>/<table>/release=<n>``,
and then one empty file, ``<root>/_releases/<n>``.  Readers only see releases
that have this file, so they never mix tables of two runs, and a run that dies
half-way changes nothing.  Older releases stay until someone removes them; a
query that began before a run so ends undisturbed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from quotegrid.schema import PARTITION_COLUMN
from quotegrid.sources.history import overwrite_table, replace_partitions
from quotegrid.sources.storage import Storage

FINISHED = "_releases"
_NUMBER = re.compile(r"/release=(\d+)")


class Release:
    """A set of tables in the making.  Nobody sees it before :meth:`finish`."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._storage = Storage(spark, root)
        started = [_number(path) for path in self._storage.find(f"{self._root}/*/release=*")]
        self._name = f"{max(started, default=0) + 1:010d}"

    def _folder(self, table: str) -> str:
        return f"{self._root}/{table}/release={self._name}"

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Store a table that replaces its predecessor; returns the stored rows."""
        overwrite_table(rows, self._folder(table))
        return self._spark.read.schema(rows.schema).parquet(self._folder(table))

    def write_dates(self, table: str, rows: DataFrame) -> None:
        """Store rows that replace those of their dates; other dates stay as they are."""
        replace_partitions(rows, self._folder(table))

    def finish(self) -> None:
        self._storage.create_empty(f"{self._root}/{FINISHED}/{self._name}")


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The published tables by name, all as the newest finished release left them.

    A table by date has each date's rows from the newest release that wrote the
    date.  It is left out while it has no date.  The file names that this looks
    at grow with the runs and dates, not with the rows.
    """
    root, storage = root.rstrip("/"), Storage(spark, root)
    finished = {int(path.rsplit("/", 1)[1]) for path in storage.find(f"{root}/{FINISHED}/*")}
    newest: dict[str, dict[str, str]] = {}
    for path in storage.find(f"{root}/*/release=*") + storage.find(f"{root}/*/release=*/{PARTITION_COLUMN}=*"):
        if _number(path) in finished:
            table, date = path.split("/release=")[0].rsplit("/", 1)[1], path.rpartition(f"/{PARTITION_COLUMN}=")[2]
            newest.setdefault(table, {})[date if f"/{PARTITION_COLUMN}=" in path else ""] = path
    tables = {}
    for table, folders in newest.items():
        whole = folders.pop("")
        if folders:
            rows = spark.read.option("basePath", f"{whole.split('/release=')[0]}").parquet(*folders.values())
            tables[table] = rows.drop("release")
        elif storage.find(f"{whole}/*.parquet"):
            tables[table] = spark.read.parquet(whole)
    return tables


def _number(path: str) -> int:
    return int(_NUMBER.search(path)[1])
