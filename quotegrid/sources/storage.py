"""Small file operations on the storage that Spark uses."""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Storage answers each call after a while, so many are made at once.
CALLS_AT_ONCE = 32


class Storage:
    """The file system that holds ``root``, as Spark's settings define it."""

    def __init__(self, spark: SparkSession, root: str):
        self._gateway, self._jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def find(self, pattern: str) -> list[str]:
        """Paths that match a glob pattern, in order."""
        found = self._files.globStatus(self._path(pattern))
        if not found:
            return []
        # All paths come as one text, however many there are.  A path can't hold a NUL.
        hadoop, count = self._jvm.org.apache.hadoop, len(found)
        paths = self._gateway.new_array(self._jvm.java.lang.Object, count)
        self._jvm.java.lang.System.arraycopy(hadoop.fs.FileUtil.stat2Paths(found), 0, paths, 0, count)
        return sorted(hadoop.util.StringUtils.join("\0", self._jvm.java.util.Arrays.asList(paths)).split("\0"))

    def mounted(self, path: str) -> str | None:
        """``path`` as Python opens it, if the storage is a mounted folder."""
        if self._files.getUri().getScheme() != "file":
            return None
        return self._files.makeQualified(self._path(path)).toUri().getPath()

    def create_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def create_empty(self, path: str) -> None:
        self._files.create(self._path(path), True).close()

    def move_new(self, moves: Iterable[tuple[str, str]]) -> None:
        """Rename files at once; a target that is there already stays as it is."""

        def move(pair: tuple[str, str]) -> None:
            source, target = map(self._path, pair)
            if not self._files.exists(target) and not self._files.rename(source, target) and not self._files.exists(target):
                raise OSError(f"could not move {pair[0]} to {pair[1]}")

        with ThreadPoolExecutor(CALLS_AT_ONCE) as pool:
            list(pool.map(move, moves))

    def delete_folder(self, path: str) -> None:
        self._files.delete(self._path(path), True)
