"""Tables kept as numbered, immutable Parquet snapshots.

Parquet files cannot be rewritten in place, and overwriting a path that the
same job reads destroys its input.  So every write of a table goes to a new
folder ``<table>/version-<n>``; readers take the highest version whose write
committed (Spark's ``_SUCCESS`` marker).  A failed or interrupted write leaves
an uncommitted folder that readers skip, so the previous snapshot stays
readable.  One writer per table is assumed.

The folder listing goes through Hadoop's FileSystem API, so the same code
works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PREFIX = "version-"
KEY_FILE = "_key.json"


class SnapshotTable:
    """A named table made of numbered snapshot folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._written: set[int] = set()

    def file_system(self, path: str):
        """Hadoop's file system for ``path``, and the path as it takes it."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _all_versions(self) -> list[tuple[int, bool]]:
        fs, root = self.file_system(self.path)
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(PREFIX):
                try:
                    n = int(name[len(PREFIX):])
                except ValueError:
                    continue
                _, success = self.file_system(f"{self.path}/{name}/_SUCCESS")
                out.append((n, fs.exists(success)))
        return sorted(out)

    def versions(self) -> list[int]:
        """Committed versions, oldest first."""
        return [n for n, ok in self._all_versions() if ok]

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.latest() is not None

    def folder(self, version: int) -> str:
        return f"{self.path}/{PREFIX}{version:08d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The given or the latest committed snapshot."""
        if version is None:
            version = self.latest()
        if version is None:
            raise FileNotFoundError(f"table {self.path} has no committed snapshot")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.folder(version))

    def write(self, df: DataFrame, create_only: bool = False) -> int:
        """Write ``df`` as the next snapshot and return its version.

        ``create_only`` refuses to write when any snapshot already exists.
        """
        all_versions = self._all_versions()
        if create_only and any(ok for _, ok in all_versions):
            raise FileExistsError(f"table {self.path} already exists")
        version = (all_versions[-1][0] + 1) if all_versions else 1
        df.write.mode("errorifexists").option("compression", "zstd").parquet(self.folder(version))
        self._written.add(version)
        return version

    def expire(self, keep: int = 1) -> list[int]:
        """Delete committed snapshots older than the newest ``keep``; return their versions.

        Unfinished snapshots don't count among the newest.  Only snapshots
        that this object wrote are deleted; those of other runs stay.
        """
        if keep < 1:
            raise ValueError("at least one snapshot must be kept")
        expired = [version for version in self.versions()[:-keep] if version in self._written]
        for version in expired:
            fs, folder = self.file_system(self.folder(version))
            fs.delete(folder, True)
        return expired

    def declare_key(self, columns: list[str]) -> None:
        """Record that ``columns`` identify a row; merges keep them unique."""
        fs, p = self.file_system(f"{self.path}/{KEY_FILE}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps({"key": list(columns)}).encode("utf-8")))
        finally:
            out.close()

    def key(self) -> list[str] | None:
        """The declared key columns, if any."""
        fs, p = self.file_system(f"{self.path}/{KEY_FILE}")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            return json.loads(reader.readLine())["key"]
        finally:
            stream.close()
