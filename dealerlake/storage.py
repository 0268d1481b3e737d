"""Where jobs keep their tables: versioned Parquet directories on a shared filesystem.

A table lives at ``<root>/<name>/v=<n>``. A job never overwrites the version it
reads; it writes ``v=<n+1>`` and readers take the highest version whose write
committed (Spark's ``_SUCCESS`` marker). The root comes from the session's
``spark.checkpoint.dir`` (the cluster's shared folder), so every executor and a
restarted driver see the same files.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting it)."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def input_signature(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the given inputs' paths, sizes and modification times."""
    parts = []
    for p in sorted(paths):
        fs, jpath = _fs(spark, p)
        if fs.exists(jpath):
            summary = fs.getContentSummary(jpath)
            status = fs.getFileStatus(jpath)
            parts.append(f"{p}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}")
        else:
            parts.append(f"{p}|missing")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


class TableStore:
    """Versioned Parquet tables under one root.

    With ``upto``, later versions are left out when reading, so that all tables are seen as one job left them.
    """

    def __init__(self, spark: SparkSession, root: str, upto: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.upto = upto

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version}"

    def versions(self, name: str) -> list[int]:
        found = []
        for d in list_dirs(self.spark, f"{self.root}/{name}"):
            m = _VERSION.match(d)
            if m and exists(self.spark, f"{self.root}/{name}/{d}/_SUCCESS"):
                found.append(int(m.group(1)))
        if self.upto is not None:
            found = [v for v in found if v <= self.upto]
        return sorted(found)

    def latest_version(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def has(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Latest committed version; an empty frame of ``schema`` when there is none."""
        v = self.latest_version(name)
        if v is None:
            if schema is None:
                raise KeyError(f"table {name!r} has no committed version under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path(name, v))

    def write(self, name: str, df: DataFrame, version: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version and return it read back (which also cuts lineage)."""
        if version is None:
            latest = self.latest_version(name)
            version = 0 if latest is None else latest + 1
        path = self.path(name, version)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def next_version(self, names: list[str]) -> int:
        """One version number above every listed table's, for a job writing several."""
        latest = [self.latest_version(n) for n in names]
        known = [v for v in latest if v is not None]
        return (max(known) + 1) if known else 0
