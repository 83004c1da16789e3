"""Sinks: full-replace tables, versioned snapshots, appends, partitioned and CSV exports.

Paths may be on any Hadoop-compatible file system; file-system calls go
through the JVM's Hadoop client so they work the same on a laptop and on a
cluster's shared storage.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlake.session import fresh_path, written


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file (fails if it already exists)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files directly inside ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile())


def sink_partitioned(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str]) -> None:
    """Partitioned table whose rows are clustered (sorted) inside each partition.

    Rows are dealt into ranges of partition and clustering columns: a small
    partition is written by one task, a large one by several, and readers of
    one delivery or customer skip most files and row groups.
    """
    (df.repartitionByRange(*partition_by, *cluster_by).sortWithinPartitions(*partition_by, *cluster_by)
     .write.mode("errorifexists").partitionBy(*partition_by).parquet(path))


def sink_csv_export(df: DataFrame, path: str) -> None:
    """One CSV file with a header row.

    The rows are made by all tasks; only the writing of the one file is a single task's work.
    """
    df.repartition(1).write.mode("errorifexists").option("header", "true").csv(path)


# ---------------------------------------------------------- versioned tables
class SnapshotTable:
    """A table replaced by writing a new version and committing it.

    Versions live in ``<root>/v-<time>-<id>``; a version becomes live when its
    marker is written to ``<root>/_commits``, after all its data files. A
    writer that stops before committing leaves the previous version live, so a
    re-run starts from the same state, and the path being read is never the
    path being written. Nothing is deleted; old versions can be expired by
    the table's owner.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> str | None:
        commits = list_files(self.spark, f"{self.root}/_commits")
        return commits[-1] if commits else None

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.root}/{version}")

    def publish(self, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.root}/{version}")
        write_text(self.spark, f"{self.root}/_commits/{version}", version)
        return self.spark.read.parquet(f"{self.root}/{version}")


class KeyedTable:
    """A table dealt into folders by a hash of its keys, for batches that change few rows.

    An upsert reads and replaces only the folders that the batch's keys fall
    into; the files of all others stay as they are. What is to replace them is
    written to the shared folder and noted in ``<root>-log`` first, so the table
    is never read while it is written, and an upsert that was stopped halfway is
    finished before the next one. Results of earlier reads end with an upsert.
    """

    FOLDER = "key_bucket"

    def __init__(self, spark: SparkSession, root: str, keys: list[str], folders: int = 64):
        self.spark, self.root, self.keys, self.folders = spark, root.rstrip("/"), keys, folders

    def _notes(self) -> list[str]:
        return list_files(self.spark, f"{self.root}-log")

    def _replace(self, note: str) -> None:
        merged = self.spark.read.parquet(read_text(self.spark, f"{self.root}-log/{note}"))
        (merged.hint("rebalance", self.FOLDER).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(self.FOLDER).parquet(self.root))
        write_text(self.spark, f"{self.root}-log/{note}-done", note)

    def _read(self) -> DataFrame | None:
        notes = self._notes()
        if notes and not notes[-1].endswith("-done"):
            self._replace(notes[-1])
        return self.spark.read.parquet(self.root) if notes else None

    def read(self) -> DataFrame | None:
        rows = self._read()
        return None if rows is None else rows.drop(self.FOLDER)

    def upsert(self, batch: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
        """Merge ``batch`` into the table and return it.

        ``merge`` gets the current rows of the batch's folders, or None without a table, and the batch; it keeps every key.
        """
        folder = F.pmod(F.hash(*self.keys), F.lit(self.folders))
        batch, current = written(batch, "batch"), self._read()
        if batch.isEmpty():
            return merge(None, batch) if current is None else current.drop(self.FOLDER)
        if current is not None:
            # At most one number per folder.
            touched = [r[0] for r in batch.select(folder).distinct().collect()]
            current = current.where(F.col(self.FOLDER).isin(touched)).drop(self.FOLDER)
        path = fresh_path(self.spark, "tables", "merged")
        merge(current, batch).withColumn(self.FOLDER, folder).write.parquet(path)
        note = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        write_text(self.spark, f"{self.root}-log/{note}", path)
        self._replace(note)
        return self.read()


class ChangeTable:
    """A table kept as the changes that each batch brings.

    A batch writes only its own rows, however large the table is. Reading puts
    the changes together by ``merge``, a function from all rows and the number
    of their batch (``_batch``) to the current rows. Every ``compact_after``
    batches the current rows are written once, and reading starts from them. A
    repeated batch adds the same rows again, which ``merge`` must not mind.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], compact_after: int = 50):
        self.spark, self.root, self.merge, self.compact_after = spark, root.rstrip("/"), merge, compact_after

    def _live(self) -> list[str]:
        parts = list_files(self.spark, f"{self.root}/_commits")
        whole = [i for i, part in enumerate(parts) if part.split("-")[1] == "whole"]
        return parts[whole[-1]:] if whole else parts

    def _write(self, rows: DataFrame, batch: int, kind: str) -> None:
        part = f"{batch:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows.withColumn("_batch", F.lit(batch).cast("bigint")).write.mode("errorifexists").parquet(f"{self.root}/{part}")
        write_text(self.spark, f"{self.root}/_commits/{part}", part)

    def read(self) -> DataFrame | None:
        parts = self._live()
        if not parts:
            return None
        return self.merge(self.spark.read.parquet(*[f"{self.root}/{part}" for part in parts])).drop("_batch")

    def add(self, rows: DataFrame, batch: int) -> None:
        self._write(rows, batch, "part")
        if len(self._live()) > self.compact_after:
            self._write(self.read(), batch, "whole")
