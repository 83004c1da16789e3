"""Session construction and shared-folder helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job of the warehouse relies on: adaptive execution re-plans
# joins and coalesces small shuffles at run time, skew-join handling splits hot
# keys (one buyer, one newsletter or one form can hold a large share of rows),
# and UTC keeps date keys independent of where the job runs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "patronlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can reach;
    jobs write their intermediate tables and stream checkpoints below it. When
    a local session lacks the setting, a fresh folder is made and recorded in
    the session so later calls agree; a cluster without it is an error.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        current = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set("spark.checkpoint.dir", current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, 'warehouse', 'xref')``."""
    return "/".join([shared_dir(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder (one per call)."""
    return work_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}") if parts \
        else work_path(spark, uuid.uuid4().hex[:12])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps start from these files, so a lost executor costs only its own
    running tasks, and nothing upstream is computed twice.
    """
    path = fresh_path(df.sparkSession, "tables", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def each_at_once(write: Callable[[str, DataFrame], DataFrame], tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Call ``write`` with every name and table at the same time and return its results in order.

    For tables that do not need each other: while one is planned or waits for
    its last tasks, the others use the free cores. A failed one fails the call.
    """
    with ThreadPoolExecutor(len(tables)) as pool:
        running = [pool.submit(inheritable_thread_target(df.sparkSession)(write), name, df) for name, df in tables.items()]
    return [r.result() for r in running]


def all_written(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """:func:`written` for several tables, by name, that do not need each other."""
    return each_at_once(lambda name, df: written(df, name), tables)
