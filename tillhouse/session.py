"""Spark session configuration and helpers for materializing intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# These settings only affect performance and housekeeping; job results do not depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so each can use cores left idle by another's straggler tasks.

    Steps inherit the caller's job group and context variables. Waits for all steps to finish, then returns
    their results in order or raises the exception from the first failed step in that order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tillhouse-{uuid.uuid4().hex}"


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable Spark checkpoint in the shared directory, so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def saved(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, enabling accurate size statistics and column pruning.

    Iterative jobs need this instead of :func:`checkpoint_to_parquet`. A Spark checkpoint retains its plan's size
    estimate, which every join multiplies, so after several iterations big-integer arithmetic dominates planning.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession), partition_by)


class IterativeCheckpoint:
    """A Parquet checkpoint that is replaced on each iteration, so disk usage does not grow with the iteration count."""

    def __init__(self) -> None:
        self._path: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize like :func:`saved`, then delete the previous checkpoint, which only ``rows`` may depend on."""
        spark = rows.sparkSession
        previous_path = self._path
        path = new_scratch_path(rows.sparkSession)
        rows, self._path = _write_and_reload(rows, path), path
        if previous_path:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(previous_path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )
        return rows


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
