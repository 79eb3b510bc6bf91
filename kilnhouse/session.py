"""Spark session setup, shared scratch storage and concurrent Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kilnhouse.sources.folder import Folder

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Parquet codec for string-heavy data such as names and addresses, which it compresses far better than the default.
HIGH_COMPRESSION_CODEC = "zstd"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # One load compiles more classes than the default codegen cache holds, and every nightly run or batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state is never evicted, so store it on disk instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for. Resource sizing is left to the cluster."""
    builder = SparkSession.builder.appName("kilnhouse").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for compute-heavy stages with small inputs that AQE would over-coalesce."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    folder = Folder(
        spark, f"{get_scratch_root(spark)}/kilnhouse-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create()
    return folder


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that is deleted when the application exits."""
    folder = _create_scratch_folder(spark, purpose)
    folder.filesystem.deleteOnExit(folder.hadoop_path())
    return folder.path


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new shared scratch directory that is deleted when the context exits."""
    folder = _create_scratch_folder(spark, purpose)
    try:
        yield folder.path
    finally:
        folder.filesystem.delete(folder.hadoop_path(), True)


def materialize(
    rows: DataFrame, folder: str | None = None, codec: str | None = None
) -> DataFrame:
    """Write `rows` to shared storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, enables column pruning
    for each reader, and gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = f"{folder or create_session_folder(spark, 'step')}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def written(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` in a scratch directory that is deleted when the context exits."""
    with scratch_folder(rows.sparkSession, purpose) as folder:
        yield materialize(rows, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost partitions are recomputed from the lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and wait for all of them before raising any exception."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
    return [future.result() for future in futures]
