"""Spark session setup, the shared checkpoint directory, and helpers for materializing intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from metricboard.errors import SettingError
from metricboard.sources.files import Directory, get_input_bytes

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Target input file bytes per shuffle partition. A task's keys take roughly 20x this much in memory.
BYTES_PER_PART = 8 << 20

# Defaults that the jobs are tuned for. Values already set on the session take precedence.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # A single segment or member can account for a third of all activities. Split skewed join
    # partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Many stages fan a small input out into periods or table partitions, so preserve their parallelism.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Deduplication state grows with a stream, so keep it off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Settings for sessions created by this library.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A sync plans many short stages. These settings reduce the per-stage startup overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")
_checkpoint_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under spark-submit."""
    builder = SparkSession.builder.appName("metricboard").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default settings to an existing session without overriding values that are already set."""
    sc = spark.sparkContext
    defaults = dict(SESSION_DEFAULTS)
    # Spark would otherwise launch one listing task per directory, and a table can have one partition per project.
    defaults["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = str(
        max(4 * sc.defaultParallelism, 64)
    )
    if sc.master.startswith("local"):
        # Streaming keeps one state store per partition and never coalesces them; 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(max(sc.defaultParallelism, 8))
        # Distributed partition discovery has no benefit on a single machine.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "10000"
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Let Spark clean up unreferenced checkpoints. This must be set on the SparkContext.
    sc._conf.setIfMissing("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    return spark


def size_session_for_input(spark: SparkSession, file_bytes: int) -> SparkSession:
    """Return ``spark``, or a clone of it, with enough shuffle partitions for ``file_bytes`` of input.

    With a fixed partition count, the number of rows each join or ranking task sorts grows with the input. Unlike
    an explicit repartition, raising the setting still lets Spark broadcast small tables and split skewed keys.
    """
    target_partitions = file_bytes // BYTES_PER_PART
    current_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A high partition count alone is not enough: AQE coalesces down to about one partition per core.
    if target_partitions <= min(
        current_partitions, max(spark.sparkContext.defaultParallelism, 8)
    ):
        return spark
    # Clone the session, because newSession() would drop any configuration set at runtime.
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        "spark.sql.shuffle.partitions", max(target_partitions, current_partitions)
    )
    # By default AQE would coalesce the partitions again, up to 64 MB each.
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    cloned_session.conf.set(
        advisory_size_key, spark.conf.get(advisory_size_key, None) or 2 * BYTES_PER_PART
    )
    return cloned_session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A session on one machine gets a temporary folder if it names none. A cluster must name one.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise SettingError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="metricboard-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def with_known_size(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint directory to give the planner accurate size statistics.

    Spark cannot estimate the output size of a join on a large table. With the actual size, it broadcasts the
    result if it is below the threshold and shuffles it otherwise. Pass ``reader`` to read it in another session.
    """
    spark = reader or rows.sparkSession
    path = Directory(spark, get_checkpoint_dir(spark)).session_subfolder("sized-")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame | None:
    """Return the union of ``dfs``, or None if there are none.

    Multiple inputs are appended to one staging table so that the query plan does not grow with their number.
    """
    dfs = iter(dfs)
    first, second = next(dfs, None), next(dfs, None)
    if second is None:
        return first
    spark = first.sparkSession
    path = Directory(spark, get_checkpoint_dir(spark)).session_subfolder("stacked-")
    for df in chain([first, second], dfs):
        df.write.mode("append").parquet(path)
    return spark.read.schema(first.schema).parquet(path)


def hint_no_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting ``rows``. Spark's size estimates ignore rows added by explode."""
    return rows.hint("merge")


def hint_hash_join(rows: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``rows`` as the build side, unless it is small enough to broadcast.

    The default sort-merge join sorts both sides, so one task buffers all rows of a skewed key. The build side
    cannot spill, so ``rows`` must have few rows per key and be joined in a session from ``size_session_for_input``.
    """
    can_broadcast = (
        get_input_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
    return rows if can_broadcast else rows.hint("shuffle_hash")


def repartition_by_input_size(rows: DataFrame, together: Iterable[str]) -> DataFrame:
    """Repartition ``rows`` for an aggregation, scaling the partition count with the input file size.

    ``together`` lists the partitioning columns, which must have high cardinality. AQE coalesces shuffle
    partitions but never splits one that an aggregation depends on, so the count is left to AQE only when
    the input is small or has no files to measure.
    """
    spark = rows.sparkSession
    num_partitions = get_input_bytes(rows) // BYTES_PER_PART
    if num_partitions > min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    ):
        return rows.repartition(num_partitions, *together)
    return rows.hint("rebalance", *together)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[_Item], _Result],
    items: Iterable[_Item],
    *,
    at_once: int = 6,
) -> list[_Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
