"""Session defaults, size limits and the shared folder for intermediate data."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# These settings only affect performance and readability; results do not depend on them.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigLimit:
    """A size limit that a deployment can override through a Spark config key."""

    setting: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured limit, or the default if it is unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum rows of one series or group that a task may hold: about seven hours at 20 Hz.
MAX_GROUP_ROWS = ConfigLimit("spark.skyripple.maxGroupRows", 500_000)
# Target average number of full-rate rows per shuffle task; larger inputs get more tasks.
TASK_ROWS = ConfigLimit("spark.skyripple.taskRows", 500_000)
# Target average bytes sorted per task; wide rows reach this limit before `TASK_ROWS`.
TASK_BYTES = ConfigLimit("spark.skyripple.taskBytes", 64 * 2**20)
# Maximum row count for broadcasting a narrow lookup table.
MAX_BROADCAST_ROWS = ConfigLimit("spark.skyripple.maxBroadcastRows", 1_000_000)
# Chunk size for reading and decoding raw recordings.
CHUNK_BYTES = ConfigLimit("spark.skyripple.pieceBytes", 8 * 2**20)
# Number of entries after which a folder listing defers its remaining subfolders to other tasks.
LISTING_ENTRIES = ConfigLimit("spark.skyripple.listingEntries", 2_000)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by `settings`."""
    builder = SparkSession.builder.appName("skyripple")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def with_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark setting. A streaming query keeps the values it started with."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _create_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="skyripple-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session without that setting falls back to a temporary folder, which it
    removes when the program ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _create_temp_folder())
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary work folder and delete it when the context exits."""
    folder = new_work_folder(spark, prefix)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def get_num_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions, with a minimum of one per core."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive-to-process rows, such as file paths to read, by `keys`.

    The explicit partition count stops adaptive execution from coalescing them into too few tasks.
    """
    return df.repartition(get_num_partitions(df.sparkSession), *keys)


def repartition_by_size(
    df: DataFrame, n_rows: int, *keys: str, row_bytes: int = 0
) -> DataFrame:
    """Repartition about `n_rows` rows by `keys`, keeping the per-task sort size bounded.

    The partition count is the smallest multiple of the core count that keeps the average task
    within `TASK_ROWS` and, given a sort size of `row_bytes` per row, within `TASK_BYTES`.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n_tasks = max(
        n_rows / TASK_ROWS.get(spark), n_rows * row_bytes / TASK_BYTES.get(spark), 1
    )
    return df.repartition(cores * math.ceil(n_tasks / cores), *keys)
