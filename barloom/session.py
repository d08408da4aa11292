"""Session defaults, tuning settings and the shared folder for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

# These settings only affect performance; results are the same in any session.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if this adds a shuffle before the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Legacy INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Consecutive sequences overlap in all but one row, and the default codec compresses this redundancy poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # The JVM does not JIT-compile methods above this size, and codegen exceeds it for wide feature tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing a few hundred partition directories on the driver is faster than a job with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Each Arrow batch sent to Python is buffered off-heap several times, and allocators retain their peak memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


@dataclass(frozen=True)
class Setting:
    """An integer tuning parameter read from the Spark session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum rows per key that one task processes; 0 derives the limit from the input size.
GROUP_ROWS = Setting("spark.barloom.groupRows", 0)
# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = Setting("spark.barloom.broadcastRows", 500_000)
# Number of hash buckets per period, applied when a bar table is first written. Must be a power of two.
BUCKETS = Setting("spark.barloom.buckets", 16)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session with the recommended settings, overridden by ``conf``."""
    settings = {**STARTUP_DEFAULTS, **RUNTIME_DEFAULTS, **(conf or {})}
    builder = SparkSession.builder.appName("barloom").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@cache
def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply :data:`RUNTIME_DEFAULTS` to an externally created session without overriding explicit settings."""
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="barloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, so the result survives executor loss.

    This also gives Spark accurate size statistics for deciding whether to broadcast the result in later joins.
    """
    apply_runtime_defaults(rows.sparkSession)
    folder = new_work_folder(rows.sparkSession, "rows")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Return the result of :func:`materialize`, then the values of ``aggregates``, computed in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr(f"{sql} AS m{i}") for i, sql in enumerate(aggregates))
        )
    )
    return materialized, *(observation.get[f"m{i}"] for i in range(len(aggregates)))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a large, wide DataFrame. Cheaper than :func:`materialize`, and preserves partitions and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame repartitioned by key, so that later windows and joins on those keys avoid a shuffle.

    An adaptive plan does not pass its output partitioning and ordering to the checkpoint, so this runs with AQE
    disabled. That requires a separate session, because other threads may be using the caller's.
    """
    spark = rows.sparkSession
    get_shared_folder(spark)
    non_aqe_session = _session_without_aqe(spark, frozenset(spark.conf.getAll.items()))
    return _bind_to_session(spark, _bind_to_session(non_aqe_session, rows).checkpoint())


@lru_cache(maxsize=8)
def _session_without_aqe(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings:
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def _bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind ``rows`` to ``spark`` with a no-op cross join.

    A join inherits the session of its left side, which here is a single row with no columns.
    """
    return broadcast(spark.sql("VALUES 0").select()).crossJoin(rows)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
