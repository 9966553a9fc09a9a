"""Spark session configuration and helpers for materializing intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from motelake.sources import files

REQUIRED_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps do not support Parquet row group skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Duplicate JSON keys are valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # AQE splits skewed day partitions on write, and skewed keys in joins too large to broadcast.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Recommended settings that only take effect at session startup.
STARTUP_SPARK_CONF = {
    # Recording a Python call site for every column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up unreferenced checkpoints, which would otherwise accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(
    app_name: str = "motelake", master: str | None = None, **conf: str
) -> SparkSession:
    """Get or create a session configured for this library."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SPARK_CONF, **conf}
    )
    return configure_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required settings, plus defaults for tuning options that are not already set."""
    for key, value in REQUIRED_SPARK_CONF.items():
        spark.conf.set(key, value)
    cores = spark.sparkContext.defaultParallelism
    for key, value in (
        _single_machine_defaults if _is_local(spark) else _cluster_defaults
    )(cores).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus ``overrides``, without affecting concurrent jobs."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        # A reused session also lists startup-only settings that never took effect, and Spark rejects those at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def rebind_to_session(df: DataFrame, target_session: SparkSession) -> DataFrame:
    """Return ``df`` bound to another session of the same application, without triggering computation."""
    view_name = f"moving_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return target_session.table(
            f"{target_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        target_session.catalog.dropGlobalTempView(view_name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint directory so that it survives executor loss."""
    _checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared checkpoint directory and read it back.

    Use this instead of :func:`checkpoint` for iterative joins. A checkpoint keeps the plan's size estimate, which
    compounds with each iteration until planning takes longer than execution.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`written`, but delete the files on exit so that they do not accumulate in a long-running stream."""
    spark = df.sparkSession
    with files.passing_folder(spark, _checkpoint_root(spark)) as staging_dir:
        df.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(df.schema).parquet(f"{staging_dir}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently to improve core utilization, and wait for all of them.

    Returns their results in order, or raises the first failed job's exception after all jobs have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is accessible to all executors and deleted when the application exits."""
    path = f"{_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    files.create_temp_dir(spark, path)
    return path


def _checkpoint_root(spark: SparkSession) -> str:
    """The application's own folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="motelake-"))
    return sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _cluster_defaults(cores: int) -> dict[str, str]:
    return {
        # AQE coalesces small partitions, but does not split large ones in an aggregation.
        "spark.sql.shuffle.partitions": str(max(200, 3 * cores)),
        # Keep streaming window state off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def _single_machine_defaults(cores: int) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local directories on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # File creation dominates the write cost, so write even small tables on all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
