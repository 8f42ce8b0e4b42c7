"""SparkSession setup and the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings only affect performance and resource usage; job results do not depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the INT96 default, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs and micro-batches reuse more generated classes than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every expression takes longer than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "reelscore",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int | bool) -> Iterator[None]:
    """Override a session config value within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as each action ends instead of waiting for garbage collection.

    Use this for a sequence of large steps that each write their output, so that only one step's shuffle is on disk.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", True
    )


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """In local mode, cap the state store partitions of new streaming queries at the number of cores.

    Adaptive query execution cannot coalesce them later, and each one writes its own files in every micro-batch.
    """
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if is_single_machine(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return setting(spark, SHUFFLE_PARTITIONS, num_partitions)
