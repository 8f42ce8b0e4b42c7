"""Size estimates, and repartitioning for steps whose cost Spark cannot infer from their input size."""

from pyspark.sql import DataFrame

from reelscore.session import SHUFFLE_PARTITIONS

ROW_GROUP_BYTES = 128 * 1024 * 1024
# Below this input size, processing in a single task is faster than shuffling.
MIN_SHUFFLE_BYTES = 2 * 1024 * 1024


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` at full parallelism before a step that multiplies rows.

    Adaptive query execution sizes partitions by their input and would otherwise coalesce them for such a step.
    """
    return df.repartition(shuffle_partitions(df), *keys)


def repartition_small_scan(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition a scan smaller than a Parquet row group, which a single task reads, before expensive parsing.

    Larger inputs already have multiple splits and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        MIN_SHUFFLE_BYTES < _estimated_bytes(df) < ROW_GROUP_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores, row_id)
    return df


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
