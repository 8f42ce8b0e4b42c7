"""Materialize intermediate results in the cluster's shared storage so that they survive executor loss."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelscore.session import is_single_machine

SHARED_DIR_SETTING = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "REELSCORE_SCRATCH_DIR"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then uses the folder in the environment variable
    ``REELSCORE_SCRATCH_DIR``, or else one in its SQL warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
            )
        shared_dir = (
            os.environ.get(LOCAL_DIR_ENV_VAR)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/reelscore/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a reliable checkpoint and return the checkpointed DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and read it back.

    This costs more than ``checkpoint``, but enables column and partition pruning, and gives the optimizer
    the actual size instead of an estimate that is inflated by every join in a loop.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
