"""Readers for the corpus tables: documents, quality labels, and the benchmark to exclude from training."""

from pyspark.sql import DataFrame, SparkSession

from reelscore.operators.partitioning import repartition_small_scan
from reelscore.sources.inputs import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents (``doc_id``, ``text``, ``lang``, ``source``), repartitioning small inputs for parallelism."""
    return repartition_small_scan(
        spark.read.parquet(table_path(data_dir, "documents")), "doc_id"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the ``quality`` label (0 or 1) for the labelled subset of documents."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``)."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))
