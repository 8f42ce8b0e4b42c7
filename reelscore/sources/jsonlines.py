"""Read and write JSON Lines, the interchange format for document stores and other systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, from_json, inline

from reelscore.functions.documents import with_json_object
from reelscore.sources.tables import Snapshot, Warehouse

# Spark's default format truncates timestamps to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_json_lines(
    df: DataFrame, warehouse: Warehouse, name: str, keep_nulls: bool = True
) -> Snapshot:
    """Write ``df`` as UTF-8 JSON Lines, one record per line, replacing any previous export."""
    options = {
        "ignoreNullFields": str(not keep_nulls).lower(),
        "timestampFormat": TIMESTAMP_FORMAT,
        "timeZone": "UTC",
    }
    snapshot = warehouse.snapshot(name, fmt="json", options=options)
    snapshot.write(df)
    return snapshot


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Parse a directory of JSON Lines files into the columns of ``schema``, plus ``unreadable_line``.

    ``unreadable_line`` holds the raw text of any line that is not exactly one JSON object or does not match
    the schema, and is null otherwise. Blank lines are skipped. Timestamps without an offset are parsed as UTC.
    """
    lines_df = spark.read.text(path).filter("trim(value) != ''")
    options = {"columnNameOfCorruptRecord": "_corrupt", "timeZone": "UTC"}
    # Inlining a one-element array makes Spark parse all fields together, regardless of later column pruning.
    fields = inline(array(from_json("value", f"{schema}, _corrupt string", options)))
    parsed_df = with_json_object(lines_df, "value", "_object").select(
        col("value").alias("_line"), "_object", fields
    )
    corrupt_record = expr(
        "CASE WHEN _object IS NULL OR _corrupt IS NOT NULL THEN _line END"
    )
    return parsed_df.withColumn("unreadable_line", corrupt_record).drop(
        "_line", "_object", "_corrupt"
    )
