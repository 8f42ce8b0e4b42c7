"""Schema discovery for schemaless collections."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscore.sources.inputs import DataDir, read_lines

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "null",
}


def profile_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Return the value and line counts for each field path and JSON type in the objects in ``json_col``.

    Spark's schema inference merges a field's types into one and provides no counts. Here each task traverses
    its documents to any depth and emits only partial counts, so the shuffle grows with the number of paths.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def iter_fields(document: dict) -> Iterator[tuple[str, str]]:
        stack = list(document.items())
        while stack:
            path, value = stack.pop()
            yield path, JSON_TYPES[type(value)]
            if isinstance(value, dict):
                stack += [(f"{path}.{key}", child) for key, child in value.items()]
            elif isinstance(value, list):
                stack += [(f"{path}[]", child) for child in value]

    def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(parse_constant=reject_constant)
        for batch in batches:
            value_counts, line_counts = Counter(), Counter()
            for line in batch.column(0).drop_null().to_pylist():
                try:
                    document = decoder.decode(line)
                except (ValueError, RecursionError):
                    continue
                fields = (
                    list(iter_fields(document)) if isinstance(document, dict) else []
                )
                value_counts.update(fields)
                line_counts.update(set(fields))
            # An escaped key may contain an unpaired surrogate, which cannot be encoded as UTF-8.
            rows = [
                (
                    path.encode(errors="replace").decode(),
                    json_type,
                    count,
                    line_counts[path, json_type],
                )
                for (path, json_type), count in value_counts.items()
            ]
            if rows:
                columns = [pa.array(column) for column in zip(*rows)]
                yield pa.record_batch(
                    columns, names=["path", "json_type", "value_count", "line_count"]
                )

    counts = df.select(json_col).mapInArrow(
        count_fields, "path string, json_type string, value_count long, line_count long"
    )
    return counts.groupBy("path", "json_type").agg(
        F.sum("value_count").alias("value_count"),
        F.sum("line_count").alias("line_count"),
    )


def infer_document_schema(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every field path in the schemaless export with its observed types and their frequencies."""
    return profile_json_fields(read_lines(spark, data_dir), "line")
