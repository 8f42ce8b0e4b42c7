"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    crc32,
    from_json,
    lit,
    regexp_count,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelscore.functions.columns import ColumnLike, as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: ColumnLike) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def to_utf8(text: ColumnLike) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def word_count(text: ColumnLike) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("bigint")


def assign_fold(key: ColumnLike, num_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the key's string form modulo ``num_folds``, which is reproducible in any tool."""
    return crc32(as_column(key).cast("string")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside array functions, Spark would recompute it on each use."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: object, schema: str) -> Column:
    """Encode nested lists and dicts as a single literal, regardless of their size."""
    return from_json(lit(json.dumps(value)), schema)


def map_texts(
    func: Callable[[Iterator[bytes]], Iterable], text: ColumnLike, result_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It must produce one result per UTF-8 text. Nulls are passed as empty bytes."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(value.as_py() for value in texts)), arrow_type)

    return arrow_udf(process_batch, spark_type)(to_utf8(text))
