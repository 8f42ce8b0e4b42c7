"""Helpers for building small test inputs and comparing results."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelscore.sources.schemas import TABLES
from reelscore.statements import with_dependencies

START_TIME = datetime.datetime(2025, 1, 6, tzinfo=datetime.timezone.utc)


def at(**offset) -> datetime.datetime:
    """Return a timestamp offset from ``START_TIME``, e.g. ``at(minutes=5)``."""
    return START_TIME + datetime.timedelta(**offset)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(TABLES.get(schema, schema), rows))


def write_table(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLES[name], rows), path)


def read_records(data_dir, name: str) -> list[dict]:
    """Read an input table as a list of dicts without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_duckdb(data_dir, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``; it may reference the library's named SQL statements."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(with_dependencies(query)).to_arrow_table()


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable to a sorted list of tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that both results contain the same rows in any order, including duplicates, within float tolerance."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_column_function(spark, function, sql_type: str, cases) -> None:
    """Check a column function against ``(input, expected)`` pairs."""
    input_df = make_df(
        spark, f"id int, value {sql_type}", enumerate(value for value, _ in cases)
    )
    actual = (
        input_df.orderBy("id")
        .select(function(input_df["value"]))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert actual == [expected for _, expected in cases]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count rows in the Parquet files scanned after partition pruning; the vectorized reader must be disabled."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return sum(scan.execute().count() for scan in scans if "parquet" in scan.nodeName())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""

    def count_written(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_written(node.plan())
        node_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_rows + sum(
            count_written(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return count_written(df._jdf.queryExecution().executedPlan().executedPlan())


def _to_utc(value):
    return (
        value.replace(tzinfo=datetime.timezone.utc)
        if isinstance(value, datetime.datetime)
        else value
    )


def _sort_key(row: tuple):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
