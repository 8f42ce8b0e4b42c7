"""Readers for the input tables and for document collections in any Spark data source."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from reelscore.operators.partitioning import repartition_small_scan
from reelscore.sources.schemas import TABLES
from reelscore.sources.tables import AppendLog, Snapshot, Warehouse

# Input tables for which jobs write updated versions to the warehouse.
MAINTAINED_TABLES = (
    "movies",
    "genres",
    "search_results",
    "movie_albums",
    "soundtracks_raw",
)
# Self-describing file formats that embed their schema.
TYPED_FORMATS = ("parquet", "orc")


class InputError(ValueError):
    """An input table is missing or does not match its declared schema."""


@dataclass(frozen=True)
class Source:
    """Location, Spark data source format and read options of an input table."""

    location: str | None
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Inputs:
    """Input table locations for a job. Every job accepts this in place of a directory path.

    Tables are resolved in this order: the ``warehouse`` written by earlier jobs, the entry in ``sources``, then
    ``folder``. ``folder`` either contains ``<table>.parquet`` files or is itself the output directory of earlier jobs.
    """

    folder: str | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)
    warehouse: str | None = None

    def source(self, name: str) -> Source:
        """Return the source to read the table from when no job has written it."""
        if name not in self.sources and self.folder is None:
            raise InputError(f"{name} has no source, and there is no input folder")
        return self.sources.get(name) or Source(table_path(self.folder, name))


DataDir = str | Inputs


def as_inputs(data_dir: DataDir, **overrides) -> Inputs:
    """Convert ``data_dir`` to ``Inputs`` and apply the given field overrides."""
    return replace(
        data_dir if isinstance(data_dir, Inputs) else Inputs(data_dir), **overrides
    )


def get_maintained_table(warehouse: Warehouse, name: str) -> Snapshot | AppendLog:
    """Return the warehouse version of an input table, which may not exist yet."""
    return (warehouse.log if name == "movie_albums" else warehouse.snapshot)(
        name, schema=TABLES[name]
    )


def read_collection(
    spark: SparkSession,
    fmt: str,
    path: str | None = None,
    schema: str | None = None,
    **options: str,
) -> DataFrame:
    """Read a collection using the data source ``fmt``, inferring the schema if ``schema`` is omitted.

    To read from a document database, put its connector on the classpath, specify its format
    and pass the connection settings as ``options``.
    """
    return spark.read.load(path, format=fmt, schema=schema, **options)


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table: a Parquet file or directory named after the table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read the current version of an input table with its declared schema."""
    inputs = as_inputs(data_dir)
    if warehouse_table := _find_warehouse_table(spark, inputs, name):
        return warehouse_table.read().select(*StructType.fromDDL(TABLES[name]).names)
    source = inputs.source(name)
    return read_collection(
        spark, source.fmt, source.location, TABLES[name], **source.options
    )


def read_tables(spark: SparkSession, data_dir: DataDir, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_responses(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the service log, repartitioning if needed to parse response bodies in parallel."""
    return repartition_small_scan(
        read_table(spark, data_dir, "album_responses"), "response_id"
    )


def read_lines(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the schemaless export, repartitioning if needed to parse its lines in parallel."""
    return repartition_small_scan(
        read_table(spark, data_dir, "soundtrack_lines"), "line_no"
    )


def check_inputs(spark: SparkSession, data_dir: DataDir, names: Iterable[str]) -> None:
    """Validate the inputs, raising ``InputError`` with every missing table, missing field and type mismatch.

    Without this check, a declared field that is missing from the files would silently be read as null.
    Extra fields are allowed. Only file footers are read, so schemaless formats are only checked for existence.
    """
    inputs, errors = as_inputs(data_dir), []
    for name in names:
        if _find_warehouse_table(spark, inputs, name):
            continue
        source = inputs.source(name)
        read_schema = None if source.fmt in TYPED_FORMATS else TABLES[name]
        try:
            actual_schema = read_collection(
                spark, source.fmt, source.location, read_schema, **source.options
            ).schema
        except AnalysisException as error:
            errors.append(f"{name} cannot be read ({error.getCondition()})")
        else:
            errors.extend(
                _diff_schemas(name, StructType.fromDDL(TABLES[name]), actual_schema)
            )
    if errors:
        raise InputError("; ".join(errors))


def _find_warehouse_table(
    spark: SparkSession, inputs: Inputs, name: str
) -> Snapshot | AppendLog | None:
    folders = (
        [inputs.warehouse]
        if name in inputs.sources
        else [inputs.warehouse, inputs.folder]
    )
    tables = (
        get_maintained_table(Warehouse(spark, folder), name)
        for folder in folders
        if folder and name in MAINTAINED_TABLES
    )
    return next((table for table in tables if table.exists()), None)


def _diff_schemas(path: str, expected: DataType, actual: DataType) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            if field.name in actual.names:
                yield from _diff_schemas(
                    f"{path}.{field.name}", field.dataType, actual[field.name].dataType
                )
            else:
                yield f"{path}.{field.name} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _diff_schemas(f"{path}[]", expected.elementType, actual.elementType)
    elif expected.simpleString() != actual.simpleString():
        yield f"{path} is {actual.simpleString()}, expected {expected.simpleString()}"
