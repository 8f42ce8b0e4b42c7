import itertools
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from reelscore.session import build_session
from reelscore.sources.schemas import TABLES
from reelscore.sources.tables import Warehouse
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Share the codegen cache across sessions, and skip rendering full plans since the UI is disabled.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("reelscore-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def warehouse(spark, out_dir) -> Warehouse:
    return Warehouse(spark, out_dir)


@pytest.fixture
def make_data(spark, tmp_path_factory):
    """Return a factory that writes input tables from lists of rows. Omitted tables are written empty."""

    def write_input_tables(**tables) -> str:
        data_dir = tmp_path_factory.mktemp("data")
        for name in TABLES:
            write_table(data_dir / f"{name}.parquet", name, tables.pop(name, []))
        assert not tables, f"unknown tables: {list(tables)}"
        return str(data_dir)

    return write_input_tables


@pytest.fixture
def crash_before():
    """Return a context manager that simulates an application crash by failing a write to the given output table."""

    @contextmanager
    def simulate_crash(table_name: str, after_writes: int = 0):
        original_save = DataFrameWriter.save
        write_counter = itertools.count()

        def failing_save(writer, path, *args, **options):
            if (
                path.rsplit("/", 1)[0].endswith(f"/{table_name}")
                and next(write_counter) >= after_writes
            ):
                raise RuntimeError("simulated crash")
            original_save(writer, path, *args, **options)

        with mock.patch.object(DataFrameWriter, "save", failing_save):
            with pytest.raises(Exception, match="simulated crash"):
                yield

    return simulate_crash


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def cluster_like(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic query plans for large data."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
