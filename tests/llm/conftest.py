import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents with extra columns whose names conflict with those the operators use."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, make_edge_case_rows())
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, DOCUMENTS_SCHEMA, [])


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
