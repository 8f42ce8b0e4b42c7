"""Every job with a reference SQL statement must return the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from reelscore.jobs import all_jobs
from reelscore.sources.schemas import TABLES
from reelscore.statements import statement_files, with_dependencies
from tests.awkward import make_edge_case_tables
from tests.support import write_table

JOBS_WITH_SQL = [name for name in all_jobs() if name in statement_files()]
CASES = [
    *(("sample", name) for name in JOBS_WITH_SQL),
    *(("awkward", name) for name in all_jobs()),
    *(("empty", name) for name in all_jobs()),
]
# Run the edge-case tables with the query plans used for large data, in a time zone with a fractional-hour UTC offset.
EDGE_CASE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory) -> dict[str, str]:
    data_dirs = {"sample": str(data_root / "sf0.01")}
    for dataset, tables in {"awkward": make_edge_case_tables(), "empty": {}}.items():
        data_dir = tmp_path_factory.mktemp(dataset)
        for name in TABLES:
            write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
        data_dirs[dataset] = str(data_dir)
    return data_dirs


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since stage scheduling overhead dominates on small data."""
    sessions = {dataset: spark.newSession() for dataset in folders}
    for key, value in EDGE_CASE_SPARK_CONF.items():
        sessions["awkward"].conf.set(key, value)

    def run_job(dataset: str, name: str):
        return all_jobs()[name](sessions[dataset], folders[dataset]).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(inheritable_thread_target(spark)(run_job), *case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_ctes_are_emitted_once_in_dependency_order():
    query = with_dependencies("SELECT * FROM genre_films JOIN films USING (movie_id)")
    assert query.index("WITH films AS") < query.index("genre_films AS")
    assert query.count("films AS (") == 2
