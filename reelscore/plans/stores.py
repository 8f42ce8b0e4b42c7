"""Access to the tables maintained by ingestion, mainly the hit log and the document store.

Input tables are read-only and provide a warehouse's initial state. Jobs that share a warehouse
see each other's writes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.plans.relations import flatten_documents
from reelscore.sources.inputs import (
    DataDir,
    as_inputs,
    get_maintained_table,
    read_table,
)
from reelscore.sources.tables import AppendLog, Snapshot, Warehouse

_REWRITE_TAG_PREFIX = "full_up_to_"


def read_current_table(warehouse: Warehouse, data_dir: DataDir, name: str) -> DataFrame:
    """Read a table from the warehouse, falling back to the input table if it is not there."""
    return read_table(
        warehouse.spark, as_inputs(data_dir, warehouse=warehouse.folder), name
    )


def read_current_tables(
    warehouse: Warehouse, data_dir: DataDir, *names: str
) -> list[DataFrame]:
    """Read each named table with ``read_current_table``."""
    return [read_current_table(warehouse, data_dir, name) for name in names]


def get_hit_log(warehouse: Warehouse) -> AppendLog:
    """Return the warehouse's hit log, which may not exist yet."""
    return get_maintained_table(warehouse, "movie_albums")


def get_or_create_hit_log(warehouse: Warehouse, data_dir: DataDir) -> AppendLog:
    """Return the warehouse's hit log, initializing it from the input log if it does not exist."""
    log = get_hit_log(warehouse)
    if not log.exists():
        log.append(read_table(warehouse.spark, data_dir, "movie_albums"))
    return log


def read_current_hits(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Read all hits logged so far."""
    return read_current_table(warehouse, data_dir, "movie_albums")


def last_seq(log: AppendLog) -> int:
    """Return the ``seq`` high-water mark. It grows across batches, so only the latest non-empty one is needed."""
    for commit in reversed(log.live_commits()):
        if commit.tag.startswith(_REWRITE_TAG_PREFIX):
            return int(commit.tag.removeprefix(_REWRITE_TAG_PREFIX))
        if (max_seq := _get_max_seq(log.read(commit))) is not None:
            return max_seq
    return 0


def rewrite_hit_log(
    warehouse: Warehouse, data_dir: DataDir, retained_hits: DataFrame
) -> DataFrame:
    """Overwrite the log with a subset of its rows. Sequence numbers of deleted rows are never reused."""
    log = get_hit_log(warehouse)
    max_seq = (
        last_seq(log)
        if log.exists()
        else _get_max_seq(read_current_hits(warehouse, data_dir)) or 0
    )
    # Commit 0 is reserved for the input log, even if it was never copied to the warehouse.
    return log.append(
        retained_hits, max(log.next_number(), 1), f"{_REWRITE_TAG_PREFIX}{max_seq}"
    )


def get_hit_log_version(warehouse: Warehouse) -> int:
    """Return a version number that changes on every log rewrite, since rewrites shift hit positions."""
    return next((commit.number for commit in get_hit_log(warehouse).live_commits()), 0)


def get_document_store(warehouse: Warehouse) -> Snapshot:
    """Return the warehouse's store of enriched documents, one per album."""
    return get_maintained_table(warehouse, "soundtracks_raw")


def read_current_documents(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Read all documents stored so far."""
    return read_current_table(warehouse, data_dir, "soundtracks_raw")


def read_current_soundtracks(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Read the clean soundtrack table as a view of all documents stored so far."""
    return flatten_documents(read_current_documents(warehouse, data_dir))


def _get_max_seq(hits: DataFrame) -> int | None:
    return hits.agg(F.max("seq")).first()[0]
