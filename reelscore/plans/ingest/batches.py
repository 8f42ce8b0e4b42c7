"""Batch enrichment of the hit log by row position, with a ledger for resuming interrupted runs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelscore.operators.joins import lookup_join
from reelscore.operators.merge import upsert
from reelscore.operators.ordered import add_row_number
from reelscore.plans.ingest.enrich import assemble_documents, read_current_details
from reelscore.plans.relations import with_album_id
from reelscore.plans.stores import (
    read_current_documents,
    read_current_hits,
    get_document_store,
    get_hit_log_version,
)
from reelscore.scratch import checkpoint
from reelscore.sources.inputs import DataDir
from reelscore.sources.tables import KeyedTable, Warehouse

BATCH_SIZE = 3000


def assign_batches(
    hits: DataFrame, offset: int = 0, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Skip the first ``offset`` hits, and add each remaining hit's log ``position`` and ``batch_no``, both 1-based."""
    if offset < 0 or batch_size < 1:
        raise ValueError(
            f"need offset >= 0 and batch_size >= 1, got {offset} and {batch_size}"
        )
    numbered_hits = add_row_number(hits, ["seq"], "position").filter(
        col("position") > offset
    )
    return numbered_hits.withColumn(
        "batch_no", expr(f"(position - {offset:d} - 1) DIV {batch_size:d} + 1")
    )


def classify_hit_outcomes(hits: DataFrame, details: DataFrame) -> DataFrame:
    """Set each hit's ``outcome``: ``rejected`` without details, ``stored`` if its album's first, else ``repeated``."""
    hit_keys = with_album_id(hits).select("seq", "album_id")
    first_hits = (
        hit_keys.groupBy("album_id")
        .agg(F.min("seq").alias("owner"))
        .join(details, "album_id", "left_semi")
    )
    outcome = "CASE WHEN owner IS NULL THEN 'rejected' WHEN owner = seq THEN 'stored' ELSE 'repeated' END"
    return lookup_join(
        hit_keys, first_hits, "album_id", "left", salt_by="seq"
    ).selectExpr("seq", f"{outcome} AS outcome")


def enrichment_ledger(
    warehouse: Warehouse, offset: int = 0, batch_size: int = BATCH_SIZE
) -> KeyedTable:
    """Return the ledger of completed batches. If the last batch has grown, it is reprocessed and its entry replaced.

    Each combination of log version, offset and batch size has its own ledger, so recorded batches never overlap.
    """
    ledger_id = f"log_{get_hit_log_version(warehouse)}_after_{offset}_by_{batch_size}"
    return warehouse.keyed(f"batches/{ledger_id}/enrichment_ledger", ["batch_no"])


def enrich_pending_batches(
    warehouse: Warehouse,
    data_dir: DataDir,
    offset: int = 0,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
) -> None:
    """Enrich up to ``max_batches`` batches that are missing from the ledger, starting at the first pending one.

    All selected batches are written in a single upsert and recorded in the ledger only after it commits. A
    crash between the two writes is safe because the upsert is idempotent.
    """
    hits = read_current_hits(warehouse, data_dir)
    ledger = enrichment_ledger(warehouse, offset, batch_size)
    details = read_current_details(warehouse, data_dir)
    batched_hits = assign_batches(
        classify_hit_outcomes(hits, details), offset, batch_size
    )

    batches = batched_hits.groupBy("batch_no").agg(
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        *(
            expr(f"count_if(outcome = '{name}') AS {name}_hits")
            for name in ("stored", "repeated", "rejected")
        ),
    )
    if ledger.exists():
        pending_batches = batches.join(
            ledger.read(), ["first_position", "last_position"], "left_anti"
        )
        batches = pending_batches.select(*batches.columns)
    batches = checkpoint(batches)
    first_batch, last_batch = batches.agg(F.min("batch_no"), F.max("batch_no")).first()
    if first_batch is not None:
        in_range = col("batch_no").between(
            first_batch,
            (
                last_batch
                if max_batches is None
                else min(last_batch, first_batch + max_batches - 1)
            ),
        )
        batches = batches.filter(in_range)
        first_hits = batched_hits.filter(in_range).filter("outcome = 'stored'")
        documents = assemble_documents(
            hits.join(first_hits, "seq", "left_semi"), details
        ).drop("seq")
        get_document_store(warehouse).write(
            upsert(read_current_documents(warehouse, data_dir), documents, "album_id")
        )
    ledger.upsert(batches)


def resume_enrichment(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    offset: int = 0,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
) -> DataFrame:
    """Enrich the hit log in batches and return the ledger.

    The run commits after half the batches and then resumes from the ledger, as it would after a crash,
    so a failure loses at most half the work. If ``max_batches`` is set, only that many pending batches
    are processed, as a single bounded slice of the log.
    """
    warehouse = Warehouse(spark, out_dir)
    if max_batches is None:
        half_batch_count = math.ceil(
            (read_current_hits(warehouse, data_dir).count() - offset)
            / max(2 * batch_size, 1)
        )
        enrich_pending_batches(
            warehouse, data_dir, offset, batch_size, half_batch_count
        )
    enrich_pending_batches(warehouse, data_dir, offset, batch_size, max_batches)
    return enrichment_ledger(warehouse, offset, batch_size).read()
