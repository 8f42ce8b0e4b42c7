"""Base class for streaming jobs, which can consume incoming files or replay stored tables."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from reelscore.operators.partitioning import repartition_small_scan
from reelscore.scratch import checkpoint, stage
from reelscore.session import limit_state_partitions
from reelscore.sources.inputs import DataDir, read_table
from reelscore.sources.schemas import TABLES
from reelscore.sources.tables import AppendLog, Warehouse

NUM_DELIVERIES = 3
MAX_BATCH_BYTES = 16 << 30


class StreamJob(ABC):
    """A streaming query that applies each micro-batch to tables in its own warehouse subdirectory.

    Every table write uses the batch ID as its commit number. When Spark retries a batch after a failure,
    completed writes are skipped, which gives exactly-once semantics.
    """

    name: ClassVar[str]
    # Names of the streaming input tables, and of those passed to the constructor as static DataFrames.
    inputs: ClassVar[tuple[str, ...]]
    static_inputs: ClassVar[tuple[str, ...]] = ()
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.tables = Warehouse(self.spark, warehouse.path(self.name))

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan from one stream per entry in ``inputs``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the ``transform`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and process all available input, or run indefinitely if ``interval`` is set."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.tables.path("_progress"))
            .trigger(**trigger)
            # Fully materialize the batch once, so operator state is committed no matter how often it is read.
            .foreachBatch(
                lambda batch_df, batch_id: self.apply(checkpoint(batch_df), batch_id)
            )
        )
        with limit_state_partitions(self.spark):
            return writer.start()

    def follow(
        self,
        *paths: str,
        interval: str | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start the job on incoming Parquet files, given one directory or glob per entry in ``inputs``.

        Each batch reads up to ``max_batch_bytes`` per input, but at least one file. The rest go to later batches.
        """
        streams = (
            self.spark.readStream.schema(TABLES[name])
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(path)
            for name, path in zip(self.inputs, paths, strict=True)
        )
        return self.start(*streams, interval=interval)

    def replay(self, data_dir: DataDir, deliveries: int = NUM_DELIVERIES) -> DataFrame:
        """Replay stored tables through the job, for example as a backfill, and return the result.

        Rows are split into ``deliveries`` chunks by ID hash, regardless of event time. The query stops after each
        chunk and restarts for the next. Replaying into the same warehouse again processes only rows whose ID has
        not been delivered yet: those left by an interrupted run and those added to the tables since.
        """
        if deliveries < 1:
            raise ValueError(f"deliveries must be positive, got {deliveries}")
        landing_tables = {
            name: self.tables.log(f"_inbox/{name}") for name in self.inputs
        }
        pending_dfs = {
            name: _get_undelivered_rows(
                read_table(self.spark, data_dir, name), landing_tables[name]
            )
            for name in landing_tables
        }
        for chunk_index in range(deliveries):
            for name, df in pending_dfs.items():
                id_col = df.columns[0]
                chunk_df = df.filter(
                    pmod(xxhash64(id_col), lit(deliveries)) == chunk_index
                )
                landing_tables[name].append(repartition_small_scan(chunk_df, id_col))
            self.follow(
                *(table.glob() for table in landing_tables.values())
            ).awaitTermination()
        return self.result()


def _get_undelivered_rows(df: DataFrame, landing_table: AppendLog) -> DataFrame:
    return (
        stage(df.join(landing_table.read(), df.columns[0], "left_anti"))
        if landing_table.exists()
        else df
    )
