"""Summary metrics for a run, such as row counts and model quality."""

import logging
from collections.abc import Mapping

from pyspark.sql.functions import lit

from reelscore.sources.tables import Snapshot

logger = logging.getLogger(__name__)


def write_metrics(table: Snapshot, metrics: Mapping[str, float | None]) -> None:
    """Log the metrics and write them as a single-row table."""
    logger.info("%s: %s", table.path, dict(metrics))
    columns = (
        lit(value).cast("bigint" if isinstance(value, int) else "double").alias(name)
        for name, value in metrics.items()
    )
    table.write(table.spark.range(0, 1, numPartitions=1).select(*columns))
