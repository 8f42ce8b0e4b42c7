"""Progress tracking for multi-stage jobs, so that a restart resumes at the first incomplete stage."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelscore.sources.reports import write_metrics
from reelscore.sources.tables import Warehouse


class StagedRun:
    """Records row counts in ``<name>/progress`` after each stage, and in ``<name>/row_counts`` after a full run.

    A stage is marked complete only after its tables are written, so stages must be idempotent.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._progress = warehouse.snapshot(f"{name}/progress")
        self._row_counts = warehouse.snapshot(f"{name}/row_counts")
        self._number = self._row_counts.next_number()
        saved_progress = (
            self._progress.read().first().asDict() if self._progress.exists() else {}
        )
        self._counts = (
            saved_progress if saved_progress.pop("run", None) == self._number else {}
        )

    def stage(self, name: str, write_fn: Callable[[], DataFrame]) -> None:
        """Run the stage unless it already completed in this run. ``write_fn`` must return the table it wrote."""
        if name not in self._counts:
            self._counts[name] = write_fn().count()
            write_metrics(self._progress, {"run": self._number, **self._counts})

    def finish(self) -> None:
        """Write the final row counts. The next run then starts from the first stage."""
        write_metrics(self._row_counts, self._counts)
