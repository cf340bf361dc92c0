"""Streaming row counts that persist for the lifetime of the query's checkpoint."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabstand.storage.files import FileSystem

logger = logging.getLogger(__name__)


class BatchCountStore:
    """Stores per-batch counts as marker files in ``directory``. Idempotent: a replayed batch is counted once."""

    def __init__(self, spark: SparkSession, directory: str):
        self._files = FileSystem(spark, directory)
        self._folder = directory
        self.this_run = 0

    def record(self, batch_id: int, count: int) -> None:
        """Persist a batch's count and add it to ``this_run``, unless it was already recorded."""
        marker_path = f"{self._folder}/{batch_id}-{count}"
        if not self._files.exists(marker_path):
            self._files.mark(marker_path)
            self.this_run += count

    @property
    def all_runs(self) -> int:
        """The total count across all recorded batches."""
        return sum(self._notes().values())

    def _notes(self) -> dict[int, int]:
        """Return the maximum count recorded per batch, since a replay skipped by the sink reads no rows."""
        return dict(
            sorted(
                tuple(map(int, name.split("-")))
                for name in self._files.data_names(self._folder)
            )
        )


class ProgressCounter(BatchCountStore):
    """Accumulates the count that ``extract_count`` reads from each batch's progress report.

    Spark retains only the most recent reports. A batch that completes between the last ``note`` call and a crash is
    missing from the counts; ``uncounted`` returns the number of such batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_path: str,
        extract_count: Callable[[dict], int],
    ):
        super().__init__(spark, f"{checkpoint_path}/counts")
        self._commits = f"{checkpoint_path}/commits"
        self._measure = extract_count
        self._latest = -1

    def note(self, query: StreamingQuery) -> None:
        """Record the batches completed since the last call."""
        reports = []
        for report in reversed(query._jsq.recentProgress()):
            if report.batchId() < self._latest:
                break
            reports.append(json.loads(report.json()))
        for report in reports:
            self._latest = max(self._latest, report["batchId"])
            # An idle stream reports progress under the ID of its next batch.
            if "addBatch" in report["durationMs"]:
                self.record(report["batchId"], self._measure(report))

    def uncounted(self) -> int:
        """Return how many committed batches, across all runs, have no count. If any, ``all_runs`` may be too low."""
        num_committed = (
            max(map(int, self._files.data_names(self._commits)), default=-1) + 1
        )
        num_missing = num_committed - sum(
            batch_id < num_committed for batch_id in self._notes()
        )
        if num_missing:
            logger.warning(
                "a crash took the counts of %d batches; their output is whole",
                num_missing,
            )
        return num_missing
