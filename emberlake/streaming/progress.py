"""Log one line per micro-batch to make backlogs and silent data loss visible in the job log."""

from __future__ import annotations

import json
import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from emberlake.streaming.clock import LEAD_YEARS

logger = logging.getLogger(__name__)


def summarise_batch_progress(progress: StreamingQueryProgress) -> dict[str, object]:
    """Return the micro-batch metrics useful for alerting, plus all of the query's observed metrics."""
    summary = {
        "stream": progress.name,
        "batch": progress.batchId,
        "seconds": progress.batchDuration / 1000,
        "input_rows": progress.numInputRows,
    }
    if progress.stateOperators:
        year, _, rest = progress.eventTime.get("watermark", "0").partition("-")
        summary["watermark"] = (
            f"{int(year) - LEAD_YEARS:04}-{rest}" if int(year) >= LEAD_YEARS else None
        )
        summary["state_rows"] = sum(
            state.numRowsTotal for state in progress.stateOperators
        )
        # Counted after partial aggregation, so these are groups rather than input rows.
        summary["dropped_as_late"] = sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        )
    for metrics in progress.observedMetrics.values():
        summary |= metrics.asDict()
    return summary


class ProgressLogger:
    """Logs micro-batch progress on demand. A listener would miss the final batches when the job exits."""

    def __init__(self, query: StreamingQuery) -> None:
        self._query = query
        self._next_batch = 0
        self.batch_count = 0

    def write_new(self) -> None:
        """Log the batches that have finished since the last call."""
        for progress in self._query.recentProgress:
            # An idle query also reports progress, using the ID of the next batch.
            if (
                progress.batchId >= self._next_batch
                and "addBatch" in progress.durationMs
            ):
                logger.info(json.dumps(summarise_batch_progress(progress)))
                self._next_batch = progress.batchId + 1
                self.batch_count += 1
