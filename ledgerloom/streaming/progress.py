"""Progress logging for streaming queries."""

import logging

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

POLL_SECONDS = 10


def monitor_query(query: StreamingQuery, name: str) -> None:
    """Log each non-empty batch under `name` until the query terminates. On error or interrupt, stop it and re-raise."""
    logged_ids, terminated = set(), False
    try:
        while not terminated:
            terminated = query.awaitTermination(POLL_SECONDS)
            progress_by_id = {
                progress.batchId: progress
                for progress in query.recentProgress
                if progress.numInputRows
            }
            for batch_id in sorted(progress_by_id.keys() - logged_ids):
                _log_batch(name, progress_by_id[batch_id])
            logged_ids = set(progress_by_id)
    finally:
        query.stop()


def _log_batch(name: str, progress: StreamingQueryProgress) -> None:
    prefix = f"[{name}] Batch {progress.batchId}"
    state_rows = sum(state.numRowsTotal for state in progress.stateOperators)
    log.info(
        "%s: %d messages in %d ms, %d rows of state.",
        prefix,
        progress.numInputRows,
        progress.batchDuration,
        state_rows,
    )
    if dropped_rows := sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    ):
        log.warning("%s: dropped %d updates that came too late.", prefix, dropped_rows)
