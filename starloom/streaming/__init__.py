"""Structured Streaming loads over arriving daily activity-log files.

Daily log files land in a folder as raw lines ``(file, line_no, line)``; each
stream reads new files once (the file source records them in its checkpoint)
and processes them with ``foreachBatch``.  Every batch writes its output into
a partition named after the batch id, replacing that partition, so a batch
replayed after a failure overwrites its own output instead of adding to it.
"""

from starloom.streaming.log_stream import (
    hourly_play_counts,
    ingest_log_files,
    maintain_play_star,
    QUARANTINED,
    STAGED,
    read_ingested,
    read_log_stream,
)

__all__ = ["QUARANTINED", "STAGED", "hourly_play_counts", "ingest_log_files", "maintain_play_star", "read_ingested", "read_log_stream"]
