"""Small Arrow batches, so that a Python worker's memory doesn't follow Spark's batch size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 256


def small(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``; empty ones are left out."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
