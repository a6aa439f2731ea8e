"""Arrow batches in small parts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


def in_parts(batches: Iterator[Batch], rows: int = 1000) -> Iterator[Batch]:
    """Slices of each batch, so that a worker holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def in_text_parts(batches: Iterator[pa.Array], rows: int = 1000, size: int = 8_000_000) -> Iterator[pa.Array]:
    """Slices of batches of strings, of at most ``rows`` texts and, unless it is one longer text, ``size`` bytes."""
    for batch in in_parts(batches, rows):
        ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(batch), 0).cast(pa.int64())).to_numpy(zero_copy_only=False)
        start = 0
        while start < len(batch):
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(ends.searchsorted(before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
