"""Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_blocks(batches: Iterator[pa.RecordBatch], size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``size`` bytes of ``column``; a longer value is a piece of its own."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(length, dtype=np.int64) // size
        ends = [0, *(np.flatnonzero(np.diff(piece)) + 1), len(length)]
        for begin, end in zip(ends, ends[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)
