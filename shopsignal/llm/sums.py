"""Sums of equally long arrays that many tasks produce, such as model parameters or matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FAN_IN = 32  # arrays one task adds up per level


def array_row(values: np.ndarray) -> pa.RecordBatch:
    """One row (total) holding ``values``, for ``sum_arrays``."""
    return pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["total"])


def sum_arrays(rows: DataFrame, count: int, dtype: type) -> np.ndarray | None:
    """Sum of the arrays of ``dtype`` in all rows of (total); None if there is no row.

    ``count``, about how many rows there are, sets the number of levels, so no
    task gets more than about ``FAN_IN`` arrays however large the input is.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column(0):
                row = np.frombuffer(x.as_py(), dtype).astype(float)
                total = row if total is None else total + row
        if total is not None:
            yield array_row(total.astype(dtype))

    while count > 1:
        count = -(-count // FAN_IN)
        rows = rows.repartition(count).mapInArrow(add, "total binary")
    parts = [np.frombuffer(x.as_py(), dtype).astype(float) for x in rows.toArrow()["total"]]
    return sum(parts[1:], parts[0]) if parts else None
