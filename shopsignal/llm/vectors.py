"""Vectors of whole numbers out of columns of floating-point lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LARGEST = 1 << 20  # of a component, so that sums of squares are exact in 64 bits


def whole_vectors(column: pa.Array, scale: float, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, matrix) of the usable vectors, every component times ``scale`` and rounded down.

    Not usable are null vectors, those with a null, infinite or NaN component
    or one beyond ``LARGEST`` after scaling, and, if ``width`` is given, those
    of another length.  Without ``width`` shorter vectors end in zeros, which
    changes no inner product.
    """
    column = column.cast(pa.large_list(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    filled = np.maximum(lengths, 0)
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore"):
        values = np.floor(values * scale)
    row = np.repeat(np.arange(len(lengths)), filled)
    place = np.arange(len(values)) - np.repeat(np.cumsum(filled) - filled, filled)
    usable = lengths >= 0 if width is None else lengths == width
    usable[row[~(np.abs(values) <= LARGEST)]] = False
    if width is None:
        width = int(lengths[usable].max(initial=0))
    matrix = np.zeros((len(lengths), width))
    kept = usable[row]
    matrix[row[kept], place[kept]] = values[kept]
    return np.flatnonzero(usable), matrix[usable]
