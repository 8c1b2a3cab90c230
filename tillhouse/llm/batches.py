"""Run Python functions on Arrow batches, in slices sized independently of the session config."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, starmap
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 1 << 20


def iter_byte_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``values``, each under ``limit`` bytes without its last value."""
    sizes = pc.binary_length(values).to_numpy()
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // limit))
    yield from starmap(slice, pairwise([*starts.tolist(), len(values)]))
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def split_record_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes in ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_byte_slices(batch[column], limit)
    )


def make_sliced_udf(
    func: Callable[..., Any], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` on Arrow arrays sliced by the first column's byte size.

    The first column must hold non-null strings or bytes. ``func`` must return an array or a list.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_byte_slices(columns[0], limit):
                yield pa.array(
                    func(*(column[row_slice] for column in columns)), arrow_type
                )

    return F.arrow_udf(apply, return_type)


def make_row_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create a UDF like ``make_sliced_udf``, but call ``func`` once per row with Python values."""
    return make_sliced_udf(
        lambda *columns: list(map(func, *(column.to_pylist() for column in columns))),
        return_type,
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a fast bijective bit mixer to unsigned 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
