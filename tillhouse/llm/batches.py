"""Helpers for operators that process Arrow batches on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Number of text bytes or list elements that a task processes at a time.
SLICE_SIZE = 2 << 20


def make_batch_udf(
    init_fn: Callable[[], Callable[[pa.Array], Sequence]],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that maps a string or array column to a struct with the given schema.

    Each task calls ``init_fn`` once. The function it returns receives slices of bounded size and must return
    one array or list of values per field.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = init_fn()
        for batch in batches:
            sizes = (
                pc.list_value_length(batch)
                if pa.types.is_list(batch.type)
                else pc.binary_length(batch)
            )
            for row_slice in slices(sizes.fill_null(0).to_numpy(), slice_size):
                columns = [
                    pa.array(values, field.type)
                    for values, field in zip(compute(batch[row_slice]), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    return arrow_udf(process_batches, return_type)


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, stays within ``limit``."""
    slice_ids = offsets(sizes)[:-1] // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    bounds = offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def make_single_row_table(schema: pa.Schema, **values) -> pa.Table:
    """Build a single-row Arrow table, flattening NumPy arrays into lists."""
    columns = {
        name: [value.ravel() if isinstance(value, np.ndarray) else value]
        for name, value in values.items()
    }
    return pa.table(columns, schema=schema)


def cell(table: pa.Table, name: str, row: int = 0) -> np.ndarray:
    """Return one row of a list column as a NumPy array."""
    return table[name][row].values.to_numpy()
