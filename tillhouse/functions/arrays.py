"""Array functions that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    size,
    transform,
    when,
    zip_with,
)

# Appending copies the array, so long results are accumulated in chunks of this size.
CHUNK_SIZE = 32


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every element of an array."""
    return transform(F.array(value), lambda x: func(x))[0]


def running_aggregate(
    values: Column, initial_value: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    """Fold an array like ``aggregate``, but return the accumulator after each element.

    ``merge`` must preserve the type of ``initial_value``.
    """

    def scan(array: Column) -> Column:
        def append_result(acc: Column, index: Column) -> Column:
            next_result = zip_with(
                F.array(element_at(acc, -1)),
                F.array(array[index]),
                lambda a, b: merge(a, b),
            )
            return concat(acc, next_result)

        def append_chunk(chunks: Column, offset: Column) -> Column:
            indexes = sequence(offset, least(offset + CHUNK_SIZE, size(array)) - 1)
            results = aggregate(
                indexes, F.slice(element_at(chunks, -1), -1, 1), append_result
            )
            return concat(chunks, F.array(F.slice(results, 2, CHUNK_SIZE)))

        offsets = when(
            size(array) > 0, sequence(lit(0), size(array) - 1, lit(CHUNK_SIZE))
        ).otherwise(F.array())
        chunks = aggregate(offsets, F.array(F.array(initial_value)), append_chunk)
        return flatten(F.filter(chunks, lambda _, index: index > 0))

    return bind_once(values, scan)
