"""Helpers that validate, convert and normalise embeddings for the similarity operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``id`` and ``vector`` for rows with a non-null ``vec_id`` and a finite, non-zero ``embedding``."""
    vector = col("embedding")
    # Spark orders NaN above infinity, and a null component makes the whole predicate null.
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )


def count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum dimension."""
    count, width = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return count, width or 1


def vector_type(vectors: DataFrame) -> str:
    """Return the DDL type of the ``vector`` column, so it can be stored without precision loss or widening."""
    return vectors.schema["vector"].dataType.simpleString()


def as_matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding them to ``width``."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Divide each row by a power of two near its largest absolute value.

    The scaling is exact and prevents overflow or underflow when the row is squared.
    """
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
