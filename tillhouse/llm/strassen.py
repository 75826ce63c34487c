"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

from __future__ import annotations

import numpy as np

# Fall back to direct multiplication when any dimension is at most this size.
LEAF_SIZE = 16


def strassen_product(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices of any shape, using seven quadrant products instead of eight.

    Odd dimensions are zero-padded. The recursion only adds, subtracts and multiplies, so it also holds modulo
    2^64: every entry that fits in an int64 is exact, even if an intermediate sum overflows.
    """
    (rows, inner), columns = left.shape, right.shape[1]
    if min(rows, inner, columns) <= leaf_size:
        return left @ right
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        _pad_to_even(left)
    ), _split_quadrants(_pad_to_even(right))
    m1 = strassen_product(a11 + a22, b11 + b22, leaf_size)
    m2 = strassen_product(a21 + a22, b11, leaf_size)
    m3 = strassen_product(a11, b12 - b22, leaf_size)
    m4 = strassen_product(a22, b21 - b11, leaf_size)
    m5 = strassen_product(a11 + a12, b22, leaf_size)
    m6 = strassen_product(a21 - a11, b11 + b12, leaf_size)
    m7 = strassen_product(a12 - a22, b21 + b22, leaf_size)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        :rows, :columns
    ]


def _pad_to_even(matrix: np.ndarray) -> np.ndarray:
    rows, columns = matrix.shape
    return (
        np.pad(matrix, [(0, rows % 2), (0, columns % 2)])
        if rows % 2 or columns % 2
        else matrix
    )


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row, mid_col = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
