"""Integer quantization of embeddings and exact arithmetic on the quantized vectors.

Components are stored as doubles. The floor of a double is itself a double, so any finite quantized embedding is
represented exactly, even where a long would overflow.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_RANGE = -(2**63), 2**63 - 1

# Doubles represent every integer up to this value exactly. From half this value upward, every double is an integer.
_MAX_EXACT_DOUBLE_INT = 2.0**53


def quantize_embedding(embedding_col: str, scale: int) -> Column:
    """Return floor(scale * x) for each element, or null if the array is null or any scaled value is null or non-finite."""

    def safe_floor(x: Column) -> Column:
        return F.when(
            F.abs(x) < _MAX_EXACT_DOUBLE_INT, F.floor(x).cast("double")
        ).otherwise(x)

    is_finite = F.forall(
        embedding_col, lambda x: F.abs(x.cast("double") * scale) < float("inf")
    )
    return F.when(
        is_finite,
        F.transform(embedding_col, lambda x: safe_floor(x.cast("double") * scale)),
    )


def to_padded_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding rows to ``width`` (default: the longest list)."""
    if width is not None:
        list_array = pc.list_slice(list_array, 0, width + 1)
    lengths = pc.list_value_length(list_array).to_numpy()
    values = pc.list_flatten(list_array).to_numpy()
    matrix = np.zeros((len(list_array), lengths.max(initial=width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def max_abs_value(values: np.ndarray) -> float:
    """Return the maximum absolute value, with a lower bound of 1."""
    return max(float(values.max(initial=1)), -float(values.min(initial=0)))


def downcast_integers(vectors: np.ndarray) -> np.ndarray:
    """Cast integer-valued vectors to the smallest dtype that fits, falling back to float beyond int32."""
    candidate_dtypes = (
        dtype
        for dtype in (np.int8, np.int16, np.int32)
        if max_abs_value(vectors) <= np.iinfo(dtype).max
    )
    return vectors.astype(next(candidate_dtypes, float))


def to_exact_integers(values: np.ndarray, max_magnitude: float) -> np.ndarray:
    """Cast to a type with exact arithmetic up to ``max_magnitude``: int64 if safe, otherwise Python integers."""
    return (
        values.astype(np.int64)
        if max_magnitude < 2.0**62
        else np.frompyfunc(int, 1, 1)(values)
    )


def exact_matmul(
    left: np.ndarray, right: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Multiply integer matrices, exactly if no partial sum exceeds ``max_magnitude``.

    The result dtype follows :func:`to_exact_integers`.
    """
    if max_magnitude < _MAX_EXACT_DOUBLE_INT:
        return (
            left.astype(float, copy=False) @ right.astype(float, copy=False)
        ).astype(np.int64)
    return to_exact_integers(left, max_magnitude) @ to_exact_integers(
        right, max_magnitude
    )
