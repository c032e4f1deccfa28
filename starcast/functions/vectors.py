"""Operations on low-dimensional vectors stored in ``array<double>`` columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    expr,
    lit,
    sqrt,
    transform,
    zip_with,
)


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two vector columns, unrolled so that it stays in whole-stage codegen."""
    return expr(" + ".join(f"{left}[{k}] * {right}[{k}]" for k in range(dim)))


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def unit(vector: Column | str) -> Column:
    """Normalize a vector to unit length. The norm is bound to a lambda argument to avoid recomputing it per element."""
    return transform(
        array(norm(vector)), lambda l2_norm: transform(vector, lambda x: x / l2_norm)
    )[0]


def add(left: Column | str, right: Column | str) -> Column:
    """Add two vectors element-wise."""
    return zip_with(left, right, lambda a, b: a + b)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of non-null vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def solve_ridge_batch(
    lower_triangles: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Solve ``(A + diag(penalty)) x = target`` for each row, given the packed lower triangle of a symmetric ``A``."""
    batch_size, dim = targets.shape
    rows, columns = np.tril_indices(dim)
    matrices = np.empty((batch_size, dim, dim))
    matrices[:, rows, columns] = matrices[:, columns, rows] = lower_triangles
    matrices[:, range(dim), range(dim)] += penalties
    return np.linalg.solve(matrices, targets[..., None])[..., 0]


def solve_ridge(
    lower_triangle: Column | str, target: Column | str, penalty: Column, dim: int
) -> Column:
    """Apply :func:`solve_ridge_batch` to vector columns through an Arrow UDF."""

    @arrow_udf("array<double>")
    def solve_batch(
        lower_triangles: pa.Array, targets: pa.Array, penalties: pa.Array
    ) -> pa.Array:
        lower_triangles = to_matrix(lower_triangles, dim * (dim + 1) // 2)
        return as_vectors(
            solve_ridge_batch(
                lower_triangles, to_matrix(targets, dim), to_matrix(penalties, dim)
            )
        )

    return solve_batch(lower_triangle, target, penalty)
