"""Principal component analysis of sparse vectors, using restarted block Krylov iteration.

The covariance matrix is never materialized. Each pass over the vectors multiplies it by a block of search directions,
and only those products are collected. For low-dimensional vectors the block spans the whole space, so one pass suffices.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from starcast.functions.sparse import dense_slices, entries
from starcast.functions.vectors import as_vectors
from starcast.operators.linalg import accumulate

MIN_VARIANCE = 1e-12
# A component has converged once its residual norm is below this fraction of the largest variance.
TOLERANCE = 1e-11

MIN_BLOCK_SIZE = 16
ENTRIES_PER_PASS = 1 << 18
MAX_BASIS_BLOCKS = 4
MAX_PASSES = 200


@dataclass(frozen=True)
class Components:
    """A fitted PCA model: the unit-length principal ``axes`` (columns) and their explained variance ratios (``shares``)."""

    mean: np.ndarray
    axes: np.ndarray
    shares: np.ndarray

    def coordinates(self, vector: Column | str) -> Column:
        """Centre a vector and project it onto the principal axes."""

        @arrow_udf("array<double>")
        def project_onto_axes(vectors: pa.Array) -> pa.Array:
            projections = np.vstack(
                [
                    matrix @ self.axes[active_indices]
                    for active_indices, matrix in dense_slices(vectors)
                ]
            )
            return as_vectors(projections - self.mean @ self.axes)

        return project_onto_axes(vector)


def _orthonormalize(candidates: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``candidates`` against ``basis``, dropping dependent ones. Projecting twice removes rounding errors."""
    directions = candidates / np.linalg.norm(candidates, axis=0)
    for _ in range(2):
        directions, singular_values, _ = np.linalg.svd(
            directions - basis @ (basis.T @ directions), full_matrices=False
        )
        directions = directions[:, singular_values > 1e-8]
    return directions


def principal_components(df: DataFrame, length: int, num_components: int) -> Components:
    """Compute the leading components of the sample covariance. ``df`` is a materialized, single column of sparse vectors."""

    def add_moments(total: np.ndarray, batch: pa.RecordBatch) -> None:
        _, indices, values = entries(batch[0])
        np.add.at(total, indices, np.column_stack([values, values**2]))
        total[-1] += len(batch)

    moments = accumulate(df, (length + 1, 2), add_moments)
    n, (sums, sum_squares) = moments[-1, 0], moments[:-1].T
    mean = sums / max(n, 1)
    basis = cov_basis = np.empty((length, 0))
    if n < 2:
        return Components(mean, basis, np.empty(0))

    def multiply_covariance(directions: np.ndarray) -> np.ndarray:
        def add_products(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for active_indices, matrix in dense_slices(batch[0]):
                total[active_indices] += matrix.T @ (
                    matrix @ directions[active_indices] - projected_mean
                )

        projected_mean = mean @ directions
        return accumulate(df, directions.shape, add_products) / (n - 1)

    block_size = min(
        length, max(MIN_BLOCK_SIZE, 2 * num_components, ENTRIES_PER_PASS // length)
    )
    directions = _orthonormalize(
        np.random.default_rng(1).normal(size=(length, block_size)), basis
    )
    for _ in range(MAX_PASSES):
        basis, cov_basis = np.hstack([basis, directions]), np.hstack(
            [cov_basis, multiply_covariance(directions)]
        )
        variances, eigenvectors = (
            part[..., ::-1][..., : MAX_BASIS_BLOCKS * block_size]
            for part in np.linalg.eigh(basis.T @ cov_basis)
        )
        basis, cov_basis = basis @ eigenvectors, cov_basis @ eigenvectors
        residuals = (cov_basis - basis * variances)[:, :block_size]
        unconverged = np.linalg.norm(residuals, axis=0) > TOLERANCE * max(
            variances[0], MIN_VARIANCE
        )
        directions = _orthonormalize(residuals[:, unconverged], basis)
        if not (unconverged[:num_components].any() and directions.size):
            selected = np.flatnonzero(variances[:num_components] >= MIN_VARIANCE)
            return Components(
                mean,
                basis[:, selected],
                variances[selected] * (n - 1) / (sum_squares - sums * mean).sum(),
            )
    raise ArithmeticError(
        f"the principal components did not settle within {MAX_PASSES} passes"
    )
