"""Extract common factors from the daily returns of all securities."""

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from pricelake.functions.times import EPOCH
from pricelake.models.kernels import partial_gram_products
from pricelake.models.vectors import moving_vectors
from pricelake.sources.scratch import materialize
from pricelake.sources.tables import empty_table

_SCHEMA = "factor INT, value_day DATE, weight DOUBLE, explained_share DOUBLE"
_OVERSAMPLING_DIRECTIONS = 61
_RETAINED_BLOCKS = 4
_TOLERANCE = 1e-7


def compute_return_factors(prices: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute the top right singular vectors of the securities-by-dates return matrix.

    Rows are normalised to unit length. Block subspace iteration multiplies one block of vectors by
    the matrix and its transpose per pass, so memory is linear, not quadratic, in the date count.
    """
    spark = prices.sparkSession
    vectors = materialize(moving_vectors(prices))
    days = np.sort(
        [row[0] for row in vectors.select(explode("days")).distinct().collect()]
    )
    if len(days) == 0:
        return empty_table(spark, _SCHEMA)

    eigenvalues, eigenvectors = _compute_top_eigenpairs(
        lambda block: _multiply_gram_matrix(vectors, days, block),
        len(days),
        num_factors,
    )
    noise_floor = eigenvalues[0] * len(days) * np.finfo(float).eps
    dates = [EPOCH.date() + timedelta(days=int(day)) for day in days]
    explained_shares = eigenvalues[eigenvalues > noise_floor] / vectors.count()
    factor_tables = []
    for factor, (share, weights) in enumerate(zip(explained_shares, eigenvectors.T), 1):
        sign = np.sign(weights[np.abs(weights).argmax()])
        columns = [[factor] * len(days), dates, sign * weights, [share] * len(days)]
        factor_tables.append(
            pa.table(columns, ["factor", "value_day", "weight", "explained_share"])
        )
    return spark.createDataFrame(pa.concat_tables(factor_tables), _SCHEMA)


def _compute_top_eigenpairs(
    multiply: Callable[[np.ndarray], np.ndarray], dimension: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the top ``k`` eigenpairs of a symmetric matrix using only matrix products.

    Each iteration keeps the leading Ritz vectors and expands the subspace with their residuals,
    until the residual norm is within tolerance.
    """
    block_size = min(k + _OVERSAMPLING_DIRECTIONS, dimension)
    basis = products = np.empty((dimension, 0))
    residuals = np.random.default_rng(0).normal(size=(dimension, block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, residuals]))[0][:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        products = np.hstack([products, multiply(block)])
        eigenvalues, rotation = np.linalg.eigh(basis.T @ products)
        eigenvalues = eigenvalues[::-1]
        rotation = rotation[:, ::-1][:, : _RETAINED_BLOCKS * block_size]
        basis = basis @ rotation
        products = products @ rotation
        residuals = (
            products[:, :block_size] - basis[:, :block_size] * eigenvalues[:block_size]
        )
        if np.linalg.norm(residuals[:, :k]) <= _TOLERANCE * eigenvalues[0]:
            return eigenvalues[:k], basis[:, :k]


def _multiply_gram_matrix(
    vectors: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    def sum_partials(partials: pa.Table) -> pa.Table:
        total = np.sum(partials["products"].to_numpy(), axis=0)
        return pa.table({"place": partials["place"][:1], "products": [total]})

    schema = "place BIGINT, products ARRAY<DOUBLE>"
    partials = vectors.mapInArrow(
        lambda batches: partial_gram_products(batches, days, block), schema
    )
    totals = (
        partials.groupBy("place")
        .applyInArrow(sum_partials, schema)
        .toArrow()
        .sort_by("place")
    )
    return np.stack(totals["products"].to_numpy(), axis=1)
