"""Estimate the market factor as the first principal component of all tickers' returns."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, date_from_unix_date, inline

from tickstrata.learning.profiles import make_matrix_batcher, get_profile_calendar
from tickstrata.operators.joins import join_calendar

log = logging.getLogger(__name__)

# Limit on the matrix cells a task returns per iteration, unless MIN_BASIS_VECTORS needs more.
BASIS_CELLS = 1_000_000
MIN_BASIS_VECTORS = 16
TOLERANCE = 1e-11
MOST_PASSES = 300


@dataclass(frozen=True)
class MarketFactor:
    """The ``factor`` value per ``day`` and its explained variance ratio (mean squared loading)."""

    values: DataFrame
    explained_share: float


def fit_market_factor(
    profiles: DataFrame, basis_cells: int = BASIS_CELLS
) -> MarketFactor:
    """Find the leading eigenvector of the covariance between days by subspace iteration.

    Profiles stay on the executors; each iteration collects only a (days x basis vectors) matrix.
    For a few years of history the basis is full rank, so one iteration is exact. The iteration
    limit is reached only if more eigenvalues tie for largest than there are basis vectors; the
    result is then a linear combination of their eigenvectors with the same explained variance.
    """
    calendar = get_profile_calendar(profiles)
    factor, explained_share = np.zeros(0), 0.0
    if len(calendar):
        factor, explained_share = _compute_leading_component(
            profiles, calendar, basis_cells
        )
    table = pa.table({"day": pa.array(calendar).cast(pa.date32()), "factor": factor})
    return MarketFactor(profiles.sparkSession.createDataFrame(table), explained_share)


def compute_loadings(profiles: DataFrame, factor: DataFrame) -> DataFrame:
    """Compute each ticker's ``loading`` as the dot product of its profile and the factor."""
    entries = profiles.select(
        "ticker", "n_returns", inline(arrays_zip("days", "weights"))
    )
    return (
        join_calendar(
            entries.withColumn("day", date_from_unix_date("days")), factor, "day"
        )
        .groupBy("ticker", "n_returns")
        .agg(F.sum(col("weights") * col("factor")).alias("loading"))
    )


def _compute_leading_component(
    profiles: DataFrame, calendar: np.ndarray, basis_cells: int
) -> tuple[np.ndarray, float]:
    n_days = len(calendar)
    n_vectors = min(n_days, max(MIN_BASIS_VECTORS, basis_cells // n_days))
    product = np.random.default_rng(0).standard_normal((n_days, n_vectors))
    for _ in range(MOST_PASSES):
        basis = np.linalg.qr(product).Q
        product, mean_profile = _apply_covariance(profiles, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        factor = basis @ eigenvectors[:, -1]
        eigenvalue = eigenvalues[-1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * factor)
            <= TOLERANCE * eigenvalue
        ):
            break
    else:
        log.warning(
            "No single movement stands out; the factor is one of several that nearly tie."
        )
    return (factor if mean_profile @ factor >= 0 else -factor), float(eigenvalue)


def _apply_covariance(
    profiles: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``P.T @ P @ basis / n`` and the mean profile, where P has the n profiles as rows."""
    iter_matrices = make_matrix_batcher(calendar)
    n_days, n_vectors = basis.shape

    def compute_partial_sums(batches):
        sums = np.zeros((n_days, n_vectors + 2))
        for _, matrix in iter_matrices(batches):
            sums[:, :n_vectors] += matrix.T @ (matrix @ basis)
            sums[:, n_vectors] += matrix.sum(axis=0)
            sums[:, n_vectors + 1] += len(matrix)
        yield pa.record_batch(
            {"place": np.arange(n_days), "sums": pa.array(list(sums))}
        )

    totals = (
        profiles.select("days", "weights")
        .mapInArrow(compute_partial_sums, "place BIGINT, sums ARRAY<DOUBLE>")
        .groupBy("place")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .toArrow()
        .sort_by("place")
    )
    sums = np.stack(totals["sums"].to_numpy())
    means = sums / sums[0, n_vectors + 1]
    return means[:, :n_vectors], means[:, n_vectors]
