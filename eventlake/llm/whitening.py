"""Deterministic PCA whitening of embeddings, unaffected by summation error or row order.

Entries are quantized to an integer grid, so the scatter matrix is an exact sum. Its characteristic
polynomial is computed modulo many primes in parallel and reconstructed with the Chinese remainder
theorem; ``spectrum`` then finds the eigenvalues and eigenvectors. Vectors are never shuffled.
Shuffle, collect and broadcast sizes grow with the square of the dimension, not with the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    covar_pop,
    floor,
    forall,
    lit,
    transform,
    try_add,
    try_multiply,
    zip_with,
)

from eventlake.llm import spectrum
from eventlake.llm.corpus import carried, restore_columns

# Products of two DIGIT_BITS-bit digits sum exactly in float64 over ROWS_PER_PRODUCT rows.
DIGIT_BITS = 20
ROWS_PER_PRODUCT = 4096
# Arbitrary-precision sums are shuffled as limbs of this many bits and aggregated as decimals.
LIMB_BITS = 62
EXACT_DECIMAL_TYPE = "decimal(38,0)"

# Exclusive bound on the magnitude of quantized values, so the difference of two fits in a bigint.
GRID_LIMIT = 2.0**62


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each entry c to the integer floor(scale * c) + offset."""

    scale: int = 1024
    offset: int = 0

    def holds(self, vector: Column) -> Column:
        """Return false if the vector is null or has a null, non-finite or out-of-range entry."""

        def is_in_range(entry: Column) -> Column:
            return F.abs(entry.cast("double") * self.scale + self.offset) < GRID_LIMIT

        return forall(vector, is_in_range).eqNullSafe(True)

    def points(self, vector: Column) -> Column:
        return transform(
            vector, lambda c: floor(c.cast("double") * self.scale) + self.offset
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted on ``n`` quantized vectors with per-dimension totals ``sums``.

    Each row of ``components`` is a unit eigenvector of the covariance matrix, in descending order of
    variance. ``explained`` holds the explained variance ratios (variance over covariance trace).
    """

    grid: QuantizationGrid
    n: int
    sums: list[int]
    components: np.ndarray
    variances: list[float]
    explained: list[float]


def fit_whitening(
    vectors: DataFrame,
    n_components: int = 8,
    grid: QuantizationGrid = QuantizationGrid(),
    column: str = "embedding",
    most_dimensions: int = 1024,
) -> WhiteningModel:
    """Fit the leading principal components on all vectors that ``grid`` can quantize.

    Duplicate rows are all counted, and shorter vectors are zero-padded. Zero-variance directions
    cannot be whitened, so the number of components is capped at the exact rank of the covariance
    matrix, which is zero for empty input, a single row or identical rows. Repeated eigenvalues get
    an orthonormal basis of their eigenspace. The result is independent of row order and partitioning.

    A vector longer than ``most_dimensions`` raises an error. This bounds the collected and broadcast
    data and the cost of the characteristic polynomial, which is O(d^4) in the dimension d.
    """
    points = _quantize_vectors(vectors, grid, column).select("point")
    moments = _compute_moments(points, grid.offset, most_dimensions)
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    roots = spectrum.find_largest_roots(polynomial, n_components)
    return WhiteningModel(
        grid,
        n,
        sums=(sums + n * grid.offset).tolist(),
        components=spectrum.compute_eigenvectors(scatter, roots),
        variances=[float(root / n**2) for root in roots],
        explained=[float(root / scatter.trace()) for root in roots],
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened`` and ``deviation`` columns, dropping rows whose vector cannot be quantized.

    ``whitened`` is the centered point's projection onto each component, in standard deviations.
    ``deviation`` is the squared distance from the mean multiplied by n squared, as an exact decimal,
    or null if it exceeds 38 digits. Other columns are preserved, whatever their contents.
    """
    n, n_dims = max(model.n, 1), len(model.sums)
    # Subtract the integer and fractional parts of the mean separately to stay precise at large offsets.
    mean_int = np.array([total // n for total in model.sums], np.int64)
    mean_frac = np.array([total % n / n for total in model.sums])
    projection = model.components.T / np.sqrt(model.variances)
    zero_point = model.grid.offset

    @arrow_udf("array<double>")
    def project(points: pa.Array) -> pa.Array:
        whitened = (
            _to_padded_matrix(points, zero_point, n_dims)[:, :n_dims]
            - mean_int
            - mean_frac
        ) @ projection
        offsets = np.arange(len(points) + 1, dtype=np.int32) * projection.shape[1]
        return pa.ListArray.from_arrays(offsets, whitened.ravel())

    point = col("point")
    quantized_df = _quantize_vectors(vectors, model.grid, column)
    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each use of its result.
    whitened = project.asNondeterministic()(point)
    return restore_columns(
        quantized_df,
        vectors,
        whitened=whitened,
        deviation=_squared_deviation(point, model),
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    pairs = list(combinations_with_replacement(range(n_components), 2))
    if not pairs:
        return 0.0
    entries = whitened.select(
        *[col("whitened")[i].alias(f"w{i}") for i in range(n_components)]
    )
    covariances = entries.agg(*[covar_pop(f"w{i}", f"w{j}") for i, j in pairs]).first()
    return max(
        abs((value or 0.0) - (i == j)) for (i, j), value in zip(pairs, covariances)
    )


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Compute a scatter matrix's exact characteristic polynomial, distributing primes across executors."""
    primes = spectrum.choose_primes(matrix)
    broadcast_matrix = spark.sparkContext.broadcast(matrix)

    @arrow_udf("array<bigint>")
    def compute_residues(prime_indices: pa.Array) -> pa.Array:
        residues = [
            spectrum.characteristic_polynomial_mod(broadcast_matrix.value, primes[i])
            for i in prime_indices.to_pylist()
        ]
        return pa.array(residues, pa.list_(pa.int64()))

    n_tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    residue_rows = (
        spark.range(len(primes), numPartitions=n_tasks)
        .select("id", compute_residues("id"))
        .collect()
    )
    broadcast_matrix.destroy()
    return spectrum.solve_chinese_remainder(
        primes, [residues for _, residues in sorted(residue_rows)]
    )


def _quantize_vectors(
    vectors: DataFrame, grid: QuantizationGrid, column: str
) -> DataFrame:
    return carried(
        vectors.filter(grid.holds(col(column))), point=grid.points(col(column))
    )


def _compute_moments(
    points: DataFrame, zero_point: int, most_dimensions: int
) -> np.ndarray:
    """Return the exact sum of outer products of (1, point - zero_point), including n and the sums."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, 1), object)
        for batch in batches:
            if np.any(batch["point"].value_lengths().to_numpy() > most_dimensions):
                raise ValueError(f"A vector has more than {most_dimensions} dimensions")
            for start in range(0, batch.num_rows, ROWS_PER_PRODUCT):
                rows = (
                    _to_padded_matrix(
                        batch["point"].slice(start, ROWS_PER_PRODUCT), zero_point
                    )
                    - zero_point
                )
                smaller, total = sorted(
                    [_exact_gram_matrix(np.insert(rows, 0, 1, axis=1)), total], key=len
                )
                total[: len(smaller), : len(smaller)] += smaller
        i, j = np.triu_indices(len(total))
        for limb_index, limb in enumerate(_split_into_digits(total[i, j], LIMB_BITS)):
            limb_indices = np.full(len(i), limb_index)
            yield pa.record_batch(
                {"i": i, "j": j, "place": limb_indices, "piece": limb.astype(int)}
            )

    limbs = points.mapInArrow(
        compute_partial_moments, "i bigint, j bigint, place bigint, piece bigint"
    )
    totals = (
        limbs.groupBy("i", "j", "place")
        .agg(F.sum(col("piece").cast(EXACT_DECIMAL_TYPE)))
        .collect()
    )
    size = 1 + max((row.j for row in totals), default=0)
    moments = np.zeros((size, size), object)
    for i, j, limb_index, total in totals:
        moments[i, j] = moments[j, i] = moments[i, j] + (
            int(total) << limb_index * LIMB_BITS
        )
    return moments


def _exact_gram_matrix(rows: np.ndarray) -> np.ndarray:
    """Compute ``rows.T @ rows`` as Python integers, from digit products that are exact in float64."""
    digits = [digit.astype(float) for digit in _split_into_digits(rows, DIGIT_BITS)]
    return sum(
        (left.T @ right).astype(np.int64).astype(object) << (i + j) * DIGIT_BITS
        for i, left in enumerate(digits)
        for j, right in enumerate(digits)
    )


def _split_into_digits(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Yield the base ``2**bits`` digits of ``values``, least significant first. The last is signed."""
    while np.abs(values).max() >> bits:
        yield values & ((1 << bits) - 1)
        values = values >> bits
    yield values


def _to_padded_matrix(
    points: pa.Array, fill_value: int, min_width: int = 0
) -> np.ndarray:
    """Return one row per point, padded with ``fill_value`` to the longest point or ``min_width``."""
    lengths = points.value_lengths().to_numpy()
    matrix = np.full(
        (len(points), lengths.max(initial=min_width)), fill_value, np.int64
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = points.flatten().to_numpy()
    return matrix


def _squared_deviation(point: Column, model: WhiteningModel) -> Column:
    n, zero_point = model.n, model.grid.offset
    sums = array(*[lit(Decimal(total)) for total in model.sums]).cast(
        f"array<{EXACT_DECIMAL_TYPE}>"
    )

    def scaled_difference(entry: Column, total: Column) -> Column:
        return coalesce(entry, lit(zero_point)).cast(EXACT_DECIMAL_TYPE) * n - coalesce(
            total, lit(n * zero_point)
        )

    return aggregate(
        zip_with(point, sums, scaled_difference),
        lit(0).cast(EXACT_DECIMAL_TYPE),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
