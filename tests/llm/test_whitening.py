"""Test whitening against exact rational arithmetic and a floating-point eigensolver."""

import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlake.llm import spectrum
from eventlake.llm.queries import whitened_embeddings
from eventlake.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    with_conflicting_columns,
)

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_vector_table(rows) -> pa.Table:
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return pa.Table.from_pylist(
        [dict(zip(VECTOR_SCHEMA.names, pair)) for pair in pairs], VECTOR_SCHEMA
    )


def make_vectors_df(spark, rows, num_partitions=3):
    return spark.createDataFrame(make_vector_table(rows)).repartition(num_partitions)


def compute_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    primes = spectrum.choose_primes(matrix)
    residues = [
        spectrum.characteristic_polynomial_mod(matrix, prime).tolist()
        for prime in primes
    ]
    return spectrum.solve_chinese_remainder(primes, residues)


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial with the Faddeev-LeVerrier algorithm."""
    identity = np.eye(len(matrix), dtype=int).astype(object)
    power, coefficients = identity * 0, [1]
    for k in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * identity)
        coefficients.append(-power.trace() // k)
    return coefficients[::-1]


@settings(deadline=None, max_examples=150)
@given(st.data(), st.integers(1, 7), st.integers(1, 8), st.sampled_from([1, 3, 10**15]))
def test_eigendecomposition_of_arbitrary_scatter_matrices(
    data, n_cols, n_rows, max_abs
):
    entries = st.one_of(st.just(0), st.integers(-max_abs, max_abs))
    rows = np.array(
        [[data.draw(entries) for _ in range(n_cols)] for _ in range(n_rows)], object
    )
    matrix = rows.T @ rows
    polynomial = compute_characteristic_polynomial(matrix)
    assert polynomial == reference_characteristic_polynomial(matrix)

    roots = spectrum.find_largest_roots(polynomial, n_cols)
    assert roots == sorted(roots, reverse=True)
    assert abs(sum(roots) - matrix.trace()) <= Fraction(matrix.trace(), 2**150)
    eigenvectors = spectrum.compute_eigenvectors(matrix, roots)
    assert eigenvectors @ eigenvectors.T == pytest.approx(np.eye(len(roots)), abs=1e-14)
    reconstructed = eigenvectors.T * [float(root) for root in roots] @ eigenvectors
    assert reconstructed == pytest.approx(
        matrix.astype(float), abs=1e-14 * matrix.trace()
    )


def test_eigenvalues_closer_than_double_precision_get_distinct_eigenvectors():
    matrix = np.array([[10**30, 1], [1, 10**30]], object)
    roots = spectrum.find_largest_roots(compute_characteristic_polynomial(matrix), 2)
    assert [round(root) for root in roots] == [10**30 + 1, 10**30 - 1]
    first_vector, second_vector = spectrum.compute_eigenvectors(matrix, roots)
    assert first_vector == pytest.approx([0.5**0.5] * 2, abs=1e-15)
    assert sorted(second_vector) == pytest.approx([-(0.5**0.5), 0.5**0.5], abs=1e-15)


def test_sample_matches_numpy_eigensolver(spark, sample):
    table = pq.read_table(f"{sample}/embeddings.parquet").sort_by("vec_id")
    points = (
        np.floor(np.array(table["embedding"].to_pylist()) * 1024).astype(int) + 100_000
    )
    n = len(points)
    centred = points - points.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ axes / np.sqrt(variances))[:, :-9:-1]

    result = (
        whitened_embeddings(spark, sample)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    actual = {name: result[name].to_numpy().reshape(n, 8) for name in result.columns}
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert actual["whitened"] * signs == pytest.approx(expected, abs=1e-10)
    assert actual["explained"][0] == pytest.approx(
        variances[:-9:-1] / variances.sum(), rel=1e-12
    )
    assert (
        actual["deviation"].T == ((n * points - points.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (actual["component"] == np.arange(1, 9)).all() and (actual["n"] == n).all()
    assert actual["identity_error"].max() < 1e-12


def test_fit_is_exact_for_large_mixed_scale_values_regardless_of_partitioning(spark):
    rng = random.Random(3)
    scales = [1e12, 1e7, 1e3]
    rows = [[1e14 + scale * rng.gauss(0, 1) for scale in scales] for _ in range(9000)]
    model_a, model_b = (
        fit_whitening(make_vectors_df(spark, rows, num_partitions))
        for num_partitions in (1, 7)
    )
    assert (
        model_a.sums
        == model_b.sums
        == [sum(int(1024 * c) for c in column) for column in zip(*rows)]
    )
    assert (
        model_a.variances == model_b.variances
        and (model_a.components == model_b.components).all()
    )
    assert model_a.variances == pytest.approx(
        [(1024 * scale) ** 2 for scale in scales], rel=0.1
    )
    assert identity_error(whiten(make_vectors_df(spark, rows), model_a), 3) < 1e-9


def test_drops_invalid_vectors_and_zero_pads_short_ones(spark):
    invalid_rows = [
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [float("-inf")],
        [1e300, 0.0],
    ]
    valid_rows = [
        (None, [2.0, 0.0]),
        (7, [-2.0]),
        (7, [-2.0]),
        (8, []),
        (9, [2.0, 5.0]),
    ]
    df = with_conflicting_columns(make_vectors_df(spark, invalid_rows + valid_rows))
    df = df.selectExpr("*", "'own' AS point", "'own' AS whitened")
    model = fit_whitening(df, grid=QuantizationGrid(scale=1, offset=50))
    assert (model.n, model.sums, len(model.variances)) == (5, [250, 255], 2)

    result = whiten(df, model)
    assert_preserves_conflicting_columns(result)
    assert {row.point for row in result.collect()} == {"own"}
    assert sorted(row.deviation for row in result.collect()) == [25, 125, 125, 125, 500]
    assert identity_error(result, 2) < 1e-14


def test_tied_variances_get_an_orthonormal_basis(spark):
    unit_vectors = np.vstack([np.eye(10), -np.eye(10)]).tolist()
    model = fit_whitening(make_vectors_df(spark, unit_vectors))
    assert model.explained == pytest.approx([0.1] * 8)
    assert (
        identity_error(whiten(make_vectors_df(spark, unit_vectors), model), 8) < 1e-14
    )


@pytest.mark.parametrize(
    ("rows", "n_components"),
    [
        ([], 0),
        ([None], 0),
        ([[]], 0),
        ([[1.0, 2.0]] * 3, 0),
        ([[1.0, 2.0], [3.0, 6.0]], 1),
    ],
)
def test_omits_zero_variance_components(spark, tmp_path, rows, n_components):
    pq.write_table(make_vector_table(rows), tmp_path / "embeddings.parquet")
    assert len(
        whitened_embeddings(spark, str(tmp_path)).collect()
    ) == n_components * len(rows)


def test_deviation_overflowing_bigint_is_kept_as_decimal(spark, tmp_path):
    pq.write_table(
        make_vector_table([[0.0], [2.0**30]]), tmp_path / "embeddings.parquet"
    )
    result = whitened_embeddings(spark, str(tmp_path)).select(
        "deviation", "exact_deviation"
    )
    assert [tuple(row) for row in result.collect()] == [(None, Decimal(2**80))] * 2


def test_rejects_vector_exceeding_max_dimensions(spark):
    with pytest.raises(Exception, match="more than 4 dimensions"):
        fit_whitening(make_vectors_df(spark, [[0.0] * 5]), most_dimensions=4)
