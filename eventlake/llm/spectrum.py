"""Eigendecomposition of a symmetric integer matrix via its exact characteristic polynomial.

A polynomial is a list of Python integer coefficients, lowest degree first. Matrices must be
positive semidefinite, and their entries may be arbitrarily large.
"""

from __future__ import annotations

import decimal
import math
import random
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction

import numpy as np

# The product of two residues modulo a prime below this limit fits in 64 bits.
PRIME_LIMIT = 1 << 31

# Roots are refined to this many significant bits; eigenvectors are computed at higher precision.
ROOT_BITS = 160
DECIMAL_PRECISION = 76
# Each inverse iteration scales the other eigenvectors' components by (root error / eigenvalue gap).
ITERATIONS = 3


def choose_primes(matrix: np.ndarray) -> list[int]:
    """Return primes whose product exceeds twice any coefficient of the characteristic polynomial.

    The absolute values of the coefficients sum to det(I + matrix), which by Hadamard's inequality
    is at most the product of that matrix's diagonal entries.
    """
    bound = 2 * math.prod(1 + entry for entry in matrix.diagonal())
    divisors = np.arange(3, math.isqrt(PRIME_LIMIT) + 1, 2, dtype=np.uint32)
    primes = []
    product = 1
    candidate = PRIME_LIMIT - 1
    while product <= bound:
        if pow(2, candidate - 1, candidate) == 1 and (candidate % divisors).all():
            primes.append(candidate)
            product *= candidate
        candidate -= 2
    return primes


def characteristic_polynomial_mod(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime`` using Hessenberg reduction."""
    hessenberg = _reduce_to_hessenberg((matrix % prime).astype(np.int64), prime)
    size = len(hessenberg)
    # Row m holds the polynomial of the leading m x m submatrix, expanded along its last column.
    polynomials = np.zeros((size + 1, size + 1), np.int64)
    polynomials[0, 0] = 1
    subdiagonal_products = np.ones(size, np.int64)
    for m in range(size):
        subdiagonal_products[:m] = (
            subdiagonal_products[:m] * hessenberg[m, m - 1] % prime
        )
        weights = hessenberg[: m + 1, m] * subdiagonal_products[: m + 1] % prime
        expansion = (weights[:, None] * polynomials[: m + 1] % prime).sum(axis=0)
        polynomials[m + 1] = (np.roll(polynomials[m], 1) - expansion) % prime
    return polynomials[size]


def _reduce_to_hessenberg(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Eliminate the entries below the subdiagonal in place, using similarity transformations."""
    for pivot in range(1, len(matrix) - 1):
        nonzero_rows = pivot + np.flatnonzero(matrix[pivot:, pivot - 1])
        if not len(nonzero_rows):
            continue
        swap = [pivot, nonzero_rows[0]]
        matrix[swap] = matrix[swap[::-1]]
        matrix[:, swap] = matrix[:, swap[::-1]]
        below = slice(pivot + 1, None)
        factors = (
            matrix[below, pivot - 1]
            * pow(int(matrix[pivot, pivot - 1]), -1, prime)
            % prime
        )
        matrix[below] = (matrix[below] - np.outer(factors, matrix[pivot])) % prime
        column_update = (matrix[:, below] * factors % prime).sum(axis=1)
        matrix[:, pivot] = (matrix[:, pivot] + column_update) % prime
    return matrix


def solve_chinese_remainder(
    primes: Sequence[int], residues: Sequence[Sequence[int]]
) -> list[int]:
    """Reconstruct the integers closest to zero from one row of ``residues`` per prime."""
    values, modulus = [0] * len(residues[0]), 1
    for prime, row in zip(primes, residues, strict=True):
        inverse = pow(modulus, -1, prime)
        values = [
            v + modulus * ((r - v % prime) * inverse % prime)
            for v, r in zip(values, row)
        ]
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in values]


def find_largest_roots(polynomial: Sequence[int], max_roots: int) -> list[Fraction]:
    """Return up to ``max_roots`` positive roots in descending order, with multiplicity.

    Roots are isolated by bisection and then refined to ``ROOT_BITS`` significant bits, using only
    integer arithmetic. Roots that agree to that precision are returned as equal.
    """
    n_zero_roots = next(
        power for power, coefficient in enumerate(polynomial) if coefficient
    )
    polynomial, roots = polynomial[n_zero_roots:], []
    if len(polynomial) == 1:
        return roots
    # No root exceeds the sum of the roots. Each interval tracks the root count above each endpoint.
    upper_bound = Fraction(1 << (-polynomial[-2]).bit_length())
    intervals = [(Fraction(0), upper_bound, len(polynomial) - 1, 0)]
    while intervals and len(roots) < max_roots:
        low, high, n_above_low, n_above_high = intervals.pop()
        n_inside = n_above_low - n_above_high
        mid = (low + high) / 2
        if n_inside == 0 or (high - low) * (1 << ROOT_BITS) <= low:
            roots += [mid] * n_inside
            continue
        scaled = _scale_roots(polynomial, mid.denominator)
        if n_inside == 1:
            sign_above_root = -1 if n_above_high % 2 else 1
            n_above_mid = n_above_high + (
                _evaluate_polynomial(scaled, mid.numerator) * sign_above_root < 0
            )
        else:
            n_above_mid = _count_roots_above(scaled, mid.numerator)
        intervals += [
            (low, mid, n_above_low, n_above_mid),
            (mid, high, n_above_mid, n_above_high),
        ]
    return roots[:max_roots]


def _scale_roots(polynomial: Sequence[int], factor: int) -> list[int]:
    """Return the polynomial with its roots multiplied by ``factor``, a power of two."""
    bits = factor.bit_length() - 1
    degree = len(polynomial) - 1
    return [
        coefficient << bits * (degree - power)
        for power, coefficient in enumerate(polynomial)
    ]


def _evaluate_polynomial(polynomial: Sequence[int], x: int) -> int:
    value = 0
    for coefficient in reversed(polynomial):
        value = value * x + coefficient
    return value


def _count_roots_above(polynomial: Sequence[int], threshold: int) -> int:
    """Count the roots above ``threshold`` using a Taylor shift and Descartes' rule of signs.

    The count is exact because all roots are real.
    """
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for power in range(len(shifted) - 2, i - 1, -1):
            shifted[power] += threshold * shifted[power + 1]
    signs = [coefficient > 0 for coefficient in shifted if coefficient]
    return sum(sign != next_sign for sign, next_sign in zip(signs, signs[1:]))


def compute_eigenvectors(
    matrix: np.ndarray, eigenvalues: Sequence[Fraction]
) -> np.ndarray:
    """Return one unit eigenvector per eigenvalue, as rows, using inverse iteration.

    Each vector is orthogonalised against the previous ones, so a repeated eigenvalue gets a basis
    of its eigenspace. The sign is chosen so that the largest-magnitude entry is positive.
    """
    rng, eigenvectors = random.Random(0), []
    with decimal.localcontext(prec=DECIMAL_PRECISION):
        for eigenvalue in eigenvalues:
            shift = Decimal(eigenvalue.numerator) / eigenvalue.denominator
            lu, permutation = _lu_factorise(
                matrix * Decimal(1) - np.diag([shift] * len(matrix))
            )
            vector = np.array([Decimal(rng.gauss(0, 1)) for _ in matrix])
            for _ in range(ITERATIONS):
                vector = _lu_solve(lu, vector[permutation])
                for previous in eigenvectors:
                    vector -= previous * (previous @ vector)
                vector /= (vector @ vector).sqrt()
            eigenvectors.append(vector if max(vector, key=abs) > 0 else -vector)
    return np.array(eigenvectors, float).reshape(len(eigenvalues), len(matrix))


def _lu_factorise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """LU-factorise in place with partial pivoting, returning the factors and row permutation."""
    permutation = np.arange(len(matrix))
    for k in range(len(matrix)):
        swap = [k, k + np.argmax(np.abs(matrix[k:, k]))]
        matrix[swap], permutation[swap] = matrix[swap[::-1]], permutation[swap[::-1]]
        # The matrix is nearly singular by design, so a pivot can round to zero.
        matrix[k, k] = matrix[k, k] or Decimal(10) ** -DECIMAL_PRECISION
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])
    return matrix, permutation


def _lu_solve(lu: np.ndarray, vector: np.ndarray) -> np.ndarray:
    for k in range(len(vector)):
        vector[k + 1 :] -= lu[k + 1 :, k] * vector[k]
    for k in reversed(range(len(vector))):
        vector[k] /= lu[k, k]
        vector[:k] -= lu[:k, k] * vector[k]
    return vector
