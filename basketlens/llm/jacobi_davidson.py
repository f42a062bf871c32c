"""Largest eigenvalues of a symmetric matrix that is known only by its products.

Jacobi-Davidson: the wanted eigenvectors are approximated in a subspace. What is missing
from each is the solution of the correction equation, projected to be orthogonal to all
approximations. MINRES solves it roughly, for all wanted vectors side by side, so that one
product with a few columns serves them all. The corrections widen the subspace. A pair whose
residual has reached double precision is locked and taken out of it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]
PRECISE = 1e-13  # of the largest eigenvalue
INNER_STEPS = 4
REDUCTION = 0.1
MOST_TURNS = 200


def minres(operator: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Columns ``x`` with a small ``operator(x) - right``, each by its own MINRES."""
    tiny = np.finfo(float).tiny
    goal = reduction * np.linalg.norm(right, axis=0)
    beta = np.maximum(np.linalg.norm(right, axis=0), tiny)
    v, before = right / beta, np.zeros_like(right)
    x, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, beta = beta, np.zeros_like(beta)
    cos, cos_before, sin, sin_before = np.ones_like(beta), np.ones_like(beta), 0 * beta, 0 * beta
    for _ in range(steps):
        image = operator(v)
        alpha = (v * image).sum(axis=0)
        after = image - alpha * v - beta * before
        beta_after = np.linalg.norm(after, axis=0)
        turned = cos * alpha - cos_before * sin * beta
        length = np.maximum(np.hypot(turned, beta_after), tiny)
        w, w_before = (v - (sin * alpha + cos_before * cos * beta) * w - sin_before * beta * w_before) / length, w
        cos, cos_before, sin, sin_before = turned / length, cos, beta_after / length, sin
        x += cos * left * w
        left = -sin * left
        if (np.abs(left) <= goal).all():
            break
        v, before, beta = after / np.maximum(beta_after, tiny), v, beta_after
    return x


def without(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``vectors`` without their parts along orthonormal ``directions``; twice, against rounding."""
    for _ in range(2):
        vectors = vectors - directions @ (directions.T @ vectors)
    return vectors


def largest_eigenpairs(product: Product, width: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.
    Eigenvalues that are zero to double precision are left out."""
    count = min(count, width)
    keep = min(width, 2 * count)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, keep)))[0]
    image, locked = product(basis), np.zeros((width, 0))
    for _ in range(MOST_TURNS):
        values, inner = np.linalg.eigh(basis.T @ image)
        inner = inner[:, ::-1]
        basis, image, values = basis @ inner, image @ inner, values[::-1]
        largest = max(values[0], largest) if locked.shape[1] else values[0]
        wanted = min(count - locked.shape[1], basis.shape[1])
        residual = without(locked, image[:, :wanted] - basis[:, :wanted] * values[:wanted])
        open_pairs = np.flatnonzero(np.linalg.norm(residual, axis=0) > PRECISE * largest)
        settled = int(open_pairs[0]) if len(open_pairs) else wanted
        locked = np.column_stack([locked, basis[:, :settled]])
        if locked.shape[1] == count:
            break
        basis, image, values = basis[:, settled:], image[:, settled:], values[settled:]
        known = np.column_stack([locked, basis[:, :wanted - settled]])
        shifts = values[:wanted - settled]

        def corrected(t: np.ndarray) -> np.ndarray:
            t = without(known, t)
            return without(known, product(t) - t * shifts)

        more = minres(corrected, -without(known, residual[:, settled:]), INNER_STEPS, REDUCTION)
        if locked.shape[1] + basis.shape[1] + more.shape[1] > max(width, 4 * keep) or basis.shape[1] > 3 * keep:
            basis, image = basis[:, :keep], image[:, :keep]
        more = without(np.column_stack([locked, basis]), more / np.maximum(np.linalg.norm(more, axis=0), 1e-300))
        directions, sizes, _ = np.linalg.svd(more, full_matrices=False)
        more = without(np.column_stack([locked, basis]), directions[:, sizes > 1e-8])
        more = np.linalg.qr(more)[0]
        basis, image = np.column_stack([basis, more]), np.column_stack([image, product(more)])
    else:
        raise ArithmeticError(f"no double precision after {MOST_TURNS} turns")
    values, inner = np.linalg.eigh(locked.T @ product(locked))
    values, vectors = values[::-1], (locked @ inner)[:, ::-1]
    real = values > PRECISE * values[0]
    return values[real], vectors[:, real]
