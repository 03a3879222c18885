"""Singular values and right singular vectors of a small dense matrix, by way of its bidiagonal form.

Householder reflections make the matrix bidiagonal, differential quotient-difference steps with shifts (dqds) find the
squared singular values, and a twisted factorisation per value gives its vector. Nothing is ever subtracted from the
squares but the shifts, so small singular values keep their relative accuracy too.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector ``u`` so that ``x - 2 u (u.x)`` is ``(value, 0, 0, ...)``."""
    scale = np.abs(x).max(initial=0.0)
    if not scale:
        return np.zeros_like(x), 0.0
    u = x / scale
    norm = np.sqrt(u @ u)
    value = -norm if u[0] > 0 else norm
    u[0] -= value
    length = np.sqrt(u @ u)
    return (u / length if length else u), value * scale


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of the bidiagonal form of a square matrix, and the reflectors of its columns."""
    a = np.array(matrix, dtype=float)
    size = len(a)
    diagonal, upper, right = np.zeros(size), np.zeros(max(size - 1, 0)), []
    for k in range(size):
        u, diagonal[k] = _reflector(a[k:, k])
        a[k:, k + 1:] -= 2 * np.outer(u, u @ a[k:, k + 1:])
        if k < size - 1:
            v, upper[k] = _reflector(a[k, k + 1:])
            a[k + 1:, k + 1:] -= 2 * np.outer(a[k + 1:, k + 1:] @ v, v)
            right.append(v)
    return diagonal, upper, right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int]:
    """One dqds step. The last number is the place of the first negative pivot, or -1."""
    new_q, new_e = [], []
    d = q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return new_q, new_e, k
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k]
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    new_q.append(d)
    return new_q, new_e, len(e) if d < 0 else -1


def _corner(q: list[float], e: list[float]) -> float:
    """The smaller eigenvalue of the last two rows: never below the smallest of all."""
    a = q[-2] + (e[-2] if len(e) > 1 else 0.0)
    product = a * q[-1] + (e[-2] * e[-1] if len(e) > 1 else 0.0)
    total = a + q[-1] + e[-1]
    root = np.sqrt(max(total * total - 4 * product, 0.0))
    return 2 * product / (total + root) if total + root else 0.0


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, in falling order, by dqds."""
    found = []
    blocks = [([float(d) ** 2 for d in diagonal], [float(u) ** 2 for u in upper], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            if len(q) == 1 or e[-1] <= EPS ** 2 * (moved + q[-1]) or e[-1] <= TINY:
                found.append(q.pop() + moved)
                e = e[:len(q) - 1] if q else []
                continue
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS ** 2 * (moved + min(q[k], q[k + 1]))
                        or e[k] <= TINY), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _corner(q, e)
            while True:
                if shift <= EPS * moved:
                    shift = 0.0
                new_q, new_e, failed = _step(q, e, shift)
                if failed < 0 or not shift:
                    break
                shift /= 4 if failed < len(e) else 2
            q, e, moved = [max(x, 0.0) for x in new_q], new_e, moved + shift
    return np.sort(np.array(found))[::-1]


def _twisted_vectors(diagonal: np.ndarray, upper: np.ndarray, value: float):
    """Vectors of an unreduced bidiagonal block for one squared singular value, the best twist first."""
    size = len(diagonal)
    d = diagonal ** 2
    low = upper / diagonal[:-1]
    s, p = np.empty(size), np.empty(size)
    down, up = np.empty(size - 1), np.empty(size - 1)
    s[0] = -value
    for k in range(size - 1):
        pivot = s[k] + d[k] or EPS * value
        down[k] = d[k] * low[k] / pivot
        s[k + 1] = down[k] * low[k] * s[k] - value
    p[-1] = d[-1] - value
    for k in range(size - 2, -1, -1):
        pivot = d[k] * low[k] ** 2 + p[k + 1] or EPS * value
        ratio = d[k] / pivot
        up[k] = low[k] * ratio
        p[k] = p[k + 1] * ratio - value
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(size)
        z[twist] = 1.0
        for k in range(twist - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(twist, size - 1):
            z[k + 1] = -up[k] * z[k]
        yield z / np.sqrt(z @ z)


def _rotate_apart(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Turn the vectors within their span until their images are at right angles (one-sided Jacobi)."""
    images = matrix @ vectors
    for _ in range(30):
        turned = False
        for a in range(vectors.shape[1]):
            for b in range(a + 1, vectors.shape[1]):
                x, y, xy = images[:, a] @ images[:, a], images[:, b] @ images[:, b], images[:, a] @ images[:, b]
                if abs(xy) <= 4 * EPS * np.sqrt(x * y):
                    continue
                turned = True
                zeta = (y - x) / (2 * xy)
                t = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1.0, zeta))
                c = 1 / np.hypot(1.0, t)
                turn = np.array([[c, c * t], [-c * t, c]])
                vectors[:, [a, b]] = vectors[:, [a, b]] @ turn
                images[:, [a, b]] = images[:, [a, b]] @ turn
        if not turned:
            break
    return vectors[:, np.argsort(-(images ** 2).sum(axis=0), kind="stable")]


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest singular values of a square matrix, and their right singular vectors as columns.

    Values that are zero to double precision are left out. Vectors of values that lie close together come from
    different twists, are made orthogonal and turned apart, so they are as exact as the distances allow.
    """
    diagonal, upper, reflectors = bidiagonalise(matrix)
    size = len(diagonal)
    largest = max(np.abs(diagonal).max(initial=0.0), np.abs(upper).max(initial=0.0))
    if not largest:
        return np.zeros(0), np.zeros((size, 0))
    # a diagonal entry of exactly zero would stop the factorisations; one far below rounding changes nothing
    diagonal = np.where(np.abs(diagonal) < largest * EPS ** 2, largest * EPS ** 2, diagonal)
    cuts = [0, *(np.flatnonzero(np.abs(upper) <= EPS ** 2 * largest) + 1), size]
    found = []
    for first, last in zip(cuts[:-1], cuts[1:]):
        values = squared_singular_values(diagonal[first:last], upper[first:last - 1])
        found += [(value, first, last) for value in values]
    found.sort(key=lambda v: -v[0])
    found = [v for v in found if v[0] > (size * EPS) ** 2 * found[0][0]]
    # values close to the last wanted one share a subspace with it
    wanted = min(most, len(found))
    while most <= wanted < len(found) and wanted < 2 * most and found[wanted][0] > (1 - 1e-6) * found[wanted - 1][0]:
        wanted += 1
    columns: list[np.ndarray] = []
    for value, first, last in found[:wanted]:
        best, rest = None, 0.0
        for z in _twisted_vectors(diagonal[first:last], upper[first:last - 1], value):
            whole = np.zeros(size)
            whole[first:last] = z
            for _ in range(2):
                for c in columns:
                    whole -= c * (c @ whole)
            length = np.sqrt(whole @ whole)
            if length > rest:
                best, rest = whole / length, length
            if rest > 0.5:
                break
        columns.append(best)
    vectors = np.array(columns).T
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    vectors = _rotate_apart(vectors, np.asarray(matrix, dtype=float))[:, :most]
    return np.sqrt([v[0] for v in found[:vectors.shape[1]]]), vectors
