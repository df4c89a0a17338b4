"""Largest eigenpairs of a symmetric matrix that is known only by its products.

Jacobi-Davidson: a small search space is kept with its products.  Its best
vectors are approximate eigenvectors; for each, MINRES solves a correction
equation roughly, outside the vectors found so far, and the corrections extend
the space.  Finished pairs are locked and leave the space.  All vectors of a step go
through one product, so the number of products does not rise with their number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

INNER_STEPS = 2
SPACE = 10  # search space before a restart, times the pairs wanted
EXACT = 64 * np.finfo(float).eps
SMALL = 1e-10


def outside(basis: np.ndarray, v: np.ndarray) -> np.ndarray:
    """The part of each column that is orthogonal to the columns of ``basis``; done twice against rounding."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def new_directions(basis: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Orthonormal columns for what ``v`` adds to ``basis``; directions that add nothing are left out."""
    found = basis
    for column in v.T:
        length = np.linalg.norm(column)
        if length and found.shape[1] < len(v):
            rest = outside(found, column[:, None] / length)
            left = np.linalg.norm(rest)
            if left > SMALL:
                rest = outside(found, rest / left)
                found = np.hstack([found, rest / np.linalg.norm(rest)])
    return found[:, basis.shape[1]:]


def corrections(product: Callable[[np.ndarray], np.ndarray], values: np.ndarray, known: np.ndarray,
                residuals: np.ndarray, steps: int) -> np.ndarray:
    """MINRES for (A - value) t = -residual outside ``known``, one column per pair, all columns in step."""
    v = outside(known, -residuals)
    beta = np.linalg.norm(v, axis=0)
    live = beta > 0
    v = v / np.where(live, beta, 1)
    before, t = np.zeros_like(v), np.zeros_like(v)
    d1, d2 = np.zeros_like(v), np.zeros_like(v)
    rest, last_beta = beta.copy(), np.zeros_like(beta)
    c1, s1, c2, s2 = np.ones_like(beta), np.zeros_like(beta), np.ones_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        w = outside(known, product(v) - values * v)
        alpha = (v * w).sum(axis=0)
        w = w - alpha * v - last_beta * before
        beta = np.linalg.norm(w, axis=0)
        # The new column of the tridiagonal matrix under the two rotations before it, then its own rotation.
        far, mid = s2 * last_beta, c2 * last_beta
        near, low = c1 * mid + s1 * alpha, c1 * alpha - s1 * mid
        size = np.hypot(low, beta)
        live &= size > 0
        size = np.where(live, size, 1)
        c, s = np.where(live, low / size, 1), np.where(live, beta / size, 0)
        d = (v - near * d1 - far * d2) / size
        t = t + np.where(live, c * rest, 0) * d
        rest = -s * rest
        before, v = v, w / np.where(beta > 0, beta, 1)
        d1, d2, last_beta = d, d1, beta
        c2, s2, c1, s1 = c1, s1, c, s
    return outside(known, t)


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, k: int,
                       inner_steps: int = INNER_STEPS, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with a few columns at once.  A pair is
    finished when its residual is as small as double precision allows, or when
    the search space has become the whole space.
    """
    k = min(k, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    space = new_directions(locked, np.random.default_rng(11).normal(size=(size, min(size, 2 * k))))
    images = product(space)
    top = 0.0
    for _ in range(rounds):
        small = space.T @ images
        ritz, mix = np.linalg.eigh((small + small.T) / 2)
        ritz, mix = ritz[::-1], mix[:, ::-1]
        space, images = space @ mix, images @ mix
        top = max(top, abs(ritz).max(initial=0.0))
        residuals = images - ritz * space
        whole = space.shape[1] + locked.shape[1] == size
        wanted = k - locked.shape[1]
        good = (np.linalg.norm(residuals[:, :wanted], axis=0) <= EXACT * top) | whole
        done = wanted if good.all() else int(good.argmin())
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, ritz[:done])
        if done == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, images, ritz, residuals = space[:, done:], images[:, done:], ritz[done:], residuals[:, done:]
        wanted -= done
        if space.shape[1] > SPACE * k:
            space, images = space[:, : 3 * k], images[:, : 3 * k]
        step = corrections(product, ritz[:wanted], np.hstack([locked, space[:, :wanted]]), residuals[:, :wanted], inner_steps)
        added = new_directions(np.hstack([locked, space]), step)
        if not added.shape[1]:
            added = new_directions(np.hstack([locked, space]), np.random.default_rng(space.shape[1]).normal(size=(size, wanted)))
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])
    raise ArithmeticError(f"{k - locked.shape[1]} of {k} eigenpairs did not settle")
