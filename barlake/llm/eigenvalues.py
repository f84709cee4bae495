"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

# Bound on the growth of elements that a single pivot may cause (Bunch and Parlett).
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``.

    By Sylvester's law of inertia these are the positive pivots of an LDL^T
    factorisation of the shifted matrix.  Pivots are single entries or blocks
    of two, which have one eigenvalue of each sign.
    """
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        one = int(diagonal.argmax())
        off = np.abs(a - np.diag(np.diag(a)))
        two = np.unravel_index(off.argmax(), a.shape)
        if not max(diagonal[one], off[two]):
            break
        if diagonal[one] >= _PIVOT * off[two]:
            positive += a[one, one] > 0
            pivot = [one]
        else:
            positive += 1
            pivot = list(two)
        rest = np.setdiff1d(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
        a = (a + a.T) / 2
    return positive


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` greatest positive eigenvalues, falling, and their unit eigenvectors.

    Counts of eigenvalues above trial values cut the axis until each wanted
    eigenvalue has an interval of its own.  Rayleigh quotient iteration then
    finds it, and may not leave that interval, so the counts at its ends prove
    the eigenvalue's number.  Eigenvalues too close to part share an interval
    and get orthogonal vectors in their common space.  Eigenvalues that are
    zero but for rounding are left out.
    """
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-12)
    tiny = top * size * np.finfo(float).eps
    wanted = min(most, count_above(matrix, tiny)) if top else 0
    values, vectors = [], np.zeros((size, 0))
    above = {tiny: count_above(matrix, tiny), top: 0} if wanted else {}
    while len(values) < wanted:
        low, high, within = _slice(matrix, len(values), above, 8 * tiny)
        for _ in range(min(within, wanted - len(values))):
            value, vector = _refined(matrix, low, high, within, vectors)
            values.append(value)
            vectors = np.column_stack([vectors, vector])
    order = np.argsort(values)[::-1].astype(int)
    return np.array(values)[order], vectors[:, order]


def _slice(matrix: np.ndarray, found: int, above: dict[float, int], narrow: float) -> tuple[float, float, int]:
    """An interval that holds the next eigenvalue after the first ``found``, and how many it holds.

    ``above`` keeps the counts made so far, by trial value.
    """
    while True:
        low = max(v for v, n in above.items() if n > found)
        high = min(v for v, n in above.items() if n <= found)
        if above[low] == found + 1 or high - low <= narrow:
            return low, high, above[low] - found
        middle = (low + high) / 2
        above[middle] = count_above(matrix, middle)


def _refined(matrix: np.ndarray, low: float, high: float, within: int, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair with its value between ``low`` and ``high``, orthogonal to the known ones."""
    identity = np.eye(len(matrix))

    def solved(shift: float, x: np.ndarray) -> np.ndarray:
        try:
            y = np.linalg.solve(matrix - shift * identity, x)
        except np.linalg.LinAlgError:
            # The shift is an eigenvalue to the last digit.
            y = np.linalg.solve(matrix - shift * (1 + 4 * np.finfo(float).eps) * identity, x)
        for _ in range(2):
            y -= known @ (known.T @ y)
            y /= np.linalg.norm(y)
        return y

    x = np.random.default_rng(known.shape[1]).normal(size=len(matrix))
    narrow = 8 * np.finfo(float).eps * np.linalg.norm(matrix)
    while True:
        # The middle of the interval is closer to its own eigenvalue than to any other.
        middle = (low + high) / 2
        for _ in range(3):
            x = solved(middle, x)
        for _ in range(12):
            value = float(x @ matrix @ x)
            error = float(np.linalg.norm(matrix @ x - value * x))
            if within == 1 and not low - narrow <= value <= high + narrow:
                break
            if error <= 8 * narrow or within > 1 or high - low <= narrow:
                return value, x
            x = solved(value, x)
        if count_above(matrix, middle) > known.shape[1]:
            low = middle
        else:
            high = middle
