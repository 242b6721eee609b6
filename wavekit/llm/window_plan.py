"""Which piece lengths share a window, from the histogram of lengths alone."""

from __future__ import annotations

import numpy as np

CLASS = 4
MOST_PADDING = 1 / 64


def combinations(classes: int) -> list[tuple[int, ...]]:
    """All ways to fill `classes` with one to three whole sizes, in falling order."""
    pairs = [(a, classes - a) for a in range(classes - 1, (classes - 1) // 2, -1)]
    triples = [(a, b, classes - a - b) for a in range(classes - 2, 0, -1) for b in range(min(a, classes - a - 1), 0, -1) if b >= classes - a - b]
    return [(classes,), *pairs, *triples]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, steps: int = 400) -> np.ndarray:
    """x >= 0 that brings matrix @ x near target, by accelerated projected gradients."""
    x = ahead = np.zeros(matrix.shape[1])
    rate = 1 / np.linalg.norm(matrix @ matrix.T, 2)
    for k in range(steps):
        new = np.maximum(ahead - rate * (matrix.T @ (matrix @ ahead - target)), 0)
        ahead = new + k / (k + 3) * (new - x)
        x = new
    return x


def plan_windows(histogram: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) of windows that hold histogram[n] pieces of n tokens each, 0 < n <= window.

    Lengths are put into classes of CLASS tokens. Least squares gives the repeats
    of each combination of up to three classes that fills a window. They are
    rounded down to what the histogram has, and greedy filling packs the rest:
    the longest piece left, then again and again the longest that still fits.
    """
    left = histogram.astype(np.int64).copy()
    classes = window // CLASS
    of = -(-np.arange(window + 1) // CLASS)
    combos = combinations(classes)
    matrix = np.zeros((classes + 1, len(combos)))
    for i, combo in enumerate(combos):
        for c in combo:
            matrix[c, i] += 1
    target = np.bincount(of, left, classes + 1)
    scale = max(target.max(), 1)
    repeats = np.floor(non_negative_least_squares(matrix, target / scale) * scale + 1e-6).astype(np.int64)
    plan = []
    for i in np.argsort(-repeats, kind="stable"):
        wanted = int(repeats[i])
        while wanted > 0:
            lengths: list[int] = []
            for c in combos[i]:  # the longest lengths of each class that are left
                n = next((n for n in range(c * CLASS, (c - 1) * CLASS, -1) if left[n] > lengths.count(n)), 0)
                if not n:
                    break
                lengths.append(n)
            if len(lengths) < len(combos[i]):
                break
            wanted -= _take(left, lengths, plan, wanted)
    while left.any():
        lengths, room = [], window
        used = left.copy()
        while len(fits := np.flatnonzero(used[: room + 1])):
            lengths.append(int(fits[-1]))
            used[fits[-1]] -= 1
            room -= lengths[-1]
        _take(left, lengths, plan, int(left.max()))
    return plan


def plan_with_cuts(histogram: np.ndarray, window: int) -> tuple[list[tuple[tuple[int, ...], int]], np.ndarray]:
    """A plan with little padding, and how many pieces of each length it cuts at half a window.

    Pieces over half a window can't share one. Where one leaves more than
    MOST_PADDING of its window empty it is cut: the first parts fill windows in
    pairs, and the short ones fill gaps.
    """
    plan = plan_windows(histogram, window)
    half, cuts = window // 2, np.zeros(window + 1, np.int64)
    for lengths, repeats in plan:
        if half < max(lengths) < window and window - sum(lengths) > MOST_PADDING * window:
            cuts[max(lengths)] += repeats
    if not cuts.any():
        return plan, cuts
    parts = histogram - cuts
    parts[half] += cuts.sum()
    parts[1 : window - half] += cuts[half + 1 : window]
    return plan_windows(parts, window), cuts


def _take(left: np.ndarray, lengths: list[int], plan: list, most: int) -> int:
    times = min(most, *(int(left[n]) // lengths.count(n) for n in lengths))
    for n in lengths:
        left[n] -= times
    plan.append((tuple(lengths), times))
    return times
