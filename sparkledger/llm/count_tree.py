"""An R-tree over count vectors, joined with itself under an overlap bound.

A set's members are hashed into groups, and the counts per group are a point.
Two sets can share no more members than the sum, over the groups, of the
smaller count. The same sum over two boxes' upper corners bounds every pair
of sets in them, so a pair of boxes below the needed overlap is left out
whole.
"""

from __future__ import annotations

import numpy as np

#: Groups that members are hashed into: the dimensions of a point.
GROUPS = 512
#: Points in a leaf.
LEAF = 16
#: Pairs bounded at once.
STEP = 20_000


def counts(members: np.ndarray) -> np.ndarray:
    """The point of a set of 64-bit hashes; 255 stands for that count or any higher one."""
    return np.minimum(np.bincount((members >> np.uint64(40)) % np.uint64(GROUPS), minlength=GROUPS), 255).astype(np.uint8)


def needed(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap with which sets of these sizes are ``percent`` similar."""
    return -(-percent * (a + b) // (100 + percent))


def _reaches(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Whether the smaller counts sum up to the least overlap, or may do so."""
    both = np.minimum(a, b)
    return (both.sum(axis=1) >= least) | (both == 255).any(axis=1)


def may_match(points: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether the bound of each pair of rows reaches the needed overlap."""
    out = np.zeros(len(i), bool)
    for k in range(0, len(i), STEP):
        a, b = i[k:k + STEP], j[k:k + STEP]
        out[k:k + STEP] = _reaches(points[a], points[b], needed(sizes[a], sizes[b], percent))
    return out


def _order(points: np.ndarray) -> np.ndarray:
    """An order in which close points stand together: halves by the widest coordinate, again and again."""
    out, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            out.append(rows)
            continue
        some = points[rows]
        rows = rows[np.argsort(some[:, np.ptp(some, axis=0).argmax()], kind="stable")]
        half = LEAF << max(0, int(np.ceil(np.log2(len(rows) / LEAF))) - 1)
        todo += [rows[half:], rows[:half]]
    return np.concatenate(out)


def candidate_pairs(points: np.ndarray, sizes: np.ndarray, classes: np.ndarray,
                    percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of different classes whose bound reaches the needed overlap.

    No pair of sets that are ``percent`` similar is left out. Memory follows
    the surviving boxes and pairs, not the square of the rows.
    """
    if len(sizes) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    magnitude = np.minimum(12 * np.log2(sizes + 1), 255).astype(np.uint8)
    order = _order(np.column_stack([points, magnitude]))
    tops, least = [points[order]], [sizes[order]]
    first, last = [classes[order]], [classes[order]]
    width = LEAF
    while len(tops[-1]) > 1:
        cut = np.arange(0, len(tops[-1]), width)
        tops.append(np.maximum.reduceat(tops[-1], cut))
        least.append(np.minimum.reduceat(least[-1], cut))
        first.append(np.minimum.reduceat(first[-1], cut))
        last.append(np.maximum.reduceat(last[-1], cut))
        width = 2
    left, right = [], []
    todo = [(len(tops) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if len(a) > STEP:
            todo += [(level, a[STEP:], b[STEP:]), (level, a[:STEP], b[:STEP])]
            continue
        same = (first[level][a] == last[level][a]) & (first[level][b] == last[level][b]) & (first[level][a] == first[level][b])
        a, b = a[~same], b[~same]
        keep = _reaches(tops[level][a], tops[level][b], needed(least[level][a], least[level][b], percent))
        a, b = a[keep], b[keep]
        if level == 0:
            left.append(order[a])
            right.append(order[b])
        elif len(a):
            fan = LEAF if level == 1 else 2
            below = len(tops[level - 1])
            i, j = np.divmod(np.arange(fan * fan), fan)
            a, b = (a[:, None] * fan + i).ravel(), (b[:, None] * fan + j).ravel()
            keep = (a < below) & (b < below) & ((a < b) if level == 1 else (a <= b))
            todo.append((level - 1, a[keep], b[keep]))
    return np.concatenate(left or [np.zeros(0, np.int64)]), np.concatenate(right or [np.zeros(0, np.int64)])
