"""Join of similar sets by a tree of signatures.

A set's signature is a bitmap of its hashed members.  A node of the tree holds
the OR of its children's bitmaps, the range of their set sizes, and the most
members that any set below has beyond its number of bits.  From two nodes
follows the largest overlap that any pair of sets below them can have; where
that is too small for the threshold, the whole pair of nodes is left out.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIRS_AT_ONCE = 1 << 14


class Level:
    """Nodes of equal height, as one array for each property."""

    def __init__(self, bits: np.ndarray, low: np.ndarray, high: np.ndarray, extra: np.ndarray, group: np.ndarray):
        self.bits, self.low, self.high, self.extra, self.group = bits, low, high, extra, group

    def parents(self) -> Level:
        at = np.arange(0, len(self.low), FANOUT)
        first, last = np.minimum.reduceat(self.group, at), np.maximum.reduceat(self.group, at)
        return Level(
            np.bitwise_or.reduceat(self.bits, at),
            np.minimum.reduceat(self.low, at),
            np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.extra, at),
            np.where((first == last) & (first >= 0), first, -1),
        )


def bitmap(members: np.ndarray, n_words: int) -> np.ndarray:
    """Bitmap of ``64 * n_words`` bits with one bit set for each member's hash."""
    bits = np.zeros(n_words * 64, np.uint8)
    bits[(members % np.uint64(n_words * 64)).astype(np.int64)] = 1
    return np.packbits(bits).view(np.uint64)


def required_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Fewest common members with which sets of sizes ``a`` and ``b`` have a Jaccard similarity of ``percent`` %."""
    return -(-percent * (a + b) // (100 + percent))


def _possible(x: Level, i: np.ndarray, y: Level, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets below nodes ``i`` of ``x`` and ``j`` of ``y`` can be similar and aren't known to be connected."""
    open_ = (x.group[i] != y.group[j]) | (x.group[i] < 0)
    open_ &= (100 * x.high[i] >= percent * y.low[j]) & (100 * y.high[j] >= percent * x.low[i])
    i, j = i[open_], j[open_]
    most = np.bitwise_count(x.bits[i] & y.bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(x.extra[i], y.extra[j])
    open_[open_] = np.minimum(most, np.minimum(x.high[i], y.high[j])) >= required_overlap(x.low[i], y.low[j], percent)
    return open_


def _root(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def connect_similar(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> np.ndarray:
    """Groups of sets connected by a Jaccard similarity of at least ``percent`` %.

    ``sets`` are sorted arrays of 64-bit hashes.  Sets with equal labels are
    connected beforehand.  Returns for each set the position of the first set of
    its group.  Empty sets are similar to nothing.

    Pairs inside one group need no comparison.  So every set is first compared
    with the first one, and the tree is built group by group, where a node whose
    sets all belong to one group is passed over against itself and its like.
    """
    n = len(sets)
    _, first, same = np.unique(labels, return_index=True, return_inverse=True)
    parent = first[same].tolist()
    sizes = np.array([len(s) for s in sets], np.int64)

    def compare(i: int, j: int) -> None:
        a, b = _root(parent, i), _root(parent, j)
        if a == b or not sizes[i] or not sizes[j]:
            return
        small, large = (sets[i], sets[j]) if sizes[i] < sizes[j] else (sets[j], sets[i])
        at = np.searchsorted(large, small)
        at[at == len(large)] = 0
        common = int((large[at] == small).sum())
        if 100 * common >= percent * (sizes[i] + sizes[j] - common):
            parent[max(a, b)] = min(a, b)

    for i in range(1, n):
        compare(0, i)
    groups = np.array([_root(parent, i) for i in range(n)])
    if n > 2 and groups.any():
        order = np.lexsort((sizes, groups))
        n_words = 1 << max(0, int(sizes.max() - 1).bit_length() - 5)  # two to four bits for each member
        bits = np.array([bitmap(sets[i], n_words) for i in order])
        extra = sizes[order] - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        levels = [Level(bits, sizes[order], sizes[order], extra, groups[order])]
        while len(levels[-1].low) > 1:
            levels.append(levels[-1].parents())
        _traverse(levels, lambda i, j: compare(int(order[i]), int(order[j])), percent)
    return np.array([_root(parent, i) for i in range(n)])


def _traverse(levels: list[Level], compare, percent: int) -> None:
    """Descend the tree against itself from the root and compare the sets of all pairs of leaves that are left."""
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    step = np.arange(FANOUT)
    while waiting:
        height, i, j = waiting.pop()
        if len(i) > PAIRS_AT_ONCE:
            waiting += [(height, i[k : k + PAIRS_AT_ONCE], j[k : k + PAIRS_AT_ONCE]) for k in range(0, len(i), PAIRS_AT_ONCE)]
            continue
        level = levels[height]
        left = _possible(level, i, level, j, percent)
        i, j = i[left], j[left]
        if height == 0:
            for a, b in zip(i, j, strict=True):
                if a != b:
                    compare(a, b)
        elif len(i):
            below = len(levels[height - 1].low)
            a = np.repeat(i[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
            b = np.tile(j[:, None] * FANOUT + step, (1, FANOUT)).ravel()
            keep = (a <= b) & (a < below) & (b < below)
            waiting.append((height - 1, a[keep], b[keep]))
