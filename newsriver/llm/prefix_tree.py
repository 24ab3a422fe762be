"""Set similarity join of a bounded number of sets by a prefix tree."""

from __future__ import annotations

import numpy as np

#: Most cells of the table that tells which probing set has which element.
CELLS = 1 << 26


class PrefixTree:
    """Sets as sorted sequences of elements, common elements first, so that similar sets share long paths.

    The tree is the sorted list of sequences: a node is a range of them with a
    common beginning, whose length ``shared`` tells between neighbours.
    Elements that only one set has can't be in any overlap; they count in the
    ``sizes`` alone.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        lengths = np.array([len(s) for s in sets])
        elements, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        order = np.argsort(-count, kind="stable")
        rank = np.empty(len(elements), np.int64)
        rank[order] = np.arange(len(order))
        self.width = int((count >= 2).sum())
        owner, rank = np.repeat(np.arange(len(sets)), lengths), rank[code]
        kept = rank < self.width
        keys = np.sort(owner[kept] * self.width + rank[kept])
        self.keys, self.start = keys, np.searchsorted(keys, np.arange(len(sets) + 1) * self.width)
        paths = [keys[a:b] - i * self.width for i, (a, b) in enumerate(zip(self.start[:-1], self.start[1:], strict=True))]
        self.order = np.array(sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes()), np.int64)
        self.paths = [paths[i] for i in self.order]
        self.length, self.sizes = np.diff(self.start), np.asarray(sizes)
        self.shared = np.array([0, *(common(a, b) for a, b in zip(self.paths, self.paths[1:]))], np.int64)

    def join(self, percent: int):
        """Yield ``(i, others)``: ``others`` are sets after ``i`` in the input whose Jaccard similarity to it is ``percent`` or more."""
        step = max(1, CELLS // max(1, self.width))
        for first in range(0, len(self.paths), step):
            yield from self._probe(np.arange(first, min(first + step, len(self.paths))), percent)

    def _probe(self, probes: np.ndarray, percent: int):
        """Walk the tree once for all ``probes``: each node adds its elements to the overlaps of those still in play."""
        has = np.zeros((self.width, len(probes)), bool)
        a, b = self.start[probes[0]], self.start[probes[-1] + 1]
        owner, element = np.divmod(self.keys[a:b], max(1, self.width))
        has[element, owner - probes[0]] = True
        length, size = self.length[self.order], self.sizes[self.order]
        nodes = [(0, len(self.paths), 0, probes, np.zeros(len(probes), np.int64))]
        while nodes:
            low, high, depth, active, overlap = nodes.pop()
            path = self.paths[low]
            end = int(self.shared[low + 1:high].min()) if high - low > 1 else len(path)
            if end > depth:
                overlap = overlap + has[np.ix_(path[depth:end], active - probes[0])].sum(0)
                rest = self.start[active + 1] - np.searchsorted(self.keys, active * self.width + path[end - 1], "right")
            else:
                rest = self.length[active]
            # No set below can add more than what is left of it or of the probing set, and the smallest needs the least.
            most = overlap + np.minimum(rest, length[low:high].max() - end)
            near = (100 + percent) * most >= percent * (self.sizes[active] + size[low:high].min())
            active, overlap = active[near], overlap[near]
            if not len(active):
                continue
            while low < high and length[low] == end:
                i = self.order[low]
                linked = active[(active > i) & ((100 + percent) * overlap >= percent * (self.sizes[active] + self.sizes[i]))]
                if len(linked):
                    yield i, linked
                low += 1
            if low < high:
                cuts = [low, *(low + 1 + np.flatnonzero(self.shared[low + 1:high] <= end)), high]
                nodes += [(a, b, end, active, overlap) for a, b in zip(cuts, cuts[1:])]


def common(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning."""
    n = min(len(a), len(b))
    different = np.flatnonzero(a[:n] != b[:n])
    return int(different[0]) if len(different) else n
