"""Cover trees over the vectors of one task, and their dual traversal.

After Beygelzimer, Kakade and Langford (2006) and Curtin and others (2013). Distances are between
unit vectors. A node of level l covers its points within 2 / 2**l, its siblings' centres are further
away than that, and its centre is also the centre of its first child. With the points in depth-first
order every node is a range led by its centre, so the level at which each point first is a centre
describes the whole tree. That lets a tree travel as two columns.
"""

from typing import NamedTuple

import numpy as np

from cartpulse.llm.arrays import concat_ranges, find_runs, union_groups

# At this level every point is a node of its own.
_LEAF_LEVEL = 8

# More than rounding can move a distance. Pairs this close to the threshold get the plain cosine.
_ROUNDING_MARGIN = 1e-6

# Small nodes descend together, about this many points at a time.
_POINTS_PER_DESCENT = 32
_NODES_PER_STEP = 128


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Each vector times a power of two, which loses no digit and keeps its squares in range."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Finite vectors other than zero at length one."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_to_distance(cosines: np.ndarray | float) -> np.ndarray:
    """How far apart unit vectors with these cosines are."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def search_radius(min_cosine: float) -> float:
    """A distance beyond which no two vectors link, whatever the rounding."""
    return float(cosine_to_distance(min_cosine)) + _ROUNDING_MARGIN


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points' depth-first order, and in that order the level where each is first a centre."""
    unit = normalize_vectors(vectors)
    cosines = unit @ unit.T
    points = np.arange(len(unit))
    levels = np.where(points == 0, 0, _LEAF_LEVEL)
    centres = [np.zeros_like(points)]
    for level in range(1, _LEAF_LEVEL):
        covering_cosine = 1 - (2 / 2**level) ** 2 / 2
        parents, own = centres[-1], centres[-1].copy()
        uncovered = cosines[points, parents] < covering_cosine
        for point in np.flatnonzero(uncovered):
            if uncovered[point]:
                is_near = cosines[point] >= covering_cosine
                taken = uncovered & is_near & (parents == parents[point])
                own[taken], uncovered[taken], levels[point] = point, False, level
        centres.append(own)
    order = np.lexsort(centres[::-1])
    return order, levels[order]


class _LevelNodes(NamedTuple):
    """The nodes of one level. Node i has the nodes `children[i:i + 2]` of the next below it."""

    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    weights: np.ndarray
    children: np.ndarray


class DualTraversal:
    """All links within one tree, or between two trees that are laid end to end.

    Afterwards `links` holds for each point the total weight of the points that it links with, in a
    single tree its own included, and `labels` the first point of its connected group. `measured`
    counts the distances that were computed.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        levels: np.ndarray,
        weights: np.ndarray,
        min_cosine: float,
    ):
        self.vectors = rescale_vectors(vectors)
        self.unit = normalize_vectors(vectors)
        self.min_cosine = min_cosine
        self.radius = cosine_to_distance(min_cosine)
        self.nodes = [
            self._nodes(levels, weights, level) for level in range(_LEAF_LEVEL + 1)
        ]
        self.links = np.zeros(len(levels), np.int64)
        self.labels = np.arange(len(levels))
        self.measured = 0
        last_root = len(self.nodes[0].starts) - 1
        self.two_trees = last_root > 0
        self._visit(0, np.array([0]), np.array([last_root]), np.array([[True]]))

    def _nodes(
        self, levels: np.ndarray, weights: np.ndarray, level: int
    ) -> _LevelNodes:
        edges = np.append(np.flatnonzero(levels <= level), len(levels))
        starts, sizes = edges[:-1], np.diff(edges)
        covered = np.flatnonzero(levels > level)
        gaps = np.zeros(len(levels))
        gaps[covered] = np.linalg.norm(
            self.unit[covered] - self.unit[np.repeat(starts, sizes)[covered]], axis=1
        )
        children = np.searchsorted(np.flatnonzero(levels <= level + 1), edges)
        radii = np.maximum.reduceat(gaps, starts)
        return _LevelNodes(
            starts, sizes, radii, np.add.reduceat(weights, starts), children
        )

    def _visit(
        self, level: int, left: np.ndarray, right: np.ndarray, undecided: np.ndarray
    ) -> None:
        """Settle the node pairs that lie wholly within or beyond the radius, and split the rest."""
        nodes = self.nodes[level]
        gaps = cosine_to_distance(
            self.unit[nodes.starts[left]] @ self.unit[nodes.starts[right]].T
        )
        spread = np.add.outer(nodes.radii[left], nodes.radii[right] + _ROUNDING_MARGIN)
        self.measured += gaps.size
        linked = undecided & (gaps + spread <= self.radius)
        undecided = undecided & ~linked & (gaps - spread <= self.radius)
        if level == _LEAF_LEVEL:
            for row in np.flatnonzero(undecided.any(axis=1)):
                linked[row, undecided[row]] = self._close_calls(
                    left[row], right[undecided[row]]
                )
        if linked.any():
            self._link(nodes, left, right, linked)
        if level < _LEAF_LEVEL:
            self._descend(level, left, right, undecided)

    def _descend(
        self, level: int, left: np.ndarray, right: np.ndarray, undecided: np.ndarray
    ) -> None:
        nodes = self.nodes[level]
        rows = np.flatnonzero(undecided.any(axis=1))
        counts = np.diff(nodes.children)
        descents = np.cumsum(nodes.sizes[left[rows]]) // _POINTS_PER_DESCENT
        for start, size in zip(*find_runs(descents)):
            some = rows[start : start + size]
            columns = np.flatnonzero(undecided[some].any(axis=0))
            ones, others = left[some], right[columns]
            parents = np.repeat(some, counts[ones])
            children = concat_ranges(nodes.children[ones], counts[ones])
            partners = concat_ranges(nodes.children[others], counts[others])
            for first in range(0, len(children), _NODES_PER_STEP):
                part = slice(first, first + _NODES_PER_STEP)
                inherited = undecided[parents[part]][:, columns].repeat(
                    counts[others], axis=1
                )
                self._visit(level + 1, children[part], partners, inherited)

    def _close_calls(self, point: int, others: np.ndarray) -> np.ndarray:
        one = self.vectors[point]
        many = self.vectors[others]
        cosines = (many * one).sum(axis=1) / np.sqrt(
            (one * one).sum() * (many * many).sum(axis=1)
        )
        return (cosines >= self.min_cosine) | (others == point)

    def _link(
        self,
        nodes: _LevelNodes,
        left: np.ndarray,
        right: np.ndarray,
        linked: np.ndarray,
    ) -> None:
        # Within one tree, every pair is also met the other way round.
        sides = [(left, right, linked), (right, left, linked.T)]
        for own, other, pairs in sides if self.two_trees else sides[:1]:
            gains = pairs @ nodes.weights[other]
            own, gains = own[gains > 0], gains[gains > 0]
            points = concat_ranges(nodes.starts[own], nodes.sizes[own])
            self.links[points] += np.repeat(gains, nodes.sizes[own])
            union_groups(
                self.labels, points, np.repeat(nodes.starts[own], nodes.sizes[own])
            )
        rows, columns = np.nonzero(linked)
        union_groups(
            self.labels, nodes.starts[left[rows]], nodes.starts[right[columns]]
        )
