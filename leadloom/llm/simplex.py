"""Bounds on Euclidean distances from the n-simplex projection (Connor, Vadicamo and Rabitti, 2017).

The pairwise distances of ``n`` pivots define a simplex in ``n - 1`` dimensions. A point's distances
to the pivots then define an *apex* above that simplex: its projection onto the pivots' span, plus
its altitude. The distance between two apexes is a lower bound on the true distance when they are on
the same side of the simplex, and an upper bound when they are on opposite sides.
"""

import numpy as np

# Skip pivots that would push the condition number above this limit. This keeps a bound's rounding
# error far below the margin, a fraction of the two points' summed squared distances to the first pivot.
_MAX_CONDITION_NUMBER = 1e3
_MARGIN = 1e-3


class Simplex:
    """A simplex built from integer points, skipping those too close to the span of earlier pivots."""

    def __init__(self, candidates: np.ndarray):
        self.pivots = candidates[:1]
        self._corners = np.zeros((0, 0))
        for candidate in candidates[1:]:
            (apex,) = self.apexes(candidate[None])
            vertices = np.vstack([np.pad(self._corners, [(0, 0), (0, 1)]), apex])
            if apex[-1] > 0 and np.linalg.cond(vertices) <= _MAX_CONDITION_NUMBER:
                self.pivots = np.vstack([self.pivots, candidate])
                self._corners = vertices

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Compute each point's apex from its pivot distances. The last coordinate is the altitude."""
        sq_distances = np.stack(
            [squared_distances(points, pivot) for pivot in self.pivots], axis=1
        )
        sq_edge_lengths = squared_distances(self.pivots[1:], self.pivots[0])
        dot_products = (sq_distances[:, :1] - sq_distances[:, 1:] + sq_edge_lengths) / 2
        projections = np.linalg.solve(self._corners, dot_products.T).T
        altitudes = np.sqrt(
            np.maximum(sq_distances[:, 0] - (projections**2).sum(axis=1), 0)
        )
        return np.column_stack([projections, altitudes])


def distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the pairwise squared distances between two sets of points."""
    sq_norm_sums = (apexes**2).sum(axis=1)[:, None] + (other_apexes**2).sum(axis=1)
    lower = sq_norm_sums - 2 * apexes @ other_apexes.T
    upper = lower + 4 * np.outer(apexes[:, -1], other_apexes[:, -1])
    return lower - _MARGIN * sq_norm_sums, upper + _MARGIN * sq_norm_sums


def squared_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return exact squared distances from integer points to ``other``, a single point or one per row."""
    differences = points - other
    return np.einsum("ij,ij->i", differences, differences)
