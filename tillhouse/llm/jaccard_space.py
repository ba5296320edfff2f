"""Jaccard distance operations on bounded groups of shingle sets within a single task."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillhouse.llm.arrays import Ragged, run_starts

LEAF_PIVOTS = 4
# Floating-point margin for accepting or pruning a pair by distance bounds. Other pairs use exact integer arithmetic.
EPSILON = 1e-9

_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class Location:
    """Each set's Voronoi ``cell``, whether it is ``central`` in that cell, and its ``window`` membership bitmask."""

    cell: np.ndarray
    central: np.ndarray
    window: np.ndarray


def assign_voronoi_cells(sets: Ragged, pivots: Ragged, radius: float) -> Location:
    """Assign sets to Voronoi cells and windows for a similarity join with maximum distance ``radius``.

    If x is within ``radius`` of some y in the cell of pivot p, the triangle inequality gives, for every pivot q,
    ``d(x, p) <= radius + d(y, p) <= radius + d(y, q) <= 2 radius + d(x, q)``. This bound defines the cell's window.
    Sets within half the radius of their pivot are central, and any two central sets in a cell are guaranteed to match.
    Pivots within half the radius of an earlier pivot are dropped.
    """
    is_redundant = np.tril(jaccard_distances(pivots, pivots) <= radius / 2, -1).any(
        axis=1
    )
    distances = jaccard_distances(sets, pivots.take(np.flatnonzero(~is_redundant)))
    min_distances = distances.min(axis=1)
    in_window = distances <= min_distances[:, None] + 2 * radius + EPSILON
    is_central = min_distances <= max(radius / 2 - EPSILON, 0)
    return Location(
        distances.argmin(axis=1),
        is_central,
        in_window @ (1 << np.arange(distances.shape[1])),
    )


def find_similar_pairs(
    sets: Ragged, candidates: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the pairs in ``candidates``, a symmetric boolean matrix, with similarity >= ``threshold``.

    Distances to a few pivots give upper and lower bounds on each pair's distance. Exact intersections are computed
    only for sets in pairs that the bounds leave undecided.
    """
    radius = float(1 - threshold)
    matches = np.zeros_like(candidates)
    undecided = candidates.copy()
    for distances in jaccard_distances(
        sets, sets.take(np.arange(min(LEAF_PIVOTS, len(sets) - 1)))
    ).T:
        matches |= undecided & (distances[:, None] + distances <= radius - EPSILON)
        undecided &= ~matches & (
            abs(distances[:, None] - distances) <= radius + EPSILON
        )
    remaining = np.flatnonzero(undecided.any(axis=1))
    if len(remaining):
        sets = sets.take(remaining)
        pairs = np.ix_(remaining, remaining)
        intersection = intersection_sizes(sets, sets)
        union = sets.sizes[:, None] + sets.sizes - intersection
        matches[pairs] |= undecided[pairs] & (
            intersection * threshold.denominator >= union * threshold.numerator
        )
    return matches


def jaccard_distances(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise Jaccard distances between ``left`` and ``right``. All sets must be non-empty."""
    intersection = intersection_sizes(left, right)
    return 1 - intersection / (left.sizes[:, None] + right.sizes - intersection)


def intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices in chunks of bounded size."""
    counts = np.zeros((len(left), len(right)), np.int64)
    values = np.sort(right.values)
    values = values[run_starts(values)]
    if len(values) == 0:
        return counts
    coordinates = [_cells(side, values) for side in (left, right)]
    chunk_size = _MATRIX_CELLS // max(len(left), len(right)) + 1
    for start in range(0, len(values), chunk_size):
        matrices = [
            np.zeros((len(side), min(chunk_size, len(values) - start)), np.float32)
            for side in (left, right)
        ]
        for matrix, (rows, columns) in zip(matrices, coordinates):
            in_chunk = (start <= columns) & (columns < start + chunk_size)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        np.minimum.at(new_labels, labels, new_labels.copy())
        labels = new_labels[new_labels]


def _cells(sets: Ragged, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the set index and the position in sorted ``values`` of each set element found in ``values``."""
    positions = np.searchsorted(values, sets.values)
    found = values.take(positions, mode="clip") == sets.values
    return sets.owners()[found], positions[found]
