"""Sums of Euclidean distances from many points to the members of many labels.

Taking every pair costs the square of the number of points. Here points that lie together
form a tree of boxes. Between two boxes that are well apart the distance is so smooth that its
values on a small Chebyshev grid in each box stand for all pairs, to about eight digits; pairs in
boxes that are close to each other are taken one by one. Every point counts, and the work grows
little faster than their number.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

ORDER = 7           # grid points along each side of a box
LEAF_POINTS = 512   # a box of no more points is not divided
SEPARATION = 1.0    # boxes are well apart from this multiple of the larger one's diagonal
SLICE_ROWS = 64     # rows whose distances are held at a time

_K = np.arange(ORDER)
_NODES = np.cos((2 * _K + 1) * np.pi / (2 * ORDER))
_TO_GRID = np.cos(np.outer(_K, np.arccos(_NODES))) * np.where(_K, 2, 1)[:, None] / ORDER


def apart(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """Whether two boxes, or the boxes in the rows of two arrays, are well apart."""
    gap = np.maximum(0, np.maximum(other_low - high, low - other_high))
    larger = np.maximum(((high - low) ** 2).sum(-1), ((other_high - other_low) ** 2).sum(-1))
    return (gap ** 2).sum(-1) >= SEPARATION ** 2 * larger


def grid(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The grid points of a box, one a row."""
    sides = ((low + high) / 2)[:, None] + ((high - low) / 2)[:, None] * _NODES
    return np.stack(np.meshgrid(*sides, indexing="ij"), -1).reshape(-1, len(low))


def grid_weights(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each point, the weights by which values on the box's grid give the value there."""
    half = np.where(high > low, (high - low) / 2, 1.0)
    angle = np.arccos(np.clip((x - (low + high) / 2) / half, -1, 1))
    sides = np.cos(angle[:, :, None] * _K) @ _TO_GRID
    out = sides[:, 0]
    for j in range(1, x.shape[1]):
        out = (out[:, :, None] * sides[:, j, None, :]).reshape(len(x), -1)
    return out


@dataclass
class Members:
    """A box of points. ``weights`` says how much each point ``at`` counts for each of the
    ``labels``; an undivided box keeps its points, with their label under every labelling."""

    low: np.ndarray
    high: np.ndarray
    at: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    points: np.ndarray | None = None
    slots: np.ndarray | None = None
    parts: list[Members] = field(default_factory=list)


def _halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows on either side of the middle of the points' longest side."""
    order = np.argpartition(x[:, np.argmax(np.ptp(x, axis=0))], len(x) // 2)
    return order[:len(x) // 2], order[len(x) // 2:]


def _whole(x: np.ndarray) -> bool:
    return len(x) <= LEAF_POINTS or not np.ptp(x, axis=0).any()


def _marks(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The labels that occur, and a row for each point with 1 for the labels it has."""
    labels = np.unique(slots)
    marks = np.zeros((len(slots), len(labels)))
    for column in slots.T:
        marks[np.arange(len(slots)), np.searchsorted(labels, column)] = 1.0
    return labels, marks


def members(x: np.ndarray, slots: np.ndarray) -> Members:
    """The tree of boxes over points; ``slots`` has their labels, a column for each labelling."""
    low, high = x.min(axis=0), x.max(axis=0)
    if _whole(x):
        labels, marks = _marks(slots)
        if len(x) <= ORDER ** x.shape[1]:
            return Members(low, high, x, labels, marks, x, slots)
        return Members(low, high, grid(low, high), labels, grid_weights(x, low, high).T @ marks, x, slots)
    parts = [members(x[rows], slots[rows]) for rows in _halves(x)]
    labels, at = np.union1d(*[part.labels for part in parts]), grid(low, high)
    weights = np.zeros((len(at), len(labels)))
    for part in parts:
        weights[:, np.searchsorted(labels, part.labels)] += grid_weights(part.at, low, high).T @ part.weights
    return Members(low, high, at, labels, weights, parts=parts)


def _add_close(out: np.ndarray, x: np.ndarray, box: Members) -> None:
    labels, marks = _marks(box.slots)
    for rows in (slice(at, at + SLICE_ROWS) for at in range(0, len(x), SLICE_ROWS)):
        for y in (slice(at, at + LEAF_POINTS) for at in range(0, len(marks), LEAF_POINTS)):
            square = sum(np.square(np.subtract.outer(x[rows, j], box.points[y, j])) for j in range(x.shape[1]))
            out[rows, labels] += np.sqrt(square, out=square) @ marks[y]


def _add_far(out: np.ndarray, x: np.ndarray, boxes: list[Members]) -> None:
    """Add the distances to boxes well apart, whose squares lose no digits as products."""
    centre = x.mean(axis=0)
    x = x - centre
    left = np.column_stack([x, (x ** 2).sum(axis=1), np.ones(len(x))])
    for box in boxes:
        y = box.at - centre
        square = left @ np.vstack([-2 * y.T, np.ones(len(y)), (y ** 2).sum(axis=1)])
        out[:, box.labels] += np.sqrt(np.maximum(square, 0, out=square), out=square) @ box.weights


def distance_sums(x: np.ndarray, sources: list[Members], labels: int) -> np.ndarray:
    """For each row of ``x``, the sum of the distances to the members of each of the labels
    from 0 to ``labels - 1`` in all ``sources``."""
    out = np.zeros((len(x), labels))
    low, high = x.min(axis=0), x.max(axis=0)
    size, whole = ((high - low) ** 2).sum(), _whole(x)
    far, close, waiting = [], [], list(sources)
    while waiting:
        box = waiting.pop()
        if apart(low, high, box.low, box.high):
            far.append(box)
        elif box.parts and (whole or ((box.high - box.low) ** 2).sum() >= size):
            waiting += box.parts
        elif whole:
            _add_close(out, x, box)
        else:
            close.append(box)
    if far and len(x) > ORDER ** x.shape[1]:
        at = grid(low, high)
        sums = np.zeros((len(at), labels))
        _add_far(sums, at, far)
        for rows in (slice(at, at + LEAF_POINTS) for at in range(0, len(x), LEAF_POINTS)):
            out[rows] += grid_weights(x[rows], low, high) @ sums
    elif far:
        _add_far(out, x, far)
    if close:
        for rows in _halves(x):
            out[rows] += distance_sums(x[rows], close, labels)
    return out
