"""Approximate search for the largest inner products with vantage-point trees.

The index has one tree per shard of rows. One more coordinate gives all vectors the same
length, so that the nearest points are those with the largest inner products. A tree is
its points in order: the first point of a range is its vantage point, the nearer half of
the others follows, then the farther half, and so on within each half.

A search looks at the half that holds the query first. The other half can be left out if
the triangle inequality puts it farther away than the worst of the k nearest so far. With
``relax`` above one the distance to it counts that many times, so more is left out and
some neighbours may be missed; ``relax`` one is exact.

Rows without an id, and vectors that are null, empty, zero or hold a null or non-finite
component, take no part. Shorter vectors count as filled up with zeros. Repeated rows are
candidates of their own, except for a query with the same id. No queries, or no other
rows, give no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import saved
from .vectors import Block, best, blocks, hashed, same_width, search

SHARD_ROWS = 8192
LEAF_ROWS = 128
RELAX = 1.5


def not_zero(rows: DataFrame) -> DataFrame:
    return rows.where(F.exists("vector", lambda x: x != 0))


def tree(longest: float):
    """Brings a shard's points into tree order. The last two columns are the coordinate that
    evens out their lengths and, for vantage points, the distance that parts the halves."""
    def build(block: Block) -> Block:
        ids, vectors = block
        even = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        points, radius = np.column_stack([vectors, even]), np.zeros(len(ids))
        order, ranges = np.arange(len(ids)), [(0, len(ids))]
        while ranges:
            low, high = ranges.pop()
            if high - low <= LEAF_ROWS:
                continue
            rest = order[low + 1:high]
            distance = np.linalg.norm(points[rest] - points[order[low]], axis=1)
            order[low + 1:high] = rest[np.argsort(distance, kind="stable")]
            middle = (low + 1 + high) // 2
            radius[low] = np.partition(distance, middle - low - 1)[middle - low - 1]
            ranges += [(low + 1, middle), (middle, high)]
        return ids[order], np.column_stack([points[order], radius])
    return build


def nearest(k: int, relax: float):
    """A search that yields each query's ``k`` nearest points of a tree."""
    def find(asked: Block, stored: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, points, radius = stored[0], stored[1][:, :-1], stored[1][:, -1]
        queries, vectors = same_width(asked[1], points[:, :-1])
        q_square, square = (queries ** 2).sum(axis=1), (points ** 2).sum(axis=1)
        near = np.full((len(queries), k), np.inf)
        who = np.full((len(queries), k), -1)

        def meet(low: int, high: int, active: np.ndarray) -> np.ndarray:
            """Distances of the active queries to a range of points, which they remember."""
            distance = np.sqrt(np.maximum(
                q_square[active, None] + square[low:high] - 2 * queries[active] @ vectors[low:high].T, 0))
            open_to = np.where(asked[0][active, None] == ids[low:high], np.inf, distance)
            closer = (open_to <= near[active, -1:]).any(axis=1)
            rows = active[closer]
            if len(rows):
                both = np.column_stack([near[rows], open_to[closer]])
                names = np.column_stack([who[rows], np.broadcast_to(np.arange(low, high), (len(rows), high - low))])
                order = np.lexsort((ids[names], both), axis=1)[:, :k]
                near[rows] = np.take_along_axis(both, order, 1)
                who[rows] = np.take_along_axis(names, order, 1)
            return distance

        def visit(low: int, high: int, active: np.ndarray) -> None:
            if not len(active) or low == high:
                return
            if high - low <= LEAF_ROWS:
                meet(low, high, active)
                return
            distance, middle = meet(low, low + 1, active)[:, 0], (low + 1 + high) // 2
            inside, gap = distance < radius[low], relax * np.abs(distance - radius[low])
            visit(low + 1, middle, active[inside])
            visit(middle, high, active[~inside])
            reach = gap <= near[active, -1] * (1 + 1e-9) + 1e-9
            visit(middle, high, active[inside & reach])
            reach = gap <= near[active, -1] * (1 + 1e-9) + 1e-9
            visit(low + 1, middle, active[~inside & reach])

        visit(0, len(ids), np.arange(len(queries)))
        for i, query_id in enumerate(asked[0]):
            found = who[i][np.isfinite(near[i])]
            yield query_id, ids[found], (vectors[found] * queries[i]).sum(axis=1)
    return find


def near_vectors(queries: DataFrame, rows: DataFrame, k: int = 20, relax: float = RELAX) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: for each query the ``k`` rows found,
    other than itself, with the largest inner products. Both tables have ``id`` and ``vector``."""
    rows = saved(not_zero(rows))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    number, count = hashed(total, SHARD_ROWS)
    index = saved(blocks(rows, number, tree(longest or 0.0)))
    return best(search(not_zero(queries), index, count, nearest(k, relax)), k)
