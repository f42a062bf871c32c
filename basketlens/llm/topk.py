"""Exact search for the largest inner products, with vectors grouped by length.

Vectors are dealt to blocks by length. In a block they stand longest first and are taken
in buckets. The k-th best product that a query has so far gives, with the bucket's
greatest length, the smallest cosine that a better vector must have. A bucket that would
need a cosine above one is skipped. If a high cosine is needed, the query's largest
coordinate bounds that of the vector (coordinate pruning); else only the vectors that are
long enough are taken (length pruning). What is left is verified by its product.

Rows without an id, and vectors that are null, empty or hold a null or non-finite
component, take no part. Shorter vectors count as filled up with zeros. Repeated rows are
candidates of their own, except for a query with the same id. Whole components must give
products below 2**53. No queries, or no other rows, give no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import saved
from .vectors import Block, best, blocks, same_width, search

LEVELS = 32
BLOCK_ROWS = 8192
BUCKET_ROWS = 512
STEEP = 0.7
SLACK = 1e-9


def longest_first(block: Block) -> Block:
    ids, vectors = block
    order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
    return ids[order], vectors[order]


def length_blocks(rows: DataFrame, size: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """Blocks of vectors of like length, and their number. Lengths are cut at quantiles, and
    each class by a hash of the id into blocks of about ``size``, however many share a length."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = rows.withColumn("length", length)
    cuts = rows.agg(F.percentile_approx("length", [i / LEVELS for i in range(1, LEVELS)])).first()[0]
    level = sum([(F.col("length") > cut).cast("int") for cut in sorted(set(cuts or []))], F.lit(0))
    rows = saved(rows.withColumn("level", level))
    number, first = F.lit(0), 0
    for r in rows.groupBy("level").count().orderBy("level").collect():  # at most LEVELS rows
        parts = -(-r["count"] // size)
        number = F.when(F.col("level") == r["level"], first + F.pmod(F.xxhash64("id"), F.lit(parts))
                        ).otherwise(number)
        first += parts
    return blocks(rows.drop("length"), number, longest_first), first


def candidates(query: np.ndarray, size: float, goal: float, vectors: np.ndarray,
               lengths: np.ndarray) -> np.ndarray | slice:
    """The rows of a bucket whose product with the query may reach ``goal``."""
    cosine = goal / (size * lengths[0]) if size * lengths[0] > 0 else 0.0
    if cosine <= STEEP:
        return slice(0, int(np.searchsorted(-lengths * size, -goal * (1 - np.sign(goal) * SLACK) + SLACK,
                                            side="right"))) if goal > 0 else slice(None)
    focus = int(np.argmax(np.abs(query)))
    own = query[focus] / size
    spread = np.sqrt(max(0.0, (1 - own * own) * (1 - cosine * cosine))) + SLACK
    part = vectors[:, focus] / np.maximum(lengths, 1e-300)
    return np.flatnonzero((part >= own * cosine - spread) & (
        (part <= own * cosine + spread) | (own > 0)) if own > 0 else part <= own * cosine + spread)


def largest_products(k: int):
    """A search that yields each query's ``k`` best vectors of a block."""
    def find(asked: Block, stored: Block) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        queries, vectors = same_width(asked[1], stored[1])
        lengths, sizes = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
        for query_id, query, size in zip(asked[0], queries, sizes):
            ids, scores = np.empty(0, np.int64), np.empty(0)
            for at in range(0, len(vectors), BUCKET_ROWS):
                bucket = slice(at, at + BUCKET_ROWS)
                goal = scores[k - 1] if len(scores) >= k else -np.inf
                if size * lengths[at] * (1 + SLACK) < goal:
                    break  # all later vectors are shorter still
                chosen = candidates(query, size, goal, vectors[bucket], lengths[bucket])
                new_ids, new = stored[0][bucket][chosen], vectors[bucket][chosen] @ query
                fit = (new >= goal) & (new_ids != query_id)
                ids, scores = np.append(ids, new_ids[fit]), np.append(scores, new[fit])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
            yield query_id, ids, scores
    return find


def top_products(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: for each query the ``k`` rows, other
    than itself, with the largest inner products. Both tables have ``id`` and ``vector``."""
    stored, count = length_blocks(rows)
    if not count:
        return best(queries.sparkSession.createDataFrame(
            [], "query_id long, vec_id long, score double"), k)
    return best(search(queries, stored, count, largest_products(k)), k)
