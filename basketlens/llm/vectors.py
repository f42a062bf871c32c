"""Vectors in blocks, and the search of blocks of queries against them.

A block is one row with the ids and the vectors of a bounded number of table rows, as raw
bytes. A search joins every block of queries with every block of vectors, each pair under
its own key, so that the pairs spread over all tasks and each needs two blocks of memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .staging import saved

QUERY_BLOCK = 8192  # each block of vectors is sent out once for so many queries
Block = tuple[np.ndarray, np.ndarray]


def finite(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def usable(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that have an id and whose vector is neither
    null nor empty and holds only finite numbers."""
    rows = table.select(F.col(id_column).cast("long").alias("id"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.where(F.col("id").isNotNull() & finite(F.col("vector")))


def blocks(rows: DataFrame, block: Column, prepare: Callable[[Block], Block] | None = None) -> DataFrame:
    """One row for each value of ``block``: ``block``, ``ids``, ``width`` and ``vectors``, in
    the order that ``prepare`` brings them to. Shorter vectors are filled up with zeros."""
    ship_package(rows.sparkSession)

    def pack(key: tuple, group: pa.Table) -> pa.Table:
        vectors = group.column("vector").to_pylist()
        width = max(map(len, vectors))
        matrix = np.array([x + [0.0] * (width - len(x)) for x in vectors])
        ids = group.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, matrix = ids[order], matrix[order]
        if prepare:
            ids, matrix = prepare((ids, matrix))
        return pa.table({"block": [key[0].as_py()], "ids": [ids.tobytes()],
                         "width": pa.array([matrix.shape[1]], pa.int32()), "vectors": [matrix.tobytes()]})

    return rows.withColumn("block", block.cast("long")).groupBy("block").applyInArrow(
        pack, "block long, ids binary, width int, vectors binary")


def hashed(rows: int, size: int) -> tuple[Column, int]:
    """A block number by the hash of the id, for about ``size`` rows a block; how many there are."""
    count = max(1, -(-rows // size))
    return F.pmod(F.xxhash64("id"), F.lit(count)), count


def search(queries: DataFrame, stored: DataFrame, count: int,
           find: Callable[[Block, Block], Iterator[tuple[int, np.ndarray, np.ndarray]]]) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of what ``find`` yields, query by query, for each
    block of queries (rows with ``id`` and ``vector``) against each of the ``count`` blocks
    ``stored``, which are numbered from 0. A query whose id is repeated is asked once."""
    queries = saved(queries.groupBy("id").agg(F.min("vector").alias("vector")))
    number, query_blocks = hashed(queries.count(), QUERY_BLOCK)
    asked = saved(blocks(queries, number)).select(
        F.col("block").alias("asked"), F.col("ids").alias("q_ids"), F.col("width").alias("q_width"),
        F.col("vectors").alias("q_vectors"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))
    pairs = stored.withColumn("asked", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).join(
        asked, ["asked", "block"])

    def unpack(ids: bytes, width: int, vectors: bytes) -> Block:
        return np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, width, vectors, q_ids, q_width, q_vectors = (c[i].as_py() for c in batch.columns)
                found = list(find(unpack(q_ids, q_width, q_vectors), unpack(ids, width, vectors)))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([x[0] for x in found], [len(x[1]) for x in found])),
                         pa.array(np.concatenate([x[1] for x in found])),
                         pa.array(np.concatenate([x[2] for x in found]).astype(np.float64))],
                        ["query_id", "vec_id", "score"])

    return pairs.select("ids", "width", "vectors", "q_ids", "q_width", "q_vectors").mapInArrow(
        run, "query_id long, vec_id long, score double")


def best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query with their ``rank`` from 1, ties to smaller ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices at the larger width, the narrower one filled up with zeros."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
