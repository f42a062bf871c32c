"""Whiten vectors: project them on their leading principal components, at equal variance.

The covariance matrix is never built. The vectors are centred, and the tasks multiply them
with the few columns that the Jacobi-Davidson solver asks for; Spark adds up the products of
all tasks. Between the products the vectors stay in the folder that all executors share, as
raw bytes.

Vectors that are null, empty or hold a null or non-finite component are dropped. Shorter
vectors count as filled up with zeros. Repeated rows count as often as they stand. Components
without any variance are left out, so vectors that are all equal, or none at all, have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .jacobi_davidson import largest_eigenpairs
from .staging import saved
from .vectors import finite

BLOCK_BYTES = 1 << 22


def filled(vector: Column, width: int) -> Column:
    """The vector at full ``width``."""
    return F.when(F.size(vector) < width, F.concat(vector, F.array_repeat(
        F.lit(0.0), F.lit(width) - F.size(vector)))).otherwise(vector)


def packed(rows: DataFrame, width: int) -> DataFrame:
    """The column ``vector`` of many rows as one row of bytes, a few megabytes each."""
    step = max(1, BLOCK_BYTES // (8 * width))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            parts = [values[at:at + step * width].tobytes() for at in range(0, len(values), step * width)]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["vectors"])

    return rows.select(filled(F.col("vector"), width).alias("vector")).mapInArrow(pack, "vectors binary")


def added(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``measure`` makes of a block; always of the same shape."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for vectors in batch.column(0):
                total = total + measure(np.frombuffer(vectors.as_buffer()).reshape(-1, width))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                             ["place", "value"])

    sums = blocks.mapInArrow(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toPandas().sort_values("place")["value"].to_numpy()  # a few columns of the vectors' width
    return found.reshape(measure(np.zeros((0, width))).shape) if len(found) else measure(np.zeros((0, width)))


@dataclass
class Whitening:
    """What whitening takes from the vectors it was fitted on."""

    count: int
    total: np.ndarray        # the sum of all vectors
    variances: np.ndarray    # along each component, falling
    components: np.ndarray   # unit eigenvectors, as columns
    variance: float          # over all dimensions
    identity_error: float    # how far the whitened vectors' covariance is from the identity

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The whitened rows of a matrix."""
        return centred(vectors, self.count, self.total) @ self.components / np.sqrt(self.variances)

    def whiten(self, vector: Column) -> Column:
        """A vector's whitened components as an array."""
        width, of = len(self.total), self.of

        @F.pandas_udf("array<double>")
        def whitened(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(of(np.concatenate([*vectors, np.zeros(0)]).reshape(-1, width))))

        return whitened(filled(vector, width))


def centred(vectors: np.ndarray, count: int, total: np.ndarray) -> np.ndarray:
    """Vectors less their mean. Whole numbers stay exact up to the division."""
    return (vectors * count - total) / count


def fit_whitening(rows: DataFrame, components: int = 8) -> Whitening:
    """Fit on the column ``vector`` (array of doubles) of ``rows``."""
    ship_package(rows.sparkSession)
    rows = rows.where(finite(F.col("vector"))).select("vector")
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if width is None:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    blocks = saved(packed(rows, width))
    sums = added(blocks, width, lambda x: np.append(x.sum(axis=0), len(x)))
    count, total = int(sums[-1]), sums[:-1]

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x, count, total)
            return x.T @ (x @ columns)
        return added(blocks, width, part) / count

    variance = added(blocks, width, lambda x: np.square(centred(x, count, total)).sum(axis=0)).sum() / count
    if not variance:
        return Whitening(count, total, np.zeros(0), np.zeros((width, 0)), 0.0, 0.0)
    fitted = Whitening(count, total, *largest_eigenpairs(product, width, components), variance, 0.0)
    mean = added(blocks, width, lambda x: fitted.of(x).sum(axis=0)) / count
    covariance = added(blocks, width, lambda x: (fitted.of(x) - mean).T @ (fitted.of(x) - mean)) / count
    fitted.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return fitted


def whitened_components(rows: DataFrame, fitted: Whitening) -> DataFrame:
    """The rows that have a vector, one for each component: their other columns, ``component``
    (from 1), ``whitened`` and the share of the variance that it has ``explained``. Columns of
    these names are replaced."""
    made = ("vector", "component", "whitened", "explained")
    others = F.struct(*[c for c in rows.columns if c.lower() not in made]).alias("row")
    shares = F.array(*[F.lit(float(e / fitted.variance)) for e in fitted.variances]).cast("array<double>")
    each = F.transform(fitted.whiten(F.col("vector")), lambda x, i: F.struct(
        (i + 1).alias("component"), x.alias("whitened"), F.get(shares, i).alias("explained")))
    whole = rows.where(finite(F.col("vector")) & F.lit(len(fitted.variances) > 0))
    return whole.select(others, F.explode(each).alias("made")).select("row.*", "made.*")
