"""Principal component projection of a few numeric columns.

The population covariance matrix (d x d, d = 3 for RFM) is one distributed
aggregate over centred columns; its eigen-decomposition is a d x d problem solved
on the Spark driver. Components are ordered by decreasing eigenvalue and signed
so that each one's largest-magnitude loading is positive. Scores are centred,
unwhitened dot products, computed as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PCAModel:
    columns: tuple
    mean: np.ndarray
    components: np.ndarray  # rows are components
    eigenvalues: np.ndarray

    def explained_ratio(self) -> np.ndarray:
        total = float(self.eigenvalues.sum())
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    def transform(self, df: DataFrame, n: int | None = None, prefix: str = "pca",
                  keep: tuple = ("customer_id",)) -> DataFrame:
        n = n or len(self.columns)
        scores = []
        for i in range(n):
            expr = None
            for j, c in enumerate(self.columns):
                term = (F.col(c) - F.lit(float(self.mean[j]))) * F.lit(float(self.components[i, j]))
                expr = term if expr is None else expr + term
            scores.append(expr.alias(f"{prefix}{i + 1}"))
        return df.select(*keep, *scores)


def fit_pca(df: DataFrame, columns) -> PCAModel:
    """Fit on all rows with no null feature: one pass for means, one for the centred covariance."""
    cols = list(columns)
    data = df.select(*cols).dropna()
    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i + 1, d)]
    # population variances (numerically stable aggregates) and covariances, in one pass
    row = data.agg(F.count(F.lit(1)).alias("n"),
                   *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                   *[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(cols)],
                   *[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    if row is None or not row["n"]:
        return PCAModel(tuple(cols), np.zeros(d), np.eye(d), np.zeros(d))
    mean = np.array([float(row[f"m{i}"]) for i in range(d)])
    cov = np.diag([float(row[f"v{i}"]) for i in range(d)])
    for i, j in pairs:
        cov[i, j] = cov[j, i] = float(row[f"c{i}_{j}"])
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order].T
    for i in range(d):
        if vecs[i, np.argmax(np.abs(vecs[i]))] < 0:
            vecs[i] = -vecs[i]
    return PCAModel(tuple(cols), mean, vecs, np.clip(vals, 0.0, None))


def explained_variance(model: PCAModel, spark, n: int | None = None) -> DataFrame:
    """component, variance_pct (eigenvalue share x 100, rounded to 1 dp by its exact binary value)."""
    n = n or len(model.columns)
    ratios = model.explained_ratio()[:n]
    rows = [(i + 1, float(round(float(r) * 100.0, 1))) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "component int, variance_pct double")
