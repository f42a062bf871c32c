"""Clustering jobs over scaled RFM features: the k sweep, the chosen model, PCA.

The sweep fits every (k, restart) model together (see ``operators.kmeans``),
keeps the lowest-inertia restart per k, and scores all kept labellings in ONE
silhouette pass. The winning model of each k is kept, so the final clustering at
the chosen k is a transform, not a refit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import features, kmeans, metrics, pca
from .base import Segmentation

FEATURE_COLS = ["z_recency", "z_frequency", "z_monetary"]
SWEEP_KS = tuple(range(2, 9))


@dataclass
class Clustering:
    seg: Segmentation
    ks: tuple = SWEEP_KS
    restarts: int = 10
    seed: int = 42
    # None scores every customer (the exact silhouette); a number scores that many
    # hash-chosen customers against everyone, for less work on large customer tables
    silhouette_sample: int | None = None

    @cached_property
    def scaling(self) -> features.ScalingModel:
        return features.fit_scaling(self.seg.customers)

    @cached_property
    def scaled(self) -> DataFrame:
        return self.scaling.transform(self.seg.customers).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def n_customers(self) -> int:
        return self.scaling.rows

    @cached_property
    def _sweep(self):
        return kmeans.k_sweep(self.scaled, FEATURE_COLS, self.ks, restarts=self.restarts, seed=self.seed,
                              sample_size=self.silhouette_sample, n_rows=self.n_customers)

    @cached_property
    def models(self) -> dict[int, kmeans.KMeansModel]:
        return self._sweep[1]

    @cached_property
    def k_analysis(self) -> DataFrame:
        return self._sweep[0].persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def best_k(self) -> int | None:
        return kmeans.best_k(self.k_analysis)

    def enrich(self, customers: DataFrame, k: int | None = None) -> DataFrame:
        """Add ``cluster`` (at k, default the chosen k) and pca1..pca3 to rows that carry the RFM columns.

        Scaling, the nearest-centre rule and the projection are column expressions
        over the row's own recency, frequency and monetary, so no join is needed.
        """
        k = k or self.best_k
        z = {f"z_{c}": self.scaling.z(c) for c in self.scaling.columns}
        out = customers
        for name, expr in z.items():
            out = out.withColumn(name, expr)
        if k is not None and k in self.models:
            label, _ = kmeans.nearest_centre(FEATURE_COLS, self.models[k].centres.tolist())
            out = out.withColumn("cluster", label)
        else:
            out = out.withColumn("cluster", F.lit(None).cast("int"))
        proj = self.pca_model.transform(out, n=3, keep=tuple(out.columns))
        return proj.drop(*z.keys())

    def clusters(self, k: int | None = None) -> DataFrame:
        k = k or self.best_k
        if k is None or k not in self.models:
            raise ValueError(f"no k-means model for k={k}: a k needs at least k + 1 customers "
                             f"({self.n_customers} here)")
        return self.models[k].assign(self.scaled, FEATURE_COLS, label="cluster").select("customer_id", "cluster")

    @cached_property
    def pca_model(self) -> pca.PCAModel:
        return pca.fit_pca(self.scaled, FEATURE_COLS)

    def save(self, store) -> None:
        """Keep the scaling statistics and the chosen model's centres for later scoring."""
        store.save_scaling(self.scaling)
        if self.best_k is not None:
            store.save_centres(self.models[self.best_k].centres.tolist())

    def projection(self) -> DataFrame:
        return self.pca_model.transform(self.scaled, n=3)
