"""Laws of the clustering reports on real tables (no fixed expected values exist for them)."""

import os

import numpy as np
import pytest

from basketlens.plans import jobs
from basketlens.plans.base import Segmentation
from basketlens.plans.clustering import FEATURE_COLS, Clustering
from basketlens.sources import tables


@pytest.fixture(scope="module")
def clus(spark, data_root):
    return Clustering(Segmentation(tables.invoice_lines(spark, os.path.join(data_root, "sf0.001"))))


def test_sweep_laws(clus):
    rows = clus.k_analysis.orderBy("k").collect()
    assert [r.k for r in rows] == list(range(2, 9))
    for r in rows:
        assert -1 <= r.silhouette <= 1 and r.davies_bouldin >= 0 and r.inertia > 0
    best = max(rows, key=lambda r: (r.silhouette, -r.k))
    assert clus.best_k == best.k


def test_chosen_clustering_is_a_local_optimum(clus):
    pdf = clus.scaled.join(clus.clusters(), "customer_id").toPandas()
    X = pdf[FEATURE_COLS].to_numpy()
    lab = pdf["cluster"].to_numpy()
    k = clus.best_k
    assert sorted(set(lab)) == list(range(k))
    means = np.array([X[lab == c].mean(0) for c in range(k)])
    d = ((X[:, None] - means[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(X)), lab] <= d.min(1) * (1 + 1e-6) + 1e-12)
    inertia = float(d[np.arange(len(X)), lab].sum())
    sweep = {r.k: r.inertia for r in clus.k_analysis.collect()}
    assert inertia == pytest.approx(sweep[k], rel=1e-6)


def test_projection_laws(clus):
    pdf = clus.projection().toPandas()
    P = pdf[["pca1", "pca2", "pca3"]].to_numpy()
    assert np.allclose(P.mean(0), 0, atol=1e-9)
    cov = np.cov(P.T, bias=True)
    assert np.allclose(cov - np.diag(np.diag(cov)), 0, atol=1e-9)
    assert np.allclose(np.diag(cov), clus.pca_model.eigenvalues, rtol=1e-6)


def test_scoring_with_saved_model_uses_history_statistics(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    scored = jobs.score_customers_with_saved_model(spark, root).toPandas()
    clus = Clustering(Segmentation(tables.invoice_lines(spark, root)))
    centres = clus.models[clus.best_k].centres
    Z = scored[FEATURE_COLS].to_numpy()
    d = ((Z[:, None] - centres[None]) ** 2).sum(-1)
    assert (d.argmin(1) == scored["cluster"].to_numpy()).all()
    means, stds = np.array(clus.scaling.means), np.array(clus.scaling.stds)
    assert np.all(np.isfinite(Z)) and len(means) == len(stds) == 3
