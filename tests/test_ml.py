import numpy as np
import pytest

from basketlens.operators import distance_sums, features, kmeans, metrics, pca


def frame(spark, pts, labels=None):
    rows = [(i, *map(float, p), *( [int(labels[i])] if labels is not None else [])) for i, p in enumerate(pts)]
    cols = ["customer_id"] + [f"x{j}" for j in range(len(pts[0]))] + (["label"] if labels is not None else [])
    return spark.createDataFrame(rows, cols)


def test_population_scaling(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 1, 4, 6])], "customer_id long, x double")
    scaled, model = features.scale_features(df, ["x"], log=False)
    got = [r.z_x for r in scaled.orderBy("customer_id").collect()]
    assert got == pytest.approx([-1.153113, -0.733799, 0.524142, 1.362770], abs=1e-6)


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(i, 5.0) for i in range(4)], "customer_id long, x double")
    scaled, _ = features.scale_features(df, ["x"])
    assert {r.z_x for r in scaled.collect()} == {0.0}


def test_metrics_on_small_example(spark):
    df = frame(spark, [[0], [1], [4], [6]], [0, 0, 1, 1])
    assert metrics.inertia(df, ["x0"], "label").first().inertia == pytest.approx(2.5)
    assert metrics.silhouette(df, ["x0"], "label").first().silhouette == pytest.approx(0.653734, abs=1e-6)
    assert metrics.davies_bouldin(df, ["x0"], "label").first().davies_bouldin == pytest.approx(1 / 3, abs=1e-6)


def brute_silhouette(X, lab):
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    s = np.zeros(len(X))
    for i in range(len(X)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, lab == l].mean() for l in set(lab) if l != lab[i])
        s[i] = (b - a) / max(a, b)
    return s.mean()


def test_silhouette_matches_brute_force_including_singletons(spark):
    rng = np.random.default_rng(3)
    X = np.vstack([rng.normal(c, 0.5, size=(40, 3)) for c in (0, 3, 6)] + [np.array([[20.0, 20, 20]])])
    lab = np.array([0] * 40 + [1] * 40 + [2] * 40 + [3])
    df = frame(spark, X, lab)
    got = metrics.silhouette(df, ["x0", "x1", "x2"], "label").first().silhouette
    assert got == pytest.approx(brute_silhouette(X, lab), abs=1e-9)
    for size in (None, 60):  # with several blocks of rows, and of sampled rows
        many = metrics.silhouettes(df, ["x0", "x1", "x2"], ["label", "label"], sample_size=size, block_rows=7)
        assert many[0] == many[1] and abs(many[0]["silhouette"] - got) < (0.15 if size else 1e-9)
    sampled = metrics.silhouettes(df, ["x0", "x1", "x2"], ["label"], sample_size=50)[0]
    assert sampled["sample_size"] == 50 and abs(sampled["silhouette"] - got) < 0.15


def test_distance_sums_take_far_points_together(monkeypatch):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(c, 0.4, size=(2500, 3)) for c in (0, 3, 7)] + [np.full((700, 3), 5.0)])
    slots = rng.integers(0, 3, size=(len(x), 1))
    taken = []
    close = distance_sums._add_close
    monkeypatch.setattr(distance_sums, "_add_close", lambda out, x, box: taken.append(
        len(x) * len(box.points)) or close(out, x, box))
    got = distance_sums.distance_sums(x, [distance_sums.members(x, slots)], 3)
    some = rng.permutation(len(x))[:300]
    want = np.sqrt(((x[some, None] - x[None]) ** 2).sum(-1)) @ np.eye(3)[slots[:, 0]]
    assert np.allclose(got[some], want, rtol=1e-7)
    assert sum(taken) < len(x) ** 2 / 2


def test_silhouette_sends_summaries_of_far_blocks(spark):
    rng = np.random.default_rng(6)
    X = np.vstack([rng.normal(c, 0.3, size=(700, 3)) for c in (0, 4, 9)])
    lab = np.repeat([0, 1, 2], 700)
    lab[::7] = 0
    df = frame(spark, X, lab)
    got = metrics.silhouettes(df, ["x0", "x1", "x2"], ["label"], sample_size=None, block_rows=500)[0]
    assert got["silhouette"] == pytest.approx(brute_silhouette(X, lab), abs=1e-8)
    assert got["sample_size"] == len(X)


def test_silhouette_sends_no_more_copies_of_more_rows(spark, monkeypatch):
    """Each row goes to a bounded number of tasks, however many blocks there are."""
    rng = np.random.default_rng(8)
    X, lab = rng.normal(size=(6000, 3)), np.arange(6000) % 3
    sent, deal = spark.sparkContext.accumulator(0), metrics._deal_fn

    def counted(*args):
        run = deal(*args)

        def count(batches):
            for batch in run(batches):
                sent.add(batch.nbytes)
                yield batch
        return count

    monkeypatch.setattr(metrics, "_deal_fn", counted)
    got = metrics.silhouettes(frame(spark, X, lab), ["x0", "x1", "x2"], ["label"], sample_size=None, block_rows=50)[0]
    assert got["silhouette"] == pytest.approx(brute_silhouette(X, lab), abs=1e-8)
    tasks = 2 * spark.sparkContext.defaultParallelism
    assert sent.value < (tasks + 2) * len(X) * 32


def test_silhouette_needs_two_labels(spark):
    df = frame(spark, [[0], [1], [2]], [0, 0, 0])
    assert metrics.silhouette(df, ["x0"], "label").first().silhouette is None


def test_pca_examples(spark):
    m = pca.fit_pca(frame(spark, [[2, 0], [-2, 0], [0, 1], [0, -1]]), ["x0", "x1"])
    assert (m.explained_ratio() * 100).tolist() == pytest.approx([80.0, 20.0])
    df = frame(spark, [[10, 10], [11, 11], [12, 12]])
    m = pca.fit_pca(df, ["x0", "x1"])
    scores = [r.pca1 for r in m.transform(df, n=1).orderBy("customer_id").collect()]
    assert scores == pytest.approx([-1.414214, 0, 1.414214], abs=1e-6)


def test_kmeans_recovers_blobs_and_is_local_optimum(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0, 0], [5, 5, 0], [0, 5, 5]], dtype=float)
    X = np.vstack([rng.normal(c, 0.3, size=(60, 3)) for c in centres])
    df = frame(spark, X)
    models = kmeans.fit_kmeans_models(df, ["x0", "x1", "x2"], [2, 3], restarts=3)
    best = kmeans.best_of_restarts(models[3])
    assert np.allclose(np.sort(best.centres, axis=0), np.sort(centres, axis=0), atol=0.2)
    labels = np.array([r.cluster for r in best.assign(df, ["x0", "x1", "x2"]).orderBy("customer_id").collect()])
    assert len(set(labels)) == 3
    means = np.array([X[labels == c].mean(0) for c in range(3)])
    d = ((X[:, None] - means[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(X)), labels] <= d.min(1) * (1 + 1e-6) + 1e-12)


def test_kmeans_distributed_loop_matches_in_memory_fit(spark):
    rng = np.random.default_rng(2)
    X = np.vstack([rng.normal(c, 1.0, size=(50, 2)) for c in (0, 4)])
    df = frame(spark, X)
    local = kmeans.fit_kmeans_models(df, ["x0", "x1"], [2, 3], restarts=2)
    dist = kmeans.fit_kmeans_models(df, ["x0", "x1"], [2, 3], restarts=2, partitions=3)
    for k in (2, 3):
        for a, b in zip(local[k], dist[k]):
            assert np.allclose(a.centres, b.centres, atol=1e-9)


def test_kmeans_deterministic_matches_numpy(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(80, 3))
    df = frame(spark, X)
    got = {r.customer_id: (r.cluster, r.sq_distance)
           for r in kmeans.kmeans_deterministic(df, ["x0", "x1", "x2"], k=4, steps=6).collect()}
    import hashlib
    order = sorted(range(80), key=lambda i: hashlib.md5(str(i).encode()).hexdigest())
    C = X[order[:4]].copy()
    for step in range(6):
        d = ((X[:, None] - C[None]) ** 2).sum(-1)
        lab = d.argmin(1)
        if step == 5:
            break
        for c in range(4):
            if (lab == c).any():
                C[c] = X[lab == c].mean(0)
    for i in range(80):
        assert got[i][0] == lab[i]
        assert got[i][1] == pytest.approx(d[i, lab[i]])
