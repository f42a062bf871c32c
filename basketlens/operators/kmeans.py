"""k-means on Spark: a repeatable fixed-step variant and a batched restarts search.

Centres are model-sized (k x d numbers), so they live on the Spark driver and
enter the plan as literals. Each Lloyd step is one distributed pass: every task
assigns its rows to the nearest centre and sends back one small row of per-cluster sums.

``fit_kmeans_models`` advances MANY models at once, keyed by (k, restart): one
pass per step serves a whole sweep over k and all restarts. Seeding is k-means++
(D^2 sampling) with draws derived from hashes of (seed, model, step, customer),
so results do not depend on partitioning. A model stops when its centres no
longer move (its labels are stable, hence a local optimum of the squared-error
objective); an emptied cluster is moved to the point farthest from its centre.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package


def squared_distance(cols: list[str], centre) -> Column:
    out = None
    for c, v in zip(cols, centre):
        term = (F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v)))
        out = term if out is None else out + term
    return out


def nearest_centre(cols: list[str], centres) -> tuple[Column, Column]:
    """(index of the nearest centre, ties to the lower index; its squared distance).

    Distances form one array per row; the label is the first position of its
    minimum, so each distance is computed once inside generated code.
    """
    dists = F.array(*[squared_distance(cols, c) for c in centres])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def assign_clusters(feat: DataFrame, cols: list[str], centres, label: str = "cluster",
                    distance: str | None = "sq_distance") -> DataFrame:
    lab, dist = nearest_centre(cols, centres)
    out = feat.withColumn(label, lab)
    return out.withColumn(distance, dist) if distance else out


def kmeans_deterministic(feat: DataFrame, cols: list[str], k: int = 4, steps: int = 6,
                         key: str = "customer_id") -> DataFrame:
    """Fixed seeding (k smallest md5 of the key's text) and ``steps`` assign/update steps.

    Returns key, cluster (from the last assignment) and its squared distance to
    that centre before the last update. A centre with no members stays put.
    """
    feat = feat.persist(StorageLevel.MEMORY_AND_DISK)
    seeds = (feat.orderBy(F.md5(F.col(key).cast("string"))).limit(k).select(*cols).collect())
    centres = [list(map(float, r)) for r in seeds]
    if not centres:
        return feat.select(key, F.lit(None).cast("int").alias("cluster"),
                           F.lit(None).cast("double").alias("sq_distance"))
    for step in range(steps):
        labelled = assign_clusters(feat, cols, centres)
        if step == steps - 1:
            return labelled.select(key, "cluster", "sq_distance")
        means = labelled.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()
        for r in means:
            centres[r["cluster"]] = [float(r[c]) for c in cols]
    raise AssertionError("unreachable")


# --- batched k-means with restarts ----------------------------------------------------------

@dataclass
class KMeansModel:
    """Fitted centres of one k-means model (clusters renumbered by sorted centre)."""

    k: int
    restart: int
    centres: np.ndarray
    inertia: float
    iterations: int

    def assign(self, feat: DataFrame, cols: list[str], label: str = "cluster") -> DataFrame:
        return assign_clusters(feat, cols, self.centres.tolist(), label=label, distance=None)


def _uniform_keys(seed: int, model_ids: np.ndarray, step: int, keys: np.ndarray) -> np.ndarray:
    """Uniform (0, 1) draws per (model, row) from a hash of seed, model, step and row key."""
    m = model_ids.astype(np.uint64)[:, None]
    x = keys.astype(np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    x = x ^ (m * np.uint64(0xBF58476D1CE4E5B9) + np.uint64((seed * 1_000_003 + step) & 0xFFFFFFFF))
    # splitmix64 finaliser
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


ROWS_PER_TASK = 4_096, 200_000  # fewer aren't worth a task of their own; more are split up
MAX_TASKS = 1024  # each sends one small row to the Spark driver in every pass


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centre of each point (the first on ties) and its squared distance. ``points`` has a
    row for each dimension: whole columns at a time are several times faster than short rows."""
    label, least = np.zeros(points.shape[1], np.intp), None
    for c, centre in enumerate(centres):
        square = sum((x - y) ** 2 for x, y in zip(points, centre))
        if least is None:
            least = square
        else:
            label[square < least] = c
            np.minimum(least, square, out=least)
    return label, least


def _in_blocks(base: DataFrame, key: str, cols: list[str], parts: int) -> DataFrame:
    """Keys and points of the customers as raw bytes, an Arrow batch to a row."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                keys, *points = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                yield pa.RecordBatch.from_arrays([pa.array([keys.tobytes()]), pa.array([np.array(points).tobytes()])],
                                                 ["keys", "points"])

    typed = base.select(F.col(key).cast("long"), *[F.col(c).cast("double") for c in cols])
    return typed.repartition(parts).mapInArrow(pack, "keys binary, points binary")


def _each_task(blocks: DataFrame, measure, combine) -> np.ndarray:
    """``measure(keys, points)`` of all blocks, an array of numbers, combined within and across tasks."""
    def run(batches):
        total = None
        for batch in batches:
            for row in zip(*batch.columns):
                keys, points = (np.frombuffer(x.as_buffer(), t) for x, t in zip(row, (np.int64, np.float64)))
                part = measure(keys, points.reshape(-1, len(keys)))
                total = part if total is None else combine(total, part)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], ["part"])

    parts = [np.frombuffer(r["part"]) for r in blocks.mapInArrow(run, "part binary").collect()]
    return functools.reduce(combine, parts)


def _seed_scores(keys, points, seed: int, step: int, models: list[int], chosen: dict) -> np.ndarray:
    """For each model, the customer with the best D^2-weighted draw: its score and its point."""
    best = []
    for u, m in zip(_uniform_keys(seed, np.asarray(models), step, keys), models):
        w = np.ones(len(u)) if m not in chosen else _nearest(points, chosen[m])[1]
        with np.errstate(divide="ignore"):
            score = np.where(w > 0, -np.log(u) / w, np.inf)
        j = int(np.argmin(score))
        best.append([score[j], *points[:, j]])
    return np.array(best).ravel()


def _lloyd_sums(points, centres: np.ndarray) -> np.ndarray:
    """Cost, members of each centre and sums of their coordinates."""
    label, square = _nearest(points, centres)
    return np.concatenate([[square.sum()], np.bincount(label, minlength=len(centres)),
                           *[np.bincount(label, x, minlength=len(centres)) for x in points]])


def _farthest(points, models: list[np.ndarray]) -> np.ndarray:
    """For each model, the customer farthest from its centre: minus its distance, and its point."""
    squares = [_nearest(points, centres)[1] for centres in models]
    return np.array([[-x.max(), *points[:, x.argmax()]] for x in squares]).ravel()


def _smallest(width: int):
    """Combines rows of a score and a point, keeping the smaller score."""
    def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = a.reshape(-1, width + 1), b.reshape(-1, width + 1)
        return np.where(b[:, :1] < a[:, :1], b, a).ravel()
    return combine


def fit_kmeans_models(feat: DataFrame, cols: list[str], ks, restarts: int = 10, seed: int = 42,
                      max_iter: int = 300, key: str = "customer_id", tol: float = 1e-12,
                      partitions: int | None = None, n_rows: int | None = None) -> dict[int, list[KMeansModel]]:
    """Fit ``restarts`` k-means models for every k in ``ks``, all advanced together.

    Returns {k: [model per restart]}; every model is a local optimum unless it hit
    ``max_iter``. Customers with a null feature are ignored.
    """
    spark, width = feat.sparkSession, len(cols)
    ship_package(spark)
    base = feat.select(key, *cols).dropna()
    n = n_rows if n_rows is not None else base.count()
    specs = [(k, r) for k in ks for r in range(restarts) if k <= n]
    if not specs:
        return {}
    cores = spark.sparkContext.defaultParallelism
    fewest, most = (-(-n // rows) for rows in reversed(ROWS_PER_TASK))
    parts = partitions or min(MAX_TASKS, max(fewest, min(most, cores)))
    data = _in_blocks(base, key, cols, parts).persist(StorageLevel.MEMORY_AND_DISK)
    centres: dict[int, np.ndarray] = {}
    for step in range(max(k for k, _ in specs)):
        active = [m for m, (k, _) in enumerate(specs) if k > step]
        known = dict(centres)
        best = _each_task(data, lambda keys, x: _seed_scores(keys, x, seed, step, active, known), _smallest(width))
        for m, point in zip(active, best.reshape(-1, width + 1)[:, 1:]):
            centres[m] = np.vstack([centres[m], point]) if m in centres else point[None, :]
    cost, iters, live = {}, dict.fromkeys(centres, 0), sorted(centres)
    while live:
        now = [centres[m] for m in live]
        sums = _each_task(data, lambda _, x: np.concatenate([_lloyd_sums(x, C) for C in now]), np.add)
        ends = np.cumsum([1 + len(C) * (1 + width) for C in now])[:-1]
        found = [(x[0], *np.split(x[1:].reshape(1 + width, -1), [1])) for x in np.split(sums, ends)]
        emptied = [i for i, (_, members, _) in enumerate(found) if not members.all()]
        far = {}
        if emptied:
            lost = [now[i] for i in emptied]
            points = _each_task(data, lambda _, x: _farthest(x, lost), _smallest(width))
            far = dict(zip(emptied, points.reshape(-1, width + 1)[:, 1:]))
        still = []
        for i, (m, C, (cost[m], members, totals)) in enumerate(zip(live, now, found)):
            new = np.where(members > 0, totals / np.maximum(members, 1), far.get(i, C[0])[:, None]).T
            iters[m] += 1
            centres[m] = new
            if ((new - C) ** 2).sum() > tol * max(1.0, float((C ** 2).sum())) and iters[m] < max_iter:
                still.append(m)
        live = still
    data.unpersist()
    out: dict[int, list[KMeansModel]] = {}
    for m, (k, r) in enumerate(specs):
        order = np.lexsort(centres[m].T[::-1])
        out.setdefault(k, []).append(KMeansModel(k, r, centres[m][order], float(cost[m]), iters[m]))
    return out


def best_of_restarts(models: list[KMeansModel]) -> KMeansModel:
    return min(models, key=lambda m: (m.inertia, m.restart))


def k_sweep(feat: DataFrame, cols: list[str], ks=range(2, 9), restarts: int = 10, seed: int = 42,
            sample_size: int | None = None, key: str = "customer_id",
            n_rows: int | None = None) -> tuple[DataFrame, dict[int, KMeansModel]]:
    """For each k: the best of ``restarts`` fits, its inertia, silhouette and Davies-Bouldin.

    Returns the (k, inertia, silhouette, davies_bouldin) table and the kept model per k,
    so the final clustering at the chosen k is a transform rather than a refit. A k
    above rows - 1 is skipped. All labellings share two metric passes and one
    silhouette pass per chunk of scored rows; ``sample_size`` switches the
    silhouette from exact (every row scored) to a hash-chosen sample.
    """
    from . import metrics
    spark = feat.sparkSession
    n = n_rows if n_rows is not None else feat.select(*cols).dropna().count()
    ks = [k for k in ks if k <= max(n - 1, 0)]
    fitted = fit_kmeans_models(feat, cols, ks, restarts=restarts, seed=seed, key=key, n_rows=n)
    models = {k: best_of_restarts(ms) for k, ms in fitted.items()}
    schema = "k int, inertia double, silhouette double, davies_bouldin double"
    if not models:
        return spark.createDataFrame([], schema), models
    lab = feat
    for k, m in sorted(models.items()):
        lab = m.assign(lab, cols, label=f"label_k{k}")
    lab = lab.persist(StorageLevel.MEMORY_AND_DISK)
    label_cols = [f"label_k{k}" for k in sorted(models)]
    quality = metrics.cluster_quality(lab, cols, label_cols)
    sil = metrics.silhouettes(lab, cols, label_cols, key=key, sample_size=sample_size, seed=seed,
                              counts=[q["counts"] for q in quality])
    rows = [(k, quality[i]["inertia"], sil[i]["silhouette"], quality[i]["davies_bouldin"])
            for i, k in enumerate(sorted(models))]
    lab.unpersist()
    return spark.createDataFrame(rows, schema), models


def best_k(sweep: DataFrame) -> int | None:
    """The k with the highest silhouette; the smallest k on an exact tie."""
    row = (sweep.filter(F.col("silhouette").isNotNull())
           .orderBy(F.col("silhouette").desc(), F.col("k").asc()).first())
    return None if row is None else int(row["k"])
