"""Clustering quality metrics for a given labelling: inertia, silhouette, Davies-Bouldin.

Inertia and Davies-Bouldin need only per-label centroids (a small aggregate) and
one pass computing each row's distance to its label's centroid.

The silhouette needs, for each scored row, the mean Euclidean distance to every
label's members. The rows are cut into blocks that lie together, and a task scores the rows
of some neighbouring blocks: it gets the points of the blocks near them, and of those well apart
a summary that gives the same sums (see ``distance_sums``). There are two tasks for each core,
whatever the number of rows, so neither the work nor the data sent grows with the square of the
rows, and only scores leave a task. Several labellings (e.g. every k of a sweep) share the distances.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import sample_order
from ..session import ship_package
from .distance_sums import Members, apart, distance_sums, members

DEFAULT_SAMPLE = 20_000


def label_codes(df: DataFrame, label: str, code: str = "_code") -> tuple[DataFrame, list]:
    """Replace a label column by dense integer codes 0..L-1 (labels sorted); returns the label list."""
    labels = [r[0] for r in df.select(label).distinct().orderBy(label).collect()]
    mapping = F.create_map(*[x for i, v in enumerate(labels) for x in (F.lit(v), F.lit(i))]) \
        if labels else None
    coded = df.withColumn(code, mapping[F.col(label)] if mapping is not None else F.lit(None).cast("int"))
    return coded, labels


def centroids(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_c_{c}") for c in cols])


def _distance_to_centroid(df: DataFrame, cols: list[str], label: str, squared: bool) -> DataFrame:
    cent = centroids(df, cols, label)
    sq = None
    for c in cols:
        term = (F.col(c) - F.col(f"_c_{c}")) * (F.col(c) - F.col(f"_c_{c}"))
        sq = term if sq is None else sq + term
    # one centroid row per label
    return df.join(F.broadcast(cent), label).withColumn("_d", sq if squared else F.sqrt(sq))


def inertia(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    """One row: inertia (sum of squared distances to the label centroid) and clusters (labels used)."""
    d = _distance_to_centroid(df.filter(F.col(label).isNotNull()), cols, label, squared=True)
    return d.agg(F.sum("_d").alias("inertia"), F.count_distinct(label).cast("long").alias("clusters")) \
        .select(F.coalesce("inertia", F.lit(0.0)).alias("inertia"), "clusters")


def davies_bouldin_value(df: DataFrame, cols: list[str], label: str) -> tuple[float | None, int]:
    d = _distance_to_centroid(df.filter(F.col(label).isNotNull()), cols, label, squared=False)
    rows = d.groupBy(label).agg(F.avg("_d").alias("s"), *[F.first(f"_c_{c}").alias(c) for c in cols]).collect()
    k = len(rows)
    if k < 2:
        return None, k
    s = np.array([r["s"] for r in rows])
    C = np.array([[r[c] for c in cols] for r in rows])
    dist = np.sqrt(((C[:, None, :] - C[None, :, :]) ** 2).sum(-1))
    with np.errstate(divide="ignore", invalid="ignore"):
        R = np.where(dist > 0, (s[:, None] + s[None, :]) / dist, 0.0)
    np.fill_diagonal(R, -np.inf)
    return float(R.max(axis=1).mean()), k


def cluster_quality(df: DataFrame, cols: list[str], label_cols: list[str]) -> list[dict]:
    """Inertia and Davies-Bouldin of several integer labellings in two passes over the rows.

    Pass one: centroids per (labelling, label). Pass two: each row's squared and
    plain distance to its centroid under every labelling, summed per label.
    """
    def stacked(frame: DataFrame) -> DataFrame:
        return frame.select(*cols, F.explode(F.array(*[
            F.struct(F.lit(j).alias("j"), F.col(lc).cast("int").alias("label"))
            for j, lc in enumerate(label_cols)])).alias("_s")).select(*cols, "_s.j", "_s.label")

    data = df.select(*cols, *label_cols).dropna()
    cent_rows = stacked(data).groupBy("j", "label").agg(
        F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(c) for c in cols]).collect()
    centre = {(r["j"], r["label"]): [r[c] for c in cols] for r in cent_rows}
    sizes = {(r["j"], r["label"]): r["_n"] for r in cent_rows}
    cent_df = df.sparkSession.createDataFrame(
        [(j, lab, *v) for (j, lab), v in centre.items()],
        ", ".join(["j int", "label int"] + [f"_c_{c} double" for c in cols]))
    sq = None
    for c in cols:
        term = (F.col(c) - F.col(f"_c_{c}")) * (F.col(c) - F.col(f"_c_{c}"))
        sq = term if sq is None else sq + term
    per = (stacked(data).join(F.broadcast(cent_df), ["j", "label"])
           .withColumn("_sq", sq)
           .groupBy("j", "label").agg(F.sum("_sq").alias("sq"), F.avg(F.sqrt("_sq")).alias("s"))
           .collect())
    out = []
    for j in range(len(label_cols)):
        mine = sorted((r for r in per if r["j"] == j), key=lambda r: r["label"])
        k = len(mine)
        inert = float(sum(r["sq"] for r in mine))
        db = None
        if k >= 2:
            s_ = np.array([r["s"] for r in mine])
            C = np.array([centre[(j, r["label"])] for r in mine])
            dist = np.sqrt(((C[:, None, :] - C[None, :, :]) ** 2).sum(-1))
            with np.errstate(divide="ignore", invalid="ignore"):
                R = np.where(dist > 0, (s_[:, None] + s_[None, :]) / dist, 0.0)
            np.fill_diagonal(R, -np.inf)
            db = float(R.max(axis=1).mean())
        width = (max(r["label"] for r in mine) + 1) if mine else 0
        counts = np.zeros(width, dtype=np.int64)
        for r in mine:
            counts[r["label"]] = sizes[(j, r["label"])]
        out.append({"inertia": inert, "davies_bouldin": db, "clusters": k, "counts": counts})
    return out


def davies_bouldin(df: DataFrame, cols: list[str], label: str) -> DataFrame:
    value, k = davies_bouldin_value(df, cols, label)
    schema = "davies_bouldin double, clusters bigint"
    return df.sparkSession.createDataFrame([(value, k)], schema)


# --- silhouette ------------------------------------------------------------------------------

BLOCK_ROWS = 16_384     # customers in a block
SMALL_BLOCK_ROWS = 512  # or fewer, down to this number, to keep every core busy
CUT_ROWS = 32_768       # about so many customers, chosen by hash, say where blocks end
BLOCKS_HELD = 64        # blocks whose points a task holds at a time


def _cuts(x: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Halve the space ``depth`` times where half the points lie on each side: the column and
    the value of each cut. The cuts after cut ``i`` are ``2 i + 1`` and ``2 i + 2``."""
    side, value = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1)
    parts = [x]
    for i in range(2 ** depth - 1):
        part = parts[i]
        if len(part):
            side[i] = np.argmax(np.ptp(part, axis=0))
            value[i] = np.median(part[:, side[i]])
        above = part[:, side[i]] > value[i]
        parts += [part[~above], part[above]]
    return side, value


def _placed(points: DataFrame, width: int, depth: int, side: np.ndarray, value: np.ndarray) -> DataFrame:
    """``points`` with the ``block`` that each lies in."""
    def place(batches):
        for batch in batches:
            x = np.column_stack([batch.column(j).to_numpy() for j in range(width)])
            at = np.zeros(len(x), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (x[np.arange(len(x)), side[at]] > value[at])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at - len(side), pa.int32())],
                                             [*batch.schema.names, "block"])

    schema = ", ".join(f"{name} {kind}" for name, kind in points.dtypes)
    return points.mapInArrow(place, f"{schema}, block int")


def _pack_fn(width: int, labellings: int, kind: np.dtype):
    """One row for a block: the corners of its box, and its points, labels and marks of the rows
    to be scored as raw bytes."""
    def run(key: tuple, group: pa.Table) -> pa.Table:
        columns = [c.to_numpy() for c in group.columns[:width + labellings]]
        x, slots = np.column_stack(columns[:width]), np.column_stack(columns[width:])
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()),
                         "box": [np.concatenate([x.min(axis=0), x.max(axis=0)]).tolist()],
                         "points": [x.tobytes()], "slots": [slots.astype(kind).tobytes()],
                         "asked": [group.column("_asked").to_numpy().astype(bool).tobytes()]})
    return run


def _deal_fn(width: int, labellings: int, kind: np.dtype, boxes: dict[int, np.ndarray], blocks_per_task: int):
    """Send each block to every task once: its points where a block of the task is near it, else
    their summary. Its own task also gets the rows to be scored, which have no ``source``."""
    schema = pa.schema([("task", pa.int32()), ("source", pa.int32()), ("points", pa.binary()),
                        ("slots", pa.binary()), ("weights", pa.binary())])
    tasks = np.array(list(boxes)) // blocks_per_task
    low, high = np.split(np.array(list(boxes.values())), 2, axis=1)

    def run(batches):
        for row in (row for batch in batches for row in batch.to_pylist()):
            source, points, slots = row["block"], row["points"], row["slots"]
            x, labels = np.frombuffer(points).reshape(-1, width), np.frombuffer(slots, kind).reshape(-1, labellings)
            asked = np.frombuffer(row["asked"], bool)
            sent = [(source // blocks_per_task, None, x[asked].tobytes(), labels[asked].tobytes(), None)]
            whole = members(x, labels)
            near = set(tasks[~apart(low, high, whole.low, whole.high)].tolist())
            for task in set(tasks.tolist()):
                if task in near or len(whole.at) >= len(x):
                    sent.append((task, source, points, slots, None))
                else:
                    sent.append((task, source, whole.at.tobytes(), whole.labels.astype(kind).tobytes(),
                                 whole.weights.tobytes()))
            for out in sent:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, out))], schema=schema)
    return run


def _task_scores_fn(width: int, labellings: int, kind: np.dtype, boxes: dict[int, np.ndarray], total_slots: int,
                    offsets: np.ndarray, counts: list[np.ndarray]):
    """Score the rows of a task's blocks from the points and the summaries of all blocks, of which
    it holds ``BLOCKS_HELD`` at a time. The rows to be scored come first."""
    score = _score_fn(offsets, counts)

    def opened(row: dict) -> Members:
        points, slots = np.frombuffer(row["points"]).reshape(-1, width), np.frombuffer(row["slots"], kind)
        if row["weights"] is None:
            return members(points, slots.reshape(-1, labellings))
        box = boxes[row["source"]]
        return Members(box[:width], box[width:], points, slots,
                       np.frombuffer(row["weights"]).reshape(len(points), -1))

    def run(batches):
        scored = []
        rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
        for asked, sent in itertools.groupby(rows, lambda row: row["source"] is None):
            if asked:
                for row in sent:
                    x = np.frombuffer(row["points"]).reshape(-1, width)
                    if len(x):
                        own = np.frombuffer(row["slots"], kind).reshape(-1, labellings)
                        scored.append((x, own, np.zeros((len(x), total_slots))))
                continue
            while scored and (sources := [opened(row) for row in itertools.islice(sent, BLOCKS_HELD)]):
                for x, _, sums in scored:
                    sums += distance_sums(x, sources, total_slots)
        for _, own, sums in scored:
            yield from score(sums, own).to_batches()
    return run


def _score_fn(offsets: np.ndarray, counts: list[np.ndarray]):
    """Score rows under each labelling, given the sums of their distances to each label's members."""
    def run(sums: np.ndarray, slots: np.ndarray) -> pa.Table:
        rows, totals = np.arange(len(sums)), []
        for j, size in enumerate(counts):
            part, own = sums[:, offsets[j]:offsets[j] + len(size)], slots[:, j] - offsets[j]
            with np.errstate(divide="ignore", invalid="ignore"):
                a = part[rows, own] / (size[own] - 1)
                means = np.where(size > 0, part / size, np.inf)
                means[rows, own] = np.inf
                b = means.min(axis=1)
                top = np.maximum(a, b)
                scores = np.where((size[own] <= 1) | (top == 0) | ~np.isfinite(b), 0.0, (b - a) / top)
            totals.append(float(scores.sum()))
        return pa.table({"labelling": pa.array(range(len(counts)), pa.int32()), "s": totals,
                         "scored": [len(sums)] * len(counts)})
    return run


def label_counts(df: DataFrame, label_cols: list[str]) -> list[np.ndarray]:
    """Members per label for several integer labellings, in one aggregate."""
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(j).alias("j"), F.col(lc).cast("int").alias("label"))
        for j, lc in enumerate(label_cols)])).alias("_s")).select("_s.j", "_s.label")
    rows = stacked.groupBy("j", "label").count().collect()
    out = []
    for j in range(len(label_cols)):
        mine = [r for r in rows if r["j"] == j]
        width = (max(r["label"] for r in mine) + 1) if mine else 0
        c = np.zeros(width, dtype=np.int64)
        for r in mine:
            c[r["label"]] = r["count"]
        out.append(c)
    return out


def silhouettes(df: DataFrame, cols: list[str], label_cols: list[str], key: str = "customer_id",
                sample_size: int | None = DEFAULT_SAMPLE, seed: int = 42,
                counts: list[np.ndarray] | None = None, block_rows: int = BLOCK_ROWS) -> list[dict]:
    """Mean silhouette of each labelling (integer codes 0..L-1 per label column).

    With ``sample_size`` set, the scored rows are the ``sample_size`` rows with the
    smallest seeded hash of the key (all rows when there are fewer), each scored
    exactly against all rows. With ``sample_size=None`` every row is scored.
    ``counts`` (members per label, per labelling) saves a pass when the caller already
    has them. Returns [{'silhouette', 'sample_size', 'clusters'}] per labelling.
    """
    spark = df.sparkSession
    ship_package(spark)
    data = df.select(key, *cols, *label_cols).dropna()
    counts = counts if counts is not None else label_counts(data, label_cols)
    n = int(counts[0].sum()) if label_cols else 0
    used = [int((c > 0).sum()) for c in counts]
    valid = [2 <= u <= n - 1 for u in used]
    if not any(valid):
        return [{"silhouette": None, "sample_size": 0, "clusters": u} for u in used]
    widths = [len(c) for c in counts]
    offsets = np.concatenate([[0], np.cumsum(widths)[:-1]]).astype(np.int64)
    slots = [F.col(c) + int(o) for c, o in zip(label_cols, offsets)]

    width, labellings = len(cols), len(label_cols)
    asked = F.lit(True)
    if sample_size is not None and n > sample_size:
        order = sample_order(seed, F.col(key))
        last = data.select(order.alias("o")).orderBy("o").limit(sample_size).agg(F.max("o")).first()[0]
        asked = order <= last
    points = data.select(*[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)],
                         *[s.cast("int").alias(f"_slot{j}") for j, s in enumerate(slots)],
                         asked.alias("_asked"), F.xxhash64(F.col(key)).alias("_h"))
    few = points.where(F.pmod("_h", F.lit(max(1, n // CUT_ROWS))) == 0).select(*points.columns[:width])
    # enough blocks to keep every core busy, unless they would become too small
    wanted = max(n / block_rows, min(4 * spark.sparkContext.defaultParallelism, n / SMALL_BLOCK_ROWS), 1)
    depth = math.ceil(math.log2(wanted))
    cuts = _cuts(np.array(few.collect(), float).reshape(-1, width), depth)
    kind = np.min_scalar_type(sum(widths))
    blocks = (_placed(points.drop("_h"), width, depth, *cuts).groupBy("block")
              .applyInArrow(_pack_fn(width, labellings, kind), "block int, box array<double>, points binary, "
                                                         "slots binary, asked binary")
              .persist(StorageLevel.MEMORY_AND_DISK))
    boxes = {r["block"]: np.array(r["box"]) for r in blocks.select("block", "box").collect()}
    # neighbouring blocks share a task, so that what is sent grows with the rows and not with their square
    tasks = 2 ** min(depth, math.ceil(math.log2(2 * spark.sparkContext.defaultParallelism)))
    dealt = blocks.mapInArrow(_deal_fn(width, labellings, kind, boxes, 2 ** depth // tasks),
                              "task int, source int, points binary, slots binary, weights binary")
    scores = (dealt.repartitionById(tasks, F.col("task")).sortWithinPartitions(F.col("source").asc_nulls_first())
              .mapInArrow(_task_scores_fn(width, labellings, kind, boxes, sum(widths), offsets, counts),
                          "labelling int, s double, scored long"))
    totals = {r["labelling"]: r for r in scores.groupBy("labelling").agg(
        F.sum("s").alias("s"), F.sum("scored").alias("scored")).collect()}
    blocks.unpersist()
    return [{"silhouette": (totals[j]["s"] / totals[j]["scored"] if valid[j] else None),
             "sample_size": totals[j]["scored"], "clusters": used[j]} for j in range(labellings)]


def silhouette(df: DataFrame, cols: list[str], label: str, key: str = "customer_id",
               sample_size: int | None = None, seed: int = 42) -> DataFrame:
    """One-row silhouette of a labelling (any label type); exact when sample_size is None."""
    coded, _ = label_codes(df.filter(F.col(label).isNotNull()), label)
    res = silhouettes(coded, cols, ["_code"], key=key, sample_size=sample_size, seed=seed)[0]
    spark = df.sparkSession
    if sample_size is None:
        return spark.createDataFrame([(res["silhouette"], res["clusters"])], "silhouette double, clusters bigint")
    return spark.createDataFrame([(res["silhouette"], res["sample_size"])], "silhouette double, sample_size bigint")


# Reference SQL (DuckDB) for the metrics with rule segments as labels. {scaled} gives
# customer_id and z_recency, z_frequency, z_monetary; {segmented} gives customer_id, segment.
SEGMENT_POINTS_SQL = """
SELECT s.customer_id, s.z_recency AS x, s.z_frequency AS y, s.z_monetary AS z, g.segment AS label
FROM ({scaled}) s JOIN ({segmented}) g USING (customer_id)
"""

CLUSTER_INERTIA_SQL = """
WITH p AS ({points}),
c AS (SELECT label, avg(x) AS cx, avg(y) AS cy, avg(z) AS cz FROM p GROUP BY label)
SELECT sum((x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz)) AS inertia,
       count(DISTINCT label)::BIGINT AS clusters
FROM p JOIN c USING (label)
"""

SILHOUETTE_EXACT_SQL = """
WITH p AS ({points}),
sizes AS (SELECT label, count(*) AS n FROM p GROUP BY label),
sums AS (SELECT a.customer_id, a.label AS own, b.label AS other,
                sum(sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) + (a.z - b.z) * (a.z - b.z))) AS d
         FROM p a JOIN p b ON true GROUP BY 1, 2, 3),
ab AS (SELECT s.customer_id, s.own,
              max(CASE WHEN s.other = s.own THEN s.d / NULLIF(z.n - 1, 0) END) AS a,
              min(CASE WHEN s.other <> s.own THEN s.d / z.n END) AS b,
              max(CASE WHEN s.other = s.own THEN z.n END) AS n_own
       FROM sums s JOIN sizes z ON z.label = s.other GROUP BY 1, 2),
k AS (SELECT count(*) AS clusters, sum(n) AS total FROM sizes)
SELECT CASE WHEN clusters BETWEEN 2 AND total - 1 THEN
            avg(CASE WHEN n_own <= 1 OR greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) END
         AS silhouette,
       max(clusters)::BIGINT AS clusters
FROM ab, k GROUP BY clusters, total
"""

DAVIES_BOULDIN_SQL = """
WITH p AS ({points}),
c AS (SELECT label, avg(x) AS cx, avg(y) AS cy, avg(z) AS cz FROM p GROUP BY label),
s AS (SELECT label, avg(sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy) + (z - cz) * (z - cz))) AS s
      FROM p JOIN c USING (label) GROUP BY label),
cs AS (SELECT c.*, s.s FROM c JOIN s USING (label)),
r AS (SELECT i.label, max(CASE WHEN d = 0 THEN 0 ELSE (i.s + j.s) / d END) AS worst
      FROM cs i JOIN cs j ON i.label <> j.label,
           LATERAL (SELECT sqrt((i.cx - j.cx) * (i.cx - j.cx) + (i.cy - j.cy) * (i.cy - j.cy)
                                + (i.cz - j.cz) * (i.cz - j.cz)) AS d)
      GROUP BY i.label)
SELECT CASE WHEN (SELECT count(*) FROM c) >= 2 THEN (SELECT avg(worst) FROM r) END AS davies_bouldin,
       (SELECT count(*) FROM c)::BIGINT AS clusters
"""
