"""Exact and approximate percentiles that never gather a whole column in one task.

Exact percentiles interpolate linearly at zero-based position p x (n - 1) of the
ascending values (the rule of ``percentile`` and ``quantile_cont``).

Values are first collapsed to a histogram (distinct value, multiplicity) with a
map-side combined aggregate. The histogram is then put in order over all tasks, and the
values at the wanted ranks are read off from running totals of the frequencies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import shared_dir

PROBS = (0.25, 0.5, 0.75)


def _names(probs) -> list[str]:
    return [f"p{int(round(p * 100))}" for p in probs]


def exact_percentiles(values: DataFrame, probs=PROBS, group_cols=("measure",),
                      value_col: str = "value") -> DataFrame:
    """Exact interpolated percentiles of ``value_col`` per group, as columns p25, p50, ...

    ``values`` is in long form: the group columns and one double value column;
    null values are ignored.
    """
    g = list(group_cols)
    names = _names(probs)
    hist = (values.filter(F.col(value_col).isNotNull())
            .groupBy(*g, F.col(value_col).cast("double").alias("v"))
            .agg(F.count(F.lit(1)).alias("w")))
    return _ranked_percentiles(hist, probs, g, names)


def _ranked_percentiles(hist: DataFrame, probs, g: list[str], names: list[str]) -> DataFrame:
    spark = hist.sparkSession
    shared_dir(spark)
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (hist.repartitionByRange(n_parts, *[F.col(c) for c in g], F.col("v"))
              .withColumn("pid", F.spark_partition_id())
              .checkpoint(eager=True))
    per_part = ranged.groupBy(*g, "pid").agg(F.sum("w").alias("pw"))
    order = Window.partitionBy(*g).orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("offset", F.coalesce(F.sum("pw").over(order), F.lit(0)))
    totals = per_part.groupBy(*g).agg(F.sum("pw").alias("n"))
    local = Window.partitionBy(*g, "pid").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    spans = (ranged.join(F.broadcast(offsets.select(*g, "pid", "offset")), on=g + ["pid"])
             .withColumn("end", F.col("offset") + F.sum("w").over(local))
             .withColumn("start", F.col("end") - F.col("w")))
    targets = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        targets.append(totals.select(*g, F.lit(i).alias("i"), pos.alias("pos"),
                                     F.floor(pos).cast("long").alias("r"), F.lit("lo").alias("side")))
        targets.append(totals.select(*g, F.lit(i).alias("i"), pos.alias("pos"),
                                     F.ceil(pos).cast("long").alias("r"), F.lit("hi").alias("side")))
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    hits = (spans.join(F.broadcast(wanted), on=g)
            .filter((F.col("start") <= F.col("r")) & (F.col("r") < F.col("end")))
            .groupBy(*g, "i", "pos").agg(
                F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("lo"),
                F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("hi"),
                F.max(F.when(F.col("side") == "lo", F.col("r"))).alias("lo_r"),
                F.max(F.when(F.col("side") == "hi", F.col("r"))).alias("hi_r")))
    value = F.when(F.col("lo_r") == F.col("hi_r"), F.col("lo")).otherwise(
        (F.col("hi_r") - F.col("pos")) * F.col("lo") + (F.col("pos") - F.col("lo_r")) * F.col("hi"))
    out = hits.groupBy(*g).pivot("i", list(range(len(probs)))).agg(F.first(value))
    return out.select(*g, *[F.col(str(i)).alias(n) for i, n in enumerate(names)])


def approx_percentiles(values: DataFrame, probs=PROBS, group_cols=("measure",),
                       value_col: str = "value", rank_error: float = 0.001) -> DataFrame:
    """Percentiles that are actual values within ``rank_error`` x n ranks of p x n (bounded sketch)."""
    accuracy = max(int(math.ceil(1.0 / rank_error)), 1)
    pct = F.percentile_approx(F.col(value_col).cast("double"),
                              F.array(*[F.lit(float(p)) for p in probs]), accuracy)
    out = values.filter(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(pct.alias("_p"))
    return out.select(*group_cols, *[F.col("_p")[i].alias(n) for i, n in enumerate(_names(probs))])


def rfm_long(customers: DataFrame) -> DataFrame:
    """Customers' recency, frequency and rounded monetary as (customer_id, measure, value) rows."""
    return customers.select("customer_id", F.explode(F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
          for m in ("recency", "frequency", "monetary")])).alias("_m")).select(
        "customer_id", "_m.measure", "_m.value")


def rfm_thresholds(customers: DataFrame, probs=PROBS) -> DataFrame:
    """Exact quartiles of recency, frequency and monetary: one row per measure (full precision)."""
    return exact_percentiles(rfm_long(customers), probs, ("measure",))


def thresholds_as_dict(thresholds: DataFrame) -> dict[str, dict[str, float]]:
    """Collect the (three-row) threshold table into {measure: {'p25': .., 'p50': .., 'p75': ..}}."""
    out = {}
    for row in thresholds.collect():
        d = row.asDict()
        out[d.pop("measure")] = d
    return out


def rounded_thresholds(thresholds: DataFrame, digits: int = 4) -> DataFrame:
    cols = [c for c in thresholds.columns if c != "measure"]
    return thresholds.select("measure", *[F.bround(F.col(c), digits).alias(c) for c in cols])


RFM_THRESHOLDS_SQL = """
WITH c AS ({customer_rfm}),
long AS (
  SELECT 'recency' AS measure, CAST(recency AS DOUBLE) AS value FROM c
  UNION ALL SELECT 'frequency', CAST(frequency AS DOUBLE) FROM c
  UNION ALL SELECT 'monetary', monetary FROM c)
SELECT measure,
       round_even(quantile_cont(value, 0.25), 4) AS p25,
       round_even(quantile_cont(value, 0.5), 4) AS p50,
       round_even(quantile_cont(value, 0.75), 4) AS p75
FROM long GROUP BY measure
"""
