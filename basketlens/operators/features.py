"""Feature scaling for clustering and projection: log1p, then population z-scores.

The means and population deviations are one aggregate over the customers; the
resulting statistics (two numbers per feature) are kept as a small model so that
later customers can be scored with the same scaling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RFM_FEATURES = ("recency", "frequency", "monetary")


@dataclass(frozen=True)
class ScalingModel:
    """Per-feature mean and population deviation of log1p(value)."""

    columns: tuple
    means: tuple
    stds: tuple
    log: bool = True
    rows: int | None = None

    def z(self, name: str) -> Column:
        i = self.columns.index(name)
        x = F.log1p(F.col(name).cast("double")) if self.log else F.col(name).cast("double")
        mean, std = self.means[i], self.stds[i]
        if std is None or std == 0.0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(std)

    def transform(self, df: DataFrame, prefix: str = "z_", keep: tuple = ("customer_id",)) -> DataFrame:
        return df.select(*keep, *[self.z(c).alias(prefix + c) for c in self.columns])

    def as_rows(self) -> list[tuple]:
        return [(c, m, s) for c, m, s in zip(self.columns, self.means, self.stds)]


def fit_scaling(df: DataFrame, columns=RFM_FEATURES, log: bool = True) -> ScalingModel:
    """Fit log1p + population z-score statistics in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        x = F.log1p(F.col(c).cast("double")) if log else F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return ScalingModel(tuple(columns), tuple(row[f"m_{c}"] for c in columns),
                        tuple(row[f"s_{c}"] for c in columns), log, int(row["_rows"]))


def scale_features(customers: DataFrame, columns=RFM_FEATURES, log: bool = True,
                   model: ScalingModel | None = None) -> tuple[DataFrame, ScalingModel]:
    """customer_id and z_<feature> columns; a constant feature scales to 0."""
    model = model or fit_scaling(customers, columns, log)
    return model.transform(customers), model


# Reference SQL (DuckDB): log1p and population z-scores of the customer RFM table {customers}.
SCALE_RFM_FEATURES_SQL = """
WITH l AS (SELECT customer_id, ln(1 + recency) AS r, ln(1 + frequency) AS f, ln(1 + monetary) AS m
           FROM ({customers})),
s AS (SELECT avg(r) AS mr, stddev_pop(r) AS sr, avg(f) AS mf, stddev_pop(f) AS sf,
             avg(m) AS mm, stddev_pop(m) AS sm FROM l)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (r - mr) / sr END AS z_recency,
       CASE WHEN sf = 0 THEN 0.0 ELSE (f - mf) / sf END AS z_frequency,
       CASE WHEN sm = 0 THEN 0.0 ELSE (m - mm) / sm END AS z_monetary
FROM l, s
"""
