"""Saved result tables of a segmentation run: one dataset per table, read under declared schemas.

Readers (the dashboard) never recompute from invoice lines. The customer table is
partitioned by segment, so a one-segment read prunes to a single folder.

Every run writes to a folder of its own and lists its tables there last. Readers take the
latest run with such a list, so a run that fails leaves the results before it whole. Runs
that have been replaced stay until someone deletes their folders.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import RESULT_SCHEMAS
from ..session import path_exists

PARTITIONED = {"customers": "segment"}
COMPLETE = "written_tables"


class ResultStore:
    """Result tables under one folder, as Parquet (default) or JSON datasets (nulls kept)."""

    FORMATS = ("parquet", "json")

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in self.FORMATS:
            raise ValueError(f"unknown result format {fmt!r}; use one of {self.FORMATS}")
        self.spark = spark
        self.root = root
        self.fmt = fmt

    def path(self, name: str) -> str:
        """Where the latest complete run has the table."""
        return os.path.join(self.root, self._latest_run(), name)

    def _latest_run(self) -> str:
        if not path_exists(self.spark, self.root):
            return "run-none"
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        runs = sorted((f.getPath().getName() for f in files.listStatus(path)), reverse=True)
        return next((r for r in runs if r.startswith("run-")
                     and path_exists(self.spark, f"{self.root}/{r}/{COMPLETE}/_SUCCESS")), "run-none")

    def write(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Write every table (replacing earlier results); returns (table_name, row_count) as written.

        Row counts are observed while writing, so no table is read twice.
        """
        from pyspark.sql import Observation
        counts, run = [], f"{self.root}/run-{time.time_ns():020d}"
        for name, df in tables.items():
            schema = RESULT_SCHEMAS.get(name)
            if schema is not None:
                df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            seen = Observation(f"rows_{name}")
            writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write
            if name in PARTITIONED:
                writer = writer.partitionBy(PARTITIONED[name])
            if self.fmt == "json":
                writer.option("ignoreNullFields", "false").json(f"{run}/{name}")
            else:
                writer.parquet(f"{run}/{name}")
            counts.append((name, int(seen.get["rows"])))
        written = self.spark.createDataFrame(counts, "table_name string, row_count bigint")
        written.coalesce(1).write.parquet(f"{run}/{COMPLETE}")
        return written

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str, segment: str | None = None) -> DataFrame:
        """Read a saved table under its declared schema; ``segment`` prunes the customer partitions."""
        schema = RESULT_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.json(self.path(name)) if self.fmt == "json" else reader.parquet(self.path(name))
        if segment is not None and "segment" in df.columns:
            df = df.filter(F.col("segment") == segment)
        if schema is not None:
            df = df.select(*[f.name for f in schema.fields])
        return df

    def customers(self, segment: str | None = None) -> DataFrame:
        """The full customer table, or the customer sample when the full table is missing."""
        name = "customers" if self.exists("customers") else "customer_sample"
        return self.read(name, segment)

    def overview(self) -> DataFrame:
        """Every saved table except the full customer table, one JSON record per row."""
        parts = []
        for name in RESULT_SCHEMAS:
            if name == "customers" or not self.exists(name):
                continue
            df = self.read(name)
            parts.append(df.select(F.lit(name).alias("table_name"),
                                   F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                                   .alias("record")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


class ModelStore:
    """Small fitted models saved as tables: RFM quartiles, feature scaling and k-means centres."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _write(self, name: str, rows: list[tuple], schema: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.root, name))

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(os.path.join(self.root, name))

    def save_thresholds(self, thresholds: DataFrame) -> None:
        thresholds.select("measure", "p25", "p50", "p75").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.root, "thresholds"))

    def load_thresholds(self) -> dict:
        from ..operators.quantiles import thresholds_as_dict
        return thresholds_as_dict(self._read("thresholds", "measure string, p25 double, p50 double, p75 double"))

    def save_scaling(self, model) -> None:
        self._write("scaling", [(c, m, s, bool(model.log)) for c, m, s in model.as_rows()],
                    "feature string, mean double, std double, log boolean")

    def load_scaling(self):
        from ..operators.features import ScalingModel
        rows = self._read("scaling", "feature string, mean double, std double, log boolean").collect()
        order = {"recency": 0, "frequency": 1, "monetary": 2}
        rows = sorted(rows, key=lambda r: order.get(r["feature"], 99))
        return ScalingModel(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                            tuple(r["std"] for r in rows), bool(rows[0]["log"]) if rows else True)

    def save_centres(self, centres) -> None:
        self._write("centres", [(i, [float(v) for v in c]) for i, c in enumerate(centres)],
                    "cluster int, centre array<double>")

    def load_centres(self) -> list[list[float]]:
        rows = self._read("centres", "cluster int, centre array<double>").orderBy("cluster").collect()
        return [list(r["centre"]) for r in rows]
