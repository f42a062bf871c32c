"""Drop lines that stand in many documents, keeping each in the newest one.

A store of line keys grows batch by batch. It is a set of sorted runs in levels: a batch
adds its own run, and when a level holds ``fanout`` runs they are compacted into one run
of the next level, so a key is rewritten only as often as there are levels. A line is
dropped if its key is known in at least ``min_docs`` documents, and in a newer one than its
own. Every new batch is anti-joined with the runs: lines that they already condemn go at
once, and only the others are added. As batches come newest first, a key may reach
``min_docs`` only in a later batch, so the lines that passed meet the runs once more at the end.

A line's key is the line without white space at its ends and with A-Z in lower case. Keys
shorter than ``min_chars`` are never dropped. Null and empty texts are one empty line. A
row repeated in the table counts as another document, but copies under one doc_id keep
their lines. Documents without a doc_id are older than all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from ..session import scratch_path, ship_package

SPACE = " \t\n\v\f\r"
BATCHES = 4
RUN = "line binary, documents long, newest long"


def line_key(line: str, min_chars: int) -> bytes | None:
    """128-bit hash of the line's key, or None for a short one."""
    key = line.strip(SPACE)
    return xxh3_128_digest(key.encode().lower()) if len(key) >= min_chars else None


def line_keys(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """``doc_id`` and ``line``, one row per distinct long line of each document."""
    ship_package(docs.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(x, min_chars) for x in (text.as_py() or "").split("\n")} - {None}
                ids += [doc_id] * len(own)
                lines += own
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(lines, pa.binary())], ["doc_id", "line"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        keys, "doc_id long, line binary")


class LineRuns:
    """Sorted runs of line keys in levels, under ``folder`` (shared by all executors)."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 4):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.levels: list[list[str]] = [[]]
        self.written = self.joined = 0

    def add(self, keys: DataFrame) -> None:
        """Add a batch of line keys as its own run, then compact the levels that are full."""
        self._write(keys.groupBy("line").agg(F.count("*").alias("documents"),
                                             F.max("doc_id").alias("newest")), 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            self._compact([level], level + 1)
            level += 1

    def common(self, min_docs: int) -> DataFrame:
        """``line`` and ``newest`` of the keys that stand in at least ``min_docs`` documents."""
        runs = [run for level in self.levels for run in level]
        keys = self._read(runs) if runs else self.spark.createDataFrame([], RUN)
        return self._merged(keys).where(F.col("documents") >= min_docs).drop("documents")

    def anti_join(self, keys: DataFrame, min_docs: int) -> DataFrame:
        """``keys`` with ``condemned``: whether the runs have the line in at least ``min_docs``
        documents and in a newer one. The common keys are written first: against a plain scan,
        Spark can split the task of a line that very many documents hold."""
        common = f"{self.folder}/common-{self.joined}"
        self.joined += 1
        self.common(min_docs).write.parquet(common)
        older = F.coalesce(F.col("doc_id") < F.col("newest"), F.col("newest").isNotNull())
        return keys.join(self.spark.read.parquet(common), "line", "left").select("doc_id", "line", older.alias("condemned"))

    @staticmethod
    def _merged(keys: DataFrame) -> DataFrame:
        return keys.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("newest").alias("newest"))

    def _read(self, runs: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN).parquet(*runs)

    def _write(self, keys: DataFrame, level: int) -> None:
        run = f"{self.folder}/run-{self.written}"
        keys.sortWithinPartitions("line").write.parquet(run)
        self.written += 1
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(run)

    def _compact(self, levels, target: int) -> None:
        old = [run for level in levels for run in self.levels[level]]
        merged = self._merged(self._read(old))
        for level in levels:
            self.levels[level] = []
        self._write(merged, target)
        for run in old:  # made by this object, and now part of the larger run
            path = self.spark._jvm.org.apache.hadoop.fs.Path(run)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def id_ranges(docs: DataFrame, batches: int) -> list:
    """Conditions that cut the documents into batches by doc_id, newest first."""
    bounds = docs.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])
                      ).first()[0] if batches > 1 else []
    bounds = sorted(set(bounds or []))
    doc_id = F.col("doc_id")
    conditions = [(doc_id > low) & (doc_id <= high) for low, high in zip(bounds, bounds[1:])]
    if not bounds:
        return [F.lit(True)]
    return [doc_id > bounds[-1], *conditions[::-1], doc_id.isNull() | (doc_id <= bounds[0])]


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20,
                        batches: int = BATCHES, runs: LineRuns | None = None) -> DataFrame:
    """``docs`` with the kept lines as ``text``, and the struct ``lines``: how many lines the
    text had (``total``) and lost (``dropped``). A column ``lines`` is replaced.

    ``runs`` may hold the lines of earlier documents; those of ``docs`` are added to it.
    """
    spark = docs.sparkSession
    docs = docs.drop("lines")
    runs = runs or LineRuns(spark, scratch_path(spark, "line-runs"))
    folder, passed = scratch_path(spark, "line-batches"), []
    for number, condition in enumerate(id_ranges(docs, batches)):
        batch = f"{folder}/batch-{number}"
        runs.anti_join(line_keys(docs.where(condition), min_chars), min_docs).write.parquet(batch)
        passed.append(batch)
        runs.add(spark.read.parquet(batch).where("not condemned"))
    joined = spark.read.parquet(*passed)
    late = runs.anti_join(joined.where("not condemned").drop("condemned"), min_docs)
    found = joined.where("condemned").unionByName(late.where("condemned")).groupBy("doc_id").agg(
        F.collect_set("line").alias("found")).withColumnRenamed("doc_id", "found_in")

    @F.pandas_udf("text string, total long, dropped long")
    def without(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, found):
            lines = (text or "").split("\n")
            kept = lines
            if gone is not None:
                gone = set(gone)
                kept = [x for x in lines if line_key(x, min_chars) not in gone]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "total", "dropped"])

    cleaned = docs.join(found, F.col("doc_id").cast("long").eqNullSafe(F.col("found_in")), "left"
                        ).withColumn("lines", without("text", "found"))
    return cleaned.select(*[F.col("lines.text").alias(c) if c == "text" else F.col(c)
                            for c in docs.columns],
                          F.col("lines").dropFields("text").alias("lines"))
