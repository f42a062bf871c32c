"""Shared building blocks of the jobs: clean lines, customer state and segments.

``Segmentation`` computes each shared intermediate once per job and persists
the small ones that several reports read (per-customer state). A run that also
wants the audit of dropped rows writes the distinct lines to the shared folder once;
each report then reads only the columns it needs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from ..operators import cleaning, quantiles, rfm, segments
from ..session import delete_folder, scratch_path, shared_dir


@dataclass
class Segmentation:
    """Lazily built, persisted intermediates of one segmentation over raw invoice lines."""

    raw: DataFrame
    materialize: str = "persist"
    audited: bool = False
    _persisted: list = field(default_factory=list)
    _lines_path: str | None = None

    def _keep(self, df: DataFrame) -> DataFrame:
        """Keep a shared intermediate: cached (``persist``), or written to the shared
        checkpoint folder (``checkpoint``), which cuts the lineage so a lost executor
        costs a re-read instead of a recomputation from the raw lines."""
        if self.materialize == "checkpoint":
            shared_dir(df.sparkSession)
            return df.checkpoint(eager=True)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    @cached_property
    def distinct_rows(self) -> DataFrame:
        """Distinct raw rows with copy counts and first failed rule: feeds the audit and, in an audited run, the clean lines."""
        spark = self.raw.sparkSession
        self._lines_path = scratch_path(spark, "distinct-lines")
        cleaning.distinct_rows_with_copies(self.raw).write.parquet(self._lines_path)
        return spark.read.parquet(self._lines_path)

    @cached_property
    def clean(self) -> DataFrame:
        """Clean lines; without an audit the row rules filter the scan and no line is cached."""
        if self.audited:
            return cleaning.clean_from_distinct(self.distinct_rows)
        return cleaning.clean_transactions(self.raw)

    @cached_property
    def audit(self) -> DataFrame:
        return cleaning.audit_from_distinct(self.distinct_rows)

    @cached_property
    def aggregates(self) -> DataFrame:
        lines = self.clean if self.audited else cleaning.clean_columns(self.raw, *rfm.AGGREGATED)
        return self._keep(rfm.customer_aggregates(lines))

    @cached_property
    def snapshot(self) -> dt.datetime | None:
        return rfm.snapshot_of(self.aggregates)

    @cached_property
    def customers(self) -> DataFrame:
        return rfm.rfm_from_aggregates(self.aggregates, self.snapshot)

    @cached_property
    def thresholds_table(self) -> DataFrame:
        return quantiles.rfm_thresholds(self.customers)

    @cached_property
    def thresholds(self) -> dict:
        return quantiles.thresholds_as_dict(self.thresholds_table)

    @cached_property
    def segmented(self) -> DataFrame:
        return self._keep(segments.assign_segments(self.customers, self.thresholds))

    @cached_property
    def tagged(self) -> DataFrame:
        from ..operators.reports import tag_lines_with_segment
        return tag_lines_with_segment(self.clean, self.segmented)

    @cached_property
    def summary(self) -> DataFrame:
        return segments.segment_summary(self.segmented)

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()
        if self._lines_path:  # written by this object, and read for the last time
            delete_folder(self.raw.sparkSession, self._lines_path)
            self._lines_path = None
