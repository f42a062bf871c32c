"""Intermediate results that outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import shared_dir


def saved(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the folder that all executors share."""
    shared_dir(df.sparkSession)  # names the checkpoint folder where the session has none
    return df.checkpoint()
