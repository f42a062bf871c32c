"""Read the Parquet tables of a data folder under their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S

DECLARED = {
    "invoice_lines": S.LINES,
    "line_feed": S.FEED,
    "shopper_profiles": S.SHOPPER_PROFILES,
    "product_catalog": S.PRODUCT_CATALOG,
    "segment_guide": S.SEGMENT_GUIDE,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; known tables are selected in declared column order."""
    df = spark.read.parquet(table_path(root, name))
    declared = DECLARED.get(name)
    if declared is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])
    return df


def invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "invoice_lines")


def line_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "line_feed")


def segment_guide(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_guide")


def shopper_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shopper_profiles")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")
