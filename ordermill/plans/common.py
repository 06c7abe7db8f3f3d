"""Shared helpers of the path-level jobs: where tables live and how to read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.exports import read_order_exports
from ordermill.sources.star import Star, read_star, table_path

EXPORTS = "order_exports"


def exports_path(tables_dir: str) -> str:
    return table_path(tables_dir, EXPORTS)


def raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export exactly as stored, before null tokens are turned into nulls."""
    return spark.read.parquet(exports_path(tables_dir))


def exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export typed by name with null tokens turned into nulls."""
    return read_order_exports(spark, exports_path(tables_dir))


def stored_star(spark: SparkSession, tables_dir: str) -> Star:
    """The star tables an earlier load left in the folder."""
    return read_star(spark, tables_dir)
