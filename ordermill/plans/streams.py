"""Streaming jobs over a tables folder: the export file is read as a stream and processed
until caught up; outputs and checkpoints go to a fresh folder under the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans.common import exports_path
from ordermill.session import new_work_dir
from ordermill.streaming import exports as S


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_export_stream(spark, exports_path(tables_dir))


def stream_validate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of every arriving export row, appended to a quarantine table."""
    work = new_work_dir(spark, "stream-validate")
    S.validate_stream(_stream(spark, tables_dir), f"{work}/quarantine", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/quarantine")


def stream_late_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, late rows and unusable dates per UTC export day, kept current as rows arrive."""
    work = new_work_dir(spark, "stream-late-rows")
    S.late_row_counts_stream(_stream(spark, tables_dir), f"{work}/counts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/counts")


def stream_clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines produced batch by batch as export rows arrive."""
    work = new_work_dir(spark, "stream-clean")
    tables = S.CleaningStreamTables(f"{work}/tables")
    S.clean_stream(_stream(spark, tables_dir), tables, f"{work}/checkpoint")
    return spark.read.parquet(tables.clean).select(
        "export_line", "line_pos", "order_id", "customer_id", "date", "nearest_warehouse", "order_total",
        "product_name", "quantity")


def _revenue(spark: SparkSession, tables_dir: str, *keys: str) -> DataFrame:
    work = new_work_dir(spark, "stream-revenue")
    tables = S.CleaningStreamTables(f"{work}/tables")
    S.clean_stream(_stream(spark, tables_dir), tables, f"{work}/checkpoint", track_orders=True)
    return S.revenue_so_far(spark, tables, *keys)


def stream_customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per customer, kept current as export rows arrive."""
    return _revenue(spark, tables_dir, "customer_id")


def stream_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue per month of the order date, kept current as export rows arrive."""
    return _revenue(spark, tables_dir, "year", "month")


def stream_load_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load arriving exports into (a copy of) the stored star one export day at a time;
    row count and key sum of each star table afterwards."""
    from ordermill.plans.star_load import star_fingerprint
    from ordermill.sources.star import copy_star, read_star

    work = new_work_dir(spark, "stream-star")
    folder = f"{work}/star"
    copy_star(read_star(spark, tables_dir), folder)
    S.daily_star_load_stream(_stream(spark, tables_dir), folder, work, f"{work}/checkpoint")
    S.load_last_day(spark, folder, work)
    return star_fingerprint(read_star(spark, folder))
