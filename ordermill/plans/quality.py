"""Data-quality jobs: integrity checks of the stored star and profiles of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import cleaning as C
from ordermill.operators import constraints as K
from ordermill.operators import profiling as P
from ordermill.plans.common import EXPORTS, exports, raw_exports, stored_star
from ordermill.schemas import EXPORT_LINE
from ordermill.sources.star import Star


def _input_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    star = stored_star(spark, tables_dir)
    return {EXPORTS: raw_exports(spark, tables_dir), **star.tables()}


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_not_null(stored_star(spark, tables_dir).tables())


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_unique(stored_star(spark, tables_dir).tables())


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.check_foreign_keys(stored_star(spark, tables_dir).tables())


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_shape(_input_tables(spark, tables_dir))


def profile_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_schema(spark, _input_tables(spark, tables_dir))


def profile_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts per column of the normalised export ('raw') and of the lines before the
    quantity filter ('lines')."""
    ex = exports(spark, tables_dir)
    stages = C.clean_stages(ex)
    lines = stages.lines.drop("quantity_text")
    return P.profile_nulls(ex, "raw").unionByName(P.profile_nulls(lines, "lines"))


def profile_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.profile_duplicates(exports(spark, tables_dir))


def describe_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of line quantities just before invalid ones are removed."""
    lines = C.clean_stages(exports(spark, tables_dir)).lines.select("quantity").checkpoint(eager=True)
    return P.describe_numeric(lines, "quantity")


def count_distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct title-cased (not yet aliased) product names of the cleaning run's lines."""
    exploded = C.clean_stages(exports(spark, tables_dir)).exploded
    return P.count_distinct_values(exploded, "product_name", "distinct_products")


def order_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids that keep several differing rows after whole-row deduplication."""
    kept = C.normalize_warehouse(C.deduplicated_rows(exports(spark, tables_dir)))
    grouped = kept.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("nearest_warehouse").cast("long").alias("warehouse_variants"),
        F.count_distinct("order_total").cast("long").alias("total_variants"),
        F.count_distinct("latest_customer_review").cast("long").alias("review_variants"),
    )
    return grouped.where(F.col("rows") > 1)


def customer_coordinate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose rows show more than one position, with the first and the stored one."""
    dated = C.with_order_dates(exports(spark, tables_dir)).where(F.col("date_status") == "ok")
    both = dated.where(F.col("customer_lat").isNotNull() & F.col("customer_long").isNotNull())
    per_customer = both.groupBy("customer_id").agg(
        F.count_distinct("customer_lat", "customer_long").cast("long").alias("pairs"),
        F.min_by(F.struct("customer_lat", "customer_long"), F.col(EXPORT_LINE)).alias("_first"),
    ).where(F.col("pairs") >= 2)
    stored = stored_star(spark, tables_dir).dim_customer.select(
        "customer_id", F.col("customer_lat").alias("stored_lat"), F.col("customer_long").alias("stored_long"))
    return per_customer.join(stored, "customer_id", "left").select(
        "customer_id", "pairs", F.col("_first.customer_lat").alias("first_lat"),
        F.col("_first.customer_long").alias("first_long"), "stored_lat", "stored_long")


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def late_arriving_orders(spark: SparkSession, tables_dir: str, max_days: int = 30) -> DataFrame:
    """Export rows that arrived more than `max_days` after their order date."""
    dated = C.with_order_dates(exports(spark, tables_dir)).where(F.col("date_status") == "ok")
    late = dated.withColumn("days_late", F.datediff(utc_date(F.col("exported_at")), F.to_date("order_date")).cast("int"))
    return late.where(F.col("days_late") > max_days).select(EXPORT_LINE, "order_id", "order_date", "exported_at",
                                                           "days_late")


def reexported_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported orders an earlier load stored, with how many item lines were stored for them."""
    star: Star = stored_star(spark, tables_dir)
    per_id = exports(spark, tables_dir).groupBy("order_id").agg(F.count(F.lit(1)).cast("long").alias("export_rows"))
    stored = per_id.join(star.fact_orders.select("order_id", "order_key", F.col("order_total").alias("stored_total")),
                         "order_id")
    lines = star.fact_order_items.groupBy("order_key").agg(F.count(F.lit(1)).alias("_lines"))
    return stored.join(lines, "order_key", "left").select(
        "order_id", "export_rows", "order_key", "stored_total",
        F.coalesce(F.col("_lines"), F.lit(0)).cast("long").alias("stored_lines"))


# Reference SQL (DuckDB dialect) over the stored tables, registered as views under their
# names; the tests compare each job above with the statement of the same name.

def _not_null_sql() -> str:
    from ordermill.operators.constraints import required_columns
    from ordermill.schemas import STAR_TABLES

    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count FROM {t}"
        for t in STAR_TABLES for c in required_columns(t)
    )


def _unique_sql() -> str:
    from ordermill.operators.constraints import unique_columns
    from ordermill.schemas import STAR_TABLES

    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(COUNT(*) AS BIGINT) AS repeated_values, "
        f"CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS surplus_rows "
        f"FROM (SELECT {c}, COUNT(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1)"
        for t in STAR_TABLES for c in unique_columns(t)
    )


def _foreign_keys_sql() -> str:
    from ordermill.schemas import FOREIGN_KEYS

    return "\nUNION ALL\n".join(
        f"SELECT '{child}' AS table_name, '{col}' AS column_name, "
        f"CAST(COUNT(*) FILTER (WHERE x.{col} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = x.{col})) AS BIGINT) AS orphan_rows, "
        f"CAST(COUNT(*) FILTER (WHERE x.{col} IS NULL) AS BIGINT) AS null_rows FROM {child} x"
        for child, col, parent, pcol in FOREIGN_KEYS
    )


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_UNIQUE_SQL = _unique_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

PROFILE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST((SELECT COUNT(*) FROM (DESCRIBE {t})) AS INTEGER) AS column_count FROM {t}"
    for t in ("order_exports", "dim_customer", "dim_product", "dim_warehouse", "dim_date", "fact_orders",
              "fact_order_items")
)

# The export with text that spells "no value" turned into NULL.
_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A')"
_TEXT_COLUMNS = ("order_id", "customer_id", "date", "nearest_warehouse", "shopping_cart", "latest_customer_review",
                 "channel")
NORMALIZED_EXPORTS_SQL = "SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END AS {c}" for c in _TEXT_COLUMNS
) + ") FROM order_exports"

PROFILE_DUPLICATES_SQL = f"""
WITH g AS (SELECT * EXCLUDE (export_line, exported_at), COUNT(*) AS n
           FROM ({NORMALIZED_EXPORTS_SQL}) GROUP BY ALL)
SELECT CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS duplicate_rows,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups FROM g
"""

REEXPORTED_ORDERS_SQL = f"""
WITH e AS (SELECT order_id, COUNT(*) AS export_rows FROM ({NORMALIZED_EXPORTS_SQL}) GROUP BY order_id)
SELECT e.order_id, CAST(e.export_rows AS BIGINT) AS export_rows, o.order_key, o.order_total AS stored_total,
       CAST((SELECT COUNT(*) FROM fact_order_items i WHERE i.order_key = o.order_key) AS BIGINT) AS stored_lines
FROM e JOIN fact_orders o ON e.order_id = o.order_id
"""
