"""Cleaning jobs over a stored export, and the cleaning run that writes its outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermill.config import CleaningConfig
from ordermill.functions.numbers import coerce_quantity as quantity_number
from ordermill.functions.numbers import expected_total, total_deviation
from ordermill.functions.text import apply_aliases, null_if_token, title_case
from ordermill.operators import cleaning as C
from ordermill.operators import profiling as P
from ordermill.operators.recovery import recovered_orders, with_recovered_amounts
from ordermill.operators.validation import export_problems
from ordermill.operators.warehouses import located_orders, misassigned_orders, warehouse_positions
from ordermill.plans.common import exports, raw_exports
from ordermill.schemas import CLEAN_LINE_TYPES, EXPORT_LINE
from ordermill.session import new_work_dir, run_concurrently, save_table
from ordermill.sources.csv_lines import read_lines_csv, write_lines_csv


@dataclass
class CleaningOutputs:
    """Where one cleaning run wrote its tables, and the clean lines read back."""

    folder: str
    clean: DataFrame
    stages: C.CleaningStages


def run_cleaning(exports_df: DataFrame, folder: str, config: CleaningConfig = CleaningConfig(),
                 reports: bool = True) -> CleaningOutputs:
    """Clean an export and write every output of the run under `folder`, replacing earlier output.

    Writes: input profiles (shape, types, nulls, duplicate rows), the orders over the total
    tolerance, the quarantine (bad dates, malformed carts, with a reason), the audit counts
    (empty carts and invalid quantities included) and the clean lines. The deduplicated,
    reconciled rows with their parsed carts are stored once and shared by all of them.
    With `reports` off, only the quarantine and the clean lines are written.
    """
    spark = exports_df.sparkSession
    tagged = save_table(C.tagged_rows(exports_df, config), "tagged-rows")
    stages = C.clean_stages(exports_df, config, tagged=tagged)
    out = folder.rstrip("/")
    outputs = {
        "quarantine": stages.quarantine(),
        "clean_lines": stages.clean,
    }
    if reports:
        outputs.update({
            "profile_shape": P.profile_shape({"order_exports": exports_df}),
            "profile_schema": P.profile_schema(spark, {"order_exports": exports_df}),
            "profile_nulls": P.profile_nulls(exports_df, "raw"),
            "profile_duplicates": P.profile_duplicates(exports_df),
            "inconsistent_orders": C.inconsistent_orders(stages),
            "cleaning_audit": stages.audit(),
        })
    run_concurrently([lambda df=df, name=name: df.write.mode("overwrite").parquet(f"{out}/{name}")
                      for name, df in outputs.items()])
    clean = spark.read.parquet(f"{out}/clean_lines")
    return CleaningOutputs(folder=out, clean=clean, stages=stages)


# Jobs over a tables folder, one per report of the cleaning area.

def read_order_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export typed by name, null tokens as nulls, unknown columns kept."""
    return exports(spark, tables_dir)


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's date text, the parsed date-time and the parse status."""
    dated = C.with_order_dates(raw_exports(spark, tables_dir))
    return dated.select(EXPORT_LINE, "date", "order_date", F.col("date_status").alias("status"))


def fill_missing_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's review with missing ones replaced by the default text."""
    filled = C.fill_missing_review(raw_exports(spark, tables_dir))
    return filled.select(EXPORT_LINE, "order_id", "latest_customer_review")


def dedupe_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export rows kept by whole-row deduplication, with the size of their group."""
    kept = C.deduplicated_rows(exports(spark, tables_dir))
    return kept.select(EXPORT_LINE, "order_id", F.col("copies").cast("long"))


def normalize_warehouse_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's warehouse text and its title-cased name."""
    raw = raw_exports(spark, tables_dir)
    name = title_case(null_if_token(F.col("nearest_warehouse"), CleaningConfig().null_tokens))
    return raw.select(EXPORT_LINE, "nearest_warehouse", name.alias("warehouse_name"))


def expected_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's expected total, rounded to cents."""
    ex = exports(spark, tables_dir)
    return ex.select(EXPORT_LINE, "order_id",
                     expected_total(F.col("order_price"), F.col("coupon_discount"), F.col("delivery_charges"))
                     .alias("expected_total"))


def total_deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's stated total, expected total and relative deviation."""
    expected = expected_total(F.col("order_price"), F.col("coupon_discount"), F.col("delivery_charges"))
    return exports(spark, tables_dir).select(EXPORT_LINE, "order_id", "order_total", expected.alias("expected_total"),
                                             total_deviation(F.col("order_total"), expected).alias("pct_diff"))


def inconsistent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows whose stated total is off by more than the tolerance."""
    return C.inconsistent_orders(C.clean_stages(exports(spark, tables_dir)))


def consistent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows within the tolerance."""
    kept = C.consistent_orders(C.clean_stages(exports(spark, tables_dir)))
    return kept.select(EXPORT_LINE, "order_id", "order_total", "nearest_warehouse")


def parse_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export row's cart: whether it is valid and its entries."""
    carts = C.parse_carts(raw_exports(spark, tables_dir).select(EXPORT_LINE, "shopping_cart"))
    return carts.select(EXPORT_LINE, F.col("cart_valid").alias("valid"), "items")


def empty_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consistent rows whose cart is valid and empty."""
    return C.empty_carts(C.clean_stages(exports(spark, tables_dir)))


def _all_valid_cart_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    carts = C.parse_carts(exports(spark, tables_dir)).where(F.col("cart_valid"))
    return C.explode_carts(carts)


def explode_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per entry of every valid cart in the export (no deduplication or reconciliation)."""
    return _all_valid_cart_entries(spark, tables_dir).select(EXPORT_LINE, "line_pos", "order_id", "product_name",
                                                             "quantity_text")


def coerce_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cart entry's quantity text and its numeric value."""
    entries = _all_valid_cart_entries(spark, tables_dir)
    return entries.select(EXPORT_LINE, "line_pos", "quantity_text",
                          quantity_number(F.col("quantity_text")).alias("quantity"))


def invalid_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the cleaning run with a zero or negative quantity."""
    return C.invalid_quantities(C.clean_stages(exports(spark, tables_dir)))


def product_name_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct title-cased product name of the export's carts and its aliased spelling."""
    names = _all_valid_cart_entries(spark, tables_dir).select(F.col("product_name").alias("title_cased")).distinct()
    return names.select("title_cased",
                        apply_aliases(F.col("title_cased"), CleaningConfig().product_aliases).alias("product_name"))


def validate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every problem of every export row, one row per (row, problem), written to a quarantine
    table in a fresh folder and returned from there."""
    folder = new_work_dir(spark, "quarantine")
    export_problems(exports(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the cleaning, write its outputs to a fresh folder and return the clean lines."""
    folder = new_work_dir(spark, "cleaning")
    return run_cleaning(exports(spark, tables_dir), folder).clean


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts: what cleaning removed and kept."""
    return C.clean_stages(exports(spark, tables_dir)).audit()


def clean_lines_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines written as a headed CSV folder and read back with their types."""
    stages = C.clean_stages(exports(spark, tables_dir))
    folder = new_work_dir(spark, "clean-lines-csv")
    write_lines_csv(stages.clean, folder)
    types = {**CLEAN_LINE_TYPES, **{name: StringType() for name in stages.extras}}
    back = read_lines_csv(spark, folder, types)
    return back.select(EXPORT_LINE, "line_pos", "order_id", "date", "order_total", "latest_customer_review",
                       "product_name", "quantity")


def preview_exports(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first n export rows in export order."""
    raw = raw_exports(spark, tables_dir)
    return raw.select(EXPORT_LINE, "order_id", "date", "shopping_cart").orderBy(EXPORT_LINE).limit(n)


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per month of the clean lines."""
    from ordermill.operators.analytics import approx_distinct_customers_monthly as approx

    return approx(C.clean_orders(exports(spark, tables_dir)))


def recover_dropped_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dropped for a missing or wrong amount, with that amount restored; also written as export rows, ready for cleaning."""
    recovered = save_table(recovered_orders(exports(spark, tables_dir)), "recovered-amounts")
    with_recovered_amounts(raw_exports(spark, tables_dir), recovered).write.parquet(new_work_dir(spark, "recovered-exports"))
    return recovered


def check_nearest_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows whose stated nearest warehouse isn't the nearest, by positions inferred from all
    rows; the positions are written as a table."""
    orders = save_table(located_orders(raw_exports(spark, tables_dir)), "located-orders")
    return misassigned_orders(orders, warehouse_positions(orders))


# Reference SQL (DuckDB dialect) over the stored export, registered as a view under its
# name; the tests compare each job above with the statement of the same name.

_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A')"

EXPECTED_TOTALS_SQL = f"""
SELECT export_line, CASE WHEN order_id IN {_TOKENS} THEN NULL ELSE order_id END AS order_id,
       round_even((order_price * (1 - coupon_discount / 100) + delivery_charges) * 100, 0) / 100 AS expected_total
FROM order_exports
"""

TOTAL_DEVIATION_SQL = f"""
WITH e AS ({EXPECTED_TOTALS_SQL}), x AS (SELECT e.*, o.order_total FROM e JOIN order_exports o USING (export_line))
SELECT export_line, order_id, order_total, expected_total,
       CASE WHEN expected_total = 0 THEN NULL ELSE abs(order_total - expected_total) / expected_total END AS pct_diff
FROM x
"""

FILL_MISSING_REVIEW_SQL = f"""
SELECT export_line, order_id,
       CASE WHEN latest_customer_review IS NULL OR latest_customer_review IN {_TOKENS} THEN 'No review'
            ELSE latest_customer_review END AS latest_customer_review
FROM order_exports
"""

PREVIEW_EXPORTS_SQL = """
SELECT export_line, order_id, date, shopping_cart FROM order_exports ORDER BY export_line LIMIT 10
"""
