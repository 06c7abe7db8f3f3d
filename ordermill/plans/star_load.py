"""Loading clean lines into a star folder, dimensions first, with checks before each write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ordermill.config import LoadConfig
from ordermill.operators import loading as L
from ordermill.operators.constraints import assert_no_problems, new_row_problems
from ordermill.schemas import STAR_SCHEMAS, STAR_TABLES
from ordermill.session import save_table
from ordermill.sources.star import Star, conform_to_schema, read_star, table_path, write_table


@dataclass
class LoadPlan:
    """Everything one load would append, computed against the stored star.

    stored: the star before the load.
    star: the tables after the load (stored rows plus the new ones), as DataFrames.
    new_rows: the rows to append to each table, materialised so they no longer depend on
    the stored tables they were anti-joined against.
    touched: one row per order touched: action 'inserted' or 'lines_added', key, lines appended.
    screen: the batch's orders with their verdicts, accepted lines and rejected orders.
    """

    stored: Star
    star: Star
    new_rows: dict[str, DataFrame]
    touched: DataFrame
    screen: L.OrderScreen


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def init_star(spark: SparkSession, folder: str) -> None:
    """Create empty tables for any star table the folder lacks."""
    for name, schema in STAR_SCHEMAS.items():
        if not _table_exists(spark, table_path(folder, name)):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(table_path(folder, name))


def plan_load(lines: DataFrame, stored: Star, mode: str = L.SKIP_LOADED, with_items: bool = True,
              config: LoadConfig = LoadConfig()) -> LoadPlan:
    """Work out the rows a load of clean lines appends to a stored star.

    Stored rows and keys never change. New members and orders get keys continuing the
    stored maximum; item lines are planned for orders without stored lines (mode
    'skip_loaded'), or for every accepted line (mode 'append').
    """
    spark = lines.sparkSession
    screen = L.screen_orders(lines, config)
    accepted_lines = screen.accepted_lines
    accepted_orders = screen.accepted_orders
    new_rows = {
        "dim_customer": L.new_customers(accepted_lines, stored.dim_customer),
        "dim_product": L.new_products(accepted_lines, stored.dim_product),
        "dim_warehouse": L.new_warehouses(accepted_lines, stored.dim_warehouse),
        "dim_date": L.new_dates(accepted_lines, stored.dim_date),
    }
    star = stored.replace(**{name: L.append_rows(stored.table(name), rows, name) for name, rows in new_rows.items()})
    new_orders = save_table(L.new_order_facts(accepted_orders, star), "new-orders")
    new_rows["fact_orders"] = new_orders
    star = star.replace(fact_orders=L.append_rows(stored.fact_orders, new_orders, "fact_orders"))
    if with_items:
        items = L.new_item_facts(accepted_lines, star, mode)
    else:
        items = spark.createDataFrame([], STAR_SCHEMAS["fact_order_items"]).select(
            "*", F.lit(None).cast("long").alias("export_line"), F.lit(None).cast("int").alias("line_pos"),
            F.lit(None).cast("string").alias("order_id"))
    new_rows["fact_order_items"] = items
    star = star.replace(fact_order_items=L.append_rows(stored.fact_order_items, items, "fact_order_items"))

    line_counts = items.groupBy("order_key", "order_id").agg(F.count(F.lit(1)).alias("line_count"))
    inserted = new_orders.select("order_key", F.col("order_id").alias("_inserted_id"))
    touched = line_counts.join(inserted, "order_key", "full_outer").select(
        F.coalesce(F.col("_inserted_id"), F.col("order_id")).alias("order_id"),
        F.when(F.col("_inserted_id").isNotNull(), F.lit("inserted")).otherwise(F.lit("lines_added")).alias("action"),
        "order_key",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
    )
    return LoadPlan(stored=stored, star=star, new_rows=new_rows, touched=touched, screen=screen)


def plan_daily_load(lines: DataFrame, stored: Star, day: str = "export_day",
                    config: LoadConfig = LoadConfig()) -> LoadPlan:
    """What loading clean lines one day at a time, in day order, would append to a stored star.

    The lines carry their load day (and were deduplicated within it). The result equals
    running plan_load day after day, computed as one set-based plan: orders are screened
    per (order, day); a new order is inserted on the first day it is accepted, with that
    day's values, and orders are keyed by (day, order_id); item lines are added for an order
    only on that first accepted day, and only when it has no stored lines. Members come from
    every day's accepted lines in line order, which is also day order.
    """
    spark = lines.sparkSession
    screen = L.screen_orders(lines, config, keys=("order_id", day))
    accepted_lines = screen.accepted_lines
    first_day = screen.accepted_orders.groupBy("order_id").agg(F.min(day).alias("_first_day"))
    firsts = screen.accepted_orders.join(first_day, "order_id").where(F.col(day) == F.col("_first_day"))
    new_rows = {
        "dim_customer": L.new_customers(accepted_lines, stored.dim_customer),
        "dim_product": L.new_products(accepted_lines, stored.dim_product),
        "dim_warehouse": L.new_warehouses(accepted_lines, stored.dim_warehouse),
        "dim_date": L.new_dates(accepted_lines, stored.dim_date),
    }
    star = stored.replace(**{name: L.append_rows(stored.table(name), rows, name) for name, rows in new_rows.items()})
    new_orders = save_table(L.new_order_facts(firsts, star, order=[F.col(day), F.col("order_id")]), "new-orders")
    new_rows["fact_orders"] = new_orders
    star = star.replace(fact_orders=L.append_rows(stored.fact_orders, new_orders, "fact_orders"))
    first_lines = accepted_lines.join(first_day, "order_id").where(F.col(day) == F.col("_first_day"))
    items = L.new_item_facts(first_lines, star, L.SKIP_LOADED)
    new_rows["fact_order_items"] = items
    star = star.replace(fact_order_items=L.append_rows(stored.fact_order_items, items, "fact_order_items"))
    touched = items.select("order_key", "order_id").distinct()
    return LoadPlan(stored=stored, star=star, new_rows=new_rows, touched=touched, screen=screen)


def write_load(plan: LoadPlan, folder: str, tables=STAR_TABLES) -> None:
    """Append a plan's new rows to the star folder, dimensions first, parents before children.

    Every table's new rows are checked first (required values, unique keys, foreign keys
    against the updated parents), and nothing is written if any check fails.
    """
    chosen = [name for name in STAR_TABLES if name in tables]
    for name in chosen:  # apart, as one plan of all checks takes longer to optimise than to run
        assert_no_problems(new_row_problems(name, conform_to_schema(plan.new_rows[name], name), plan.stored.table(name),
                                            plan.star.tables()))
    for name in chosen:
        write_table(plan.new_rows[name], folder, name, mode="append")


def load_star(lines: DataFrame, folder: str, mode: str = L.SKIP_LOADED, write_items: bool = True,
              rejected_path: str | None = None, config: LoadConfig = LoadConfig()) -> LoadPlan:
    """Load clean lines into the star stored in `folder`, creating empty tables if needed.

    With write_items off the load stops after the order fact, as a load interrupted
    between the two facts would; rerunning completes the missing item lines.
    """
    spark = lines.sparkSession
    init_star(spark, folder)
    plan = plan_load(lines, read_star(spark, folder), mode, with_items=write_items, config=config)
    if rejected_path:
        plan.screen.rejected_orders.write.mode("overwrite").parquet(rejected_path)
    tables = STAR_TABLES if write_items else tuple(t for t in STAR_TABLES if t != "fact_order_items")
    write_load(plan, folder, tables)
    return plan


def loaded_orders(star: Star) -> DataFrame:
    """One row per stored order with its natural keys, stored values and item statistics."""
    items = star.fact_order_items.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("quantity").cast("long").alias("quantity_sum")
    )
    o = star.fact_orders
    joined = (
        o.join(star.dim_customer.select("customer_key", "customer_id"), "customer_key")
        .join(star.dim_warehouse.select("warehouse_key", "warehouse_name"), "warehouse_key")
        .join(star.dim_date.select("date_key", "full_date"), "date_key")
        .join(items, "order_key", "left")
    )
    return joined.select(
        "order_id", "customer_id", "warehouse_name", "full_date", "delivery_charges", "coupon_discount",
        "order_total", "distance_to_nearest_warehouse", "is_expedited_delivery", "is_happy_customer",
        "latest_customer_review", F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("quantity_sum", F.lit(0)).cast("long").alias("quantity_sum"),
    )


def star_fingerprint(star: Star) -> DataFrame:
    """Row count and surrogate-key sum of each star table, to compare two loads."""
    from functools import reduce

    from ordermill.schemas import PRIMARY_KEYS

    frames = [
        star.table(name).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(F.col(PRIMARY_KEYS[name]).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
            .cast("decimal(38,0)").alias("key_sum"),
        ).select(F.lit(name).alias("table_name"), "row_count", "key_sum")
        for name in STAR_SCHEMAS
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)
