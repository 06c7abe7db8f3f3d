"""Star-loading jobs over a tables folder: the export is cleaned and loaded onto the stored star
(or into an empty one), and each job returns one view of that load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import cleaning as C
from ordermill.operators import loading as L
from ordermill.operators.merging import MERGED, assert_star_intact, merge_duplicate_members as merge_members
from ordermill.operators.pricing import repeated_loads, without_repeated_loads
from ordermill.operators.refresh import refreshed_orders, restated_orders
from ordermill.operators.reports import customer_revenue_rank, month_over_month_revenue, running_revenue
from ordermill.plans.cleaning import run_cleaning
from ordermill.plans.common import exports, stored_star
from ordermill.plans.star_load import LoadPlan, load_star, loaded_orders, plan_load, star_fingerprint
from ordermill.operators.positions import position_history
from ordermill.operators.sequencing import number_rows
from ordermill.schemas import EXPORT_LINE
from ordermill.session import new_work_dir, save_table
from ordermill.sources.star import Star, copy_star, read_star, write_table


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines of the folder's export, materialised once for the load that reads them."""
    return save_table(C.clean_orders(exports(spark, tables_dir)), "clean-lines")


def incremental_plan(spark: SparkSession, tables_dir: str, with_items: bool = False) -> LoadPlan:
    """What loading the folder's export onto its stored star would append (nothing is written)."""
    return plan_load(clean_lines(spark, tables_dir), stored_star(spark, tables_dir), with_items=with_items)


def _fresh_star_load(spark: SparkSession, tables_dir: str) -> tuple[str, Star]:
    """Clean the export, write the clean lines and load them into a new, empty star folder."""
    work = new_work_dir(spark, "initial-load")
    cleaned = run_cleaning(exports(spark, tables_dir), f"{work}/cleaning", reports=False)
    folder = f"{work}/star"
    load_star(cleaned.clean, folder, rejected_path=f"{work}/rejected_orders")
    return folder, read_star(spark, folder)


def _staged_star(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A writable copy of the folder's stored star, for loads that append to it."""
    folder = f"{new_work_dir(spark, name)}/star"
    copy_star(stored_star(spark, tables_dir), folder)
    return folder


def load_star_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the export, load it into an empty star and list each loaded order."""
    _, star = _fresh_star_load(spark, tables_dir)
    return loaded_orders(star)


def customer_rank_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: clean, load into a fresh star, rank customers by revenue."""
    _, star = _fresh_star_load(spark, tables_dir)
    return customer_revenue_rank(star)


def monthly_trend_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: clean, load into a fresh star, monthly revenue with change and running total."""
    _, star = _fresh_star_load(spark, tables_dir)
    mom = month_over_month_revenue(star)
    run = running_revenue(star).select("year", "month", "running_total")
    return mom.join(run, ["year", "month"]).select(
        "year", "month", "revenue", "prev_month_revenue", "pct_change", "running_total"
    ).orderBy("year", "month")


def load_star_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the export onto (a copy of) the stored star; one row per order touched."""
    folder = _staged_star(spark, tables_dir, "incremental-load")
    plan = load_star(clean_lines(spark, tables_dir), folder, rejected_path=f"{folder}-rejected")
    return plan.touched


def load_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order fact after loading the export onto the stored star."""
    return incremental_plan(spark, tables_dir).star.fact_orders


def inserted_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids and new keys of the orders the load inserts."""
    return incremental_plan(spark, tables_dir).new_rows["fact_orders"].select("order_id", "order_key")


def load_fact_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item lines the load appends."""
    items = incremental_plan(spark, tables_dir, with_items=True).new_rows["fact_order_items"]
    return items.select("order_item_key", "order_key", "product_key", "quantity", "order_price")


def resolve_order_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys of each new order."""
    orders = incremental_plan(spark, tables_dir).new_rows["fact_orders"]
    return orders.select("order_id", "customer_key", "warehouse_key", "date_key")


def resolve_item_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order and product keys of every accepted line, including orders stored earlier."""
    plan = incremental_plan(spark, tables_dir)
    resolved = L.resolve_item_keys(plan.screen.accepted_lines, plan.star.fact_orders, plan.star.dim_product)
    return resolved.select(EXPORT_LINE, "line_pos", "order_key", "product_key")


def _loaded_dimension(spark: SparkSession, tables_dir: str, name: str, new_members) -> DataFrame:
    """One dimension after loading the export onto the stored star; no other table is built."""
    stored = stored_star(spark, tables_dir).table(name)
    return L.append_rows(stored, new_members(_accepted_lines(spark, tables_dir), stored), name)


def load_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_dimension(spark, tables_dir, "dim_customer", L.new_customers)


def load_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_dimension(spark, tables_dir, "dim_product", L.new_products)


def load_dim_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_dimension(spark, tables_dir, "dim_warehouse", L.new_warehouses)


def load_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _loaded_dimension(spark, tables_dir, "dim_date", L.new_dates)


def first_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per order of the clean lines, each column its first non-null value."""
    return L.first_per_order(C.clean_orders(exports(spark, tables_dir)))


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's values in stored types, with the first column limit it breaks."""
    return L.conform_types(L.first_per_order(C.clean_orders(exports(spark, tables_dir))))


def _accepted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the orders that can be stored. Reviews, most of a line's text, are neither stored nor shuffled for them."""
    lines = C.clean_orders(exports(spark, tables_dir)).drop("latest_customer_review")
    return L.screen_orders(save_table(lines, "clean-lines")).accepted_lines


def customers_to_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers the load would add, with the coordinates of their first line."""
    fresh = L.customers_to_insert(_accepted_lines(spark, tables_dir), stored_star(spark, tables_dir).dim_customer)
    return fresh.drop("_first")


def assign_surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers with their first line and the key the load gives them."""
    stored = stored_star(spark, tables_dir).dim_customer
    fresh = L.customers_to_insert(_accepted_lines(spark, tables_dir), stored)
    start = stored.agg(F.max("customer_key")).first()[0] or 0
    keyed = number_rows(fresh, [F.col("_first")], "customer_key", start=int(start))
    return keyed.select("customer_id", F.col("_first").alias("first_line"), "customer_key")


def resume_interrupted_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load with a stop between the two facts, load again, and report each table's size and key sum."""
    folder = _staged_star(spark, tables_dir, "resumed-load")
    lines = clean_lines(spark, tables_dir)
    load_star(lines, folder, write_items=False)
    load_star(lines, folder)
    return star_fingerprint(read_star(spark, folder))


def reload_append_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the same export twice with plain item appends; table sizes after each load."""
    folder = _staged_star(spark, tables_dir, "append-reload")
    lines = clean_lines(spark, tables_dir)
    load_star(lines, folder, mode=L.APPEND)
    first = star_fingerprint(read_star(spark, folder)).select("table_name", F.col("row_count").alias("rows_after_first"))
    first = first.checkpoint(eager=True)
    load_star(lines, folder, mode=L.APPEND)
    second = star_fingerprint(read_star(spark, folder)).select("table_name",
                                                               F.col("row_count").alias("rows_after_second"))
    return first.join(second, "table_name").select("table_name", "rows_after_first", "rows_after_second")


def refresh_stored_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order fact with the values that later exports restate; one row per changed order."""
    work, stored = new_work_dir(spark, "refreshed-orders"), stored_star(spark, tables_dir).fact_orders
    restated_orders(exports(spark, tables_dir), stored).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    write_table(refreshed_orders(stored, changes), work, "fact_orders")
    return changes


def remove_repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the item fact without the lines that repeated loads stored again; one row per repaired order."""
    work, items = new_work_dir(spark, "repaired-items"), stored_star(spark, tables_dir).fact_order_items
    repeated_loads(items).write.parquet(f"{work}/repeated")
    repeated = spark.read.parquet(f"{work}/repeated")
    write_table(without_repeated_loads(items, repeated), work, "fact_order_items")
    return repeated


def merge_duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the export onto (a copy of) the stored star, merge members that differ only in padding or
    letter case, and write the tables that this changes; one row per member that changed."""
    folder = _staged_star(spark, tables_dir, "merged-members")
    load_star(clean_lines(spark, tables_dir), folder, rejected_path=f"{folder}-rejected")
    star, report = merge_members(read_star(spark, folder))
    assert_star_intact(star)
    for name in sorted({*MERGED, *MERGED.values()}):
        write_table(star.table(name), f"{folder}-merged", name)
    return report


def run_revenue_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five revenue reports over the stored star and write each as a table."""
    from ordermill.plans.reports import write_revenue_reports

    return write_revenue_reports(stored_star(spark, tables_dir), new_work_dir(spark, "revenue-reports"))


def customer_position_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every position a customer has had with the days it was valid, written as a table."""
    folder = new_work_dir(spark, "customer-positions")
    position_history(exports(spark, tables_dir), stored_star(spark, tables_dir).dim_customer).write.parquet(folder)
    return spark.read.parquet(folder)
