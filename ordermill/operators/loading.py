"""Loading clean lines into the star schema.

Stored rows never change. New dimension members, orders and item lines get surrogate
keys that continue the stored maximum: members in order of first appearance in line
order (export_line, line_pos), orders in ascending order_id, item lines in line order.
Each order takes, per column, the first non-null value among its lines. An order that
cannot be stored (a required value missing, text too long, an amount out of range) is
rejected together with its lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.config import LoadConfig
from ordermill.functions.dates import date_parts
from ordermill.functions.numbers import money_out_of_range, round_half_away_int, to_money
from ordermill.operators.sequencing import number_rows
from ordermill.schemas import EXPORT_LINE, ORDER_COLUMNS
from ordermill.session import new_work_dir, save_table
from ordermill.sources.star import Star, conform_to_schema

ORDER_VALUE_COLUMNS = tuple(c for c in ORDER_COLUMNS if c != "order_id")
FLAGS = ("is_expedited_delivery", "is_happy_customer")
APPEND = "append"
SKIP_LOADED = "skip_loaded"


def line_position() -> Column:
    """The sort key of a line: its export row, then its place in the cart."""
    return F.struct(F.col(EXPORT_LINE), F.col("line_pos"))


def row_position() -> Column:
    """The export row of a line. Lines of one export row share every order-level value, so
    for those values the first row is the first line; a plain long sorts cheaper than a struct."""
    return F.col(EXPORT_LINE)


def first_values(columns, position: Column) -> list[Column]:
    """Per column, the value of the earliest row (by position) where it is not null."""
    return [F.min_by(c, F.when(F.col(c).isNotNull(), position)).alias(c) for c in columns]


def first_per_order(lines: DataFrame) -> DataFrame:
    """One row per order_id; each column takes its first non-null value in line order.

    Values may come from different lines of the same order. NaN counts as a value.
    """
    return lines.groupBy("order_id").agg(*first_values(ORDER_VALUE_COLUMNS, row_position()))


def order_violation(config: LoadConfig = LoadConfig(), keyed: bool = True) -> Column:
    """The first rule an order row breaks: null_value, too_long or out_of_range; else null.

    With `keyed`, an order needs an order_id too.
    """
    required = [*(["order_id"] if keyed else []), "customer_id", "nearest_warehouse", "date", "delivery_charges",
                "coupon_discount", "order_total", *FLAGS]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    too_long = (
        (F.length("order_id") > config.id_max_length)
        | (F.length("customer_id") > config.id_max_length)
        | (F.length("nearest_warehouse") > config.warehouse_max_length)
    )
    out_of_range = (
        money_out_of_range(F.col("delivery_charges"))
        | money_out_of_range(F.col("order_total"))
        | (F.col("coupon_discount").isNotNull() & round_half_away_int(F.col("coupon_discount")).isNull())
    )
    return (
        F.when(any_null, F.lit("null_value"))
        .when(too_long, F.lit("too_long"))
        .when(out_of_range, F.lit("out_of_range"))
    )


def conform_types(orders: DataFrame, config: LoadConfig = LoadConfig()) -> DataFrame:
    """Convert an order's values to stored types and name the first column limit it breaks."""
    return orders.select(
        "order_id",
        to_money(F.col("delivery_charges")).alias("delivery_charges"),
        round_half_away_int(F.col("coupon_discount")).alias("coupon_discount"),
        to_money(F.col("order_total")).alias("order_total"),
        order_violation(config, keyed=False).alias("violation"),
    )


def line_violation(config: LoadConfig = LoadConfig()) -> Column:
    """The first rule a line breaks: a missing or oversized price, a long name, a huge quantity."""
    return (
        F.when(F.col("order_price").isNull() | F.col("product_name").isNull() | F.col("quantity").isNull(),
               F.lit("null_value"))
        .when(F.length("product_name") > config.product_max_length, F.lit("too_long"))
        .when(money_out_of_range(F.col("order_price")) | round_half_away_int(F.col("quantity")).isNull(),
              F.lit("out_of_range"))
    )


_VIOLATION_RANK = {"null_value": 1, "too_long": 2, "out_of_range": 3}


def _rank_violation(c: Column) -> Column:
    ranks = F.create_map(*(F.lit(x) for pair in _VIOLATION_RANK.items() for x in pair))
    return F.try_element_at(ranks, c)  # names the violation once, where a chain of cases would repeat its checks


def _violation_name(rank: Column) -> Column:
    names = F.create_map(*(F.lit(x) for name, r in _VIOLATION_RANK.items() for x in (r, name)))
    return F.try_element_at(names, rank)


def nan_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(float("nan"))).alias(c)


def filled_columns(columns) -> Column:
    """A number with one bit for each column that has a value."""
    bits = [F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.lit(1 << i)) for i, c in enumerate(columns)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def merged_orders(lines: DataFrame, keys: tuple[str, ...], statistics: list[Column]) -> DataFrame:
    """One row per order with its first non-null values and the given aggregates, stored in the shared folder.

    The first row of most orders has every value that the order has, so rows are picked whole, which
    takes half the time of picking values by column. Only orders whose first row lacks a value of a
    later one are merged by column. Orders without an id, which can't be stored, stay unmerged.
    """
    columns = [c for c in ORDER_VALUE_COLUMNS if c in lines.columns]
    picked = lines.groupBy(*keys).agg(F.min_by(F.struct(*columns), row_position()).alias("_row"),
                                      F.bit_or(filled_columns(columns)).alias("_filled"), *statistics)
    rest = [c for c in picked.columns if c not in (*keys, "_row", "_filled")]
    picked = picked.select(*keys, "_row.*", *rest, "_filled")
    has_id = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    picked = save_table(picked.withColumn("_gaps", has_id & (F.col("_filled") != filled_columns(columns))).drop("_filled"),
                        "picked-orders")
    gaps = save_table(picked.where("_gaps").select(*keys), "orders-with-gaps")  # so that its size is known
    merged = lines.join(gaps, list(keys), "left_semi").groupBy(*keys).agg(
        *first_values(columns, row_position()), *statistics)
    return picked.where("NOT _gaps").drop("_gaps").unionByName(save_table(merged, "merged-orders"))


@dataclass
class OrderScreen:
    """Orders of a batch with their first values, line statistics and the verdict."""

    orders: DataFrame  # one row per order_id: first values, reason (null when accepted), line stats
    accepted_lines: DataFrame
    accepted_orders: DataFrame
    rejected_orders: DataFrame


def screen_orders(lines: DataFrame, config: LoadConfig = LoadConfig(),
                  keys: tuple[str, ...] = ("order_id",)) -> OrderScreen:
    """Collapse lines to orders and decide which orders can be stored.

    One aggregation per order gives its first values and the worst line problem, so an
    order with very many lines is pre-aggregated before the shuffle. Accepted lines are
    the lines of accepted orders: the keys of the rejected ones, usually few, are sent to the
    lines, which stay in place and aren't stored again.
    `keys` can add grouping columns, to screen each order separately per load batch.
    No rule reads the review, so lines may come without it where the orders' reviews aren't needed.
    """
    orders = merged_orders(lines, keys, [
        F.min(_rank_violation(line_violation(config))).alias("_line_rank"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum(round_half_away_int(F.col("quantity"))).cast("long").alias("quantity_sum"),
    ])
    order_rank = _rank_violation(order_violation(config))
    reason = _violation_name(F.least(order_rank, F.col("_line_rank")))
    orders = orders.withColumn("reason", reason).drop("_line_rank")
    accepted_orders = orders.where(F.col("reason").isNull()).drop("reason")
    rejected = save_table(orders.where(F.col("reason").isNotNull()).select(*keys, "reason", "line_count"), "rejected-orders")
    # Long order-level text stays with the orders; no line needs it.
    accepted_lines = lines.drop("latest_customer_review").dropna(subset=list(keys)).join(
        rejected.select(*keys), list(keys), "left_anti")
    return OrderScreen(orders=orders, accepted_lines=accepted_lines, accepted_orders=accepted_orders,
                       rejected_orders=rejected)


def key_after_stored(fresh: DataFrame, stored: DataFrame, order: list[Column], key_col: str) -> DataFrame:
    """Number new rows after the stored maximum key, in `order`.
    """
    top = stored.agg(F.max(F.col(key_col).cast("long"))).first()[0]
    return number_rows(fresh, order, key_col, start=top or 0)


def _new_members(incoming: DataFrame, stored: DataFrame, natural_key: str, key_col: str,
                 extra: list[Column]) -> DataFrame:
    """Incoming members (one row each, with `_first` position) absent from the stored table, keyed."""
    fresh = incoming.join(stored.select(natural_key), natural_key, "left_anti")
    keyed = key_after_stored(fresh, stored, [F.col("_first")], key_col)
    return keyed.select(key_col, natural_key, *extra)


def customers_to_insert(accepted_lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """For each customer_id not stored, the whole (lat, long) pair of its first line.

    Both coordinates are taken from the customer's lowest export row, so the pair is never
    mixed from two rows; `_first` is that export row.
    """
    position = row_position()
    firsts = accepted_lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min_by("customer_lat", position).alias("customer_lat"),
        F.min_by("customer_long", position).alias("customer_long"),
        F.min(position).alias("_first"),
    )
    fresh = firsts.join(dim_customer.select("customer_id"), "customer_id", "left_anti")
    return fresh.select("customer_id", "customer_lat", "customer_long", "_first")


def new_customers(accepted_lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Rows to append to dim_customer; a missing coordinate is stored as NaN."""
    fresh = customers_to_insert(accepted_lines, dim_customer)
    keyed = key_after_stored(fresh, dim_customer, [F.col("_first")], "customer_key")
    return keyed.select("customer_key", "customer_id", nan_if_null("customer_lat"), nan_if_null("customer_long"))


def new_products(accepted_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Product names not stored yet, keyed in order of first appearance."""
    firsts = accepted_lines.groupBy("product_name").agg(F.min(line_position()).alias("_first"))
    return _new_members(firsts, dim_product, "product_name", "product_key", [])


def new_warehouses(accepted_lines: DataFrame, dim_warehouse: DataFrame) -> DataFrame:
    """Title-cased warehouse names not stored yet, keyed in order of first appearance."""
    firsts = accepted_lines.where(F.col("nearest_warehouse").isNotNull()).groupBy(
        F.col("nearest_warehouse").alias("warehouse_name")
    ).agg(F.min(row_position()).alias("_first"))
    return _new_members(firsts, dim_warehouse, "warehouse_name", "warehouse_key", [])


def new_dates(accepted_lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Calendar days of lines not stored yet, with their parts and season."""
    firsts = accepted_lines.where(F.col("date").isNotNull()).groupBy(
        F.to_date("date").alias("full_date")
    ).agg(F.min(row_position()).alias("_first"))
    parts = [expr.alias(name) for name, expr in date_parts(F.col("full_date")).items()]
    return _new_members(firsts, dim_date, "full_date", "date_key", parts)


def _lookup(df: DataFrame, dim: DataFrame, left_col: Column, natural_key: str, key_col: str) -> DataFrame:
    """Left-join a dimension key by exact natural key; a miss fails the job when the key is read."""
    keys = dim.select(F.col(natural_key).alias("_nk"), F.col(key_col).alias(f"_{key_col}"))
    joined = df.join(keys, left_col == F.col("_nk"), "left").drop("_nk")
    checked = F.when(
        F.col(f"_{key_col}").isNull(),
        F.raise_error(F.concat(F.lit(f"no {key_col} for "), left_col.cast("string"))),
    ).otherwise(F.col(f"_{key_col}"))
    return joined.withColumn(key_col, checked.cast("long")).drop(f"_{key_col}")


def resolve_order_keys(orders: DataFrame, dim_customer: DataFrame, dim_warehouse: DataFrame,
                       dim_date: DataFrame) -> DataFrame:
    """Swap customer id, warehouse name and calendar date for dimension keys."""
    out = _lookup(orders, dim_customer, F.col("customer_id"), "customer_id", "customer_key")
    out = _lookup(out, dim_warehouse, F.col("nearest_warehouse"), "warehouse_name", "warehouse_key")
    out = out.withColumn("_day", F.to_date("date"))
    out = _lookup(out, dim_date, F.col("_day"), "full_date", "date_key").drop("_day")
    return out


def stored_for_batch(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The stored rows whose key the batch has.

    The batch's keys are written first, so Spark knows their size: where they are few enough, it
    sends them to the stored rows and leaves those in place, however many there are.
    """
    path = new_work_dir(batch.sparkSession, "batch-keys")
    batch.select(key).distinct().write.parquet(path)
    return stored.join(batch.sparkSession.read.parquet(path), key, "left_semi")


def new_order_facts(accepted_orders: DataFrame, star: Star, order: list[Column] | None = None) -> DataFrame:
    """fact_orders rows for accepted orders not stored yet, keyed in ascending order_id
    (or in the given order)."""
    known = stored_for_batch(star.fact_orders.select("order_id"), accepted_orders, "order_id")
    fresh = accepted_orders.join(known, "order_id", "left_anti")
    keyed = key_after_stored(fresh, star.fact_orders, order or [F.col("order_id")], "order_key")
    resolved = resolve_order_keys(keyed, star.dim_customer, star.dim_warehouse, star.dim_date)
    return resolved.select(
        "order_key",
        "order_id",
        "customer_key",
        "warehouse_key",
        "date_key",
        to_money(F.col("delivery_charges")).alias("delivery_charges"),
        round_half_away_int(F.col("coupon_discount")).alias("coupon_discount"),
        to_money(F.col("order_total")).alias("order_total"),
        nan_if_null("distance_to_nearest_warehouse"),
        "is_expedited_delivery",
        "is_happy_customer",
        "latest_customer_review",
    )


def resolve_item_keys(accepted_lines: DataFrame, fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Swap each line's order id and product name for keys; a miss fails the job."""
    out = _lookup(accepted_lines, fact_orders, F.col("order_id"), "order_id", "order_key")
    return _lookup(out, dim_product, F.col("product_name"), "product_name", "product_key")


def new_item_facts(accepted_lines: DataFrame, star: Star, mode: str = SKIP_LOADED) -> DataFrame:
    """fact_order_items rows to append, keyed in line order.

    skip_loaded: only lines of orders whose key has no stored item line, so a load that
    stopped between the two facts completes on a rerun and a repeated load adds nothing.
    append: every accepted line, as plain appends do (repeated loads double the lines).

    Numbering stores the rows, so the result no longer depends on the stored tables.
    """
    orders = stored_for_batch(star.fact_orders.select("order_id", "order_key"), accepted_lines, "order_id")
    resolved = resolve_item_keys(accepted_lines, orders, star.dim_product)
    if mode == SKIP_LOADED:
        loaded = stored_for_batch(star.fact_order_items.select("order_key"), orders, "order_key").distinct()
        resolved = resolved.join(loaded, "order_key", "left_anti")
    elif mode != APPEND:
        raise ValueError(f"unknown item load mode: {mode}")
    columns = ["order_key", "product_key", "quantity", "order_price", EXPORT_LINE, "line_pos", "order_id"]
    facts = resolved.withColumns({"quantity": round_half_away_int(F.col("quantity")),
                                  "order_price": to_money(F.col("order_price"))}).select(*columns)
    keyed = key_after_stored(facts, star.fact_order_items, [F.col(EXPORT_LINE), F.col("line_pos")], "order_item_key")
    return keyed.select("order_item_key", *columns)


def append_rows(stored: DataFrame, new: DataFrame, name: str) -> DataFrame:
    return conform_to_schema(stored, name).unionByName(conform_to_schema(new, name))
