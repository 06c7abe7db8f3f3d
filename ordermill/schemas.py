"""Column names and types of the raw export, the clean lines and the six star tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
REVENUE = DecimalType(38, 2)

# Export bookkeeping: position in the export stream and arrival time.
EXPORT_LINE = "export_line"
EXPORTED_AT = "exported_at"

# The columns the cleaning knows, in canonical order, with the type each is read as.
KNOWN_EXPORT_COLUMNS: tuple[tuple[str, DataType], ...] = (
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("date", StringType()),
    ("nearest_warehouse", StringType()),
    ("shopping_cart", StringType()),
    ("order_price", DoubleType()),
    ("coupon_discount", DoubleType()),
    ("delivery_charges", DoubleType()),
    ("order_total", DoubleType()),
    ("customer_lat", DoubleType()),
    ("customer_long", DoubleType()),
    ("distance_to_nearest_warehouse", DoubleType()),
    ("is_expedited_delivery", BooleanType()),
    ("is_happy_customer", BooleanType()),
    ("latest_customer_review", StringType()),
)
KNOWN_EXPORT_NAMES = tuple(name for name, _ in KNOWN_EXPORT_COLUMNS)
BOOKKEEPING_TYPES: dict[str, DataType] = {EXPORT_LINE: LongType(), EXPORTED_AT: TimestampType()}

# Order-level columns of a clean line, in output order (cart columns come after).
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "date",
    "nearest_warehouse",
    "order_price",
    "coupon_discount",
    "delivery_charges",
    "order_total",
    "customer_lat",
    "customer_long",
    "distance_to_nearest_warehouse",
    "is_expedited_delivery",
    "is_happy_customer",
    "latest_customer_review",
)

CLEAN_LINE_TYPES: dict[str, DataType] = {
    EXPORT_LINE: LongType(),
    "line_pos": IntegerType(),
    EXPORTED_AT: TimestampType(),
    "date": TimestampNTZType(),
    **{name: dtype for name, dtype in KNOWN_EXPORT_COLUMNS if name not in ("date", "shopping_cart")},
    "product_name": StringType(),
    "quantity": DoubleType(),
}


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DIM_CUSTOMER = _struct(
    ("customer_key", LongType()),
    ("customer_id", StringType()),
    ("customer_lat", DoubleType()),
    ("customer_long", DoubleType()),
)
DIM_PRODUCT = _struct(("product_key", LongType()), ("product_name", StringType()))
DIM_WAREHOUSE = _struct(("warehouse_key", LongType()), ("warehouse_name", StringType()))
DIM_DATE = _struct(
    ("date_key", LongType()),
    ("full_date", DateType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("quarter", IntegerType()),
    ("season", StringType()),
)
FACT_ORDERS = _struct(
    ("order_key", LongType()),
    ("order_id", StringType()),
    ("customer_key", LongType()),
    ("warehouse_key", LongType()),
    ("date_key", LongType()),
    ("delivery_charges", MONEY),
    ("coupon_discount", IntegerType()),
    ("order_total", MONEY),
    ("distance_to_nearest_warehouse", DoubleType()),
    ("is_expedited_delivery", BooleanType()),
    ("is_happy_customer", BooleanType()),
    ("latest_customer_review", StringType()),
)
FACT_ORDER_ITEMS = _struct(
    ("order_item_key", LongType()),
    ("order_key", LongType()),
    ("product_key", LongType()),
    ("quantity", IntegerType()),
    ("order_price", MONEY),
)

# Star tables in load order: dimensions before facts, parents before children.
STAR_SCHEMAS: dict[str, StructType] = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_warehouse": DIM_WAREHOUSE,
    "dim_date": DIM_DATE,
    "fact_orders": FACT_ORDERS,
    "fact_order_items": FACT_ORDER_ITEMS,
}
STAR_TABLES = tuple(STAR_SCHEMAS)

# Surrogate key and natural key of each table (the item fact has no natural key).
PRIMARY_KEYS = {
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_warehouse": "warehouse_key",
    "dim_date": "date_key",
    "fact_orders": "order_key",
    "fact_order_items": "order_item_key",
}
NATURAL_KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_name",
    "dim_warehouse": "warehouse_name",
    "dim_date": "full_date",
    "fact_orders": "order_id",
}
# (child table, column, parent table, parent column)
FOREIGN_KEYS = (
    ("fact_orders", "customer_key", "dim_customer", "customer_key"),
    ("fact_orders", "warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fact_orders", "date_key", "dim_date", "date_key"),
    ("fact_order_items", "order_key", "fact_orders", "order_key"),
    ("fact_order_items", "product_key", "dim_product", "product_key"),
)
# Every star column is required except the review.
NULLABLE_COLUMNS = {("fact_orders", "latest_customer_review")}
