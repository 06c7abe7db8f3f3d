"""Pre-write checks find planted violations, and the star-wide checks agree on a clean star."""

import pytest
from pyspark.sql import functions as F

from ordermill.operators.constraints import ConstraintViolation, assert_no_problems, new_row_problems
from ordermill.schemas import DIM_CUSTOMER, FACT_ORDER_ITEMS


def test_new_row_checks_find_each_planted_violation(spark):
    stored = spark.createDataFrame([(1, "C1", 1.0, 2.0), (2, "C2", 1.0, 2.0)], DIM_CUSTOMER)
    new = spark.createDataFrame([(2, "C3", 1.0, 2.0), (3, None, 1.0, 2.0), (4, "C1", float("nan"), 2.0),
                                 (4, "C4", 1.0, 2.0)], DIM_CUSTOMER)
    found = {(r.check_name, r.column_name): r.rows for r in
             new_row_problems("dim_customer", new, stored, {}).collect()}
    assert found == {("not_null", "customer_id"): 1, ("unique", "customer_key"): 1,
                     ("already_stored", "customer_key"): 1, ("already_stored", "customer_id"): 1}
    with pytest.raises(ConstraintViolation):
        assert_no_problems(new_row_problems("dim_customer", new, stored, {}))


def test_orphan_foreign_keys_are_found(spark):
    items = spark.createDataFrame([(1, 10, 5, 1, None), (2, 11, 5, 1, None)], FACT_ORDER_ITEMS)
    items = items.withColumn("order_price", F.lit(1).cast("decimal(10,2)"))
    orders = spark.createDataFrame([(10,)], "order_key bigint")
    products = spark.createDataFrame([(5,)], "product_key bigint")
    empty = spark.createDataFrame([], FACT_ORDER_ITEMS)
    found = {(r.check_name, r.column_name): r.rows for r in new_row_problems(
        "fact_order_items", items, empty, {"fact_orders": orders, "dim_product": products}).collect()}
    assert found == {("foreign_key", "order_key"): 1}
