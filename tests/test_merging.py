"""Members that differ in padding or letter case, in a small star made up for the test."""

import pytest

from ordermill.operators.constraints import ConstraintViolation
from ordermill.operators.merging import assert_star_intact, merge_duplicate_members
from ordermill.sources.star import conform_to_schema, empty_star


def padded_star(spark):
    star = empty_star(spark)
    def table(name, schema, rows):
        frame = spark.createDataFrame(rows, schema)
        missing = [f for f in star.table(name).schema if f.name not in frame.columns]
        return conform_to_schema(frame.selectExpr("*", *(f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in missing)), name)
    customers = [(1, " cu1 "), (2, "CU1"), (3, "Cu1 "), (4, "CU 1"), (5, "CU5\n")]
    return star.replace(
        dim_customer=table("dim_customer", "customer_key long, customer_id string", customers),
        dim_product=table("dim_product", "product_key long, product_name string", [(8, "Mug"), (7, "mug ")]),
        dim_warehouse=table("dim_warehouse", "warehouse_key long, warehouse_name string", [(1, "North"), (2, "South")]),
        dim_date=table("dim_date", "date_key long", [(1,)]),
        fact_orders=table("fact_orders", "order_key long, order_id string, customer_key long, warehouse_key long, date_key long, order_total double",
                          [(i, f"O{i}", key, 1 + i % 2, 1, 10.0 + i) for i, key in enumerate([1, 2, 2, 3, 4, 5])]),
        fact_order_items=table("fact_order_items", "order_item_key long, order_key long, product_key long, quantity int",
                               [(1, 0, 7, 1), (2, 0, 8, 2), (3, 1, 8, 3)]))


def test_members_are_merged_once(spark):
    star = padded_star(spark)
    merged, report = merge_duplicate_members(star)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("dim_customer", 1, "cu1", 2, 3), ("dim_customer", 5, "CU5", 0, 0), ("dim_product", 7, "mug", 1, 2)]
    assert sorted((r.customer_key, r.customer_id) for r in merged.dim_customer.collect()) == [(1, "cu1"), (4, "CU 1"), (5, "CU5")]
    assert sorted((r.order_key, r.customer_key) for r in merged.fact_orders.collect()) == list(enumerate([1, 1, 1, 1, 4, 5]))
    assert {r.product_key for r in merged.fact_order_items.collect()} == {7}
    for name, table in merged.tables().items():
        assert table.schema.names == star.table(name).schema.names
    assert_star_intact(merged)
    assert merge_duplicate_members(merged)[1].count() == 0


def test_broken_stars_are_refused(spark):
    star = padded_star(spark)
    with pytest.raises(ConstraintViolation, match="fact_orders.customer_key"):
        assert_star_intact(star.replace(dim_customer=star.dim_customer.where("customer_key > 1")))
