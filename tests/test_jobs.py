"""Whole jobs against plain Python: the initial load, the monthly trend, the written reports, table schemas."""

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from ordermill.plans.loading import load_star_initial, monthly_trend_from_exports, run_revenue_reports
from ordermill.plans.quality import profile_schema
from tests.compare import TABLES
from tests.conftest import data_dir
from tests.test_cleaning_brute_force import accepted_orders, brute_force_clean, money

TYPES = {"int64": "bigint", "int32": "int", "string": "string", "double": "double", "bool": "boolean", "date32[day]": "date",
         "timestamp[us, tz=UTC]": "timestamp", "decimal128(10, 2)": "decimal(10,2)"}


def read(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet"))


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="module")
def lines(small):
    return brute_force_clean(read(small, "order_exports").to_pylist())


def test_initial_load_holds_every_accepted_order(spark, small, lines):
    orders = accepted_orders(lines)
    of_order = defaultdict(list)
    for line in lines:
        of_order[line["order_id"]].append(int(Decimal(repr(line["quantity"])).quantize(Decimal(1), rounding=ROUND_HALF_UP)))
    expected = {i: (o["customer_id"], o["nearest_warehouse"], o["date"].strftime("%Y-%m-%d"), money(o["order_total"]), len(of_order[i]), sum(of_order[i]))
                for i, o in orders.items()}
    got = load_star_initial(spark, small).collect()
    assert len(got) == len(expected) > 0
    assert {r.order_id: (r.customer_id, r.warehouse_name, str(r.full_date), r.order_total, r.line_count, r.quantity_sum) for r in got} == expected


def test_monthly_trend_follows_from_accepted_orders(spark, small, lines):
    revenue = defaultdict(Decimal)
    for order in accepted_orders(lines).values():
        revenue[order["date"].year, order["date"].month] += money(order["order_total"])
    expected, before, total = [], None, Decimal(0)
    for month, amount in sorted(revenue.items()):
        total += amount
        change = None if not before else ((amount - before) / before * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        expected.append((*month, amount, before, change, total))
        before = amount
    assert [tuple(r) for r in monthly_trend_from_exports(spark, small).collect()] == expected


def test_reports_have_a_row_for_each_group(spark, small):
    orders = {r["order_key"]: r for r in read(small, "fact_orders").to_pylist()}
    days = {r["date_key"]: (r["year"], r["month"]) for r in read(small, "dim_date").to_pylist()}
    sold = {(orders[r["order_key"]]["warehouse_key"], r["product_key"]) for r in read(small, "fact_order_items").to_pylist()}
    customers, months = ({o["customer_key"] for o in orders.values()}, {days[o["date_key"]] for o in orders.values()})
    assert {r.report: r.row_count for r in run_revenue_reports(spark, small).collect()} == {
        "revenue_per_customer": len(customers), "customer_revenue_rank": len(customers), "product_revenue_by_warehouse": len(sold),
        "month_over_month_revenue": len(months), "running_revenue": len(months)}


def test_schemas_equal_those_of_the_files(spark, small):
    expected = {(table, field.name, place, TYPES[str(field.type)])
                for table in TABLES for place, field in enumerate(pq.read_schema(os.path.join(small, f"{table}.parquet")), start=1)}
    assert {tuple(r) for r in profile_schema(spark, small).collect()} == expected
