"""The hand-checked ten-row export, cleaned, loaded into an empty star and reported on."""

from decimal import Decimal

import pytest

from ordermill.operators import cleaning as C
from ordermill.operators import reports as R
from ordermill.plans.star_load import load_star
from ordermill.session import new_work_dir
from ordermill.sources.star import read_star
from tests.builders import golden


@pytest.fixture(scope="module")
def star(spark):
    lines = C.clean_orders(golden(spark))
    folder = new_work_dir(spark, "golden") + "/star"
    load_star(lines, folder)
    return read_star(spark, folder)


def test_audit_counts(spark):
    audit = C.clean_stages(golden(spark)).audit().first().asDict()
    assert audit == {
        "input_rows": 10, "quarantined_dates": 0, "duplicate_rows": 1, "inconsistent_orders": 1,
        "unverifiable_orders": 2, "malformed_carts": 0, "empty_carts": 1, "invalid_quantity_lines": 2,
        "null_quantity_lines": 1, "surviving_orders": 4, "clean_lines": 6,
    }


def test_star_sizes(star):
    sizes = {name: df.count() for name, df in star.tables().items()}
    assert sizes == {"dim_customer": 3, "dim_product": 4, "dim_warehouse": 2, "dim_date": 4, "fact_orders": 4,
                     "fact_order_items": 6}


def test_keys_start_at_one_without_gaps(star):
    assert sorted(r[0] for r in star.fact_orders.select("order_key").collect()) == [1, 2, 3, 4]
    assert [r.order_id for r in star.fact_orders.orderBy("order_key").collect()] == ["O1", "O2", "O3", "O4"]
    assert sorted(r[0] for r in star.fact_order_items.select("order_item_key").collect()) == list(range(1, 7))
    assert [r.product_name for r in star.dim_product.orderBy("product_key").collect()] == [
        "iStream", "Desk Lamp", "pearTV", "iAssist Line"]


def test_customer_revenue_and_rank(star):
    rows = [tuple(r) for r in R.customer_revenue_rank(star).collect()]
    assert rows == [("C1", Decimal("202.00"), 1), ("C2", Decimal("202.00"), 1), ("C3", Decimal("50.00"), 3)]


def test_product_revenue_by_warehouse(star):
    rows = [tuple(r) for r in R.product_revenue_by_warehouse(star).collect()]
    assert rows == [
        ("North", "iAssist Line", Decimal("291.00")), ("North", "iStream", Decimal("200.00")),
        ("North", "Desk Lamp", Decimal("100.00")), ("South", "pearTV", Decimal("200.00")),
        ("South", "Desk Lamp", Decimal("150.00")),
    ]


def test_monthly_reports(star):
    mom = [tuple(r) for r in R.month_over_month_revenue(star).collect()]
    assert mom == [
        (2023, 1, Decimal("302.00"), None, None),
        (2023, 2, Decimal("102.00"), Decimal("302.00"), Decimal("-66.23")),
        (2023, 4, Decimal("50.00"), Decimal("102.00"), Decimal("-50.98")),
    ]
    running = [tuple(r) for r in R.running_revenue(star).collect()]
    assert [r[3] for r in running] == [Decimal("302.00"), Decimal("404.00"), Decimal("454.00")]
    total = sum(r[1] for r in R.revenue_per_customer(star).collect())
    assert total == running[-1][3]
