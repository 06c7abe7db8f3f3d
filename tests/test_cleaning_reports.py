"""The lists and counts beside the clean lines, row by row against plain Python or rows written by hand."""

import datetime as dt
import os

import numpy as np
import pyarrow.parquet as pq

from ordermill.operators.models import customer_return_model
from ordermill.operators.validation import PROBLEMS, export_problems
from ordermill.plans import cleaning, quality
from ordermill.plans.common import stored_star
from tests.builders import export_rows
from tests.test_cleaning_brute_force import canonical, kept_rows, null_token, parse_cart, parse_date, quantity


def raw_rows(folder):
    return pq.read_table(os.path.join(folder, "order_exports.parquet")).to_pylist()


def reconciled(folder):
    """Deduplicated rows with the expected total and the stated one's deviation from it, None where it can't be checked."""
    for row in kept_rows(raw_rows(folder)):
        amounts = [row[c] for c in ("order_price", "coupon_discount", "delivery_charges")]
        expected = None if None in amounts else float(np.round(amounts[0] * (1 - amounts[1] / 100) + amounts[2], 2))
        stated = row["order_total"]
        yield row, expected, None if not expected or stated is None else abs(stated - expected) / expected


def test_orders_by_their_totals(spark, odd):
    rows = list(reconciled(odd))
    expected = [(r["export_line"], r["order_id"], r["order_price"], r["coupon_discount"], r["delivery_charges"], r["order_total"], total, off)
                for r, total, off in rows if off is not None and off > 0.01]
    assert expected and canonical(cleaning.inconsistent_orders(spark, odd).collect()) == canonical(expected)
    expected = [(r["export_line"], r["order_id"], r["order_total"], r["nearest_warehouse"] and r["nearest_warehouse"].title())
                for r, _, off in rows if off is not None and off <= 0.01]
    assert canonical(cleaning.consistent_orders(spark, odd).collect()) == canonical(expected)


def test_carts_and_quantities_left_out(spark, odd):
    carts = [(r, parse_cart(r["shopping_cart"])) for r, _, off in reconciled(odd) if off is not None and off <= 0.01]
    expected = [(r["export_line"], r["order_id"], r["customer_id"]) for r, cart in carts if cart == []]
    assert expected and canonical(cleaning.empty_carts(spark, odd).collect()) == canonical(expected)
    lines = [(r["export_line"], at, r["order_id"], quantity(text)) for r, cart in carts for at, (_, text) in enumerate(cart or [])]
    expected = [line for line in lines if line[-1] is not None and line[-1] <= 0]
    got = cleaning.invalid_quantities(spark, odd).drop("product_name").collect()
    assert expected and canonical(got) == canonical(expected)
    names = {name for _, cart in carts for name, _ in cart or []}
    assert quality.count_distinct_products(spark, odd).first()[0] == len(names)


def test_late_orders(spark, odd):
    expected = []
    for row in raw_rows(odd):
        text = null_token(row["date"])
        when = text and parse_date(text)
        if when and (row["exported_at"].date() - when.date()).days > 30:
            expected.append((row["export_line"], (row["exported_at"].date() - when.date()).days))
    late = quality.late_arriving_orders(spark, odd).select("export_line", "days_late")
    assert expected and canonical(late.collect()) == canonical(expected)


def test_every_problem_is_found_where_it_is(spark):
    good = {"order_id": "O", "customer_id": "C", "date": "2023-01-05", "warehouse": "north", "cart": "[('mug', 1)]",
            "price": 10.0, "discount": 0.0, "delivery": 1.0, "total": 11.0}
    changed = [  # made up for the test, with the problems that each change causes
        ({}, []), ({"date": None}, ["missing_date"]), ({"date": "NA"}, ["missing_date"]), ({"date": "2024-02-30"}, ["invalid_date"]),
        ({"cart": None}, ["missing_cart"]), ({"cart": "[('mug', 1)"}, ["malformed_cart"]), ({"cart": "[]"}, ["empty_cart"]),
        ({"total": None}, ["missing_total"]), ({"price": None}, ["unverifiable_total"]), ({"discount": 100.0, "delivery": 0.0}, ["unverifiable_total"]),
        ({"total": 11.2}, ["inconsistent_total"]), ({"total": 11.1}, []), ({"cart": "[('mug', 1), ('pen', 0)]"}, ["bad_quantity"]),
        ({"cart": "[('mug', 'two')]"}, ["bad_quantity"]), ({"cart": "[('mug', '2.0')]"}, []),
        ({"date": "TBD", "cart": "x", "total": 99.0}, ["invalid_date", "malformed_cart", "inconsistent_total"])]
    assert {p for _, problems in changed for p in problems} == set(PROBLEMS)
    got = export_problems(export_rows(spark, [good | change for change, _ in changed])).select("export_line", "problem").collect()
    assert sorted(map(tuple, got)) == sorted((line, p) for line, (_, problems) in enumerate(changed, 1) for p in problems)


def test_nulls_by_column(spark, odd):
    rows = [{k: null_token(v) for k, v in r.items()} for r in raw_rows(odd)]
    found = {r.column_name: r.null_count for r in quality.profile_nulls(spark, odd).where("stage = 'raw'").collect()}
    for name in ("date", "shopping_cart", "order_total", "channel"):
        assert found[name] == sum(r[name] is None for r in rows), name


def test_return_model_with_little_history(spark, odd):
    star, cutoff = stored_star(spark, odd), dt.date(2023, 7, 1)
    dated = star.fact_orders.join(star.dim_date.select("date_key", "full_date"), "date_key")
    star.fact_orders = dated.where("full_date >= '2023-04-01'").drop("full_date")
    scores = customer_return_model(star, cutoff)
    customers = dated.where("full_date between '2023-04-01' and '2023-06-30'").select("customer_key").distinct().count()
    assert scores.count() == customers > 0 and scores.where("p_return > 0 and p_return < 1").count() == customers
    star.fact_orders = star.fact_orders.limit(0)
    assert customer_return_model(star, cutoff).count() == 0
