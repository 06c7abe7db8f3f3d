"""The cleaning job agrees with a plain-Python cleaner written independently of it."""

import ast
import datetime as dt
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from ordermill.operators import cleaning as C
from ordermill.plans.loading import customer_rank_from_exports
from ordermill.sources.exports import read_order_exports
from tests.conftest import data_dir

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A"}
ALIASES = {"Istream": "iStream", "Peartv": "pearTV", "Iassist Line": "iAssist Line"}
# (shape the whole text must have, strptime format), tried in order.
DATE_RULES = [
    (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"),
    (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
    (r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"),
    (r"\d{1,2}-\d{1,2}-\d{4}", "%m-%d-%Y"),
    (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"),
    (r"\d{8}", "%Y%m%d"),
    (r"[A-Za-z]{3} \d{1,2}, \d{4}", "%b %d, %Y"),
    (r"\d{1,2} [A-Za-z]+ \d{4}", "%d %B %Y"),
]


def null_token(v):
    return None if isinstance(v, str) and v in TOKENS else v


def parse_date(text):
    for shape, fmt in DATE_RULES:
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
    return None


def parse_cart(text):
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except (ValueError, SyntaxError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list):
        return None
    out = []
    for entry in value:
        if not isinstance(entry, (tuple, list)) or len(entry) != 2 or not isinstance(entry[0], str):
            return None
        qty = entry[1]
        if qty is not None and not isinstance(qty, (str, int, float)) or isinstance(qty, bool):
            return None
        out.append((entry[0].title(), "None" if qty is None else str(qty)))
    return out


def quantity(text):
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text):
        value = float(text)
        return value if math.isfinite(value) else None
    return None


def brute_force_clean(rows):
    kept = {}
    for r in rows:
        r = {k: null_token(v) for k, v in r.items()}
        if r["date"] is None:
            continue
        when = parse_date(r["date"])
        if when is None:
            continue
        r["date"] = when
        if r["latest_customer_review"] is None:
            r["latest_customer_review"] = "No review"
        content = tuple((k, "nan" if isinstance(v, float) and math.isnan(v) else v)
                        for k, v in sorted(r.items()) if k not in ("export_line", "exported_at"))
        if content not in kept or kept[content]["export_line"] > r["export_line"]:
            kept[content] = r
    lines = []
    for r in kept.values():
        warehouse = None if r["nearest_warehouse"] is None else r["nearest_warehouse"].title()
        p, d, c, t = r["order_price"], r["coupon_discount"], r["delivery_charges"], r["order_total"]
        if None in (p, d, c, t):
            continue
        expected = float(np.round(p * (1 - d / 100) + c, 2))
        if expected == 0:
            continue
        if not abs(t - expected) / expected <= 0.01:
            continue
        cart = parse_cart(r["shopping_cart"])
        if not cart:
            continue
        for pos, (name, qty_text) in enumerate(cart):
            q = quantity(qty_text)
            if q is not None and q > 0:
                lines.append({**r, "nearest_warehouse": warehouse, "line_pos": pos,
                              "product_name": ALIASES.get(name, name), "quantity": q})
    return sorted(lines, key=lambda x: (x["export_line"], x["line_pos"]))


def line_tuples(lines):
    return sorted((x["export_line"], x["line_pos"], x["order_id"], x["nearest_warehouse"], x["product_name"],
                   x["quantity"]) for x in lines)


def money(x):
    return Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def brute_force_rank(lines):
    """Revenue rank of customers after loading clean lines into an empty star."""
    orders = {}
    bad = set()
    for x in lines:
        o = orders.setdefault(x["order_id"], {})
        for k, v in x.items():
            if o.get(k) is None and v is not None:
                o[k] = v
        if len(x["product_name"]) > 100:
            bad.add(x["order_id"])
    revenue = {}
    for order_id, o in orders.items():
        required = ["customer_id", "nearest_warehouse", "date", "delivery_charges", "coupon_discount", "order_total",
                    "is_expedited_delivery", "is_happy_customer"]
        if order_id is None or order_id in bad or any(o.get(k) is None for k in required):
            continue
        if len(order_id) > 20 or len(o["customer_id"]) > 20 or len(o["nearest_warehouse"]) > 50:
            continue
        if abs(money(o["order_total"])) >= 10**8 or abs(money(o["delivery_charges"])) >= 10**8:
            continue
        revenue[o["customer_id"]] = revenue.get(o["customer_id"], Decimal("0.00")) + money(o["order_total"])
    values = sorted(revenue.values(), reverse=True)
    return sorted((c, r, 1 + sum(1 for v in values if v > r)) for c, r in revenue.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_lines_match_plain_python(spark, folder):
    path = os.path.join(data_dir(), folder, "order_exports.parquet")
    rows = pq.read_table(path).to_pylist()
    expected = line_tuples(brute_force_clean(rows))
    lines = C.clean_orders(read_order_exports(spark, path)).select(
        "export_line", "line_pos", "order_id", "nearest_warehouse", "product_name", "quantity")
    got = sorted(tuple(r) for r in lines.collect())
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_customer_rank_from_exports_matches_plain_python(spark, name):
    folder = os.path.join(data_dir(), name)
    rows = pq.read_table(os.path.join(folder, "order_exports.parquet")).to_pylist()
    expected = brute_force_rank(brute_force_clean(rows))
    got = sorted(tuple(r) for r in customer_rank_from_exports(spark, folder).collect())
    assert got == expected


def accepted_orders(lines):
    """Order id -> first values, for orders the load accepts (as in brute_force_rank)."""
    orders, bad = {}, set()
    for x in lines:
        o = orders.setdefault(x["order_id"], {})
        for k, v in x.items():
            if o.get(k) is None and v is not None:
                o[k] = v
        if len(x["product_name"]) > 100:
            bad.add(x["order_id"])
    required = ["customer_id", "nearest_warehouse", "date", "delivery_charges", "coupon_discount", "order_total",
                "is_expedited_delivery", "is_happy_customer"]
    return {i: o for i, o in orders.items()
            if i is not None and i not in bad and all(o.get(k) is not None for k in required)
            and len(i) <= 20 and len(o["customer_id"]) <= 20 and len(o["nearest_warehouse"]) <= 50
            and abs(money(o["order_total"])) < 10**8 and abs(money(o["delivery_charges"])) < 10**8}


def test_incremental_keys_match_plain_python(spark):
    from ordermill.plans import loading

    folder = os.path.join(data_dir(), "sf0.01")
    rows = pq.read_table(os.path.join(folder, "order_exports.parquet")).to_pylist()
    lines = brute_force_clean(rows)
    accepted = accepted_orders(lines)
    stored_orders = pq.read_table(os.path.join(folder, "fact_orders.parquet")).to_pylist()
    stored_ids = {o["order_id"] for o in stored_orders}
    top = max(o["order_key"] for o in stored_orders)
    new_ids = sorted(i for i in accepted if i not in stored_ids)
    expected_orders = [(i, top + n + 1) for n, i in enumerate(new_ids)]
    got_orders = sorted(tuple(r) for r in loading.inserted_order_keys(spark, folder).collect())
    assert got_orders == expected_orders

    stored_customers = pq.read_table(os.path.join(folder, "dim_customer.parquet")).to_pylist()
    known = {c["customer_id"] for c in stored_customers}
    top = max(c["customer_key"] for c in stored_customers)
    first_seen = {}
    for x in lines:
        if x["order_id"] in accepted and x["customer_id"] is not None and x["customer_id"] not in known:
            first_seen.setdefault(x["customer_id"], x["export_line"])
    ordered = sorted(first_seen.items(), key=lambda kv: kv[1])
    expected_customers = sorted((c, line, top + n + 1) for n, (c, line) in enumerate(ordered))
    got_customers = sorted(tuple(r) for r in loading.assign_surrogate_keys(spark, folder).collect())
    assert got_customers == expected_customers


def canonical(rows):
    """Rows as comparable tuples (NaN spelled out), in a fixed order that tolerates nulls."""
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows), key=repr)


def kept_rows(rows):
    """Rows kept by whole-row deduplication after the date parse and review fill."""
    kept = {}
    for r in rows:
        r = {k: null_token(v) for k, v in r.items()}
        when = None if r["date"] is None else parse_date(r["date"])
        if when is None:
            continue
        r["date"] = when
        if r["latest_customer_review"] is None:
            r["latest_customer_review"] = "No review"
        content = tuple((k, v) for k, v in sorted(r.items()) if k not in ("export_line", "exported_at"))
        if content not in kept or kept[content]["export_line"] > r["export_line"]:
            kept[content] = r
    return list(kept.values())


def test_order_id_conflicts_match_plain_python(spark, odd):
    from ordermill.plans import quality

    rows = pq.read_table(os.path.join(odd, "order_exports.parquet")).to_pylist()
    groups = {}
    for r in kept_rows(rows):
        groups.setdefault(r["order_id"], []).append(r)
    expected = [
        (i, len(g), len({None if r["nearest_warehouse"] is None else r["nearest_warehouse"].title() for r in g}
                        - {None}),
         len({r["order_total"] for r in g if r["order_total"] is not None}),
         len({r["latest_customer_review"] for r in g}))
        for i, g in groups.items() if len(g) > 1]
    assert canonical(quality.order_id_conflicts(spark, odd).collect()) == canonical(expected)


def test_customer_coordinate_conflicts_match_plain_python(spark, odd):
    from ordermill.plans import quality

    rows = pq.read_table(os.path.join(odd, "order_exports.parquet")).to_pylist()
    stored = {c["customer_id"]: (c["customer_lat"], c["customer_long"])
              for c in pq.read_table(os.path.join(odd, "dim_customer.parquet")).to_pylist()}
    per_customer = {}
    for r in sorted(rows, key=lambda x: x["export_line"]):
        date = null_token(r["date"])
        if date is None or parse_date(date) is None:
            continue
        if r["customer_lat"] is None or r["customer_long"] is None:
            continue
        per_customer.setdefault(null_token(r["customer_id"]), []).append((r["customer_lat"], r["customer_long"]))
    expected = [(c, len(set(pairs)), pairs[0][0], pairs[0][1], *stored.get(c, (None, None)))
                for c, pairs in per_customer.items() if len(set(pairs)) >= 2]
    assert canonical(quality.customer_coordinate_conflicts(spark, odd).collect()) == canonical(expected)
