"""Complaint phrases and recommended products against plain Python."""

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from ordermill.operators.marketing import complaint_phrases, recommend_products
from ordermill.sources.star import read_star


def plain_phrases(reviews):
    seen, unhappy = Counter(), Counter()
    for text, happy in reviews:
        words = re.findall(r"(?:[^\W_]|')+", text.lower())
        for phrase in {" ".join(words[i: i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}:
            seen[phrase] += 1
            unhappy[phrase] += not happy
    share = sum(not happy for _, happy in reviews) / len(reviews)
    return {p: (n, unhappy[p], unhappy[p] / n / share) for p, n in seen.items() if n >= 0.005 * len(reviews) and unhappy[p] / n >= 1.5 * share}


def test_phrases_equal_plain_counts(spark, sf001):
    orders = read_star(spark, sf001).fact_orders
    reviews = [(r.latest_customer_review, r.is_happy_customer) for r in orders.collect() if r.latest_customer_review not in (None, "No review")]
    expected = plain_phrases(reviews)
    got = {r.phrase: (r.reviews, r.unhappy_reviews, r.lift) for r in complaint_phrases(orders).collect()}
    assert len(got) > 5 and got.keys() == expected.keys()
    assert all(got[p] == pytest.approx(expected[p]) for p in got)


def test_case_and_marks_do_not_matter(spark):
    # Reviews made up for the test.
    rows = [("Broken LID, again!", False), ("broken\n lid broken lid", False), ("fine", True), ("fine lid", True), ("...", True),
            ("No review", False), (None, False)]
    orders = spark.createDataFrame(rows, "latest_customer_review string, is_happy_customer boolean")
    got = {r.phrase: (r.reviews, r.unhappy_reviews) for r in complaint_phrases(orders).collect()}
    assert got["broken lid"] == (2, 2) == got["broken"] and got["lid"] == (3, 2) and "fine" not in got
    assert complaint_phrases(orders.where("is_happy_customer")).count() == 0 == complaint_phrases(orders.limit(0)).count()


def test_most_ordered_products_not_yet_bought(spark, sf001):
    star, cutoff = read_star(spark, sf001), dt.date(2023, 7, 1)
    days = {r.date_key: r.full_date for r in star.dim_date.collect()}
    orders = {r.order_key: r.customer_key for r in star.fact_orders.collect() if days[r.date_key] < cutoff}
    pairs = {(r.order_key, r.product_key) for r in star.fact_order_items.collect() if r.order_key in orders}
    names = {r.product_key: r.product_name for r in star.dim_product.collect()}
    customers = {r.customer_key: r.customer_id for r in star.dim_customer.collect()}
    count, bought = Counter(product for _, product in pairs), defaultdict(set)
    for order, product in pairs:
        bought[orders[order]].add(product)
    popular = sorted(names, key=lambda p: (-count[p], names[p]))
    expected = {(customers[c], rank, names[p]) for c, has in bought.items()
                for rank, p in enumerate([p for p in popular if p not in has][:5], start=1)}
    assert {tuple(r) for r in recommend_products(star, cutoff).collect()} == expected
    assert recommend_products(star, dt.date(1990, 1, 1)).count() == 0
