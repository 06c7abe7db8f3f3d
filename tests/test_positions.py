"""Position history against plain Python, over stored tables."""

import math
import os

import pyarrow.parquet as pq
import pytest

from ordermill.plans.loading import customer_position_history
from tests.test_cleaning_brute_force import canonical, null_token, parse_date


def placed(*coordinates):
    return all(x is not None and not math.isnan(x) for x in coordinates)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_versions_equal_following_each_customer(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    days = {}
    for row in sorted(pq.read_table(os.path.join(folder, "order_exports.parquet")).to_pylist(), key=lambda r: r["export_line"]):
        text, customer = null_token(row["date"]), null_token(row["customer_id"])
        when = text and parse_date(text)
        if when and customer is not None and placed(row["customer_lat"], row["customer_long"]):
            days.setdefault(customer, {})[when.date()] = (row["customer_lat"], row["customer_long"])
    stored = {r["customer_id"]: (r["customer_lat"], r["customer_long"]) for r in pq.read_table(
        os.path.join(folder, "dim_customer.parquet")).to_pylist() if placed(r["customer_lat"], r["customer_long"])}
    expected = []
    for customer in days.keys() | stored.keys():
        versions = [(None, stored[customer])] if customer in stored else []
        for day, position in sorted(days.get(customer, {}).items()):
            if not versions or versions[-1][1] != position:
                versions.append((day, position))
        ends = [day for day, _ in versions[1:]] + [None]
        expected += [(customer, i, *position, day, end) for i, ((day, position), end) in enumerate(zip(versions, ends), 1)]
    assert max(row[1] for row in expected) > 2
    assert canonical(customer_position_history(spark, folder).collect()) == canonical(expected)
