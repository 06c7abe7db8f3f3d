"""Whole-row deduplication by digests, against comparing the rows themselves."""

import math
import random

from ordermill.operators.cleaning import dedupe_rows, deduplicated_rows
from ordermill.plans.common import exports
from tests.test_plans import plan_text

SCHEMA = "export_line long, exported_at timestamp, a string, b string, c double, d boolean"


def test_kept_rows_and_copies_equal_comparing_rows(spark):
    rng = random.Random(4)
    values = ([None, "", "x", "xx", "1"], [None, "", "x", "xx", "0"], [None, 0.0, -0.0, 1.5, math.nan], [None, True, False])
    rows = [(line, None, *map(rng.choice, values)) for line in rng.sample(range(5000), 2000)]
    groups = {}
    for line, _, *content in rows:
        key = tuple("nan" if v != v else v for v in content)  # -0.0 equals 0.0 and True differs from "1" as they do here
        groups.setdefault(key, []).append(line)
    got = {r.export_line: r.copies for r in dedupe_rows(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert got == {min(lines): len(lines) for lines in groups.values()}
    assert dedupe_rows(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_are_not_shuffled(spark, sf001):
    assert "Exchange hashpartitioning" not in plan_text(deduplicated_rows(exports(spark, sf001)))
