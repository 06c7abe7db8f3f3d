"""Properties: cart text round-trips through rendering and parsing, and results do not depend
on how many shuffle partitions Spark uses."""

import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.functions.carts import cart_items
from ordermill.operators import cleaning as C
from ordermill.operators import reports as R
from ordermill.plans.common import exports, stored_star

# Letters, digits and punctuation on which str.title() and the cased-run rule agree.
NAMES = st.text(alphabet=string.ascii_letters + string.digits + " -_.,()[]&!?éüñÅ", max_size=12)
QUANTITIES = st.one_of(st.integers(-5, 500).map(str), st.sampled_from(["'2'", "'2.0'", "1.5", "None", "'two'", "'NaN'"]))


def render(entries):
    """A cart as a list literal, the way exports write it."""
    return "[" + ", ".join(f"('{name}', {qty})" for name, qty in entries) + "]"


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, QUANTITIES), max_size=6))
def test_rendered_carts_parse_back(spark, entries):
    text = render(entries)
    parsed = spark.createDataFrame([(text,)], "cart string").select(cart_items(F.col("cart")).alias("items")).first()
    expected = [(name.title(), qty.strip("'")) for name, qty in entries]
    assert [tuple(e) for e in parsed["items"]] == expected


def test_results_do_not_depend_on_shuffle_partitions(spark, odd):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            clean = C.clean_orders(exports(spark, odd)).select("export_line", "line_pos", "quantity")
            rank = R.customer_revenue_rank(stored_star(spark, odd))
            results.append((sorted(tuple(r) for r in clean.collect()), sorted(tuple(r) for r in rank.collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
