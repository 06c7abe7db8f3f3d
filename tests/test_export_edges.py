"""Exports whose order, carts or texts are unusual. All rows are made up for the tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ordermill.functions.carts import cart_entries, cart_is_valid
from ordermill.functions.numbers import coerce_quantity
from ordermill.operators.cleaning import clean_orders, parse_carts
from ordermill.operators.loading import conform_types, screen_orders
from ordermill.sources.csv_lines import read_lines_csv, write_lines_csv
from ordermill.sources.exports import read_order_exports, read_order_exports_csv
from tests.builders import export_rows


def rows(spark, count, **values):
    return export_rows(spark, [{"order_id": f"O{i}", "customer_id": "C1", "date": "2023-01-05", "warehouse": "north",
                                "cart": "[('mug', 1)]", "price": 1.0, "discount": 0.0, "delivery": 0.0, "total": 1.0} | values
                               for i in range(count)])


@pytest.mark.parametrize("files", [1, 3])
def test_rows_without_a_line_number_keep_their_files_order(spark, tmp_path, files):
    table = pa.Table.from_pandas(rows(spark, 300).drop("export_line", "exported_at").toPandas())
    size = 300 // files
    for k in range(files):  # the first file is the smallest, so a scan that packs by size reads it last
        part = table.slice(k * size, size)
        pq.write_table(part, tmp_path / f"part-{k}.parquet", row_group_size=20 + 40 * k)
    found = read_order_exports(spark, str(tmp_path)).orderBy("export_line").collect()
    assert [r.order_id for r in found] == [f"O{i}" for i in range(300)]
    assert len({r.export_line for r in found}) == 300


def test_csv_rows_keep_their_files_order(spark, tmp_path):
    table = rows(spark, 40).drop("export_line", "exported_at").toPandas()
    for k, (start, stop) in enumerate([(0, 2), (2, 37), (37, 40)]):
        table[start:stop].to_csv(tmp_path / f"part-{k}.csv", index=False)
    found = read_order_exports_csv(spark, str(tmp_path)).orderBy("export_line").collect()
    assert [r.order_id for r in found] == [f"O{i}" for i in range(40)]


def test_long_carts_parse(spark):
    cart = "[" + ", ".join(f"('mug {i}', {i})" for i in range(20_000)) + ",]"
    df = spark.createDataFrame([(cart,), (cart[:-1] + "('mug', 1)('mug', 2)]",)], "c string")
    found = df.select(cart_is_valid(F.col("c")).alias("ok"), F.size(cart_entries(F.col("c"))).alias("n")).collect()
    assert [tuple(r) for r in found] == [(True, 20_000), (False, 20_002)]


@pytest.mark.parametrize("cart, valid", [
    ("[]", True), (" [ ] ", True), ("[('a', 1),]", True), ("[,]", False), ("[,('a', 1)]", False), ("[('a', 1),,]", False),
    ("[('a', 1) ('b', 2)]", False), ("('a', 1)", False), ("[\x01]", False), ("[('\x01', 1)]", True), ("[('a', 1), \x01]", False),
    ("[('a', 1)]]", False), ("[('a', 1)]\n", True), (None, False),
])
def test_carts_around_the_grammar(spark, cart, valid):
    assert spark.createDataFrame([(cart,)], "c string").select(cart_is_valid(F.col("c"))).first()[0] is valid


def test_carts_are_parsed_once(spark):
    plan = parse_carts(rows(spark, 2)).where("cart_valid and size(items) > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1 and plan.split("Generate explode")[0].count("regexp_extract_all") == 0
    assert clean_orders(rows(spark, 2)).count() == 2


def test_a_quantity_ends_with_its_text(spark):
    df = spark.createDataFrame([("2\n",), ("2",), ("2.",), ("\n2",)], "q string")
    assert [r[0] for r in df.select(coerce_quantity(F.col("q"))).collect()] == [None, 2.0, 2.0, None]


def test_a_missing_order_id_breaks_no_column_limit(spark):
    orders = rows(spark, 2).withColumn("date", F.lit("2023-01-05").cast("timestamp_ntz")).withColumn(
        "order_id", F.when(F.col("order_id") == "O1", F.col("order_id")))
    found = {r.order_id: r.violation for r in conform_types(orders).collect()}
    assert found == {None: None, "O1": None}
    assert conform_types(orders.withColumn("order_total", F.lit(None).cast("double"))).first().violation == "null_value"


def test_accepted_lines_leave_order_text_behind(spark):
    screen = screen_orders(clean_orders(rows(spark, 3)))
    assert "latest_customer_review" not in screen.accepted_lines.columns and screen.accepted_lines.count() == 3
    assert {r.latest_customer_review for r in screen.accepted_orders.collect()} == {"fine"}


def test_empty_text_and_null_stay_apart_in_csv(spark, tmp_path):
    df = spark.createDataFrame([("", 1.0), (None, 2.0), ('""', 3.0), (' a "b"\n', None)], "name string, n double")
    write_lines_csv(df, str(tmp_path / "lines"))
    found = read_lines_csv(spark, str(tmp_path / "lines"), {"name": StringType(), "n": DoubleType()})
    assert sorted(map(str, found.collect())) == sorted(map(str, df.collect()))
