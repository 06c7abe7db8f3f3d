"""Streams over an export arriving as several files, stopped and restarted part way,
end with the same results as the batch jobs over the whole export."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ordermill.operators import cleaning as C
from ordermill.operators import loading as L
from ordermill.operators.validation import export_problems
from ordermill.schemas import REVENUE
from ordermill.sources.exports import read_order_exports
from ordermill.streaming import exports as S
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def landing():
    """The sf0.001 export cut into four files by export order, oldest file first."""
    table = pq.read_table(os.path.join(data_dir(), "sf0.001", "order_exports.parquet")).sort_by("export_line")
    folder = tempfile.mkdtemp(prefix="ordermill-landing-")
    parts = 4
    size = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        os.utime(path, (1_700_000_000 + k * 100, 1_700_000_000 + k * 100))
        paths.append(path)
    return folder, paths


def staged(spark, landing, first_files):
    """A landing folder holding only the first files, filled up later to simulate arrival."""
    source, paths = landing
    folder = tempfile.mkdtemp(prefix="ordermill-arrivals-")
    for path in paths[:first_files]:
        os.link(path, os.path.join(folder, os.path.basename(path)))
    return folder, paths


def arrive_rest(folder, paths, first_files):
    for path in paths[first_files:]:
        os.link(path, os.path.join(folder, os.path.basename(path)))


def batch_exports(spark, landing):
    return read_order_exports(spark, landing[0])


def test_streamed_cleaning_and_revenue_match_batch_after_restart(spark, landing):
    folder, paths = staged(spark, landing, 2)
    work = tempfile.mkdtemp(prefix="ordermill-stream-")
    tables = S.CleaningStreamTables(f"{work}/tables")
    S.clean_stream(S.read_export_stream(spark, folder, max_files_per_trigger=1), tables, f"{work}/ck",
                   track_orders=True)
    arrive_rest(folder, paths, 2)
    S.clean_stream(S.read_export_stream(spark, folder, max_files_per_trigger=1), tables, f"{work}/ck",
                   track_orders=True)
    assert spark.read.parquet(tables.clean).select(F.col("batch_id")).distinct().count() == 4

    cols = ["export_line", "line_pos", "order_id", "product_name", "quantity", "nearest_warehouse"]
    streamed = spark.read.parquet(tables.clean).select(*cols)
    batch = C.clean_orders(batch_exports(spark, landing)).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    screen = L.screen_orders(C.clean_orders(batch_exports(spark, landing)))
    expected = screen.accepted_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(L.to_money(F.col("order_total"))).cast(REVENUE).alias("revenue"))
    got = S.revenue_so_far(spark, tables, "customer_id")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    expected = screen.accepted_orders.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(L.to_money(F.col("order_total"))).cast(REVENUE).alias("revenue"))
    got = S.revenue_so_far(spark, tables, "year", "month")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_late_rows_take_back_what_an_order_counted_for(spark):
    """An order's earlier line arrives later and moves it to another month, customer and total."""
    from tests.builders import export_rows

    row = {"order_id": "O1", "warehouse": "north", "cart": "[('mug', 1)]", "discount": 0.0, "delivery": 0.0}
    late = row | {"export_line": 1, "customer_id": "C2", "date": "2023-02-05", "price": 7.0, "total": 7.0}
    first = row | {"export_line": 5, "customer_id": "C1", "date": "2023-01-05", "price": 10.0, "total": 10.0}
    tables = S.CleaningStreamTables(tempfile.mkdtemp(prefix="ordermill-changes-"))
    for batch_id, (rows, expected) in enumerate([([first], ("C1", 1, 10)), ([late, first | {"export_line": 9}], ("C2", 1, 7))]):
        for _ in range(2):  # a replayed batch changes nothing
            S.store_order_changes(S.clean_batch(export_rows(spark, rows), batch_id, tables), batch_id, tables)
        assert [tuple(r) for r in S.revenue_so_far(spark, tables, "customer_id").collect()] == [expected]
    assert [tuple(r) for r in S.revenue_so_far(spark, tables, "year", "month").collect()] == [(2023, 2, 1, 7)]


def test_streamed_validation_matches_batch(spark, landing):
    folder, paths = staged(spark, landing, 1)
    work = tempfile.mkdtemp(prefix="ordermill-validate-")
    S.validate_stream(S.read_export_stream(spark, folder, max_files_per_trigger=1), f"{work}/out", f"{work}/ck")
    arrive_rest(folder, paths, 1)
    S.validate_stream(S.read_export_stream(spark, folder, max_files_per_trigger=2), f"{work}/out", f"{work}/ck")
    got = spark.read.parquet(f"{work}/out")
    expected = export_problems(batch_exports(spark, landing))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
