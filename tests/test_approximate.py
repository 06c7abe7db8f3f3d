"""Approximate reports stay within their error bounds, and streamed day counts equal batch counts."""

import os
import tempfile

from pyspark.sql import functions as F

from ordermill.operators import cleaning as C
from ordermill.plans import cleaning, quality, reports
from ordermill.plans.common import exports, stored_star
from ordermill.streaming import exports as S


def test_distinct_customers_per_month_within_five_percent(spark, sf001):
    approx = {(r.year, r.month): r.approx_customers for r in
              cleaning.approx_distinct_customers_monthly(spark, sf001).collect()}
    lines = C.clean_orders(exports(spark, sf001))
    exact = {(r.y, r.m): r.n for r in lines.groupBy(F.year("date").alias("y"), F.month("date").alias("m"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_order_total_quantiles_within_two_percent(spark, sf001):
    star = stored_star(spark, sf001)
    totals = star.fact_orders.join(star.dim_warehouse, "warehouse_key").select(
        "warehouse_name", F.col("order_total").cast("double").alias("t")).toPandas()
    got = {r.warehouse_name: r for r in reports.approx_order_total_quantiles(spark, sf001).collect()}
    for name, group in totals.groupby("warehouse_name"):
        values = sorted(group["t"])
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = next(v for i, v in enumerate(values) if (i + 1) / len(values) >= q)
            assert abs(getattr(got[name], field) - exact) <= 0.02 * abs(exact)


def test_streamed_late_row_counts_equal_batch_counts(spark, sf001):
    work = tempfile.mkdtemp(prefix="ordermill-late-")
    S.late_row_counts_stream(S.read_export_stream(spark, os.path.join(sf001, "order_exports.parquet")),
                             f"{work}/out", f"{work}/ck")
    got = {r.export_day: (r.rows, r.late_rows, r.bad_dates) for r in spark.read.parquet(f"{work}/out").collect()}
    dated = C.with_order_dates(exports(spark, sf001)).withColumn("day", S.utc_date(F.col("exported_at")))
    late = quality.late_arriving_orders(spark, sf001).select("export_line")
    flagged = dated.join(late.withColumn("late", F.lit(1)), "export_line", "left")
    expected = {r.day: (r.rows, r.late_rows, r.bad_dates) for r in flagged.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count("late").alias("late_rows"),
        F.count_if(F.col("date_status") != "ok").alias("bad_dates")).collect()}
    assert got == expected


def test_audit_sample_rate_per_warehouse(spark, sf001):
    sample = reports.sample_orders_for_audit(spark, sf001).cache()
    star = stored_star(spark, sf001)
    sizes = {r.warehouse_name: r.n for r in star.fact_orders.join(star.dim_warehouse, "warehouse_key")
             .groupBy("warehouse_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    drawn = {r.warehouse_name: r.n for r in sample.groupBy("warehouse_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name, n in sizes.items():
        assert abs(drawn.get(name, 0) - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2
    assert sample.select("order_key").distinct().count() == sample.count()
    assert sample.join(star.fact_orders, ["order_key", "order_id", "order_total"], "left_anti").count() == 0
    sample.unpersist()
