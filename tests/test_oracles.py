"""Each job over stored tables agrees with its reference SQL run by DuckDB."""

from collections import Counter

import pytest

from ordermill.plans import cleaning, quality, reports
from tests.compare import assert_same_rows

CASES = [
    ("product_revenue_by_warehouse", reports.product_revenue_by_warehouse, reports.PRODUCT_REVENUE_BY_WAREHOUSE_SQL),
    ("monthly_revenue", reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    ("month_over_month_revenue", reports.month_over_month_revenue, reports.MONTH_OVER_MONTH_REVENUE_SQL),
    ("running_revenue", reports.running_revenue, reports.RUNNING_REVENUE_SQL),
    ("revenue_by_season", reports.revenue_by_season, reports.REVENUE_BY_SEASON_SQL),
    ("quarterly_revenue", reports.quarterly_revenue, reports.QUARTERLY_REVENUE_SQL),
    ("warehouse_monthly_revenue", reports.warehouse_monthly_revenue, reports.WAREHOUSE_MONTHLY_REVENUE_SQL),
    ("top_products_per_warehouse", reports.top_products_per_warehouse, reports.TOP_PRODUCTS_PER_WAREHOUSE_SQL),
    ("customer_cohort_retention", reports.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    ("customer_order_summary", reports.customer_order_summary, reports.CUSTOMER_ORDER_SUMMARY_SQL),
    ("rfm_segments", reports.rfm_segments, reports.RFM_SEGMENTS_SQL),
    ("product_pair_cooccurrence", reports.product_pair_cooccurrence, reports.PRODUCT_PAIR_COOCCURRENCE_SQL),
    ("happy_rate_by_warehouse", reports.happy_rate_by_warehouse, reports.HAPPY_RATE_BY_WAREHOUSE_SQL),
    ("discount_band_revenue", reports.discount_band_revenue, reports.DISCOUNT_BAND_REVENUE_SQL),
    ("duplicated_item_lines", reports.duplicated_item_lines, reports.DUPLICATED_ITEM_LINES_SQL),
    ("orders_without_items", reports.orders_without_items, reports.ORDERS_WITHOUT_ITEMS_SQL),
    ("repeat_purchase_intervals", reports.repeat_purchase_intervals, reports.REPEAT_PURCHASE_INTERVALS_SQL),
    ("product_units_by_month", reports.product_units_by_month, reports.PRODUCT_UNITS_BY_MONTH_SQL),
    ("order_items_enriched", reports.order_items_enriched, reports.ORDER_ITEMS_ENRICHED_SQL),
    ("check_not_null", quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    ("check_unique", quality.check_unique, quality.CHECK_UNIQUE_SQL),
    ("check_foreign_keys", quality.check_foreign_keys, quality.CHECK_FOREIGN_KEYS_SQL),
    ("profile_shape", quality.profile_shape, quality.PROFILE_SHAPE_SQL),
    ("profile_duplicates", quality.profile_duplicates, quality.PROFILE_DUPLICATES_SQL),
    ("reexported_orders", quality.reexported_orders, quality.REEXPORTED_ORDERS_SQL),
    ("expected_totals", cleaning.expected_totals, cleaning.EXPECTED_TOTALS_SQL),
    ("total_deviation", cleaning.total_deviations, cleaning.TOTAL_DEVIATION_SQL),
    ("fill_missing_review", cleaning.fill_missing_review, cleaning.FILL_MISSING_REVIEW_SQL),
    ("preview_exports", cleaning.preview_exports, cleaning.PREVIEW_EXPORTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, dataset, name, job, sql):
    folder = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_customer_revenue_and_rank_match_plain_sums(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    ids = {r.customer_key: r.customer_id for r in spark.read.parquet(f"{folder}/dim_customer.parquet").collect()}
    revenue = Counter()
    for order in spark.read.parquet(f"{folder}/fact_orders.parquet").collect():
        revenue[ids[order.customer_key]] += order.order_total
    ahead = Counter(revenue.values())
    rank, place = {}, 1
    for total in sorted(ahead, reverse=True):
        rank[total], place = place, place + ahead[total]
    got = reports.customer_revenue_rank(spark, folder).collect()
    assert sorted(tuple(r) for r in got) == sorted((c, total, rank[total]) for c, total in revenue.items())
    assert {tuple(r) for r in reports.revenue_per_customer(spark, folder).collect()} == set(revenue.items())
