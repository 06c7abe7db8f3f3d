"""Plans stay on the JVM: no Python evaluation in cleaning or reports."""

from ordermill.operators import cleaning as C
from ordermill.operators import reports as R
from ordermill.plans.common import exports, stored_star
from ordermill.plans.loading import customers_to_insert


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_reports_have_no_python_evaluation(spark, sf001):
    star = stored_star(spark, sf001)
    frames = [C.clean_orders(exports(spark, sf001)), R.revenue_per_customer(star),
              R.product_revenue_by_warehouse(star), R.month_over_month_revenue(star)]
    for df in frames:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_report_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(R.revenue_per_customer(stored_star(spark, sf001)))
    assert "struct<customer_key:bigint,order_total:decimal(10,2)>" in text
    assert "latest_customer_review" not in text


def test_dates_are_parsed_once_on_filtered_rows(spark, sf001):
    usable = C.with_order_dates(exports(spark, sf001)).where("date_status = 'ok'")
    assert usable._jdf.queryExecution().optimizedPlan().toString().count("d MMMM yyyy") == 1


def test_loaded_customers_leave_reviews_out(spark, sf001):
    fresh = customers_to_insert(spark, sf001)
    stored = [f for f in fresh.inputFiles() if "/clean-lines-" in f]
    assert stored and "latest_customer_review" not in spark.read.parquet(*stored).columns
