"""Loading into a stored star: stored rows never change, reruns add nothing, appends double lines."""

from ordermill.operators import cleaning as C
from ordermill.operators import loading as L
from ordermill.plans.star_load import load_star, star_fingerprint
from ordermill.session import new_work_dir
from ordermill.sources.star import read_star
from tests.builders import export_rows, golden


def counts(spark, folder):
    return {r.table_name: r.row_count for r in star_fingerprint(read_star(spark, folder)).collect()}


def test_reloading_skips_loaded_orders(spark):
    lines = C.clean_orders(golden(spark)).checkpoint()
    folder = new_work_dir(spark, "reload") + "/star"
    load_star(lines, folder)
    first = star_fingerprint(read_star(spark, folder)).collect()
    plan = load_star(lines, folder)
    assert plan.touched.count() == 0
    assert star_fingerprint(read_star(spark, folder)).collect() == first


def test_append_mode_doubles_item_lines_only(spark):
    lines = C.clean_orders(golden(spark)).checkpoint()
    folder = new_work_dir(spark, "append") + "/star"
    load_star(lines, folder, mode=L.APPEND)
    load_star(lines, folder, mode=L.APPEND)
    assert counts(spark, folder) == {"dim_customer": 3, "dim_product": 4, "dim_warehouse": 2, "dim_date": 4,
                                     "fact_orders": 4, "fact_order_items": 12}


def test_interrupted_load_completes_on_rerun(spark):
    lines = C.clean_orders(golden(spark)).checkpoint()
    straight = new_work_dir(spark, "straight") + "/star"
    load_star(lines, straight)
    resumed = new_work_dir(spark, "resumed") + "/star"
    load_star(lines, resumed, write_items=False)
    assert counts(spark, resumed)["fact_order_items"] == 0
    plan = load_star(lines, resumed)
    assert {r.action for r in plan.touched.collect()} == {"lines_added"}
    assert star_fingerprint(read_star(spark, resumed)).collect() == star_fingerprint(read_star(spark, straight)).collect()


def base_row(**kw):
    row = {"order_id": "A1", "customer_id": "K1", "date": "2023-03-01", "warehouse": "north",
           "cart": "[('mug', 1)]", "price": 10.0, "discount": 0.0, "delivery": 0.0, "total": 10.0}
    row.update(kw)
    return row


def test_second_batch_keeps_stored_keys_and_first_coordinates(spark):
    folder = new_work_dir(spark, "batches") + "/star"
    first = export_rows(spark, [base_row(), base_row(order_id="A2", customer_id="K2", customer_lat=1.0)])
    load_star(C.clean_orders(first), folder)
    before = {r.customer_id: (r.customer_key, r.customer_lat) for r in read_star(spark, folder).dim_customer.collect()}
    second = export_rows(spark, [base_row(order_id="A3", customer_id="K2", customer_lat=9.0),
                                 base_row(order_id="A4", customer_id="K3", customer_lat=None)])
    load_star(C.clean_orders(second), folder)
    after = {r.customer_id: (r.customer_key, r.customer_lat) for r in read_star(spark, folder).dim_customer.collect()}
    assert after["K1"] == before["K1"] and after["K2"] == before["K2"]
    assert after["K3"][0] == max(k for k, _ in before.values()) + 1
    assert after["K3"][1] != after["K3"][1]  # a missing coordinate is stored as NaN


def test_warehouse_case_variants_double_items_of_one_order(spark):
    rows = export_rows(spark, [base_row(warehouse="north"), base_row(warehouse="NORTH")])
    folder = new_work_dir(spark, "case") + "/star"
    load_star(C.clean_orders(rows), folder)
    star = read_star(spark, folder)
    assert star.fact_orders.count() == 1 and star.fact_order_items.count() == 2


def test_first_non_null_value_per_column(spark):
    rows = export_rows(spark, [base_row(distance_to_nearest_warehouse=None),
                               base_row(distance_to_nearest_warehouse=7.0, latest_customer_review="other")])
    firsts = L.first_per_order(C.clean_orders(rows)).first()
    assert firsts.distance_to_nearest_warehouse == 7.0 and firsts.latest_customer_review == "fine"


def test_orders_breaking_column_limits_are_rejected_with_their_lines(spark):
    rows = export_rows(spark, [base_row(order_id="X" * 21), base_row(order_id="A2", total=1e9, price=1e9),
                               base_row(order_id="A3", is_happy_customer=None), base_row(order_id="A4")])
    screen = L.screen_orders(C.clean_orders(rows))
    reasons = {r.order_id: r.reason for r in screen.rejected_orders.collect()}
    assert reasons == {"X" * 21: "too_long", "A2": "out_of_range", "A3": "null_value"}
    assert [r.order_id for r in screen.accepted_lines.collect()] == ["A4"]


def test_stored_orders_stay_in_place_for_look_ups(spark, sf001):
    from tests.test_plans import plan_text

    orders = read_star(spark, sf001).fact_orders.select("order_id", "order_key")
    batch = orders.limit(50).union(spark.createDataFrame([("SO-new", 0)], orders.schema)).checkpoint()
    found = L.stored_for_batch(orders, batch.union(batch), "order_id")
    assert "Exchange hashpartitioning" not in plan_text(found)
    assert sorted(found.collect()) == sorted(batch.where("order_key > 0").collect())
