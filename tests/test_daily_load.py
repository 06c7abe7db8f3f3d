"""Loading exports one export day at a time, as one set-based plan and as a stream, ends
exactly where loading each day in turn ends."""

import datetime as dt
import math
import os
import shutil
import tempfile


from ordermill.operators import cleaning as C
from ordermill.plans.star_load import load_star, star_fingerprint
from ordermill.session import new_work_dir
from ordermill.sources.star import copy_star, read_star
from ordermill.streaming import exports as S
from tests.builders import export_rows


def row(order, customer, day, hour, **kw):
    base = {"order_id": order, "customer_id": customer, "date": "2023-03-01", "warehouse": "north",
            "cart": "[('mug', 1), ('desk lamp', 2)]", "price": 30.0, "discount": 0.0, "delivery": 0.0, "total": 30.0,
            "exported_at": dt.datetime(2024, 5, day, hour)}
    base.update(kw)
    return base


def daily_rows(spark):
    """Four export days; made-up orders with cross-day copies and a late fix of a rejected order."""
    rows = [
        row("O1", "C1", 1, 1), row("O2", "C2", 1, 2, is_happy_customer=None), row("O3", "C3", 1, 3),
        row("O3", "C3", 1, 4),
        row("O1", "C1", 2, 1), row("O2", "C2", 2, 2, cart="[('kettle', 1)]"), row("O4", "C4", 2, 3, warehouse="south"),
        row("O5", "C5", 3, 1, date="2023-03-05"), row("O4", "C4", 3, 2, warehouse="SOUTH", cart="[('tea', 3)]"),
        row("O6", "C1", 3, 3, cart="[('tray', 1)]"),
        row("O7", "C6", 4, 1, customer_lat=None), row("O6", "C1", 4, 2, cart="[('cup', 2)]"),
    ]
    return export_rows(spark, rows)


def stored_star_with_an_order_without_lines(spark):
    """A stored star holding O6 without item lines, as an interrupted load leaves it."""
    folder = new_work_dir(spark, "daily-base") + "/star"
    seed = export_rows(spark, [row("O6", "C1", 1, 0, exported_at=dt.datetime(2024, 4, 1), cart="[('tray', 1)]"),
                               row("O0", "C9", 1, 0, exported_at=dt.datetime(2024, 4, 1))])
    load_star(C.clean_orders(seed), folder, write_items=False)
    return folder


def day_by_day(spark, exports, base):
    folder = new_work_dir(spark, "daily-each") + "/star"
    copy_star(read_star(spark, base), folder)
    days = sorted({r.exported_at.date() for r in exports.select("exported_at").collect()})
    for day in days:
        rows = exports.where(exports.exported_at.cast("date") == day)
        load_star(C.clean_orders(rows), folder)
    return read_star(spark, folder)


def _same_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def tables(star):
    return {name: sorted(tuple(_same_nan(v) for v in r) for r in df.collect()) for name, df in star.tables().items()}


def test_stream_equals_loading_each_day_in_turn(spark):
    exports = daily_rows(spark).checkpoint()
    base = stored_star_with_an_order_without_lines(spark)
    expected = day_by_day(spark, exports, base)

    landing = tempfile.mkdtemp(prefix="ordermill-daily-")
    staging = tempfile.mkdtemp(prefix="ordermill-daily-parts-")
    cuts = [0, 3, 6, 10, exports.count()]  # the second and third files end in the middle of a day
    for k in range(len(cuts) - 1):
        part = exports.where((exports.export_line > cuts[k]) & (exports.export_line <= cuts[k + 1]))
        part.coalesce(1).write.parquet(f"{staging}/{k}")
        written = [f for f in os.listdir(f"{staging}/{k}") if f.endswith(".parquet")][0]
        path = os.path.join(landing, f"part-{k}.parquet")
        shutil.copyfile(f"{staging}/{k}/{written}", path)
        os.utime(path, (1_700_000_000 + k * 100, 1_700_000_000 + k * 100))

    # The stream stops after the second file, in the middle of a day, and goes on when the rest has arrived.
    arriving = tempfile.mkdtemp(prefix="ordermill-daily-arriving-")
    work = new_work_dir(spark, "daily-stream")
    folder = f"{work}/star"
    copy_star(read_star(spark, base), folder)
    for files in (range(2), range(2, 4), range(0)):
        for k in files:
            shutil.copy2(f"{landing}/part-{k}.parquet", arriving)
        S.daily_star_load_stream(S.read_export_stream(spark, arriving, max_files_per_trigger=1), folder, work, f"{work}/ck")
    S.load_last_day(spark, folder, work)
    got = read_star(spark, folder)
    assert tables(got) == tables(expected)
    assert star_fingerprint(got).collect() == star_fingerprint(expected).collect()

    S.load_last_day(spark, folder, work)
    assert tables(read_star(spark, folder)) == tables(expected)
