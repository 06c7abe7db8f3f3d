"""Readers and writers keep every value: CSV exports by header name, clean-line CSV round trips."""

import csv
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermill.operators import cleaning as C
from ordermill.schemas import CLEAN_LINE_TYPES
from ordermill.sources.csv_lines import read_lines_csv, write_lines_csv
from ordermill.sources.csv_records import read_csv_records
from ordermill.sources.exports import ingest_csv_exports, normalize_exports, read_order_exports_csv
from ordermill.sources.star import query_star, read_star
from tests.builders import COLUMNS, export_rows, golden

# Reviews made up for the test, with the characters a CSV writer must protect.
AWKWARD_REVIEWS = ['said "ok", then left', "line one\nline two", "  padded  ", "naïve café ✓", "", "NA", None]


def test_clean_lines_round_trip_through_csv(spark):
    rows = [{"order_id": f"O{i}", "customer_id": "C1", "date": "2023-01-05", "warehouse": "north",
             "cart": "[('mug', 1)]", "price": 10.0, "discount": 0.0, "delivery": 0.0, "total": 10.0,
             "latest_customer_review": review} for i, review in enumerate(AWKWARD_REVIEWS)]
    lines = C.clean_orders(export_rows(spark, rows))
    folder = tempfile.mkdtemp(prefix="ordermill-csv-") + "/lines"
    write_lines_csv(lines, folder)
    back = read_lines_csv(spark, folder, {**CLEAN_LINE_TYPES, "channel": lines.schema["channel"].dataType})
    assert back.dtypes == lines.select(*back.columns).dtypes
    assert back.count() == lines.count() == len(AWKWARD_REVIEWS)
    assert back.exceptAll(lines.select(*back.columns)).count() == 0
    reviews = {r.latest_customer_review for r in back.collect()}
    assert "No review" in reviews and "  padded  " in reviews and "line one\nline two" in reviews


def test_csv_export_is_read_by_header_name_with_unknown_columns_kept(spark):
    exports = golden(spark)
    shuffled = exports.select(F.lit("X").alias("promo_code"), *reversed(COLUMNS))
    folder = tempfile.mkdtemp(prefix="ordermill-export-csv-") + "/export"
    shuffled.write.option("header", True).option("escape", '"').csv(folder)
    back = read_order_exports_csv(spark, folder)
    assert back.columns[:17] == COLUMNS[:17] and "promo_code" in back.columns and "channel" in back.columns
    assert back.count() == exports.count()
    same = back.select(*COLUMNS).exceptAll(exports.select(*COLUMNS))
    assert same.count() == 0


def test_csv_files_may_order_columns_differently_and_rows_keep_file_order(spark):
    columns = [c for c in COLUMNS if c not in ("export_line", "exported_at")]
    folder = tempfile.mkdtemp(prefix="ordermill-export-files-")
    # File contents made up for the test: quoted commas, quotes and line breaks, null tokens, repeated records.
    reviews = [["first, \"quoted\"", "two\r\nlines"], ["  padded ", "NA", "  padded "], ["last"]]
    for number, part in enumerate(reviews):
        order = columns[number:] + columns[:number]
        with open(f"{folder}/{number}.csv", "w", newline="") as file:
            writer = csv.writer(file, lineterminator="\r\n" if number else "\n")
            writer.writerow(order)
            for review in part:
                row = dict.fromkeys(columns) | {"order_id": f"O{number}", "order_price": 1.5, "latest_customer_review": review}
                writer.writerow([row[c] for c in order])
    rows = ingest_csv_exports(spark, folder, f"{folder}-table").orderBy("source_line").collect()
    assert [(r.source_line, r.order_id, r.order_price, r.latest_customer_review) for r in rows] == [
        (1, "O0", 1.5, reviews[0][0]), (2, "O0", 1.5, reviews[0][1]), (3, "O1", 1.5, "  padded "), (4, "O1", 1.5, None),
        (5, "O1", 1.5, "  padded "), (6, "O2", 1.5, "last")]
    with open(f"{folder}/3.csv", "w") as file:
        file.write("order_id,customer_id\nO9,C9\n")
    with pytest.raises(ValueError, match="3.csv"):
        read_order_exports_csv(spark, folder)


def test_one_large_file_is_read_in_pieces(spark):
    """Records that piece boundaries cut, at every place a boundary can fall."""
    columns = [c for c in COLUMNS if c not in ("export_line", "exported_at")]
    folder = tempfile.mkdtemp(prefix="ordermill-export-file-")
    # Reviews made up for the test, with more line breaks and quotes than real ones.
    reviews = ['plain', 'a "b"\nc', '\n\n"', ' x,\r\ny ', '"' * 7, "long\n" * 60, 'é "\n" é'] * 12
    for number, end in enumerate(("\n", "\r\n")):
        with open(f"{folder}/{number}.csv", "w", newline="") as file:
            writer = csv.writer(file, lineterminator=end)
            writer.writerow(columns)
            for i, review in enumerate(reviews):
                row = dict.fromkeys(columns) | {"order_id": f"O{i}", "latest_customer_review": review}
                writer.writerow([row[c] for c in columns])
                if i % 5 == 0:
                    file.write(end)  # blank lines count for nothing
    expected = [(i + 1, f"O{i % len(reviews)}", review) for i, review in enumerate(reviews * 2)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (97, 333, 1 << 20):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            pieces = read_csv_records(spark, folder, 30).select("_file", "_start").distinct().count()
            assert pieces == 2 if size == 1 << 20 else pieces > 30
            rows = read_order_exports_csv(spark, folder).select("export_line", "order_id", "latest_customer_review").collect()
            assert sorted(map(tuple, rows)) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_missing_known_column_fails(spark):
    with pytest.raises(ValueError):
        normalize_exports(golden(spark).drop("shopping_cart"))


def test_reports_can_be_written_in_sql(spark, sf001):
    star = read_star(spark, sf001)
    out = query_star(spark, star, "WITH t AS (SELECT customer_key, SUM(order_total) AS r FROM fact_orders "
                                  "GROUP BY customer_key) SELECT COUNT(*) AS n FROM t JOIN dim_customer USING (customer_key)")
    assert out.first().n == star.fact_orders.select("customer_key").distinct().count()
