"""Column expressions on small hand-made inputs, including the awkward cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.config import DATE_FORMATS
from ordermill.functions.carts import cart_is_valid, cart_items
from ordermill.functions.dates import date_status, parse_mixed_dates, season_of
from ordermill.functions.numbers import (
    coerce_quantity,
    expected_total,
    percent_change,
    round_half_away_int,
    to_money,
    total_deviation,
)
from ordermill.functions.text import apply_aliases, title_case
from ordermill.config import PRODUCT_ALIASES


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")


def results(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_dates_prefer_month_first_and_keep_time(spark):
    texts = ["2023-01-05", "01/02/2023", "13/02/2023", "2021-01-04 12:17:04", "2021-10-16T15:23:50",
             "20210113", "Jan 5, 2023", "5 January 2023", "2021/01/13", "1/2/2023"]
    df = one_column(spark, texts)
    got = results(df, parse_mixed_dates(F.col("v"), DATE_FORMATS))
    assert got == [
        dt.datetime(2023, 1, 5), dt.datetime(2023, 1, 2), dt.datetime(2023, 2, 13), dt.datetime(2021, 1, 4, 12, 17, 4),
        dt.datetime(2021, 10, 16, 15, 23, 50), dt.datetime(2021, 1, 13), dt.datetime(2023, 1, 5),
        dt.datetime(2023, 1, 5), dt.datetime(2021, 1, 13), dt.datetime(2023, 1, 2),
    ]


def test_unparseable_dates_are_invalid_and_null_is_missing(spark):
    df = one_column(spark, ["02/30/2023", "junk", None, "2024-02-30", "TBD", " 2023-01-05", "2023-01-05"])
    parsed = parse_mixed_dates(F.col("v"), DATE_FORMATS)
    assert results(df, date_status(F.col("v"), parsed)) == ["invalid", "invalid", "missing", "invalid", "invalid",
                                                             "invalid", "ok"]


def test_title_case_starts_words_after_any_uncased_character(spark):
    df = one_column(spark, ["o'neil-SMITH", "lamp 330s", "x2y z_w", "PORT-ALDER", None, "", "  padded  "])
    assert results(df, title_case(F.col("v"))) == [
        "O'Neil-Smith", "Lamp 330S", "X2Y Z_W", "Port-Alder", None, "", "  Padded  "]


def test_title_case_is_idempotent(spark):
    df = one_column(spark, ["south bay", "SOUTH BAY", "South Bay", "port-alder"])
    once = df.select("i", title_case(F.col("v")).alias("v"))
    assert results(once, title_case(F.col("v"))) == results(once, F.col("v"))


def test_aliases_replace_whole_values_only(spark):
    df = one_column(spark, ["Istream", "Istream Pro", "Peartv", "Iassist Line", "Desk Lamp", None])
    assert results(df, apply_aliases(F.col("v"), PRODUCT_ALIASES)) == [
        "iStream", "Istream Pro", "pearTV", "iAssist Line", "Desk Lamp", None]


def test_cart_grammar(spark):
    carts = ["[(\"kid's (x), y\", '3')]", "[['a', 1]]", "[('a', 1,),]", "[('a', 1), junk]", "[('a', 1", None,
             "[]", "{'mug': 2}", "[('mug', None), ('Mug', -1.5)]", "N/A"]
    df = one_column(spark, carts)
    assert results(df, cart_is_valid(F.col("v"))) == [True, True, True, False, False, False, True, False, True,
                                                      False]
    items = [None if r is None else [tuple(e) for e in r] for r in results(df, cart_items(F.col("v")))]
    assert items == [[("Kid'S (X), Y", "3")], [("A", "1")], [("A", "1")], None, None, None, [], None,
                     [("Mug", "None"), ("Mug", "-1.5")], None]


def test_quantity_text_to_number(spark):
    df = one_column(spark, ["two", "NaN", "None", "2.0", "1.5", "-1", "", "0", "+3", "1e3", None])
    assert results(df, coerce_quantity(F.col("v"))) == [None, None, None, 2.0, 1.5, -1.0, None, 0.0, 3.0, None,
                                                        None]


def test_expected_total_rounds_half_to_even_in_binary(spark):
    df = spark.createDataFrame([(0, 1.015, 0.0, 0.0), (1, 0.125, 0.0, 0.0), (2, 100.0, 10.0, 10.0),
                                (3, None, 0.0, 1.0)], "i int, p double, d double, c double")
    assert results(df, expected_total(F.col("p"), F.col("d"), F.col("c"))) == [1.01, 0.12, 100.0, None]


def test_deviation_is_null_for_zero_and_signed_for_negative(spark):
    df = spark.createDataFrame([(0, 999.0, -10.0), (1, 10.0, 0.0), (2, 202.0, 200.0), (3, None, 5.0)],
                               "i int, t double, e double")
    got = results(df, total_deviation(F.col("t"), F.col("e")))
    assert got[0] == pytest.approx(-100.9) and got[1] is None and got[2] == pytest.approx(0.01) and got[3] is None


def test_stored_money_and_integers_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0, 1.005), (1, 2.5), (2, -2.5), (3, 99999999.99), (4, 100000000.0), (5, None)],
                               "i int, v double")
    assert results(df, to_money(F.col("v"))) == [Decimal("1.01"), Decimal("2.50"), Decimal("-2.50"),
                                                 Decimal("99999999.99"), None, None]
    assert results(df, round_half_away_int(F.col("v"))) == [1, 3, -3, 100000000, 100000000, None]


def test_percent_change_is_exact(spark):
    df = spark.createDataFrame([(0, Decimal("801.00"), Decimal("800.00")), (1, Decimal("102.00"), Decimal("302.00")),
                                (2, Decimal("50.00"), Decimal("102.00")), (3, Decimal("5.00"), Decimal("0.00")),
                                (4, Decimal("5.00"), None), (5, Decimal("1.00"), Decimal("8.00"))],
                               "i int, c decimal(38,2), p decimal(38,2)")
    assert results(df, percent_change(F.col("c"), F.col("p"))) == [
        Decimal("0.13"), Decimal("-66.23"), Decimal("-50.98"), None, None, Decimal("-87.50")]


def test_seasons(spark):
    df = spark.createDataFrame([(i, m) for i, m in enumerate([2, 3, 8, 9, 12])], "i int, v int")
    assert results(df, season_of(F.col("v"))) == ["Winter", "Spring", "Summer", "Fall", "Winter"]


def test_long_carts_follow_the_rules_of_short_ones(spark):
    # Made-up carts; blanks between the brackets and entries change nothing but the length.
    carts = ["[{}]", "[{}('a', 1)]", "[{}('a', 1),]", "[{}('a', 1) ('b', 2)]", "[{},('a', 1)]", "[{}('a', 1),,('b', 2)]",
             "[{},]", "[{}['a', None], (\"b'\", '2',)]", "{}['a', 1]", "{}", "[{}\x01]", "[{}('\x01', 1)]", "[{}('a', 1)] x"]
    expected = [True, True, True, False, False, False, False, True, False, False, False, True, False]
    for blanks in ("", " " * 2000):
        df = spark.createDataFrame([(i, cart.format(blanks)) for i, cart in enumerate(carts)], "i int, v string").orderBy("i")
        assert [r[0] for r in df.select(cart_is_valid(F.col("v"))).collect()] == expected
