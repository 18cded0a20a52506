"""Column rules on small hand-made values, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.functions import (
    category_id_of,
    decode_gender_code,
    decode_marital_status,
    decode_product_line,
    derive_unit_price,
    normalize_country,
    normalize_gender,
    parse_compact_date,
    parse_iso_date,
    parse_unsigned_id,
    parse_whole_number,
    product_code_of,
    remove_key_separator,
    repair_sales_amount,
    resolve_by_precedence,
    strip_key_prefix,
)


def apply(spark, rule, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(rule(F.col("x"))).collect()]


def test_marital_status(spark):
    assert apply(spark, decode_marital_status, [" s ", "M", "X", "", None, "Single"]) == [
        "Single", "Married", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN",
    ]


def test_gender_code_rejects_words(spark):
    assert apply(spark, decode_gender_code, [" f", "M", "Female", None]) == ["Female", "Male", "UNKNOWN", "UNKNOWN"]


def test_product_line(spark):
    assert apply(spark, decode_product_line, ["M", "R ", "s", "T", "X", None]) == [
        "Mountain", "Road", "Other sales", "Touring", "UNKOWN", "UNKOWN",
    ]


def test_erp_gender_accepts_words_and_strips_cr(spark):
    assert apply(spark, normalize_gender, ["F\r", "female", " M", "male ", "", None, "X"]) == [
        "Female", "Female", "Male", "Male", "UNKOWN", "UNKOWN", "UNKOWN",
    ]


def test_country(spark):
    assert apply(spark, normalize_country, ["DE\r", "US", "usa", " ", None, " France", "Zeta\r"]) == [
        "Germany", "United States", "United States", "UNKOWN", "UNKOWN", "France", "Zeta",
    ]


def test_split_product_key(spark):
    assert apply(spark, category_id_of, ["AB-CD-P-000001", "AB-CD", None]) == ["AB_CD", "AB_CD", None]
    assert apply(spark, product_code_of, ["AB-CD-P-000001", "AB-CD", None]) == ["P-000001", "", None]


def test_compact_dates(spark):
    got = apply(spark, parse_compact_date, ["20130201", "20130201 ", "0", "00000000", "5489", "2013021",
                                           "20130231", "abcdefgh", " 20130201", "", None, "20130201\n"])
    assert got == [dt.date(2013, 2, 1), dt.date(2013, 2, 1)] + [None] * 10


def test_iso_dates(spark):
    got = apply(spark, parse_iso_date, ["2020-01-01", " 2020-01-01 00:00:00", "2020-01-01\r", "2019-02-29",
                                       "2020-1-01", "not-a-date", None])
    assert got == [dt.date(2020, 1, 1)] * 3 + [None] * 4
    strict = apply(spark, lambda c: parse_iso_date(c, prefix=False), ["2020-01-01 ", "2020-01-01\r"])
    assert strict == [dt.date(2020, 1, 1), None]


def test_numbers(spark):
    assert apply(spark, parse_unsigned_id, [" 0012", "12 ", "-5", "12.5", "", "99999999999999999999", "7\n"]) == [
        12, 12, None, None, None, None, None,
    ]
    assert apply(spark, parse_whole_number, ["-5", " 40", "1,250", "12.5", "abc", None]) == [
        -5, 40, None, None, None, None,
    ]


def test_key_conforming(spark):
    assert apply(spark, strip_key_prefix, ["NASCU01", "nasCU01", "CUNAS01"]) == ["CU01", "CU01", "CUNAS01"]
    assert apply(spark, remove_key_separator, ["CU-0-1"]) == ["CU01"]


def test_precedence(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("UNKNOWN", "Female"), (None, "Male"), ("UNKNOWN", None)], "a string, b string"
    )
    got = [r[0] for r in df.select(resolve_by_precedence(F.col("a"), F.col("b"))).collect()]
    assert got == ["Male", "Female", "Male", "UNKOWN"]


# (raw sales, quantity, raw price) -> (sales, price), with both repairs reading the original values.
REPAIR_CASES = [
    (100, 2, 50, 100, 50),
    (None, 2, 50, 100, 50),
    (-100, 2, 50, 100, 50),
    (90, 2, 50, 100, 50),
    (100, 2, None, 100, 50),
    (100, 2, -50, 100, 50),
    (101, 2, None, 101, 50),
    (90, 2, -50, 100, 45),
    (None, 2, -50, 100, None),
    (100, 2, 0, 0, 50),
    (100, 0, None, 100, None),
    (-7, 2, None, None, -3),
    (100, None, 50, 100, 50),
    (1, 2, 2147483647, 4294967294, 2147483647),
]


@pytest.mark.parametrize("sales,qty,price,want_sales,want_price", REPAIR_CASES)
def test_measure_repair(spark, sales, qty, price, want_sales, want_price):
    df = spark.createDataFrame([(sales, qty, price)], "s bigint, q bigint, p bigint")
    row = df.select(
        repair_sales_amount(F.col("s"), F.col("q"), F.col("p")),
        derive_unit_price(F.col("s"), F.col("q"), F.col("p")),
    ).first()
    assert (row[0], row[1]) == (want_sales, want_price)


def test_repair_survives_overflow(spark):
    # An out-of-range product is unknown, so the comparison is false and sales stay; no error is raised.
    df = spark.createDataFrame([(5, 9223372036854775807, -9223372036854775808)], "s bigint, q bigint, p bigint")
    row = df.select(repair_sales_amount(F.col("s"), F.col("q"), F.col("p"))).first()
    assert row[0] == 5
