import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ordersmith.functions import (
    fold_case_accents,
    is_ten_digits,
    parse_amount,
    parse_count,
    parse_local_time,
    strip_unicode,
    time_offset_minutes,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_removes_unicode_whitespace(spark):
    values = ["  a b  ", "\t\nname\r\n", " x ", "\x1cy\x1f", "  ", None, "in ner"]
    assert one_column(spark, values, strip_unicode) == [v.strip() if v is not None else None for v in values]


def test_ten_digits_counts_unicode_digits(spark):
    values = ["9876543210", "987654321", "+919876543210", None, "३" * 10, "98765 43210", "0123456789"]
    assert one_column(spark, values, is_ten_digits) == [True, False, False, False, True, False, True]


def test_count_and_amount_rules(spark):
    counts = ["2", "-1", "+3", "2.0", "", "99999999999", "1e3", "0"]
    assert one_column(spark, counts, parse_count) == [2, -1, 3, None, None, None, None, 0]
    amounts = ["12", "12.345", "-0.5", "nan", "12,450", "₹ 999", "9.9.9", "1.005", ".5"]
    assert one_column(spark, amounts, parse_amount) == [
        Decimal("12.00"), Decimal("12.35"), Decimal("-0.50"), None, None, None, None,
        Decimal("1.01"), Decimal("0.50")]


def test_times_become_business_wall_time(spark):
    values = ["2024-01-31T20:00:00Z", "2024-01-31T20:00:00", "2024-01-31 20:00:00+05:30",
              "2024-01-31T20:00:00.123456-02:00", "2025-02-30T10:00:00", "31/01/2024 20:00",
              "20240131T200000", "2025-13-01T00:00:00", "2024-01-31T20:00:00+24:00"]
    got = one_column(spark, values, parse_local_time)
    assert got == [
        dt.datetime(2024, 2, 1, 1, 30), dt.datetime(2024, 1, 31, 20, 0), dt.datetime(2024, 1, 31, 20, 0),
        dt.datetime(2024, 2, 1, 3, 30, 0, 123456), None, None, None, None, None]
    offsets = one_column(spark, values[:4], time_offset_minutes)
    assert offsets == [0, None, 330, -120]


def test_times_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(one_column(spark, ["2024-03-10T07:30:00Z", "2024-11-03T06:30:00+01:00"],
                                      parse_local_time))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_fold_case_and_accents(spark):
    values = ["West", "wEST", "Wést", "Ｗest", " West", None]
    assert one_column(spark, values, fold_case_accents) == ["west", "west", "west", "west", " west", None]
