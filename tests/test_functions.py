"""Known values of the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.functions import clean, geo
from contrail.operators.rows import seat_label


def one(spark, expr, value, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_phone_keeps_leading_zero(spark):
    assert one(spark, clean.normalize_phone, "012-345-6789") == "0123456789"
    assert one(spark, clean.normalize_phone, "012 345 6789") == "0123456789"


@pytest.mark.parametrize("text,expected", [("$120.50", 120.5), ('"120.50"', None), ("120.5", 120.5),
                                           ("abc", None), ("n/a", None), ("NaN", None), (" 7 ", 7.0)])
def test_parse_money(spark, text, expected):
    assert one(spark, clean.parse_money, text) == expected


def test_parse_money_quoted_token(spark):
    assert one(spark, lambda c: clean.parse_money(c, strip_quotes=True), '"$99.10"') == 99.1


@pytest.mark.parametrize("text,expected", [("1990-02-03", dt.date(1990, 2, 3)), ("02/03/1990", dt.date(1990, 2, 3)),
                                           ("13/40/1990", None), ("1990-02-30", None), ("2/3/1990", None)])
def test_parse_mixed_date(spark, text, expected):
    assert one(spark, clean.parse_mixed_date, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("2025-02-18T01:36:39Z", dt.datetime(2025, 2, 18, 1, 36, 39)),
    ("2025-02-18T03:36:39+02:00", dt.datetime(2025, 2, 18, 1, 36, 39)),
    ("2025-02-18 01:36:39", dt.datetime(2025, 2, 18, 1, 36, 39)),
    ("2025-02-18T01:36:39.123456Z", dt.datetime(2025, 2, 18, 1, 36, 39, 123456)),
    ("2025", None), ("2025-02-18", None), ("garbage", None)])
def test_parse_utc_timestamp(spark, text, expected):
    assert one(spark, clean.parse_utc_timestamp, text) == expected


@pytest.mark.parametrize("text,expected", [("Y", True), (" N ", False), ("y", None), ("", None), (None, None)])
def test_decode_yn(spark, text, expected):
    assert one(spark, clean.decode_yn, text) == expected


def test_haversine_known_distances(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 90.0), (10.0, 20.0, 10.0, 20.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.round_half_even(geo.haversine_km(F.col("a"), F.col("b"), F.col("c"),
                                                                        F.col("d")), 1)).collect()]
    assert got == [111.2, 10007.5, 0.0]


def test_block_minutes_rounds_half_to_even(spark):
    df = spark.createDataFrame([(100.0,), (214.5,), (780.0,), (None,)], "km double")
    assert [r[0] for r in df.select(geo.block_minutes(F.col("km"))).collect()] == [45, 46, 90, None]


@pytest.mark.parametrize("k,seat", [(0, "1A"), (5, "1F"), (6, "2A"), (13, "3B")])
def test_seat_labels(spark, k, seat):
    assert one(spark, seat_label, k, "bigint") == seat


def test_ids_keep_the_whole_bigint_range(spark):
    from contrail.functions.clean import cast_long_text
    texts = ["9223372036854775807", "9000000000000000000", " 12.0 ", "9223372036854775808", "1e3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    assert [r[0] for r in df.select(cast_long_text("t")).collect()] == [2**63 - 1, 9 * 10**18, 12, None, None, None]
