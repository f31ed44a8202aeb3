"""Coercion of raw cells: numbers, times and customer ids."""

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions import (customer_id_text, decimal_from_text,
                                decimal_from_value, timestamp_from_text)
from tillroll.schemas import PRICE_TYPE, QUANTITY_TYPE

PLAIN_NUMBER = re.compile(r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$", re.ASCII)


def expected_decimal(text):
    """The plain-number rule, written independently with a regular expression."""
    if text is None:
        return None
    m = PLAIN_NUMBER.match(text)
    if not m:
        return None
    value = decimal.Decimal(m.group(1)).quantize(decimal.Decimal("0.001"),
                                                 rounding=decimal.ROUND_HALF_UP)
    return None if abs(value) >= decimal.Decimal("1e9") else value


def test_numbers(spark):
    cases = {" 12 ": "12.000", "12.0": "12.000", "1,5": None, "NaN": None, "": None,
             "-3": "-3.000", "+4.5": "4.500", "1e5": None, ".5": None, "5.": None,
             "1.23456": "1.235", "9999999999": None, None: None, "?": None,
             "abc": None, "\u2014": None, "\u0661\u0662": None, "+.5": None}
    df = spark.createDataFrame([(k,) for k in cases], "q string")
    got = {r["q"]: r["d"] for r in df.select(
        "q", decimal_from_text(F.col("q"), QUANTITY_TYPE).alias("d")).collect()}
    for text, want in cases.items():
        assert got[text] == (None if want is None else decimal.Decimal(want)), text


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(
    st.text(alphabet=" +-.0123456789eE\t,", max_size=8),
    st.from_regex(r"\s?[+-]?[0-9]{1,6}(\.[0-9]{1,4})?\s?", fullmatch=True)),
    min_size=1, max_size=30))
def test_numbers_match_the_plain_number_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    got = [r["d"] for r in df.select(
        decimal_from_text(F.col("q"), QUANTITY_TYPE).alias("d")).collect()]
    assert got == [expected_decimal(t) for t in texts]


def test_prices_keep_four_places(spark):
    df = spark.createDataFrame([("1.145",), ("0",), ("-2.5",)], "p string")
    got = [r[0] for r in df.select(decimal_from_text(F.col("p"), PRICE_TYPE)).collect()]
    assert got == [decimal.Decimal("1.1450"), decimal.Decimal("0.0000"),
                   decimal.Decimal("-2.5000")]


def test_live_numbers(spark):
    df = spark.createDataFrame([(float("nan"),), (0.67,), (float("inf"),), (24.0,)], "x double")
    got = [r[0] for r in df.select(decimal_from_value(F.col("x"), PRICE_TYPE)).collect()]
    assert got == [None, decimal.Decimal("0.6700"), None, decimal.Decimal("24.0000")]


def test_times(spark):
    cases = {"2010-13-45 25:61:00": None, "00/00/0000 00:00": None,
             "02/30/2011 10:00": None, "12/01/2009 07:45": dt.datetime(2009, 12, 1, 7, 45),
             "2011-01-09 18:00:00": dt.datetime(2011, 1, 9, 18),
             "#VALUE!": None, "n/a": None, "": None, None: None, "2011-01-09": None,
             "2011-01-09T18:00:00": None, " 2011-01-09 18:00:00": None,
             "+011-01-09 18:00:00": None, "12/01/2009 7:45": None}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select(
        "t", timestamp_from_text(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_customer_ids(spark):
    cases = {" 40110 ": "40110", "12345.0": "12345", "": None, "   ": None,
             ".0": None, "12345.00": "12345.00", None: None, "\t77\n": "77",
             "30417.0": "30417"}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r["c"]: r["id"] for r in df.select(
        "c", customer_id_text(F.col("c")).alias("id")).collect()}
    assert got == cases


def test_elapsed_days_ignore_the_session_time_zone(spark):
    from tillroll.functions import elapsed_days
    pairs = [("2011-01-09 18:00:00", "2011-01-11 12:00:00", 1),
             ("2011-01-09 12:00:00", "2011-01-11 12:00:00", 2),
             ("2011-03-12 12:00:00", "2011-03-14 12:00:00", 2),   # across a DST change
             ("2011-03-13 02:30:00", "2011-03-14 02:30:00", 1),   # a time missing in New York
             ("2011-01-11 12:00:00", "2011-01-10 00:00:00", -2)]
    df = spark.createDataFrame(pairs, "a string, b string, want int").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"),
        "want")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(elapsed_days(F.col("a"), F.col("b"))).collect()]
            assert got == [w for *_, w in pairs], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
