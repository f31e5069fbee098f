"""Number parsing, trimming, ratio guards and verdict rules."""

import pytest
from pyspark.sql import functions as F

from assay_spark.functions import checks, metrics, text


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("ND", None), ("<0.5", None), ("1,5", None), ("5%", None), ("NaN", None), ("inf", None),
        ("1d", None), ("1_000", None), ("9.1 ug/L", None), ("#VALUE!", None), ("", None), (None, None),
        ("0x1p3", None), ("1e999", None),
        (" 1.5 ", 1.5), ("1e3", 1000.0), ("1.2E+01", 12.0), ("-0.3", -0.3), (" 10\t", 10.0),
        (".5", 0.5), ("+2", 2.0), ("10.0", 10.0), ("1.0e+01", 10.0),
    ],
)
def test_number(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "t string").select(text.number("t").alias("v")).first().v
    assert got == expected


def test_trim_unicode_white_space(spark):
    df = spark.createDataFrame([("  Co\t",), ("　CO ",), ("PM2.5",)], "t string")
    assert [r.v for r in df.select(text.trim_ws("t").alias("v")).collect()] == ["Co", "CO", "PM2.5"]


def test_division_first_then_percent(spark):
    # 11 / 10 * 100 is 110.00000000000001 and must fail a limit of 110
    df = spark.createDataFrame([(11.0, 10.0, 110.0)], "m double, l double, lim double")
    row = df.select(metrics.recovery_pct("m", "l").alias("r")).select("r", checks.verdict("r", F.lit(110.0)).alias("v")).first()
    assert row.r == 110.00000000000001 and row.v == "FAIL"


def test_guards(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1e308, 1e-308), (None, 2.0), (-9.0, 10.0)], "a double, b double")
    got = [r.v for r in df.select(metrics.ratio_pct("a", "b").alias("v")).collect()]
    assert got == [None, None, None, -90.0]
    guarded = [r.g for r in df.select(metrics.was_guarded("a", "b").alias("g")).collect()]
    assert guarded == [True, True, False, False]


@pytest.mark.parametrize(
    "metric,limit,lower,expected",
    [(None, None, False, "N/A"), (5.0, None, False, "N/A"), (None, 5.0, False, "FAIL"), (5.0, 5.0, False, "PASS"),
     (5.1, 5.0, False, "FAIL"), (80.0, 80.0, True, "PASS"), (79.9, 80.0, True, "FAIL"), (-10.0, 5.0, False, "PASS")],
)
def test_verdict(spark, metric, limit, lower, expected):
    df = spark.createDataFrame([(metric, limit)], "m double, l double")
    assert df.select(checks.verdict("m", "l", lower).alias("v")).first().v == expected


def test_global_verdict_presence(spark):
    df = spark.createDataFrame([(5.0, None, False), (5.0, None, True), (5.0, 10.0, True)], "m double, l double, p boolean")
    got = [r.v for r in df.select(checks.verdict_with_presence("m", "l", "p").alias("v")).collect()]
    assert got == ["N/A", "FAIL", "PASS"]


def test_overall_status_all_na_is_pass(spark):
    df = spark.createDataFrame([("N/A", "N/A", "N/A", "N/A"), ("PASS", "FAIL", "N/A", "PASS")], "a string, b string, c string, d string")
    assert [r.s for r in df.select(checks.overall_status("a", "b", "c", "d").alias("s")).collect()] == ["PASS", "FAIL"]
