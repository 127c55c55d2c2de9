"""Parsing periods and durations onto the month axis."""

import pytest
from pyspark.sql import functions as F

from lease_analytics.functions import months as m
from lease_analytics.operators.normalize import normalize_year, require_valid_text


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [("2017-01", 24205), ("2017-1", 24205), ("2017-01-15", 24205), ("2016-12", 24204), ("2017-13", 24217)],
)
def test_period_index(spark, text, expected):
    assert one(spark, m.period_index, text) == expected


@pytest.mark.parametrize("text", ["2017", "2017/01", None, "", "abcd-01"])
def test_period_index_rejects(spark, text):
    with pytest.raises(Exception, match="invalid month value"):
        one(spark, m.period_index, text)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("61 years 04 months", 736),
        ("61 years 01 month", 733),
        ("61 years", 732),
        ("61 years 14 months", 746),
    ],
)
def test_duration_months(spark, text, expected):
    assert one(spark, m.duration_months, text) == expected


@pytest.mark.parametrize("text", ["61", "61 years 04 days", "1 year 02 months", "61 years x", "61 years 4months", "", None])
def test_duration_rejects(spark, text):
    with pytest.raises(Exception, match="invalid remaining_lease value"):
        one(spark, m.duration_months, text)


def test_a_number_too_large_is_named_as_invalid(spark):
    with pytest.raises(Exception, match="invalid remaining_lease value: '99999999999 years'"):
        one(spark, m.duration_months, "99999999999 years")
    with pytest.raises(Exception, match="invalid month value: '99999999999-01'"):
        one(spark, m.period_index, "99999999999-01")


def test_whole_years_alone_in_a_batch(spark):
    df = spark.createDataFrame([("61 years",), ("70 years",)], "v string")
    assert [r[0] for r in df.select(m.duration_months("v")).collect()] == [732, 840]


def test_year_and_implied_start(spark):
    df = spark.createDataFrame([(1979, 24205, 736)], "y int, mo int, rem int")
    assert normalize_year(df, "y").first()["y"] == 23748
    assert df.select(m.implied_start("mo", "rem")).first()[0] == 23753


@pytest.mark.parametrize("num,den,expected", [(1, 2, 0), (3, 2, 2), (5, 2, 2), (7, 2, 4), (10, 4, 2), (14, 4, 4), (7, 3, 2)])
def test_round_half_even_ratio(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "a long, b long")
    assert df.select(m.round_half_even_ratio("a", "b")).first()[0] == expected


def test_require_valid_text_names_the_value(spark):
    df = spark.createDataFrame([("2017-01", "61 years"), ("2017-02", "1 year 02 months")], "month string, remaining_lease string")
    with pytest.raises(ValueError, match="1 year 02 months"):
        require_valid_text(df)
