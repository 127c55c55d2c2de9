import pytest
from pyspark.errors import PySparkException

from lease_analytics.functions import months as m
from lease_analytics.plans import buildings, comparables
from lease_analytics.schemas import STORED_SCHEMA

SALES = "street_name string, block string, town string, month int, implied_start long"


def test_spellings_of_a_building_are_one_row(spark):
    rows = [
        ("High  Street", "1a", "B", 24200, 23000),
        ("HIGH STREET ", "1A", "A", 24100, None),
        ("high\tstreet", "1A", "A", 24300, 23003),
        ("HIGH STREET", "1A", "B", 24250, 23003),
        ("LOW STREET", "2", None, 24000, None),
        (None, "2", "A", 24000, 23000),
    ]
    found = buildings.register(buildings.spellings(spark.createDataFrame(rows, SALES))).collect()
    assert {tuple(r) for r in found} == {
        ("HIGH STREET", "1A", 4, "A", 4, 24100, 24300, 23002),
        ("LOW STREET", "2", 1, None, 1, 24000, 24000, None),
    }


def test_bad_text_fails_even_without_a_key(spark):
    # The month is deliberately invalid.
    raw = spark.createDataFrame([("HIGH STREET", "1", "A", "2020-01"), (None, "1", "A", "soon")], "street_name string, block string, town string, text string")
    sales = raw.withColumn("month", m.period_index("text")).selectExpr("street_name", "block", "town", "month", "cast(null as long) as implied_start")
    with pytest.raises(PySparkException, match="soon"):
        buildings.spellings(sales).collect()


def test_most_evidence_gives_the_lease_start(spark):
    spans = [("S", "1", 100), ("S", "1", 100), ("S", "1", 106), ("S", "2", 100), ("S", "2", 200)]
    found = buildings.legacy_starts(spark.createDataFrame(spans, "street_name string, block string, first int")).collect()
    assert {tuple(r) for r in found} == {("S", "1", 3, 106, 111, 108), ("S", "2", 2, 100, 111, 106)}


def test_only_the_months_before_a_sale_are_compared(spark):
    def sale(key, month, price, street="S", kind="4 ROOM"):
        return (key, month, None, kind, None, street, None, 1.0, None, None, None, price, None)

    rows = [
        sale(1, 100, 10.0),
        sale(2, 100, 30.0),
        sale(3, 112, 40.0),
        sale(4, 113, 20.0),
        sale(5, 113, None),
        sale(6, 113, 5.0, street=None),
        sale(7, 101, float("nan")),
        sale(8, 101, 60.0, kind="4-ROOM"),
    ]
    found = comparables.compare_prices(spark.createDataFrame(rows, STORED_SCHEMA)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {
        1: (10.0, 0, None, None),
        2: (30.0, 0, None, None),
        3: (40.0, 3, 30.0, 40.0 / 30.0),
        4: (20.0, 2, 50.0, 0.4),
        5: (None, 2, 50.0, None),
        6: (5.0, 0, None, None),
        7: (None, 2, 20.0, None),
        8: (60.0, 2, 20.0, 3.0),
    }
