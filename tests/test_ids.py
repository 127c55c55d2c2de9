"""Consecutive ids in the order of whole rows, and the first row of each group."""

import random

import pytest
from pyspark.sql import functions as F

from lease_analytics.operators.consensus import first_per_group
from lease_analytics.sources.tables import assign_ids, write_in_order

SCHEMA = "month int, town string, price double"
ORDER = ["month", "town", "price"]


@pytest.fixture()
def eight_partitions(spark):
    """Keeps Spark from merging the small partitions of a test."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def sales(n):
    """Half of the rows share month and town; some rows repeat, others lack values."""
    rng = random.Random(3)
    rows = [(5, "A", float(rng.randint(0, n))) for _ in range(n // 2)]
    rows += [(rng.choice([None, 1, 5, 9]), rng.choice([None, "", "A", "B"]), rng.choice([None, -1.0, 2.0])) for _ in range(n // 2)]
    rng.shuffle(rows)
    return rows


def nulls_first(row):
    return [(v is not None, v) if v is not None else (False,) for v in row]


def test_ids_follow_the_order_without_gaps(spark, eight_partitions):
    rows = sales(2000)
    found = assign_ids(spark.createDataFrame(rows, SCHEMA), 100, ORDER, "id").orderBy("id").collect()
    assert [r["id"] for r in found] == list(range(101, 2101))
    assert [tuple(r)[:3] for r in found] == sorted(rows, key=nulls_first)


def test_a_large_group_is_spread_over_tasks(spark, eight_partitions):
    placed = write_in_order(spark.createDataFrame(sales(4000), SCHEMA), ORDER)
    hot = placed.where("month = 5 and town = 'A'").groupBy(F.shiftright("_place", 33)).count().collect()
    assert len(hot) >= 3 and max(r["count"] for r in hot) < 1500


def test_no_rows_no_ids(spark):
    assert assign_ids(spark.createDataFrame([], SCHEMA), 7, ORDER, "id").collect() == []


def test_first_of_each_group_breaks_ties_by_the_next_column(spark):
    rows = [("a", 2, 5.0), ("a", 2, None), ("a", 1, 9.0), ("b", None, 1.0), ("b", None, 1.0), (None, 3, 3.0)]
    df = spark.createDataFrame(rows, "k string, month int, price double")
    found = first_per_group(df, ["k"], [F.desc("month"), F.desc_nulls_last("price")]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("a", 2, 5.0), ("b", None, 1.0), (None, 3, 3.0)], key=str)
