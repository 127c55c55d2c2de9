"""How much the jobs keep, pass on and hand to one task as tables grow."""

import random

from pyspark.sql import functions as F
from lease_analytics.operators.consensus import group_equal_rows
from lease_analytics.plans.history import attach_estimates
from lease_analytics.plans.refresh import replay_sources
from lease_analytics.plans.reports import lease_decay
from lease_analytics.plans.scoring import estimates_before_months
from lease_analytics.schemas import METHODS, SOURCE_COLUMNS
from test_estimators import SCHEMA, sale_rows
from test_streaming import brute


def test_sales_of_a_frequent_building_are_shared_among_tasks(spark):
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    before = {k: spark.conf.get(k) for k in small}
    rows = spark.range(0, 200_000, 1, 8)
    building = F.when(F.col("id") % 2 == 0, F.lit(0)).otherwise(F.col("id") % 5000).cast("string")
    sales = rows.select(F.lit("S").alias("street_name"), building.alias("block"), F.rand(1).alias("price"))
    estimates = sales.groupBy("street_name", "block").agg(F.lit(1).alias("lease_start_mth"))
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        joined = attach_estimates(sales, estimates).withColumn("task", F.spark_partition_id())
        found = joined.where("block = '0' and price >= 0 and lease_start_mth = 1").groupBy("task").count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(r["count"] for r in found) == 100_000 and len(found) > 1


def test_estimates_before_each_month_match_brute_force(spark):
    rng = random.Random(3)
    sales = [(g, rng.randint(1, 8), rng.randint(-4, 5)) for g in range(60) for _ in range(rng.randint(1, 25))]
    counts = spark.createDataFrame(sales, "g int, month int, implied_start int").groupBy("g", "month", "implied_start").agg(F.count("*").alias("n"))
    found = {(r["g"], r["month"]): {x: r[x] for x in METHODS} for r in estimates_before_months(counts, ["g"], "n").collect()}
    earlier = {(g, at): [v for h, month, v in sales if h == g and month < at] for g, at, _ in sales}
    assert found == {k: brute(values) for k, values in earlier.items() if values}


def test_lease_decay_holds_no_group_in_one_task(spark):
    rows = [("T", "3 ROOM", 24000 + i % 2, 696 + i, float(100 + i), 10.0) for i in range(9)]
    sales = spark.createDataFrame(rows, "town string, flat_type string, month int, est_remaining int, resale_price double, floor_area_sqm double")
    curve = lease_decay(sales)
    assert "median(" not in curve._jdf.queryExecution().toString()
    assert [tuple(r) for r in curve.collect()] == [(58, 9, 10.4, 1.0)]


def test_replayed_rows_know_their_place_among_all_sales(spark):
    sales = spark.createDataFrame(sale_rows("S", "2", [3, 1]) + sale_rows("S", "1", [2, 0]), SCHEMA)
    rows = [r.asDict() for r in replay_sources(spark, sales)[0].orderBy("_place").collect()]
    content = [tuple((r[c] is not None, r[c]) for c in SOURCE_COLUMNS) for r in rows]
    assert len(rows) == 4 and content == sorted(content)
