import random
import statistics

from lease_analytics.operators.medians import exact_medians, trailing_medians
from lease_analytics.plans.comparables import compare_prices
from lease_analytics.schemas import STORED_SCHEMA


def test_medians_equal_a_plain_search(spark):
    rng = random.Random(5)
    values = {
        "many": [rng.uniform(1000, 1010) for _ in range(801)],
        "even": [rng.gauss(0, 3) for _ in range(400)],
        "ties": [2.5] * 30 + [7.0] * 30,
        "mostly one": [4.0] * 99 + [-1e9, 1e12],
        "one": [-3.0],
        None: [1.0, 2.0],
    }
    rows = [(key, v) for key, vs in values.items() for v in vs] + [("even", None), ("empty", None)]
    found = exact_medians(spark.createDataFrame(rows, "key string, v double"), ["key"], "v").collect()
    assert {r["key"]: (r["median"], r["n"]) for r in found} == {k: (statistics.median(v), len(v)) for k, v in values.items()}


def test_rows_count_by_their_weight(spark):
    rows = spark.createDataFrame([("a", 1.0, 3), ("a", 5.0, 2), ("b", 1.0, 2), ("b", 4.0, 1), ("b", 6.0, 1)], "key string, v double, w int")
    found = exact_medians(rows, ["key"], "v", "w")
    assert {tuple(r) for r in found.collect()} == {("a", 1.0, 5), ("b", 2.5, 4)}


def test_trailing_medians_equal_a_plain_search_and_copy_no_row(spark):
    rng = random.Random(9)
    rows = [(rng.choice("ab"), rng.randint(1, 40), rng.choice([None, 2.0, rng.uniform(1, 9)])) for _ in range(500)]
    found = trailing_medians(spark.createDataFrame(rows, "key string, month int, v double"), ["key"], "month", 3, "v")
    expected = {}
    for key, month, _ in rows:
        seen = [v for k, m, v in rows if k == key and month - 3 <= m < month and v is not None]
        expected[key, month] = (statistics.median(seen) if seen else None, len(seen))
    assert {(r["key"], r["month"]): (r["median"], r["n"]) for r in found.collect()} == expected
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_comparable_prices_are_shuffled_once_not_once_a_month(spark):
    stored = spark.createDataFrame([], STORED_SCHEMA)
    assert "Generate" not in compare_prices(stored)._jdf.queryExecution().optimizedPlan().toString()
