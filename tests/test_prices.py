import os

import pytest
from pyspark.sql import functions as F

from lease_analytics.plans.prices import median_relative_error, predict_newest, predict_recent_resale_prices
from lease_analytics.sources.extracts import table_path
from lease_analytics.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_recent_sale_gets_a_close_price(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    stored = read_table(spark, table_path(path, "resale_store"))
    first = stored.agg(F.max("month")).first()[0] - 11
    found = predict_recent_resale_prices(spark, path)
    wanted = stored.where(F.col("month") >= first)
    assert found.count() == wanted.count()
    assert found.select("transaction_id", "month", "resale_price").exceptAll(wanted.select("transaction_id", "month", "resale_price")).isEmpty()
    assert found.where("predicted_price is null or not predicted_price > 0").isEmpty()
    assert median_relative_error(found) < 0.07


def test_recent_prices_have_no_influence(spark, data_root):
    stored = read_table(spark, table_path(os.path.join(data_root, "sf0.001"), "resale_store"))
    first = stored.agg(F.max("month")).first()[0] - 11
    odd = F.when(F.col("month") < first, F.col("town"))  # unknown attributes
    prices = lambda df: {r["transaction_id"]: round(r["predicted_price"], 3) for r in predict_newest(df).collect()}
    raised = stored.withColumn("resale_price", F.when(F.col("month") < first, F.col("resale_price")).otherwise(1e9))
    assert prices(stored) == prices(raised)
    bare = stored.withColumns({"town": odd, "floor_area_sqm": F.when(F.col("month") < first, F.col("floor_area_sqm")), "storey_range": F.lit("?")})
    assert all(p > 0 for p in prices(bare).values())


def test_nothing_to_learn_from(spark, data_root):
    stored = read_table(spark, table_path(os.path.join(data_root, "sf0.001"), "resale_store"))
    assert predict_newest(stored.where("false")).isEmpty()
    with pytest.raises(ValueError, match="has a price"):
        predict_newest(stored.withColumn("month", F.lit(24300)))
