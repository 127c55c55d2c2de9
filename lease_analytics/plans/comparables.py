"""Judge stored sales by what comparable flats fetched shortly before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.operators.medians import trailing_medians
from lease_analytics.sources.extracts import scan_snapshot, table_path
from lease_analytics.schemas import STORED_SCHEMA

COMPARED_MONTHS = 12


def _usable(column: str) -> Column:
    c = F.col(column)
    return (c > 0) & ~F.isnan(c) & (c < float("inf"))


def compare_prices(stored: DataFrame, months: int = COMPARED_MONTHS) -> DataFrame:
    """Every sale's price per square metre against the median of its street and flat type in the months before.

    All sales of a street, flat type and month share their comparable sales.
    So one median per street, type and month is joined to the sales.  Sales of
    the same month are never compared.
    """
    price = F.when(_usable("resale_price") & _usable("floor_area_sqm"), F.col("resale_price") / F.col("floor_area_sqm"))
    sales = stored.select(
        "transaction_id", "street_name", F.translate("flat_type", "-", " ").alias("flat_type"), "month", price.alias("price_per_sqm")
    )
    place = ["street_name", "flat_type"]
    placed = sales.where("street_name is not null and flat_type is not null")
    usual = trailing_medians(placed, place, "month", months, "price_per_sqm", out="comparable_price_per_sqm", count="n_comparable")
    return sales.join(usual, [*place, "month"], "left").select(
        "transaction_id",
        "price_per_sqm",
        F.coalesce("n_comparable", F.lit(0)).cast("long").alias("n_comparable"),
        "comparable_price_per_sqm",
        (F.col("price_per_sqm") / F.col("comparable_price_per_sqm")).alias("price_ratio"),
    )


def price_against_comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored sale's price against the twelve months before, to find doubtful prices and bargains."""
    return compare_prices(scan_snapshot(spark, table_path(folder, "resale_store"), STORED_SCHEMA))


# Reference SQL (DuckDB).
COMPARABLE_SALES_SQL = """WITH sales AS (
  SELECT transaction_id, street_name, replace(flat_type, '-', ' ') AS kind, month,
         CASE WHEN isfinite(resale_price) AND resale_price > 0 AND isfinite(floor_area_sqm) AND floor_area_sqm > 0
              THEN resale_price / floor_area_sqm END AS price
  FROM resale_store
),
usual AS (
  SELECT c.street_name, c.kind, c.month, count(*) AS n, median(p.price) AS price
  FROM (SELECT DISTINCT street_name, kind, month FROM sales) c
  JOIN sales p ON p.street_name = c.street_name AND p.kind = c.kind AND p.month BETWEEN c.month - 12 AND c.month - 1
  WHERE p.price IS NOT NULL GROUP BY ALL
)
SELECT s.transaction_id, s.price AS price_per_sqm, coalesce(u.n, 0) AS n_comparable,
       u.price AS comparable_price_per_sqm, s.price / u.price AS price_ratio
FROM sales s LEFT JOIN usual u ON s.street_name = u.street_name AND s.kind = u.kind AND s.month = u.month"""
