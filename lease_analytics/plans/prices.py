"""Predicting resale prices from the stored history.

The model is a linear regression of the logarithm of the price.  Spark sums up
its normal equations in one pass over the history, so the driver sees a matrix
with one row per attribute and no sales.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.schemas import ID_COLUMN, LEASE_TERM_MONTHS
from lease_analytics.sources.extracts import table_path
from lease_analytics.sources.tables import new_table_path, read_table

#: Months at the end of the history whose prices are predicted.
PREDICTED_MONTHS = 12
_TEXTS = ["town", "flat_type", "flat_model"]

log = logging.getLogger(__name__)


def _or_missing(name: str, value: Column) -> dict[str, Column]:
    """A number and whether it is missing; a missing one counts as 0 and has an effect of its own."""
    known = value.isNotNull() & ~F.isnan(value)
    return {name: F.when(known, value).otherwise(0.0), f"no_{name}": (~known).cast("double")}


def price_attributes(sales: DataFrame, first_predicted: int) -> DataFrame:
    """``sales`` with the columns that the regression reads.

    Flat types and models are compared without case and with ``-`` as a space,
    since extracts spell them differently.  The lease left at sale comes from
    the building's estimated lease start, or else from the published year.
    """
    storey = F.regexp_extract("storey_range", r"^(\d+) TO (\d+)$", 1), F.regexp_extract("storey_range", r"^(\d+) TO (\d+)$", 2)
    lease_left = F.coalesce("lease_start_mth", "lease_commence_date") + LEASE_TERM_MONTHS - F.col("month")
    years = (F.col("month") - first_predicted) / 120.0
    numbers = (
        _or_missing("log_area", F.when(F.col("floor_area_sqm") > 0, F.log("floor_area_sqm")))
        | _or_missing("storey", (storey[0].try_cast("double") + storey[1].try_cast("double")) / 2)
        | _or_missing("lease_left", (lease_left / 1000.0).cast("double"))
    )
    spelled = {f"{c}_name": F.upper(F.translate(F.col(c), "-", " ")) for c in _TEXTS}
    return sales.withColumns(numbers | spelled).withColumns(
        {"lease_left_2": F.col("lease_left") ** 2, "time": years, "time_2": years**2, "time_3": years**3}
    )


def fit_prices(attributes: DataFrame) -> PipelineModel:
    """The regression fitted to all rows with a finite price above 0.

    Towns, flat types or models that are null or did not occur get no effect.
    """
    priced = attributes.where((F.col("resale_price") > 0) & (F.col("resale_price") < float("inf"))).withColumn("log_price", F.log("resale_price"))
    names = [f"{c}_name" for c in _TEXTS]
    indexes, flags = [f"{c}_index" for c in _TEXTS], [f"{c}_flags" for c in _TEXTS]
    numbers = ["log_area", "no_log_area", "storey", "no_storey", "lease_left", "no_lease_left", "lease_left_2", "time", "time_2", "time_3"]
    stages = [
        StringIndexer(inputCols=names, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=flags),
        VectorAssembler(inputCols=[*flags, *numbers], outputCol="attributes"),
        LinearRegression(featuresCol="attributes", labelCol="log_price", predictionCol="predicted_log", solver="normal", regParam=1e-6),
    ]
    return Pipeline(stages=stages).fit(priced)


def predict_newest(stored: DataFrame, months: int = PREDICTED_MONTHS) -> DataFrame:
    """(id, month, resale_price, predicted_price) of the newest ``months`` months, learned from all earlier sales.

    No price of a predicted month has any influence.  Without an earlier sale
    that has a price there is nothing to learn from, and a ``ValueError`` says so.
    """
    newest = stored.agg(F.max("month")).first()[0]
    if newest is None:
        return stored.select(ID_COLUMN, "month", "resale_price", F.lit(None).cast("double").alias("predicted_price"))
    first = newest - months + 1
    rows = price_attributes(stored, first)
    earlier = rows.where(F.col("month") < first)
    if earlier.where("resale_price > 0").isEmpty():
        raise ValueError(f"no sale before month {first} has a price")
    predicted = fit_prices(earlier).transform(rows.where(F.col("month") >= first))
    return predicted.select(ID_COLUMN, "month", "resale_price", F.exp("predicted_log").alias("predicted_price"))


def median_relative_error(predictions: DataFrame) -> float | None:
    """The median of |predicted - paid| / paid over sales with a price above 0, to a thousandth of the rows."""
    error = F.abs(F.col("predicted_price") - F.col("resale_price")) / F.col("resale_price")
    return predictions.where("resale_price > 0").agg(F.percentile_approx(error, 0.5, 1000)).first()[0]


def predict_recent_resale_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted prices of the stored table's newest twelve months; logs their median relative error."""
    path = new_table_path(spark, "predicted-prices")
    predict_newest(read_table(spark, table_path(folder, "resale_store"))).write.parquet(path)
    predictions = spark.read.parquet(path)
    log.info("median relative error of predicted prices: %s", median_relative_error(predictions))
    return predictions
