"""Column names, schemas and constants shared by the resale jobs.

A building is identified by ``(street_name, block)`` as exact text.  Every
date and duration is an integer number of months: a month index is
``12 * year + month`` (January = 1) and a duration is ``12 * years + months``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Lease term of every building, in months (99 years).
LEASE_TERM_MONTHS = 99 * 12

# The building key.
KEYS = ("street_name", "block")

# Estimation methods, in the order reports list them.
METHODS = ("weighted_avg", "longest_median", "mode")

# The eleven columns of a sale as published (the stored payload less the estimate).
SOURCE_COLUMNS = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
)

# The twelve payload columns of the stored table, in stored order.
PAYLOAD_COLUMNS = SOURCE_COLUMNS + ("lease_start_mth",)

ID_COLUMN = "transaction_id"

# The stored table: a surrogate id, then the payload.
STORED_SCHEMA = StructType(
    [
        StructField("transaction_id", LongType()),
        StructField("month", IntegerType()),
        StructField("town", StringType()),
        StructField("flat_type", StringType()),
        StructField("block", StringType()),
        StructField("street_name", StringType()),
        StructField("storey_range", StringType()),
        StructField("floor_area_sqm", DoubleType()),
        StructField("flat_model", StringType()),
        StructField("lease_commence_date", IntegerType()),
        StructField("remaining_lease", IntegerType()),
        StructField("resale_price", DoubleType()),
        StructField("lease_start_mth", IntegerType()),
    ]
)

PAYLOAD_SCHEMA = StructType([f for f in STORED_SCHEMA.fields if f.name != ID_COLUMN])

# Raw extract layouts.  Month and remaining lease arrive as text; everything
# else already has its final type.
_COMMON_RAW = [
    StructField("month", StringType()),
    StructField("town", StringType()),
    StructField("flat_type", StringType()),
    StructField("block", StringType()),
    StructField("street_name", StringType()),
    StructField("storey_range", StringType()),
    StructField("floor_area_sqm", DoubleType()),
    StructField("flat_model", StringType()),
    StructField("lease_commence_date", IntegerType()),
]

# Legacy extracts without a remaining-lease column.
LEGACY_SCHEMA = StructType(_COMMON_RAW + [StructField("resale_price", DoubleType())])

# The newest legacy extract carries remaining lease as whole years.
LEGACY_WITH_LEASE_SCHEMA = StructType(
    _COMMON_RAW
    + [StructField("remaining_lease", IntegerType()), StructField("resale_price", DoubleType())]
)

# The current extract: remaining lease as text such as "61 years 04 months".
CURRENT_SCHEMA = StructType(
    _COMMON_RAW
    + [StructField("remaining_lease", StringType()), StructField("resale_price", DoubleType())]
)

# Normalised current extract: the eleven source columns on the month axis.
NORMALIZED_SCHEMA = StructType([f for f in PAYLOAD_SCHEMA.fields if f.name != "lease_start_mth"])

CATALOG_SCHEMA = StructType(
    [
        StructField("vintage", IntegerType()),
        StructField("table_name", StringType()),
        StructField("dataset_id", StringType()),
        StructField("period_label", StringType()),
        StructField("role", StringType()),
        StructField("has_remaining_lease", BooleanType()),
    ]
)


def extract_schema(role: str, has_remaining_lease: bool) -> StructType:
    """Declared raw schema of an extract from its catalog entry."""
    if role == "current":
        return CURRENT_SCHEMA
    if has_remaining_lease:
        return LEGACY_WITH_LEASE_SCHEMA
    return LEGACY_SCHEMA
