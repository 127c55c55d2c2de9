"""Column-normalisation operators: text periods and durations to month indexes.

Each operator rewrites whole columns with native expressions; none collects
data.  Parsers fail the job on invalid text, naming the value, because a
silently dropped sale would bias every estimate built on top of it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lease_analytics.functions import months as m
from lease_analytics.schemas import LEASE_TERM_MONTHS, PAYLOAD_SCHEMA


def conform_columns(df: DataFrame, schema: StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Require exactly the columns of ``schema`` (any order) and return them in schema order.

    A wrong count or a missing name raises ``ValueError``; values are cast to the
    declared types.
    """
    expected = [f.name for f in schema.fields]
    got = list(df.columns)
    if len(got) != len(expected):
        raise ValueError(f"expected {len(expected)} columns {expected}, got {len(got)}: {got}")
    missing = [c for c in expected if c not in got]
    if missing:
        raise ValueError(f"missing columns {missing}; got {got}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def normalize_period(df: DataFrame, col: str = "month") -> DataFrame:
    """Rewrite a ``YYYY-MM`` text column as month indexes, failing on invalid text."""
    return df.withColumn(col, m.period_index(col))


def normalize_duration(df: DataFrame, col: str = "remaining_lease") -> DataFrame:
    """Rewrite an ``N years [M months]`` text column as months, failing on invalid text."""
    return df.withColumn(col, m.duration_months(col))


def normalize_year(df: DataFrame, col: str = "lease_commence_date") -> DataFrame:
    """Rescale a calendar-year column onto the month axis (``12 * year``)."""
    return df.withColumn(col, m.year_index(col))


def implied_start(
    df: DataFrame,
    period: str = "month",
    remaining: str = "remaining_lease",
    term: int = LEASE_TERM_MONTHS,
    out: str = "implied_start",
) -> DataFrame:
    """Add the lease start each sale implies: ``period + remaining - term``."""
    return df.withColumn(out, m.implied_start(period, remaining, term))


def require_valid_text(df: DataFrame, period: str = "month", duration: str | None = "remaining_lease") -> None:
    """Fail with ``ValueError`` naming the first invalid period or duration text found.

    One scan of the two text columns.  Jobs call it up front so that bad text
    anywhere in the input fails the job even when later steps would prune the
    offending row (for instance one with no building key).
    """
    bad = ~m.period_is_valid(period)
    cols = [period]
    if duration is not None:
        bad = bad | ~m.duration_is_valid(duration)
        cols.append(duration)
    found = df.where(bad).select(*cols).limit(1).collect()
    if found:
        row = found[0]
        if not _valid_period_text(row[period]):
            raise ValueError(f"invalid {period} value: {row[period]!r}")
        raise ValueError(f"invalid {duration} value: {row[duration]!r}")


def _valid_period_text(text) -> bool:
    return text is not None and re.match(m.PERIOD_PATTERN, text) is not None


def normalize_current(df: DataFrame) -> DataFrame:
    """The current extract on the month axis: month, remaining lease and commencement year.

    Returns the eleven source columns in stored order.
    """
    out = normalize_year(normalize_duration(normalize_period(df, "month"), "remaining_lease"))
    return out.select(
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


def observations(
    df: DataFrame, keys: Sequence[str], term: int = LEASE_TERM_MONTHS
) -> DataFrame:
    """One lease-start observation per raw current sale: keys, month, remaining lease, implied start."""
    out = df.select(
        *keys,
        m.period_index("month").alias("month"),
        m.duration_months("remaining_lease").alias("remaining_lease"),
    )
    return out.withColumn("implied_start", m.implied_start("month", "remaining_lease", term))
