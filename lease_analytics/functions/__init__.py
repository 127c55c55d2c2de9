"""Scalar column expressions for the month axis."""

from lease_analytics.functions.months import (
    duration_is_valid,
    duration_months,
    duration_months_unchecked,
    implied_start,
    index_year,
    period_index,
    period_index_unchecked,
    period_is_valid,
    round_half_even_ratio,
    year_index,
)

__all__ = [
    "duration_is_valid",
    "duration_months",
    "duration_months_unchecked",
    "implied_start",
    "index_year",
    "period_index",
    "period_index_unchecked",
    "period_is_valid",
    "round_half_even_ratio",
    "year_index",
]
