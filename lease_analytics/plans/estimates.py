"""Lease-start estimation: from the raw current extract to one estimate per building.

Every sale of the current extract implies a lease start, ``month +
remaining_lease - term``.  The three methods reduce a building's implied
starts to one month index:

* ``weighted_avg``: the mean, rounded half to even;
* ``mode``: the most frequent value, the smallest on a tie;
* ``longest_median``: the median of the longest run of consecutive distinct
  values, the earliest run on a tie, rounded half to even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.operators import consensus
from lease_analytics.operators.normalize import observations, require_valid_text
from lease_analytics.plans.sql_common import CURRENT_CTES
from lease_analytics.schemas import KEYS, LEASE_TERM_MONTHS, METHODS
from lease_analytics.sources.extracts import read_current

ESTIMATE_COLUMN = "lease_start_mth"

_ESTIMATORS = {
    "weighted_avg": consensus.estimate_weighted_avg,
    "mode": consensus.estimate_mode,
    "longest_median": consensus.estimate_longest_median,
}


def check_method(method: str) -> None:
    """Reject an unknown estimation method before anything is planned."""
    if method not in _ESTIMATORS:
        raise ValueError(f"unknown method {method!r}; expected one of {list(METHODS)}")


def estimate_from_observations(
    obs: DataFrame, method: str = "weighted_avg", keys: Sequence[str] = KEYS, value: str = "implied_start"
) -> DataFrame:
    """One estimate per group from an observation table with an ``implied_start`` column."""
    check_method(method)
    return _ESTIMATORS[method](obs, list(keys), value, ESTIMATE_COLUMN)


def estimate_lease_starts(
    current: DataFrame,
    method: str = "weighted_avg",
    keys: Sequence[str] = KEYS,
    term: int = LEASE_TERM_MONTHS,
    validate: bool = True,
) -> DataFrame:
    """From the raw current extract to ``(street_name, block, lease_start_mth)``, one row per building.

    Rows with a null key part belong to no building.  Invalid month or
    remaining-lease text anywhere in the extract fails the job.
    """
    check_method(method)
    if validate:
        require_valid_text(current)
    return estimate_from_observations(observations(current, keys, term), method, keys)


def estimate_all_methods(
    current: DataFrame, keys: Sequence[str] = KEYS, term: int = LEASE_TERM_MONTHS, validate: bool = True
) -> DataFrame:
    """Every method's estimates stacked, tagged by ``method``: ``(keys, method, lease_start_mth)``."""
    if validate:
        require_valid_text(current)
    obs = observations(current, keys, term)
    frames = [
        estimate_from_observations(obs, method, keys).withColumn("method", F.lit(method)) for method in METHODS
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*keys, "method", ESTIMATE_COLUMN)


def _estimates_for(spark: SparkSession, folder: str, method: str) -> DataFrame:
    return estimate_lease_starts(read_current(spark, folder), method).select(
        "street_name", "block", ESTIMATE_COLUMN
    )


def estimate_lease_starts_weighted_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Per building, the mean implied lease start of its current sales, rounded half to even."""
    return _estimates_for(spark, folder, "weighted_avg")


def estimate_lease_starts_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Per building, the most frequent implied lease start, the smallest on a tie."""
    return _estimates_for(spark, folder, "mode")


def estimate_lease_starts_longest_median(spark: SparkSession, folder: str) -> DataFrame:
    """Per building, the median of the longest run of consecutive implied lease starts."""
    return _estimates_for(spark, folder, "longest_median")


# Reference SQL (DuckDB) for the three estimate queries.
WEIGHTED_AVG_ESTIMATES_SQL = f"WITH {CURRENT_CTES} SELECT street_name, block, lease_start_mth FROM est_weighted_avg"
MODE_ESTIMATES_SQL = f"WITH {CURRENT_CTES} SELECT street_name, block, lease_start_mth FROM est_mode"
LONGEST_MEDIAN_ESTIMATES_SQL = f"WITH {CURRENT_CTES} SELECT street_name, block, lease_start_mth FROM est_longest_median"
