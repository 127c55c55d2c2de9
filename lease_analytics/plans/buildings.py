"""One register of all buildings, and lease starts of those that only old extracts name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.functions import months as m
from lease_analytics.operators import consensus
from lease_analytics.plans.history import BUILDINGS_WITHOUT_ESTIMATE_SQL, buildings_without_estimate
from lease_analytics.plans.sql_common import DURATION_MONTHS, MONTH_INDEX
from lease_analytics.schemas import KEYS, LEASE_TERM_MONTHS
from lease_analytics.sources.extracts import read_catalog, scan_vintages
from lease_analytics.sources.tables import new_table_path

_KEYS = list(KEYS)


def normal_form(column: str) -> Column:
    """A name in upper case, with single spaces inside and none around it."""
    return F.upper(F.trim(F.regexp_replace(column, r"(?U)\s+", " ")))


def spellings(sales: DataFrame) -> DataFrame:
    """Every spelling of a building and town with the building it means, and sums over its sales.

    ``sales`` has the keys, ``town``, ``month`` and ``implied_start``.  Rows
    without a key are dropped after the sums, so that their text is checked too.
    """
    named = F.col("street_name").isNotNull() & F.col("block").isNotNull()
    summed = sales.groupBy(*_KEYS, "town").agg(
        F.count(F.when(named, 1)).alias("n_sales"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.sum("implied_start").alias("start_sum"),
        F.count("implied_start").alias("n_starts"),
    )
    kept = summed.where("n_sales > 0").withColumnsRenamed({k: f"given_{k}" for k in _KEYS})
    return kept.withColumns({k: normal_form(f"given_{k}") for k in _KEYS})


def register(spelled: DataFrame) -> DataFrame:
    """One row per building from its ``spellings``: usual town, sales, months and estimated lease start."""
    towns = spelled.groupBy(*_KEYS, "town").agg(
        F.sum("n_sales").alias("n"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum("start_sum").alias("start_sum"),
        F.sum("n_starts").alias("n_starts"),
    )
    # The smallest of (-count, town) is the most frequent town, the first in order on a tie.
    usual = F.min(F.when(F.col("town").isNotNull(), F.struct((-F.col("n")).alias("n"), F.col("town").alias("town"))))
    buildings = towns.groupBy(*_KEYS).agg(
        usual["town"].alias("town"),
        F.sum("n").alias("n_sales"),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        F.sum("start_sum").alias("start_sum"),
        F.sum("n_starts").alias("n_starts"),
    )
    given = spelled.select(*_KEYS, *[f"given_{k}" for k in _KEYS]).distinct().groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("n_spellings"))
    start = F.when(F.col("n_starts") > 0, m.round_half_even_ratio(F.col("start_sum"), F.nullif(F.col("n_starts"), F.lit(0))))
    return buildings.join(given, _KEYS).select(
        *_KEYS, "n_spellings", "town", "n_sales", "first_month", "last_month", start.cast("int").alias("lease_start_mth")
    )


def building_register(spark: SparkSession, folder: str) -> DataFrame:
    """All buildings of the five extracts, with different spellings merged.

    The table of spellings is written to the shared folder and read back, so
    that joins on buildings never keep a row without a key from being checked.
    """
    entries = read_catalog(spark, folder)
    parts = []
    for entry, extract in zip(entries, scan_vintages(spark, entries)):
        month = m.period_index("month")
        start = m.implied_start(month, m.duration_months("remaining_lease")) if entry.role == "current" else F.lit(None)
        parts.append(extract.select(*_KEYS, "town", month.alias("month"), start.cast("long").alias("implied_start")))
    path = new_table_path(spark, "building-spellings")
    spellings(reduce(DataFrame.unionByName, parts)).write.parquet(path)
    return register(spark.read.parquet(path))


def start_spans(extract: DataFrame, has_remaining_lease: bool) -> DataFrame:
    """The first of the twelve months in which each legacy sale allows its lease to have begun.

    A published year allows its own months; whole years of remaining lease
    allow the twelve months that round down to them.
    """
    first = [F.col("lease_commence_date") * 12 + 1]
    if has_remaining_lease:
        first.append(m.period_index("month") + F.col("remaining_lease") * 12 - LEASE_TERM_MONTHS)
    return extract.select(*_KEYS, F.explode(F.array(*first)).alias("first")).where("first is not null")


def legacy_starts(spans: DataFrame) -> DataFrame:
    """Per building, the longest run of months that most of its spans allow, and the run's midpoint."""
    counted = consensus.value_frequencies(spans, _KEYS, "first")
    months = counted.select(*_KEYS, "n", F.explode(F.sequence(F.col("first"), F.col("first") + 11)).alias("month"))
    allowed = months.groupBy(*_KEYS, "month").agg(F.sum("n").alias("n"))
    best = consensus.longest_run(consensus.consecutive_runs(consensus.keep_group_max(allowed, _KEYS, "n"), _KEYS, "month"), _KEYS)
    evidence = counted.groupBy(*_KEYS).agg(F.sum("n").alias("n_evidence"))
    return evidence.join(best, _KEYS).select(
        *_KEYS, "n_evidence", F.col("lo").alias("earliest_start"), F.col("hi").alias("latest_start"), F.col("median").alias("lease_start_mth")
    )


def legacy_building_lease_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Lease starts of buildings without a current sale, from published years and whole-year remaining leases."""
    entries = [e for e in read_catalog(spark, folder) if e.role != "current"]
    spans = [start_spans(extract, e.has_remaining_lease) for e, extract in zip(entries, scan_vintages(spark, entries))]
    found = legacy_starts(reduce(DataFrame.unionByName, spans))
    left = buildings_without_estimate(spark, folder).select(*_KEYS)
    return left.join(found, _KEYS, "left").withColumn("n_evidence", F.coalesce("n_evidence", F.lit(0)))


# Reference SQL (DuckDB).
_LEGACY_TABLES = ("resale_1990s", "resale_2000s", "resale_2012", "resale_2015")
_MONTH = MONTH_INDEX.format(c="month")
_NORMAL = r"upper(trim(regexp_replace({c}, '[\s\p{{Z}}\x{{0B}}\x{{85}}]+', ' ', 'g')))"

BUILDING_REGISTER_SQL = f"""WITH sales AS (
  {" UNION ALL ".join(f"SELECT street_name, block, town, {_MONTH} AS month, NULL AS s FROM {t}" for t in _LEGACY_TABLES)}
  UNION ALL SELECT street_name, block, town, {_MONTH}, {_MONTH} + {DURATION_MONTHS.format(c="remaining_lease")} - 1188
  FROM resale_current
),
named AS (
  SELECT *, {_NORMAL.format(c="street_name")} AS street, {_NORMAL.format(c="block")} AS house
  FROM sales WHERE street_name IS NOT NULL AND block IS NOT NULL
),
towns AS (
  SELECT street, house, town, row_number() OVER (PARTITION BY street, house ORDER BY count(*) DESC, town) AS place
  FROM named WHERE town IS NOT NULL GROUP BY street, house, town
)
SELECT n.street AS street_name, n.house AS block, count(DISTINCT (n.street_name, n.block)) AS n_spellings,
       any_value(t.town) AS town, count(*) AS n_sales, CAST(min(month) AS INTEGER) AS first_month,
       CAST(max(month) AS INTEGER) AS last_month, CAST(round_even(sum(s)::DOUBLE / count(s), 0) AS INTEGER) AS lease_start_mth
FROM named n LEFT JOIN towns t ON t.street = n.street AND t.house = n.house AND t.place = 1
GROUP BY n.street, n.house"""

LEGACY_STARTS_SQL = f"""WITH spans AS (
  {" UNION ALL ".join(f"SELECT street_name, block, lease_commence_date * 12 + 1 AS f FROM {t}" for t in _LEGACY_TABLES)}
  UNION ALL SELECT street_name, block, {_MONTH} + 12 * remaining_lease - 1188 FROM resale_2015
),
allowed AS (
  SELECT street_name, block, f + k AS month, count(*) AS n FROM spans, range(12) r(k) WHERE f IS NOT NULL GROUP BY ALL
),
top AS (SELECT * FROM allowed QUALIFY n = max(n) OVER (PARTITION BY street_name, block)),
islands AS (SELECT *, month - row_number() OVER (PARTITION BY street_name, block ORDER BY month) AS g FROM top),
best AS (
  SELECT street_name, block, min(month) AS lo, max(month) AS hi FROM islands GROUP BY street_name, block, g
  QUALIFY row_number() OVER (PARTITION BY street_name, block ORDER BY count(*) DESC, min(month)) = 1
)
SELECT o.street_name, o.block,
       (SELECT count(f) FROM spans s WHERE s.street_name = o.street_name AND s.block = o.block) AS n_evidence,
       CAST(lo AS INTEGER) AS earliest_start, CAST(hi AS INTEGER) AS latest_start,
       CAST(round_even((lo + hi) / 2.0, 0) AS INTEGER) AS lease_start_mth
FROM ({BUILDINGS_WITHOUT_ESTIMATE_SQL}) o LEFT JOIN best b ON b.street_name = o.street_name AND b.block = o.block"""
