"""Profiling and diagnostic reports over the extracts.

They expose the steps behind the estimates (implied starts, their
frequencies, runs and ties), check extract text and periods, and summarise
buildings.  Every report is an aggregation or a join over whole tables.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lease_analytics.functions import months as m
from lease_analytics.operators import consensus
from lease_analytics.operators.medians import exact_medians
from lease_analytics.operators.normalize import normalize_current, observations, require_valid_text
from lease_analytics.plans.estimates import ESTIMATE_COLUMN, estimate_lease_starts
from lease_analytics.plans.history import REMAINING_LEASE_AT_SALE_SQL, remaining_lease_at_sale
from lease_analytics.plans.sql_common import CURRENT_CTES, MONTH_INDEX, SOURCE_COLUMNS_SQL
from lease_analytics.schemas import KEYS, SOURCE_COLUMNS
from lease_analytics.sources.extracts import read_catalog, read_current, scan_snapshot
from lease_analytics.sources.tables import written_once

_KEYS = list(KEYS)


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    current = read_current(spark, folder)
    require_valid_text(current)
    return observations(current, _KEYS)


def normalize_current_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The current extract with month, remaining lease and commencement on the month axis.

    Invalid month or remaining-lease text fails the job with a message naming the value.
    """
    return normalize_current(read_current(spark, folder))


def implied_starts(spark: SparkSession, folder: str) -> DataFrame:
    """One lease-start observation per current sale."""
    return _observations(spark, folder).select("street_name", "block", "month", "remaining_lease", "implied_start")


def implied_start_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How often each implied lease start occurs within each building."""
    return consensus.value_frequencies(_observations(spark, folder), _KEYS, "implied_start", "n")


def distinct_implied_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Each building's distinct implied lease starts, ascending, with their count and the sale count."""
    return consensus.distinct_value_lists(_observations(spark, folder), _KEYS, "implied_start", "starts").select(
        "street_name", "block", "starts", "n_distinct", "n_rows"
    )


def modal_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every implied lease start tied for its building's top frequency, with the number tied."""
    freq = consensus.value_frequencies(_observations(spark, folder), _KEYS, "implied_start", "n")
    return consensus.keep_group_max(freq, _KEYS, "n", "n_tied").select(
        "street_name", "block", "implied_start", "n", "n_tied"
    )


def consecutive_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each building's distinct implied starts split into maximal runs of consecutive months."""
    return consensus.consecutive_runs(_observations(spark, folder), _KEYS, "implied_start").select(
        "street_name", "block", "lo", "hi", "length"
    )


def longest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each building's longest run of consecutive implied starts (earliest on a tie) and its median."""
    runs = consensus.consecutive_runs(_observations(spark, folder), _KEYS, "implied_start")
    return consensus.longest_run(runs, _KEYS).select(
        "street_name", "block", "lo", "hi", "length", "n_runs", "median"
    )


def estimate_method_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per building, the three estimates side by side and their spread (largest minus smallest)."""
    prof = consensus.value_profile(_observations(spark, folder), _KEYS, "implied_start")
    return prof.select(
        "street_name",
        "block",
        "n_rows",
        "weighted_avg",
        "longest_median",
        "mode",
        (
            F.greatest("weighted_avg", "longest_median", "mode") - F.least("weighted_avg", "longest_median", "mode")
        ).cast("int").alias("spread"),
        F.col("n_distinct").alias("n_distinct_starts"),
    )


def estimate_ties_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per building, where rounding or a tie rule decides an estimate.

    ``half_mean``: the mean ends in exactly one half, so rounding half to even
    decides it; ``mean_rounded_up``: that rounding went up; ``n_modes``:
    implied starts tied for the top frequency; ``n_longest``: runs tied for
    the longest.
    """
    prof = consensus.value_profile(_observations(spark, folder), _KEYS, "implied_start")
    half = (F.pmod(F.col("value_sum"), F.col("n_rows")) * 2) == F.col("n_rows")
    return prof.select(
        "street_name",
        "block",
        half.alias("half_mean"),
        (half & (F.col("weighted_avg").cast("long") * F.col("n_rows") > F.col("value_sum"))).alias("mean_rounded_up"),
        "n_modes",
        "n_longest",
    )


def published_vs_estimated_start(spark: SparkSession, folder: str) -> DataFrame:
    """Each building's published lease commencement beside its estimated lease start.

    ``published`` is the earliest commencement year that the building's sales
    publish, on the month axis (``12 * year``); ``n_published_years`` counts
    the distinct years; ``gap = estimate - published``.
    """
    current = read_current(spark, folder)
    require_valid_text(current)
    years = current.select(*_KEYS, m.year_index("lease_commence_date").alias("_year")).distinct()
    published = years.groupBy(*_KEYS).agg(
        F.min("_year").alias("published"), F.count("_year").cast("int").alias("n_published_years")
    )
    est = estimate_lease_starts(current, "weighted_avg", validate=False).withColumnRenamed(ESTIMATE_COLUMN, "estimate")
    both = est.join(published, _KEYS, "left")
    return both.select(
        "street_name",
        "block",
        "published",
        F.coalesce(F.col("n_published_years"), F.lit(0)).cast("int").alias("n_published_years"),
        "estimate",
        (F.col("estimate") - F.col("published")).cast("int").alias("gap"),
    )


def latest_sale_per_building(spark: SparkSession, folder: str) -> DataFrame:
    """Each building's most recent current sale, normalised, with its mean estimate.

    Ties on the month go to the highest price (a missing price ranks lowest),
    then to the smallest remaining columns in stored order, nulls first.
    Every task passes on one row per building at most, so a building with
    very many sales costs no more than others.
    """
    current = read_current(spark, folder)
    require_valid_text(current)
    rows = normalize_current(current).where(F.col("street_name").isNotNull() & F.col("block").isNotNull())
    rest = [F.col(c).asc_nulls_first() for c in SOURCE_COLUMNS if c not in ("month", "resale_price")]
    newest = consensus.first_per_group(rows, _KEYS, [F.desc("month"), F.desc_nulls_last("resale_price"), *rest])
    est = estimate_lease_starts(current, "weighted_avg", validate=False)
    return newest.join(est, _KEYS, "left").select(*SOURCE_COLUMNS, ESTIMATE_COLUMN)


def duplicate_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of current-extract rows identical in all eleven raw columns, with their size."""
    current = read_current(spark, folder)
    cols = list(SOURCE_COLUMNS)
    return (
        consensus.group_equal_rows(current, cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*cols, "copies")
    )


# The text checks of the current extract, in report order.
TEXT_CHECKS = (
    "bad_month",
    "bad_remaining_lease",
    "null_key",
    "untrimmed_key",
    "not_upper_street",
    "null_flat_model",
    "repeated_row",
)


_OUTER_SPACE = r"^\s|\s$"


def text_check_flags(df: DataFrame) -> list[F.Column]:
    """Per-row flags of the six row-level text checks, in ``TEXT_CHECKS`` order."""
    street, block = F.col("street_name"), F.col("block")
    untrimmed = F.coalesce(street.rlike(_OUTER_SPACE), F.lit(False)) | F.coalesce(block.rlike(_OUTER_SPACE), F.lit(False))
    return [
        (~m.period_is_valid("month")).alias("bad_month"),
        (~m.duration_is_valid("remaining_lease")).alias("bad_remaining_lease"),
        (street.isNull() | block.isNull()).alias("null_key"),
        untrimmed.alias("untrimmed_key"),
        F.coalesce(street != F.upper(street), F.lit(False)).alias("not_upper_street"),
        F.col("flat_model").isNull().alias("null_flat_model"),
    ]


def checks_as_rows(wide: DataFrame) -> DataFrame:
    """Turn one row of per-check counts into one row per check."""
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n_rows")) for c in TEXT_CHECKS])
        ).alias("c")
    ).select("c.check", "c.n_rows")


def validate_extract(current: DataFrame) -> DataFrame:
    """Counts of current-extract rows failing each text check; bad text is counted, never fatal."""
    flags = text_check_flags(current)
    counts = current.select(*flags).agg(
        *[F.sum(F.col(c).cast("long")).alias(c) for c in TEXT_CHECKS[:-1]],
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct = consensus.group_equal_rows(current.select(*SOURCE_COLUMNS), SOURCE_COLUMNS).agg(F.lit(1)).agg(F.count(F.lit(1)).alias("_distinct"))
    wide = counts.crossJoin(distinct).withColumn("repeated_row", F.col("_rows") - F.col("_distinct"))
    wide = wide.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in TEXT_CHECKS])
    return checks_as_rows(wide)


def validate_current_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The seven text checks of the current extract, one row each with its failing-row count."""
    return validate_extract(read_current(spark, folder))


def extract_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Size, column count and month span of every catalogued extract.

    Each extract is read with its declared schema; a missing extract fails.
    The per-extract aggregates are single rows, stacked.
    """
    entries = read_catalog(spark, folder)
    parts = []
    for e in entries:
        raw = scan_snapshot(spark, e.path)
        bound = scan_snapshot(spark, e.path, e.schema)
        parts.append(
            bound.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.min(m.period_index("month")).alias("min_month"),
                F.max(m.period_index("month")).alias("max_month"),
            ).select(
                F.lit(e.vintage).cast("int").alias("vintage"),
                F.lit(e.table_name).alias("table_name"),
                F.lit(e.role).alias("role"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.lit(len(raw.columns)).cast("int").alias("n_columns"),
                F.lit("remaining_lease" in raw.columns).alias("has_remaining_lease"),
                F.col("min_month").cast("int").alias("min_month"),
                F.col("max_month").cast("int").alias("max_month"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


# Catalog period labels: "YYYY-MM to YYYY-MM" or "YYYY-MM onwards".
_RANGE_LABEL = r"^\s*(\d{4})-(\d{1,2})\s+to\s+(\d{4})-(\d{1,2})\s*$"
_OPEN_LABEL = r"^\s*(\d{4})-(\d{1,2})\s+onwards\s*$"


def period_bounds(label: str) -> tuple[int, int | None]:
    """First and last month index of a catalog period label; the last is None when open-ended."""
    r = re.match(_RANGE_LABEL, label or "")
    if r:
        return int(r.group(1)) * 12 + int(r.group(2)), int(r.group(3)) * 12 + int(r.group(4))
    o = re.match(_OPEN_LABEL, label or "")
    if o:
        return int(o.group(1)) * 12 + int(o.group(2)), None
    raise ValueError(f"unrecognised period label {label!r}")


def vintage_period_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract, its rows and how many fall before or after its catalogued period."""
    entries = read_catalog(spark, folder)
    parts = []
    for e in entries:
        first, last = period_bounds(e.period_label)
        df = scan_snapshot(spark, e.path, e.schema).select(m.period_index("month").alias("mi"))
        after = F.lit(0) if last is None else F.sum(F.when(F.col("mi") > F.lit(last), 1).otherwise(0))
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.sum(F.when(F.col("mi") < F.lit(first), 1).otherwise(0)).alias("n_before"),
                after.alias("n_after"),
                F.min("mi").alias("first_month"),
                F.max("mi").alias("last_month"),
            ).select(
                F.lit(e.vintage).cast("int").alias("vintage"),
                F.lit(e.table_name).alias("table_name"),
                F.col("n_rows").cast("long").alias("n_rows"),
                F.coalesce(F.col("n_before"), F.lit(0)).cast("long").alias("n_before"),
                F.coalesce(F.col("n_after"), F.lit(0)).cast("long").alias("n_after"),
                F.col("first_month").cast("int").alias("first_month"),
                F.col("last_month").cast("int").alias("last_month"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def approx_buildings_per_town(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buildings per town over all extracts, with row counts.

    Sales are first counted per town and building, which leaves so few rows
    that the count can be exact and needs no sketch.
    """
    entries = read_catalog(spark, folder)
    frames = [scan_snapshot(spark, e.path, e.schema).select("town", *_KEYS) for e in entries]
    per = reduce(DataFrame.unionByName, frames).groupBy("town", *_KEYS).agg(F.count(F.lit(1)).alias("n"))
    named = F.col("street_name").isNotNull() & F.col("block").isNotNull()
    return per.groupBy("town").agg(F.count(F.when(named, 1)).alias("approx_buildings"), F.sum("n").alias("n_rows"))


def price_per_sqm_by_town_month(spark: SparkSession, folder: str) -> DataFrame:
    """Median and mean price per square metre by town and sale month over all extracts.

    Sales without a price or a positive floor area are left out; a null town
    is a group of its own.
    """
    entries = read_catalog(spark, folder)
    columns = ["town", "month", "resale_price", "floor_area_sqm"]
    sales = reduce(DataFrame.unionByName, [scan_snapshot(spark, e.path, e.schema).select(*columns) for e in entries])
    priced = sales.select(
        "town",
        m.period_index("month").alias("month"),
        F.when(F.col("floor_area_sqm") > 0, F.col("resale_price") / F.col("floor_area_sqm")).alias("price"),
    )
    # Filtered after grouping, so that a bad month fails even on a sale without a price.
    means = priced.groupBy("town", "month").agg(F.count("price").alias("n_sales"), F.avg("price").alias("mean_price_per_sqm"))
    medians = exact_medians(priced, ["town", "month"], "price", out="median_price_per_sqm").alias("m")
    alike = [F.col(f"s.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("town", "month")]
    return (
        means.filter("n_sales > 0")
        .alias("s")
        .join(medians, alike)
        .select("s.town", "s.month", "n_sales", "median_price_per_sqm", "mean_price_per_sqm")
    )


def lease_decay(sales: DataFrame) -> DataFrame:
    """Price level by whole years of lease left at the sale.

    A sale's relative price compares it with the median of its town, flat
    type and calendar year, so that where and when old flats are sold doesn't
    bend the curve.  ``sales`` is the history with ``est_remaining``; sales
    without it, a price or a floor area are left out.

    The few columns that count are written once, since every median passes
    over them more than once.  No task holds the prices of a whole group.
    """
    priced = sales.filter("est_remaining is not null and resale_price > 0 and floor_area_sqm > 0").select(
        "town",
        "flat_type",
        F.floor((F.col("month") - 1) / 12).alias("year"),
        F.floor(F.col("est_remaining") / 12).cast("int").alias("remaining_years"),
        (F.col("resale_price") / F.col("floor_area_sqm")).alias("price"),
    )
    priced = written_once(priced, "priced-sales")
    usual = exact_medians(priced, ["town", "flat_type", "year"], "price", out="usual").alias("u")
    alike = [F.col(f"p.{c}").eqNullSafe(F.col(f"u.{c}")) for c in ("town", "flat_type", "year")]
    compared = priced.alias("p").join(usual, alike).select("remaining_years", (F.col("price") / F.col("usual")).alias("relative"))
    prices = exact_medians(priced, ["remaining_years"], "price", out="median_price_per_sqm", count="n_sales")
    relative = exact_medians(written_once(compared, "relative-prices"), ["remaining_years"], "relative", out="median_relative_price")
    return prices.join(relative, "remaining_years").select("remaining_years", "n_sales", "median_price_per_sqm", "median_relative_price")



def lease_decay_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How resale prices fall as leases run down, over the full history."""
    return lease_decay(remaining_lease_at_sale(spark, folder))


def estimate_stability(current: DataFrame) -> DataFrame:
    """Per sale month, how many buildings' mean estimates appear or move once that month is added.

    Sales are summed per (building, month) first; running totals over each
    building's months then give its estimate after every month, and the
    previous month's estimate comes from the same window.  The window spans
    a building's months, never its individual sales.
    """
    obs = observations(current, _KEYS)
    keyed = obs.where(F.col("street_name").isNotNull() & F.col("block").isNotNull())
    per = keyed.groupBy(*_KEYS, "month").agg(
        F.sum(F.col("implied_start").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(*_KEYS).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.withColumn("_cs", F.sum("_s").over(w)).withColumn("_cc", F.sum("_c").over(w))
    est = cum.withColumn("_after", m.round_half_even_ratio("_cs", "_cc"))
    est = est.withColumn("_before", F.lag("_after").over(Window.partitionBy(*_KEYS).orderBy("month")))
    moves = est.groupBy("month").agg(
        F.sum(F.when(F.col("_before").isNull(), 1).otherwise(0)).alias("n_new"),
        F.sum(F.when(F.col("_before").isNotNull() & (F.col("_before") != F.col("_after")), 1).otherwise(0)).alias(
            "n_moved"
        ),
    )
    sales = obs.groupBy("month").agg(F.count(F.lit(1)).alias("n_sales"))
    # One row per month: every building counts from its first month on.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    out = sales.join(moves, "month", "left").withColumn("n_buildings", F.sum("n_new").over(so_far))
    return out.select(
        F.col("month").cast("int").alias("month"),
        F.col("n_sales").cast("long").alias("n_sales"),
        F.coalesce("n_buildings", F.lit(0)).cast("long").alias("n_buildings"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
        F.coalesce("n_moved", F.lit(0)).cast("long").alias("n_moved"),
    )


def estimate_stability_over_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """For each sale month, buildings with an estimate by then, new ones and ones whose estimate moved."""
    current = read_current(spark, folder)
    require_valid_text(current)
    return estimate_stability(current)


# Reference SQL (DuckDB) for the reports.
_ALL_SALES = " UNION ALL ".join(
    f"SELECT month, town, street_name, block, resale_price, floor_area_sqm FROM {t}"
    for t in ("resale_1990s", "resale_2000s", "resale_2012", "resale_2015", "resale_current")
)

NORMALIZED_CURRENT_SQL = f"WITH {CURRENT_CTES} SELECT {SOURCE_COLUMNS_SQL} FROM cur"

IMPLIED_STARTS_SQL = f"""WITH {CURRENT_CTES}
SELECT street_name, block, month, remaining_lease, s AS implied_start FROM obs_all"""

IMPLIED_START_FREQUENCIES_SQL = f"""WITH {CURRENT_CTES}
SELECT street_name, block, s AS implied_start, n FROM freq"""

DISTINCT_IMPLIED_STARTS_SQL = f"""WITH {CURRENT_CTES}
SELECT street_name, block, list_sort(list(s)) AS starts, CAST(count(*) AS INTEGER) AS n_distinct,
       CAST(sum(n) AS BIGINT) AS n_rows
FROM freq GROUP BY street_name, block"""

MODAL_CANDIDATES_SQL = f"""WITH {CURRENT_CTES}
SELECT street_name, block, s AS implied_start, n, CAST(count(*) OVER (PARTITION BY street_name, block) AS INTEGER) AS n_tied
FROM (SELECT *, max(n) OVER (PARTITION BY street_name, block) AS top FROM freq) WHERE n = top"""

CONSECUTIVE_RUNS_SQL = f"WITH {CURRENT_CTES} SELECT street_name, block, lo, hi, length FROM runs"

LONGEST_RUNS_SQL = f"""WITH {CURRENT_CTES}
SELECT street_name, block, lo, hi, length, CAST(n_runs AS INTEGER) AS n_runs,
       CAST(round_even((lo + hi) / 2.0, 0) AS INTEGER) AS median
FROM best_run WHERE rn = 1"""

METHOD_DISAGREEMENT_SQL = f"""WITH {CURRENT_CTES}
SELECT w.street_name, w.block, (SELECT sum(n) FROM freq f WHERE f.street_name = w.street_name AND f.block = w.block)
         AS n_rows,
       w.lease_start_mth AS weighted_avg, l.lease_start_mth AS longest_median, m.lease_start_mth AS mode,
       CAST(greatest(w.lease_start_mth, l.lease_start_mth, m.lease_start_mth)
            - least(w.lease_start_mth, l.lease_start_mth, m.lease_start_mth) AS INTEGER) AS spread,
       CAST((SELECT count(*) FROM freq f WHERE f.street_name = w.street_name AND f.block = w.block) AS INTEGER)
         AS n_distinct_starts
FROM est_weighted_avg w
JOIN est_longest_median l ON w.street_name = l.street_name AND w.block = l.block
JOIN est_mode m ON w.street_name = m.street_name AND w.block = m.block"""

PUBLISHED_VS_ESTIMATED_SQL = f"""WITH {CURRENT_CTES},
pub AS (
  SELECT street_name, block, min(lease_commence_date) AS p, count(DISTINCT lease_commence_date) AS years
  FROM cur GROUP BY street_name, block
)
SELECT e.street_name, e.block, CAST(p.p AS INTEGER) AS published,
       CAST(coalesce(p.years, 0) AS INTEGER) AS n_published_years, e.lease_start_mth AS estimate,
       CAST(e.lease_start_mth - p.p AS INTEGER) AS gap
FROM est_weighted_avg e LEFT JOIN pub p ON e.street_name = p.street_name AND e.block = p.block"""

LATEST_SALE_SQL = f"""WITH {CURRENT_CTES}
SELECT {SOURCE_COLUMNS_SQL}, lease_start_mth FROM (
  SELECT c.*, e.lease_start_mth,
         row_number() OVER (PARTITION BY c.street_name, c.block ORDER BY c.month DESC, c.resale_price DESC NULLS LAST,
           c.town ASC NULLS FIRST, c.flat_type ASC NULLS FIRST, c.storey_range ASC NULLS FIRST,
           c.floor_area_sqm ASC NULLS FIRST, c.flat_model ASC NULLS FIRST, c.lease_commence_date ASC NULLS FIRST,
           c.remaining_lease ASC NULLS FIRST) AS rn
  FROM cur c LEFT JOIN est_weighted_avg e ON c.street_name = e.street_name AND c.block = e.block
  WHERE c.street_name IS NOT NULL AND c.block IS NOT NULL
) WHERE rn = 1"""

DUPLICATE_SALES_SQL = f"""SELECT {SOURCE_COLUMNS_SQL}, count(*) AS copies FROM resale_current
GROUP BY ALL HAVING count(*) >= 2"""

VALIDATE_CURRENT_SQL = r"""WITH flags AS (
  SELECT
    NOT coalesce(regexp_matches(month, '^\s*(\d+)\s*-\s*(\d+)\s*(?:-.*)?$'), false) AS bad_month,
    NOT coalesce(regexp_matches(remaining_lease, '^\s*(\d+)\s+years(?:\s+(\d+)\s+months?)?\s*$'), false)
      AS bad_remaining_lease,
    (street_name IS NULL OR block IS NULL) AS null_key,
    (coalesce(regexp_matches(street_name, '^\s|\s$'), false) OR coalesce(regexp_matches(block, '^\s|\s$'), false))
      AS untrimmed_key,
    coalesce(street_name <> upper(street_name), false) AS not_upper_street,
    flat_model IS NULL AS null_flat_model
  FROM resale_current
),
counts AS (
  SELECT sum(bad_month::INT) AS bad_month, sum(bad_remaining_lease::INT) AS bad_remaining_lease,
         sum(null_key::INT) AS null_key, sum(untrimmed_key::INT) AS untrimmed_key,
         sum(not_upper_street::INT) AS not_upper_street, sum(null_flat_model::INT) AS null_flat_model
  FROM flags
),
rep AS (
  SELECT (SELECT count(*) FROM resale_current)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM resale_current)) AS repeated_row
)
SELECT 'bad_month' AS "check", CAST(coalesce(bad_month, 0) AS BIGINT) AS n_rows FROM counts
UNION ALL SELECT 'bad_remaining_lease', CAST(coalesce(bad_remaining_lease, 0) AS BIGINT) FROM counts
UNION ALL SELECT 'null_key', CAST(coalesce(null_key, 0) AS BIGINT) FROM counts
UNION ALL SELECT 'untrimmed_key', CAST(coalesce(untrimmed_key, 0) AS BIGINT) FROM counts
UNION ALL SELECT 'not_upper_street', CAST(coalesce(not_upper_street, 0) AS BIGINT) FROM counts
UNION ALL SELECT 'null_flat_model', CAST(coalesce(null_flat_model, 0) AS BIGINT) FROM counts
UNION ALL SELECT 'repeated_row', CAST(repeated_row AS BIGINT) FROM rep"""


def _extract_span(table: str, n_columns: int, has_remaining: bool) -> str:
    month = MONTH_INDEX.format(c="month")
    return (
        f"SELECT v.vintage, v.table_name, v.role, count(*) AS n_rows, {n_columns} AS n_columns, "
        f"{str(has_remaining).upper()} AS has_remaining_lease, CAST(min({month}) AS INTEGER) AS min_month, "
        f"CAST(max({month}) AS INTEGER) AS max_month FROM {table}, "
        f"(SELECT * FROM extract_catalog WHERE table_name = '{table}') v GROUP BY v.vintage, v.table_name, v.role"
    )


# The extracts' column counts are those of their published layouts.
EXTRACT_INVENTORY_SQL = " UNION ALL ".join(
    [
        _extract_span("resale_1990s", 10, False),
        _extract_span("resale_2000s", 10, False),
        _extract_span("resale_2012", 10, False),
        _extract_span("resale_2015", 11, True),
        _extract_span("resale_current", 11, True),
    ]
)

ESTIMATE_STABILITY_SQL = f"""WITH {CURRENT_CTES},
per AS (
  SELECT street_name, block, month, sum(month + remaining_lease - 1188) AS s, count(*) AS c
  FROM obs_all WHERE street_name IS NOT NULL AND block IS NOT NULL GROUP BY street_name, block, month
),
cum AS (
  SELECT *, round_even((sum(s) OVER w)::DOUBLE / (sum(c) OVER w), 0) AS after_est
  FROM per WINDOW w AS (PARTITION BY street_name, block ORDER BY month ROWS UNBOUNDED PRECEDING)
),
moves AS (
  SELECT *, lag(after_est) OVER (PARTITION BY street_name, block ORDER BY month) AS before_est FROM cum
),
by_month AS (
  SELECT month, sum(CASE WHEN before_est IS NULL THEN 1 ELSE 0 END) AS n_new,
         sum(CASE WHEN before_est IS NOT NULL AND before_est <> after_est THEN 1 ELSE 0 END) AS n_moved
  FROM moves GROUP BY month
)
SELECT s.month, s.n_sales,
       (SELECT count(*) FROM (SELECT DISTINCT street_name, block FROM per WHERE month <= s.month)) AS n_buildings,
       CAST(coalesce(b.n_new, 0) AS BIGINT) AS n_new, CAST(coalesce(b.n_moved, 0) AS BIGINT) AS n_moved
FROM (SELECT month, count(*) AS n_sales FROM obs_all GROUP BY month) s LEFT JOIN by_month b ON s.month = b.month"""


BUILDINGS_PER_TOWN_SQL = f"""WITH sales AS ({_ALL_SALES})
SELECT town, count(DISTINCT CASE WHEN street_name IS NOT NULL AND block IS NOT NULL THEN (street_name, block) END)
         AS approx_buildings, count(*) AS n_rows
FROM sales GROUP BY town"""

PRICE_PER_SQM_SQL = f"""WITH sales AS ({_ALL_SALES})
SELECT town, CAST({MONTH_INDEX.format(c="month")} AS INTEGER) AS month, count(*) AS n_sales,
       median(resale_price / floor_area_sqm) AS median_price_per_sqm,
       avg(resale_price / floor_area_sqm) AS mean_price_per_sqm
FROM sales WHERE resale_price IS NOT NULL AND floor_area_sqm > 0 GROUP BY ALL"""

LEASE_DECAY_SQL = f"""WITH remaining AS ({REMAINING_LEASE_AT_SALE_SQL}),
priced AS (
  SELECT town, flat_type, (month - 1) // 12 AS year, CAST(floor(est_remaining / 12.0) AS INTEGER) AS remaining_years,
         resale_price / floor_area_sqm AS price
  FROM remaining WHERE est_remaining IS NOT NULL AND resale_price > 0 AND floor_area_sqm > 0
),
compared AS (SELECT *, price / median(price) OVER (PARTITION BY town, flat_type, year) AS relative FROM priced)
SELECT remaining_years, count(*) AS n_sales, median(price) AS median_price_per_sqm,
       median(relative) AS median_relative_price
FROM compared GROUP BY remaining_years"""
