"""The consolidated sales history: every extract on one month axis, enriched with lease starts.

Legacy extracts are stacked keeping the columns all of them share; the
current extract's remaining lease is parsed to months before it joins them,
so legacy rows carry a null remaining lease.  Each sale then receives its
building's lease-start estimate from the current extract.

The enrichment is a many-to-one left join of the sales onto the estimates, a
table with one row per building.  Each task keeps its share of the estimates
in a hash table and passes the sales by it, so the sales are never sorted and
a building that holds a large share of them needs no more memory than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.functions import months as m
from lease_analytics.operators.normalize import normalize_duration, require_valid_text
from lease_analytics.operators.unions import union_all_columns, union_common_columns
from lease_analytics.plans.estimates import ESTIMATE_COLUMN, estimate_all_methods, estimate_lease_starts
from lease_analytics.plans.sql_common import CURRENT_CTES, HISTORY_CTES, PAYLOAD_COLUMNS_SQL, SOURCE_COLUMNS_SQL
from lease_analytics.schemas import KEYS, LEASE_TERM_MONTHS, METHODS, PAYLOAD_COLUMNS, SOURCE_COLUMNS
from lease_analytics.sources.extracts import legacy_and_current


def attach_estimates(facts: DataFrame, estimates: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Left-join one estimate per key onto every fact row; unmatched rows get null.

    Keys match exactly, with no trimming or case folding.  A fact row with a
    null key part matches nothing.

    The key parts are compared as one value.  Estimates that were grouped by
    the parts are then dealt out anew for this join, which lets adaptive
    execution share the facts of a very frequent key among several tasks.
    """
    known = estimates.dropna(subset=list(keys)).withColumnsRenamed({k: f"_known_{k}" for k in keys})
    same = F.struct(*[facts[k] for k in keys]) == F.struct(*[known[f"_known_{k}"] for k in keys])
    return facts.join(known.hint("shuffle_hash"), same, "left").drop(*[f"_known_{k}" for k in keys])


def consolidate(legacy: Sequence[DataFrame], current: DataFrame) -> DataFrame:
    """Stack legacy and current extracts into the eleven source columns on the month axis."""
    stacked_legacy = union_common_columns(list(legacy))
    cur = normalize_duration(current, "remaining_lease")
    both = union_all_columns([stacked_legacy, cur])
    for c in SOURCE_COLUMNS:
        if c not in both.columns:
            both = both.withColumn(c, F.lit(None))
    both = both.withColumn("month", m.period_index("month")).withColumn(
        "lease_commence_date", m.year_index("lease_commence_date")
    )
    return both.select(
        F.col("month").cast("int").alias("month"),
        "town",
        "flat_type",
        "block",
        "street_name",
        "storey_range",
        F.col("floor_area_sqm").cast("double").alias("floor_area_sqm"),
        "flat_model",
        F.col("lease_commence_date").cast("int").alias("lease_commence_date"),
        F.col("remaining_lease").cast("int").alias("remaining_lease"),
        F.col("resale_price").cast("double").alias("resale_price"),
    )


def build_history(
    legacy: Sequence[DataFrame], current: DataFrame, method: str = "weighted_avg", validate: bool = True
) -> DataFrame:
    """The twelve-column history, one row per input row, with each building's estimate."""
    if validate:
        require_valid_text(current)
        for frame in legacy:
            require_valid_text(frame, duration=None)
    est = estimate_lease_starts(current, method, validate=False)
    return attach_estimates(consolidate(legacy, current), est).select(*PAYLOAD_COLUMNS)


def build_history_all_methods(legacy: Sequence[DataFrame], current: DataFrame) -> DataFrame:
    """The history once per method, tagged by ``method``; three rows per sale.

    The estimates of all methods are laid side by side per building and joined
    once, so the sales are read and joined a single time and then fanned out.
    """
    require_valid_text(current)
    for frame in legacy:
        require_valid_text(frame, duration=None)
    sales = consolidate(legacy, current)
    wide = (
        estimate_all_methods(current, validate=False)
        .groupBy(*KEYS)
        .pivot("method", list(METHODS))
        .agg(F.first(ESTIMATE_COLUMN))
    )
    joined = attach_estimates(sales, wide)
    tagged = joined.withColumn(
        "_m",
        F.explode(
            F.array(*[F.struct(F.lit(x).alias("method"), F.col(x).cast("int").alias("est")) for x in METHODS])
        ),
    )
    return tagged.select(
        *SOURCE_COLUMNS, F.col("_m.est").alias(ESTIMATE_COLUMN), F.col("_m.method").alias("method")
    )


def build_resale_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale of the five extracts on the month axis, with its building's mean lease start."""
    legacy, current = legacy_and_current(spark, folder)
    return build_history(legacy, current, "weighted_avg")


def build_history_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated history from a catalog and the CSV extracts that it lists."""
    legacy, current = legacy_and_current(spark, folder, csv=True)
    return build_history(legacy, current, "weighted_avg")


def build_resale_history_all_methods(spark: SparkSession, folder: str) -> DataFrame:
    """The history enriched once per estimation method, tagged by method."""
    legacy, current = legacy_and_current(spark, folder)
    return build_history_all_methods(legacy, current)


def remaining_lease_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """The history with the lease months left at each sale, from the building's estimate.

    ``est_remaining = lease_start_mth + term - month``; legacy rows get it too.
    """
    hist = build_resale_history(spark, folder)
    return hist.withColumn(
        "est_remaining", (F.col(ESTIMATE_COLUMN) + F.lit(LEASE_TERM_MONTHS) - F.col("month")).cast("int")
    )


def buildings_without_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings of the history that get no estimate because no current sale names them.

    ``legacy_published`` is the building's earliest published lease
    commencement, on the month axis.
    """
    hist = build_resale_history(spark, folder).where(
        F.col("street_name").isNotNull() & F.col("block").isNotNull()
    )
    orphans = hist.where(F.col(ESTIMATE_COLUMN).isNull())
    return orphans.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.min("month").cast("int").alias("first_month"),
        F.max("month").cast("int").alias("last_month"),
        F.min("lease_commence_date").alias("legacy_published"),
    )


# Reference SQL (DuckDB) for the history queries.
HISTORY_SQL = f"WITH {CURRENT_CTES}, {HISTORY_CTES} SELECT {PAYLOAD_COLUMNS_SQL} FROM history"

HISTORY_ALL_METHODS_SQL = f"""WITH {CURRENT_CTES}, {HISTORY_CTES}
SELECT {", ".join("s." + c.strip() for c in SOURCE_COLUMNS_SQL.split(","))}, e.lease_start_mth, m.method
FROM sales s CROSS JOIN (SELECT unnest(['weighted_avg', 'longest_median', 'mode']) AS method) m
LEFT JOIN est_all e ON s.street_name = e.street_name AND s.block = e.block AND e.method = m.method"""

REMAINING_LEASE_AT_SALE_SQL = f"""WITH {CURRENT_CTES}, {HISTORY_CTES}
SELECT {PAYLOAD_COLUMNS_SQL}, CAST(lease_start_mth + 1188 - month AS INTEGER) AS est_remaining FROM history"""

BUILDINGS_WITHOUT_ESTIMATE_SQL = f"""WITH {CURRENT_CTES}, {HISTORY_CTES},
orphans AS (
  SELECT * FROM history
  WHERE street_name IS NOT NULL AND block IS NOT NULL AND lease_start_mth IS NULL
)
SELECT o.street_name, o.block, count(*) AS n_sales, CAST(min(o.month) AS INTEGER) AS first_month,
       CAST(max(o.month) AS INTEGER) AS last_month, CAST(min(o.lease_commence_date) AS INTEGER) AS legacy_published
FROM orphans o
GROUP BY o.street_name, o.block"""
