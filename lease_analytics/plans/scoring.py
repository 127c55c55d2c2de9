"""Scoring the lease-start estimators in-sample on the current snapshot.

A sale's residual is its building's estimate minus the lease start the sale
itself implies.  The estimates of all methods are laid side by side, one row
per building, and joined to the sales once; each sale then fans out into one
residual per method.  Metrics are aggregated from exact integer sums, so the
variance is computed as ``(n * sum(d^2) - sum(d)^2) / (n * (n - 1))`` with
an exact numerator and a single division.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lease_analytics.functions import months as m
from lease_analytics.functions.months import index_year
from lease_analytics.functions.months import round_half_even_ratio
from lease_analytics.operators.consensus import consecutive_runs, longest_run, value_frequencies, value_profile
from lease_analytics.operators.normalize import observations, require_valid_text
from lease_analytics.plans.estimates import ESTIMATE_COLUMN, estimate_from_observations
from lease_analytics.plans.history import attach_estimates
from lease_analytics.plans.sql_common import CURRENT_CTES
from lease_analytics.schemas import KEYS, LEASE_TERM_MONTHS, METHODS
from lease_analytics.sources.extracts import read_current
from lease_analytics.sources.tables import written_once

TOLERANCES = (0, 1, 2)

# Quantiles reported for the residual tails.
RESIDUAL_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def wide_estimates(obs: DataFrame) -> DataFrame:
    """One row per building with one estimate column per method, from a single aggregation pass."""
    return value_profile(obs, list(KEYS), "implied_start").select(*KEYS, *METHODS)


def method_residuals(current: DataFrame, extra: Sequence[str] = (), validate: bool = True) -> DataFrame:
    """Every current sale once per method: keys, ``extra``, month, remaining lease, implied start,
    ``method`` and ``delta`` (null when the sale's building has no estimate)."""
    if validate:
        require_valid_text(current)
    sales = current.select(
        *KEYS,
        *extra,
        m.period_index("month").alias("month"),
        m.duration_months("remaining_lease").alias("remaining_lease"),
    ).withColumn("implied_start", m.implied_start("month", "remaining_lease", LEASE_TERM_MONTHS))
    est = wide_estimates(sales.select(*KEYS, "implied_start"))
    keep = list(sales.columns)
    fan = F.explode(
        F.array(
            *[
                F.struct(F.lit(x).alias("method"), (F.col(x) - F.col("implied_start")).cast("int").alias("delta"))
                for x in METHODS
            ]
        )
    )
    joined = attach_estimates(sales, est)
    return joined.select(*keep, fan.alias("_r")).select(*keep, "_r.method", "_r.delta")


def score(residuals: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Scorecard per method (and ``by``): n, sample variance and shares within 0, 1 and 2 months.

    Rows without a residual are ignored.  The variance is null below two
    residuals; shares are percentages, unrounded.  With a ``weight`` column each
    row stands for that many equal residuals.
    """
    rows = F.lit(1).cast("long") if weight is None else F.col(weight)
    d = residuals.where(F.col("delta").isNotNull())
    agg = d.groupBy("method", *by).agg(
        F.sum(rows).alias("n"),
        F.sum(F.col("delta") * rows).alias("_s1"),
        F.sum((F.col("delta") * F.col("delta")).cast("long") * rows).alias("_s2"),
        *[F.sum(F.when(F.abs("delta") <= k, rows).otherwise(0)).alias(f"_w{k}") for k in TOLERANCES],
    )
    n = F.col("n").cast("decimal(38,0)")
    num = n * F.col("_s2").cast("decimal(38,0)") - F.col("_s1").cast("decimal(38,0)") * F.col("_s1").cast(
        "decimal(38,0)"
    )
    den = n * (n - F.lit(1))
    variance = F.when(F.col("n") >= 2, num.cast("double") / den.cast("double"))
    return agg.select(
        "method",
        *by,
        F.col("n").cast("long").alias("n"),
        variance.alias("variance"),
        *[
            (F.lit(100.0) * F.col(f"_w{k}").cast("double") / F.col("n").cast("double")).alias(f"pct_within_{k}")
            for k in TOLERANCES
        ],
    )


def histogram(residuals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row count per method and signed residual, residuals present only."""
    return (
        residuals.where(F.col("delta").isNotNull())
        .groupBy("method", *by, "delta")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _residuals(spark: SparkSession, folder: str, extra: Sequence[str] = ()) -> DataFrame:
    return method_residuals(read_current(spark, folder), extra)


def estimator_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Variance and tolerance shares of each method's residuals over the current sales."""
    return score(_residuals(spark, folder))


def estimates_before_months(counts: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Every method's estimate from the months before each month in which a building has sales: ``(keys, month, methods)``.

    ``counts`` says how often a building has each implied start in a month.
    Sums and counts run on from month to month.  So does the most frequent
    value, because counts only grow.  Runs of values change only in months
    that bring a new one, and are worked out for these alone.
    """
    value = F.col("implied_start")
    so_far = Window.partitionBy(*keys, "implied_start").orderBy("month")
    months = (
        counts.withColumn("_total", F.sum(weight).over(so_far))
        .groupBy(*keys, "month")
        .agg(
            F.sum(value * F.col(weight)).alias("_sum"),
            F.sum(weight).alias("_rows"),
            F.max(F.struct(F.col("_total"), (-value).alias("neg"))).alias("_top"),
        )
    )
    values = counts.groupBy(*keys, "implied_start").agg(F.min("month").alias("_since"))
    changes = values.select(*keys, F.col("_since").alias("_at")).distinct()
    seen = values.join(changes, list(keys)).where("_since <= _at")
    longest = longest_run(consecutive_runs(seen, [*keys, "_at"], "implied_start"), [*keys, "_at"])
    longest = longest.select(*keys, F.col("_at").alias("month"), F.col("median").alias("_longest"))
    before = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    known = months.join(longest, [*keys, "month"], "left").select(
        *keys,
        "month",
        F.sum("_sum").over(before).alias("_sum"),
        F.sum("_rows").over(before).alias("_rows"),
        (-F.max("_top").over(before)["neg"]).alias("mode"),
        F.last("_longest", ignorenulls=True).over(before).alias("longest_median"),
    )
    return known.where("_rows > 0").withColumn("weighted_avg", round_half_even_ratio("_sum", "_rows")).select(*keys, "month", *METHODS)


def scorecard_out_of_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard over sales that the estimates were not fitted to.

    Every month's sales are compared with estimates from earlier months only,
    so neither a sale nor others of its month affect what it is scored against.
    Sales are first counted per building, month and implied start, and only
    those counts are compared, so a building with very many sales costs little more
    than others.
    """
    current = read_current(spark, folder)
    require_valid_text(current)
    keys = list(KEYS)
    obs = observations(current, KEYS).where(F.col("street_name").isNotNull() & F.col("block").isNotNull())
    counts = written_once(obs.groupBy(*keys, "month", "implied_start").agg(F.count(F.lit(1)).alias("_w")), "monthly-starts")
    known = estimates_before_months(counts, keys, "_w")
    deltas = F.array(*[F.struct(F.lit(x).alias("method"), (F.col(x) - F.col("implied_start")).alias("delta")) for x in METHODS])
    residuals = counts.join(known, [*keys, "month"]).select("_w", F.explode(deltas).alias("_r")).select("_r.method", "_r.delta", "_w")
    scored = score(residuals, weight="_w")
    methods = spark.createDataFrame([(x,) for x in METHODS], "method string")
    return methods.join(scored, "method", "left").fillna(0, ["n"])


def scorecard_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard per method and town."""
    return score(_residuals(spark, folder, ["town"]), ["town"]).select(
        "method", "town", "n", "variance", "pct_within_0", "pct_within_1", "pct_within_2"
    )


def scorecard_by_flat_type(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard per method and flat type."""
    return score(_residuals(spark, folder, ["flat_type"]), ["flat_type"]).select(
        "method", "flat_type", "n", "variance", "pct_within_0", "pct_within_1", "pct_within_2"
    )


def scorecard_by_sale_year(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard per method and calendar year of sale."""
    res = _residuals(spark, folder).withColumn("sale_year", index_year("month"))
    return score(res, ["sale_year"]).select(
        "method", "sale_year", "n", "variance", "pct_within_0", "pct_within_1", "pct_within_2"
    )


def residual_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Current sales counted by method and signed residual."""
    return histogram(_residuals(spark, folder)).select("method", "delta", "n")


def approx_residual_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate residual quantiles per method, with the exact residual count.

    ``percentile_approx`` keeps a bounded sketch per method; with the default
    accuracy a returned value's rank is within ``n / accuracy`` of the true one.
    """
    res = _residuals(spark, folder).where(F.col("delta").isNotNull())
    qs = list(RESIDUAL_QUANTILES)
    agg = res.groupBy("method").agg(
        F.percentile_approx("delta", qs, accuracy).alias("_v"), F.count(F.lit(1)).alias("n")
    )
    return agg.select(
        "method",
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_z"),
        "n",
    ).select("method", F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("int").alias("value"), "n")


def sale_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Per current sale, its building's mean estimate minus the lease start the sale implies."""
    current = read_current(spark, folder)
    require_valid_text(current)
    obs = observations(current, KEYS)
    est = estimate_from_observations(obs, "weighted_avg")
    joined = obs.join(est, list(KEYS))
    return joined.select(
        "month",
        ESTIMATE_COLUMN,
        "remaining_lease",
        (F.col(ESTIMATE_COLUMN) - F.col("implied_start")).cast("int").alias("delta"),
    )


def estimate_confidence_by_building(spark: SparkSession, folder: str) -> DataFrame:
    """Per building, how many sales its weighted_avg estimate rests on and how well they agree.

    Columns: the building keys, ``n_sales`` (sales with an implied start),
    ``n_distinct_starts``, ``min_start`` and ``max_start`` with their
    ``spread`` in months, the estimate ``lease_start_mth``, and
    ``n_within_1`` / ``pct_within_1``: the sales whose implied start lies
    within one month of the estimate.  Buildings with few sales, a wide spread
    or a low share are the ones whose estimate deserves a second look.

    Sales are first counted per (building, implied start), map-side combined,
    so a building with a third of all rows still reduces to one row per
    distinct start before any per-building work.  A window partitioned by the
    building attaches the estimate to those counts, and the final aggregation
    by the same keys reuses that partitioning.
    """
    current = read_current(spark, folder)
    require_valid_text(current)
    keys = list(KEYS)
    freq = value_frequencies(observations(current, keys), keys, "implied_start", "n").where(
        F.col("implied_start").isNotNull()
    )
    wk = Window.partitionBy(*keys)
    with_estimate = freq.select(
        *keys,
        "implied_start",
        "n",
        F.sum(F.col("implied_start").cast("long") * F.col("n")).over(wk).alias("_sum"),
        F.sum("n").over(wk).alias("_rows"),
    ).withColumn(ESTIMATE_COLUMN, round_half_even_ratio("_sum", "_rows"))
    near = F.abs(F.col("implied_start") - F.col(ESTIMATE_COLUMN)) <= 1
    per = with_estimate.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n_sales"),
        F.count(F.lit(1)).cast("long").alias("n_distinct_starts"),
        F.min("implied_start").cast("int").alias("min_start"),
        F.max("implied_start").cast("int").alias("max_start"),
        F.first(ESTIMATE_COLUMN).alias(ESTIMATE_COLUMN),
        F.sum(F.when(near, F.col("n")).otherwise(F.lit(0))).cast("long").alias("n_within_1"),
    )
    return per.select(
        *keys,
        "n_sales",
        "n_distinct_starts",
        "min_start",
        "max_start",
        (F.col("max_start") - F.col("min_start")).cast("int").alias("spread"),
        ESTIMATE_COLUMN,
        "n_within_1",
        (F.lit(100.0) * F.col("n_within_1") / F.col("n_sales")).alias("pct_within_1"),
    )


# Residuals of every method per current sale, with the sale's town, flat type and year.
_RESIDUALS_WIDE = """
sale_rows AS (
  SELECT street_name, block, town, flat_type, month, remaining_lease,
         CAST(month + remaining_lease - 1188 AS INTEGER) AS s,
         CAST((month - 1) // 12 AS INTEGER) AS sale_year
  FROM cur
),
scored AS (
  SELECT e.method, r.town, r.flat_type, r.sale_year, CAST(e.lease_start_mth - r.s AS INTEGER) AS delta
  FROM sale_rows r JOIN est_all e ON r.street_name = e.street_name AND r.block = e.block
)"""


def _scorecard_sql(by: str = "") -> str:
    cols = f"method{', ' + by if by else ''}"
    return f"""WITH {CURRENT_CTES}, {_RESIDUALS_WIDE}
SELECT {cols}, count(*) AS n,
  CASE WHEN count(*) >= 2 THEN
    (count(*)::HUGEINT * sum(delta::HUGEINT * delta) - sum(delta::HUGEINT) * sum(delta::HUGEINT))::DOUBLE
    / (count(*)::HUGEINT * (count(*) - 1))::DOUBLE END AS variance,
  100.0 * sum(CASE WHEN abs(delta) <= 0 THEN 1 ELSE 0 END)::DOUBLE / count(*)::DOUBLE AS pct_within_0,
  100.0 * sum(CASE WHEN abs(delta) <= 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)::DOUBLE AS pct_within_1,
  100.0 * sum(CASE WHEN abs(delta) <= 2 THEN 1 ELSE 0 END)::DOUBLE / count(*)::DOUBLE AS pct_within_2
FROM scored GROUP BY {cols}"""


# Reference SQL (DuckDB) for the scoring queries.  The sample variance is
# written as (n * sum(d^2) - sum(d)^2) / (n * (n - 1)) over exact integer sums.
SCORECARD_SQL = _scorecard_sql()
SCORECARD_BY_TOWN_SQL = _scorecard_sql("town")
SCORECARD_BY_FLAT_TYPE_SQL = _scorecard_sql("flat_type")
SCORECARD_BY_SALE_YEAR_SQL = _scorecard_sql("sale_year")

RESIDUAL_HISTOGRAM_SQL = f"""WITH {CURRENT_CTES}, {_RESIDUALS_WIDE}
SELECT method, delta, count(*) AS n FROM scored GROUP BY method, delta"""

SALE_RESIDUALS_SQL = f"""WITH {CURRENT_CTES}
SELECT o.month, e.lease_start_mth, o.remaining_lease, CAST(e.lease_start_mth - o.s AS INTEGER) AS delta
FROM obs_all o JOIN est_weighted_avg e ON o.street_name = e.street_name AND o.block = e.block"""

# Reference SQL (DuckDB) for the per-building confidence report.
ESTIMATE_CONFIDENCE_SQL = f"""WITH {CURRENT_CTES},
valid AS (SELECT street_name, block, s FROM obs WHERE s IS NOT NULL),
est AS (
  SELECT street_name, block, CAST(round_even(sum(s)::DOUBLE / count(*), 0) AS INTEGER) AS lease_start_mth
  FROM valid GROUP BY street_name, block
)
SELECT v.street_name, v.block, count(*) AS n_sales, count(DISTINCT v.s) AS n_distinct_starts,
  CAST(min(v.s) AS INTEGER) AS min_start, CAST(max(v.s) AS INTEGER) AS max_start,
  CAST(max(v.s) - min(v.s) AS INTEGER) AS spread, e.lease_start_mth,
  sum(CASE WHEN abs(v.s - e.lease_start_mth) <= 1 THEN 1 ELSE 0 END) AS n_within_1,
  100.0 * sum(CASE WHEN abs(v.s - e.lease_start_mth) <= 1 THEN 1 ELSE 0 END)::DOUBLE / count(*)::DOUBLE AS pct_within_1
FROM valid v JOIN est e ON v.street_name = e.street_name AND v.block = e.block
GROUP BY v.street_name, v.block, e.lease_start_mth"""
