"""Per-building consensus over noisy integer observations.

Each building reports its lease start many times, once per sale, with a few
months of noise.  These operators reduce the observations to one value per
group.  They are written as aggregations wherever possible: Spark combines
partial aggregates before the shuffle, so a building holding a large share of
all sales costs no more than any other once its rows are counted map-side.
Windows run only over already-distinct values, whose number per group is
bounded by the spread of the noise, never by the number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lease_analytics.functions.months import round_half_even_ratio
from lease_analytics.operators.partitions import tasks_for


def _without_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def group_equal_rows(df: DataFrame, cols: Sequence[str]) -> GroupedData:
    """Group rows by columns in which few of them are equal.

    The rows are spread over the tasks before they are grouped.  Otherwise each
    task would first gather nearly all rows of its share of the input in memory,
    only to pass them on.  A large table is spread over as many tasks as keep
    each one's groups small; ``df`` is counted for that.  Fractions take no part in the spreading, because
    ``-0.0`` and ``0.0`` are equal but may be sent to different tasks.
    """
    exact = [c for c, kind in df.select(*cols).dtypes if kind not in ("double", "float")]
    tasks = tasks_for(df.sparkSession, df.count())
    return (df.repartition(tasks, *exact) if tasks else df.repartition(*exact)).groupBy(*cols)


def value_frequencies(df: DataFrame, keys: Sequence[str], value: str, out: str = "n") -> DataFrame:
    """Count each value within each group; rows with a null key part form no group."""
    return _without_null_keys(df, keys).groupBy(*keys, value).agg(F.count(F.lit(1)).alias(out))


def distinct_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each group's distinct values, one row each (a null value is a row of its own)."""
    return _without_null_keys(df, keys).select(*keys, value).distinct()


def distinct_value_lists(df: DataFrame, keys: Sequence[str], value: str, out: str = "values") -> DataFrame:
    """Each group's distinct values as an ascending array, with their count and the row count.

    Values are reduced to distinct (key, value) pairs with their counts before
    the arrays are built, so an array holds one entry per distinct value.
    """
    freq = value_frequencies(df, keys, value, "_n")
    return freq.groupBy(*keys).agg(
        F.sort_array(F.collect_list(value)).alias(out),
        F.count(value).cast("int").alias("n_distinct"),
        F.sum(F.when(F.col(value).isNotNull(), F.col("_n"))).cast("long").alias("n_rows"),
    )


def estimate_weighted_avg(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Frequency-weighted mean of each group's values, rounded half to even.

    The weights are the values' own frequencies, so this is the plain mean of
    the rows.  The sum and count are exact integers and the rounding is
    integer arithmetic, so ties are decided exactly at any scale.
    """
    agg = (
        _without_null_keys(df, keys)
        .groupBy(*keys)
        .agg(F.sum(F.col(value).cast("long")).alias("_s"), F.count(value).alias("_n"))
    )
    return agg.where(F.col("_n") > 0).select(*keys, round_half_even_ratio("_s", "_n").alias(out))


def mean_parts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Each group's exact value sum and row count, the parts of the mean."""
    return (
        _without_null_keys(df, keys)
        .groupBy(*keys)
        .agg(F.sum(F.col(value).cast("long")).alias("value_sum"), F.count(value).alias("n_rows"))
    )


def estimate_mode(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Most frequent value per group; the smallest value wins a tie.

    Counts per (group, value) are partial-aggregated, then the maximum of
    ``(count, -value)`` picks the mode, all without a window or a sort.
    """
    freq = value_frequencies(df, keys, value, "_n")
    return mode_from_frequencies(freq, keys, value, "_n", out)


def mode_from_frequencies(freq: DataFrame, keys: Sequence[str], value: str, count: str, out: str) -> DataFrame:
    """Mode per group from a (keys, value, count) frequency table; the smallest value wins a tie."""
    candidate = F.when(F.col(value).isNotNull(), F.struct(F.col(count).alias("c"), (-F.col(value)).alias("neg")))
    best = freq.groupBy(*keys).agg(F.max(candidate).alias("_best"))
    return best.where(F.col("_best").isNotNull()).select(*keys, (-F.col("_best.neg")).cast("int").alias(out))


def keep_group_max(df: DataFrame, keys: Sequence[str], measure: str, tied_out: str | None = None) -> DataFrame:
    """Keep every row equal to its group's maximum of ``measure``, ties included.

    Meant for tables already reduced to one row per (group, value); the window
    then spans a group's distinct values only.  ``tied_out`` adds how many rows
    of the group share the maximum.
    """
    w = Window.partitionBy(*keys)
    kept = df.withColumn("_max", F.max(measure).over(w)).where(F.col(measure) == F.col("_max")).drop("_max")
    if tied_out:
        kept = kept.withColumn(tied_out, F.count(F.lit(1)).over(w).cast("int"))
    return kept


def consecutive_runs(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Split each group's distinct values into maximal runs with step 1.

    Gaps and islands: among a group's distinct values in ascending order,
    ``value - row_number`` is constant exactly along a run.  Returns
    ``(keys, lo, hi, length)``.
    """
    vals = distinct_values(df, keys, value)
    w = Window.partitionBy(*keys).orderBy(value)
    islands = vals.withColumn("_island", F.col(value) - F.row_number().over(w))
    runs = islands.groupBy(*keys, "_island").agg(
        F.min(value).cast("int").alias("lo"),
        F.max(value).cast("int").alias("hi"),
        F.count(value).cast("int").alias("length"),
    )
    return runs.where(F.col("length") > 0).drop("_island")


def longest_run(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each group's longest run, the earliest on a tie, with its run count and rounded median.

    The pick is the maximum of ``(length, -lo)``, an aggregation.  The median
    of a run of consecutive integers is ``(lo + hi) / 2``, rounded half to even.
    """
    best = runs.groupBy(*keys).agg(
        F.max(F.struct(F.col("length").alias("length"), (-F.col("lo")).alias("neg_lo"), F.col("hi").alias("hi"))).alias(
            "_b"
        ),
        F.count(F.lit(1)).cast("int").alias("n_runs"),
    )
    lo = (-F.col("_b.neg_lo")).cast("int")
    hi = F.col("_b.hi").cast("int")
    return best.select(
        *keys,
        lo.alias("lo"),
        hi.alias("hi"),
        F.col("_b.length").cast("int").alias("length"),
        "n_runs",
        round_half_even_ratio(lo + hi, F.lit(2)).alias("median"),
    )


def estimate_longest_median(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Median of each group's longest run of consecutive distinct values, rounded half to even.

    Frequency plays no part: repeated values neither lengthen a run nor move
    its median.  If no two values are adjacent, every run has length one and
    the smallest value wins.
    """
    best = longest_run(consecutive_runs(df, keys, value), keys)
    return best.select(*keys, F.col("median").alias(out))


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> DataFrame:
    """Keep the first row of each group under ``order_by`` (a window with a group limit)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def value_profile(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """All three consensus values of each group in one pass, with the facts that decide them.

    The rows are first counted per (group, value), map-side combined; every
    later step works on that frequency table, whose size per group is the
    number of distinct values.  One window over it numbers the values and
    finds the top frequency, runs are grouped from it, and a final
    aggregation yields per group:

    ``n_rows``, ``value_sum``, ``n_distinct``, ``weighted_avg`` (mean rounded
    half to even), ``mode`` (smallest on a tie), ``n_modes`` (values tied for
    the top frequency), ``longest_median`` (median of the longest run of
    consecutive values, earliest on a tie), ``longest_lo``, ``longest_hi``,
    ``longest_length``, ``n_runs`` and ``n_longest`` (runs tied for longest).
    With a ``weight`` column each row stands for that many equal rows.
    """
    if weight is None:
        freq = value_frequencies(df, keys, value, "_n")
    else:
        freq = df.groupBy(*keys, value).agg(F.sum(weight).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value)
    wk = Window.partitionBy(*keys)
    marked = freq.select(
        *keys,
        value,
        "_n",
        (F.col(value) - F.row_number().over(w)).alias("_island"),
        F.max(F.when(F.col(value).isNotNull(), F.col("_n"))).over(wk).alias("_top"),
    )
    runs = marked.groupBy(*keys, "_island").agg(
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
        F.count(F.lit(1)).alias("_len"),
        F.sum("_n").alias("_rows"),
        F.sum(F.col(value).cast("long") * F.col("_n")).alias("_sum"),
        F.max(F.struct(F.col("_n").alias("c"), (-F.col(value)).alias("neg"))).alias("_mode"),
        F.sum(F.when(F.col("_n") == F.col("_top"), 1).otherwise(0)).alias("_modes"),
    )
    per = runs.where(F.col("_lo").isNotNull()).groupBy(*keys).agg(
        F.sum("_rows").alias("n_rows"),
        F.sum("_sum").alias("value_sum"),
        F.sum("_len").cast("int").alias("n_distinct"),
        F.max("_mode").alias("_mode"),
        F.sum("_modes").cast("int").alias("n_modes"),
        F.max(F.struct(F.col("_len").alias("length"), (-F.col("_lo")).alias("neg_lo"), F.col("_hi").alias("hi"))).alias(
            "_best"
        ),
        F.count(F.lit(1)).cast("int").alias("n_runs"),
        F.collect_list("_len").alias("_lens"),
    )
    lo = (-F.col("_best.neg_lo")).cast("int")
    hi = F.col("_best.hi").cast("int")
    return per.select(
        *keys,
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("value_sum").cast("long").alias("value_sum"),
        "n_distinct",
        round_half_even_ratio("value_sum", "n_rows").alias("weighted_avg"),
        (-F.col("_mode.neg")).cast("int").alias("mode"),
        "n_modes",
        round_half_even_ratio(lo + hi, F.lit(2)).alias("longest_median"),
        lo.alias("longest_lo"),
        hi.alias("longest_hi"),
        F.col("_best.length").cast("int").alias("longest_length"),
        "n_runs",
        F.size(F.filter("_lens", lambda x: x == F.col("_best.length"))).cast("int").alias("n_longest"),
    )
