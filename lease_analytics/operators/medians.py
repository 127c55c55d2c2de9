"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Values are first counted in bins about a thousandth of their size wide.
BINS_PER_E_FOLD = 1000


def _bin(value: str) -> Column:
    """A value's bin; greater values never lie in smaller bins.  NaN ranks above all numbers."""
    scaled = F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_E_FOLD
    return F.when(F.isnan(value), F.lit(2**63 - 1)).otherwise(F.floor(scaled))


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None, out: str = "median", count: str = "n"
) -> DataFrame:
    """Each group's exact median and its number of values: ``(keys, out, count)``.

    Counts per bin show in which one or two bins a group's middle values lie,
    and only these are sorted.  So no task holds all distinct values of a
    group.  Null values are left out, null keys form groups, and ``weight``
    says how often each row counts.  An even count gives the mean of the
    middle two values.
    """
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(rows.alias("_n")).withColumn("_bin", _bin(value))

    group = Window.partitionBy(*keys)
    total, end = F.col("_total"), F.col("_end")

    def holds_middle(size: str) -> Column:
        return (end - F.col(size) < F.floor(total / 2) + 1) & (end >= F.floor((total + 1) / 2))

    bins = counted.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_size"))
    bins = bins.withColumn("_total", F.sum("_size").over(group)).withColumn("_end", F.sum("_size").over(group.orderBy("_bin")))
    middle = bins.where(holds_middle("_size")).select(
        *[F.col(k).alias(f"_group_{k}") for k in keys], F.col("_bin").alias("_middle"), "_total", (end - F.col("_size")).alias("_before")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    inside = counted.join(middle, [*same, F.col("_bin") == F.col("_middle")])
    in_order = Window.partitionBy(*keys, "_bin").orderBy(value)
    ranked = inside.withColumn("_end", F.col("_before") + F.sum("_n").over(in_order)).where(holds_middle("_n"))
    return ranked.groupBy(*keys).agg(((F.min(value) + F.max(value)) / 2).alias(out), F.max("_total").alias(count))


def trailing_medians(
    df: DataFrame, keys: Sequence[str], period: str, span: int, value: str, out: str = "median", count: str = "n"
) -> DataFrame:
    """The exact median over the ``span`` periods before each period in which a group has rows: ``(keys, period, out, count)``.

    Equal values are counted first and shuffled once, sorted by period.  A task
    holds the distinct values of ``span`` periods at a time, so no row is
    copied to the periods that look back on it.  Null values only name their
    period, and an even count gives the mean of the middle two values.
    """
    counted = df.groupBy(*keys, period, value).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(period).rangeBetween(-span, -1)
    known = F.when(F.col(value).isNotNull(), F.col("_n"))
    seen = counted.select(
        *keys,
        period,
        F.percentile(value, 0.5, F.col("_n")).over(before).alias(out),
        F.coalesce(F.sum(known).over(before), F.lit(0)).alias(count),
    )
    return seen.groupBy(*keys, period).agg(F.first(out).alias(out), F.first(count).alias(count))
