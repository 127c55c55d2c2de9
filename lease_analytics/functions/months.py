"""Column expressions that put dates and durations on the integer month axis.

All of them are native Spark expressions, so they stay inside whole-stage
code generation.  Parsers come in pairs: a validity test and a value that
fails the task, naming the offending text, when the text is not valid.  Each
number is taken from the text by one pattern match, since Spark works out an
expression again wherever a condition repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lease_analytics.schemas import LEASE_TERM_MONTHS

# "YYYY-MM", also "YYYY-M" and "YYYY-MM-DD": the first two '-'-separated integers.
PERIOD_PATTERN = r"^\s*(\d+)\s*-\s*(\d+)\s*(?:-.*)?$"

# "N years MM months", "N years 01 month" or "N years".
DURATION_PATTERN = r"^\s*(\d+)\s+years(?:\s+(\d+)\s+months?)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_is_valid(c) -> Column:
    """True when the text holds a year and a month; false for null or anything else."""
    c = _col(c)
    return F.coalesce(c.rlike(PERIOD_PATTERN), F.lit(False))


def duration_is_valid(c) -> Column:
    """True when the text is a duration in years and optional months."""
    c = _col(c)
    return F.coalesce(c.rlike(DURATION_PATTERN), F.lit(False))


def _number(c: Column, pattern: str, group: int) -> Column:
    """A number within text that matches the pattern; null for other text."""
    return F.regexp_extract(c, pattern, group).try_cast("int")


def period_index_unchecked(c) -> Column:
    """Month index of period text; null for text that isn't valid (see ``period_is_valid``)."""
    c = _col(c)
    return (_number(c, PERIOD_PATTERN, 1) * 12 + _number(c, PERIOD_PATTERN, 2)).cast("int")


def duration_months_unchecked(c) -> Column:
    """Months of duration text, absent ones counting as 0; null for text that isn't valid."""
    c = _col(c)
    months = F.concat(F.lit("0"), F.regexp_extract(c, DURATION_PATTERN, 2)).try_cast("int")
    return (_number(c, DURATION_PATTERN, 1) * 12 + months).cast("int")


def _fail(label: str, c: Column) -> Column:
    return F.raise_error(
        F.concat(F.lit(f"invalid {label} value: "), F.coalesce(F.concat(F.lit("'"), c, F.lit("'")), F.lit("null")))
    )


def period_index(c) -> Column:
    """Month index ``12 * year + month`` of period text, failing on anything invalid.

    No range check: ``2017-13`` gives the index of 2018-01.
    """
    c = _col(c)
    return F.coalesce(period_index_unchecked(c), _fail("month", c))


def duration_months(c) -> Column:
    """Months ``12 * N + M`` of ``N years [M month(s)]`` text, failing on anything invalid."""
    c = _col(c)
    return F.coalesce(duration_months_unchecked(c), _fail("remaining_lease", c))


def year_index(c) -> Column:
    """A calendar year on the month axis, ``12 * year`` (it decodes to December of the year before)."""
    return (_col(c) * 12).cast("int")


def index_year(c) -> Column:
    """Calendar year of a month index."""
    return F.floor((_col(c) - 1) / 12).cast("int")


def implied_start(period, remaining, term: int = LEASE_TERM_MONTHS) -> Column:
    """Lease start month implied by a sale month and the lease remaining at that sale."""
    return (_col(period) + _col(remaining) - F.lit(term)).cast("int")


def round_half_even_ratio(numerator, denominator) -> Column:
    """Exact ``round_half_even(numerator / denominator)`` for integer columns.

    Integer arithmetic keeps the result exact however large the sums grow,
    where a double mean could misplace a tie.  ``denominator`` must be positive.
    """
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    rem = F.pmod(num, den)
    # num - rem is an exact multiple of den, so the decimal quotient is exact.
    quo = ((num - rem).cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")
    twice = rem * 2
    up = (twice > den) | ((twice == den) & (F.pmod(quo, F.lit(2)) == 1))
    return (quo + F.when(up, F.lit(1)).otherwise(F.lit(0))).cast("int")
