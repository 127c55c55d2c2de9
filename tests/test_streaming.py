"""The estimates from counted values, and small end-to-end streams."""

import random
from decimal import ROUND_HALF_EVEN, Decimal

from lease_analytics.operators.consensus import value_profile
from lease_analytics.schemas import METHODS


def brute(values):
    vals = sorted(set(values))
    mean = int((Decimal(sum(values)) / len(values)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    top = max(values.count(v) for v in vals)
    mode = min(v for v in vals if values.count(v) == top)
    runs, lo = [], vals[0]
    for a, b in zip(vals, vals[1:] + [None]):
        if b != (a + 1):
            runs.append((lo, a))
            lo = b
    best = max(runs, key=lambda r: (r[1] - r[0], -r[0]))
    median = int((Decimal(best[0] + best[1]) / 2).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    return {"weighted_avg": mean, "mode": mode, "longest_median": median}


def test_estimates_from_counts_match_brute_force(spark):
    rng = random.Random(7)
    groups = [[rng.randint(-5, 5) for _ in range(rng.randint(1, 15))] for _ in range(300)]
    counts = [(g, v, values.count(v)) for g, values in enumerate(groups) for v in set(values)]
    got = value_profile(spark.createDataFrame(counts, "g int, v int, n long"), ["g"], "v", "n").collect()
    assert {r["g"]: {m: r[m] for m in METHODS} for r in got} == {g: brute(values) for g, values in enumerate(groups)}
