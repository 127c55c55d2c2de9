"""The three estimators on hand-derived cases and against a brute-force version."""

from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lease_analytics.operators import consensus
from lease_analytics.operators.normalize import observations
from lease_analytics.plans.estimates import check_method, estimate_all_methods, estimate_lease_starts

BASE = 24000

# (observations as offsets from BASE, weighted_avg, mode, longest_median)
CASES = [
    ([0], 0, 0, 0),
    ([0, 1], 0, 0, 0),
    ([1, 2], 2, 1, 2),
    ([0, 0, 0, 1, 2], 1, 0, 1),
    ([0, 5, 6, 7], 4, 0, 6),
    ([0, 3, 4, 5, 9], 4, 0, 4),
    ([1, 2, 10, 11], 6, 1, 2),
    ([0, 4, 9], 4, 0, 0),
    ([3, 3, 7, 7, 1], 4, 3, 1),
    ([0, 0, 0, 0, 5, 6], 2, 0, 6),
]


def sale_rows(street, block, offsets):
    """Raw current-extract rows whose implied starts are BASE + offsets (sold 2017-01)."""
    rows = []
    for off in offsets:
        rem = BASE + off + 1188 - (2017 * 12 + 1)
        text = f"{rem // 12} years" + (f" {rem % 12:02d} months" if rem % 12 else "")
        rows.append(("2017-01", "TOWN", "4 ROOM", block, street, "01 TO 03", 90.0, "Model A", 1980, text, 1.0))
    return rows


SCHEMA = (
    "month string, town string, flat_type string, block string, street_name string, storey_range string, "
    "floor_area_sqm double, flat_model string, lease_commence_date int, remaining_lease string, resale_price double"
)


@pytest.fixture(scope="module")
def cases_frame(spark):
    rows = []
    for i, (offs, *_rest) in enumerate(CASES):
        rows += sale_rows(f"STREET {i}", "1", offs)
    rows += sale_rows(None, "1", [0, 1])
    rows += sale_rows("STREET X", None, [5])
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("method,column", [("weighted_avg", 1), ("mode", 2), ("longest_median", 3)])
def test_hand_derived_cases(cases_frame, method, column):
    got = {r["street_name"]: r["lease_start_mth"] for r in estimate_lease_starts(cases_frame, method).collect()}
    expected = {f"STREET {i}": BASE + case[column] for i, case in enumerate(CASES)}
    assert got == expected


def test_null_key_gives_no_estimate(cases_frame):
    rows = estimate_all_methods(cases_frame).collect()
    assert all(r["street_name"] is not None and r["block"] is not None for r in rows)
    assert len(rows) == 3 * len(CASES)


def test_unknown_method_fails_before_planning():
    with pytest.raises(ValueError, match="unknown method"):
        check_method("median")


def brute(offsets):
    n = len(offsets)
    mean = int((Decimal(sum(offsets)) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    counts = Counter(offsets)
    top = max(counts.values())
    mode = min(v for v, c in counts.items() if c == top)
    vals = sorted(set(offsets))
    runs, start = [], vals[0]
    for a, b in zip(vals, vals[1:] + [None]):
        if b is None or b != a + 1:
            runs.append((start, a))
            start = b
    lo, hi = max(runs, key=lambda r: (r[1] - r[0], -r[0]))
    median = int((Decimal(lo + hi) / 2).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
    return mean, mode, median


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(st.integers(min_value=-6, max_value=6), min_size=1, max_size=12), min_size=1, max_size=6))
def test_matches_brute_force(spark, groups):
    rows = []
    for i, offs in enumerate(groups):
        rows += sale_rows(f"S{i}", "B", offs)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    profile = {
        r["street_name"]: r
        for r in consensus.value_profile(observations(df, ["street_name", "block"]), ["street_name", "block"], "implied_start").collect()
    }
    per_method = {
        method: {r["street_name"]: r["lease_start_mth"] for r in estimate_lease_starts(df, method, validate=False).collect()}
        for method in ("weighted_avg", "mode", "longest_median")
    }
    for i, offs in enumerate(groups):
        mean, mode, median = brute(offs)
        want = {"weighted_avg": BASE + mean, "mode": BASE + mode, "longest_median": BASE + median}
        r = profile[f"S{i}"]
        assert {k: r[k] for k in want} == want
        assert {k: per_method[k][f"S{i}"] for k in want} == want
