"""The monthly replay checked against a plain-Python replay of the same small extract."""

from fractions import Fraction

from lease_analytics.operators.normalize import normalize_current
from lease_analytics.plans.refresh import replay_monthly, replay_sources, snapshot_estimates
from lease_analytics.schemas import LEASE_TERM_MONTHS, PAYLOAD_COLUMNS, SOURCE_COLUMNS
from lease_analytics.sources.tables import read_table
from test_refresh import sale, snapshot

# Repeated rows, a null key part, a gap month, a null price and estimates
# that move as later months add sales.
ROWS = [
    sale("2020-01", "A ST", "1", 23700),
    sale("2020-01", "A ST", "1", 23700),
    sale("2020-02", "A ST", "1", 23703),
    sale("2020-02", "B ST", "7", 23600),
    sale("2020-02", None, "9", 23650),
    sale("2020-04", "A ST", "1", 23701),
    sale("2020-04", "B ST", "7", 23601, price=None),
    sale("2020-04", "B ST", "7", 23601, price=None),
    sale("2020-05", "A ST", "1", 23706),
    sale("2020-05", "C ST", "2", 23550),
]


def _order_key(row):
    return tuple((v is not None, v) for v in row)


def brute_force_replay(norm, identity=PAYLOAD_COLUMNS):
    """Refresh the snapshot of every month in turn, as plain Python over normalised rows."""
    stored = []
    lo, hi = min(r["month"] for r in norm), max(r["month"] for r in norm)
    for mi in range(lo, hi + 1):
        snap = [r for r in norm if r["month"] <= mi]
        sums = {}
        for r in snap:
            if r["street_name"] is None or r["block"] is None:
                continue
            key = (r["street_name"], r["block"])
            s, n = sums.get(key, (0, 0))
            sums[key] = (s + r["month"] + r["remaining_lease"] - LEASE_TERM_MONTHS, n + 1)
        est = {k: round(Fraction(s, n)) for k, (s, n) in sums.items()}
        mark = max((row[1] for row in stored), default=None)
        seen = {row[1 : 1 + len(identity)] for row in stored if row[1] == mark}
        fresh = []
        for r in snap:
            if mark is not None and r["month"] < mark:
                continue
            payload = tuple(r[c] for c in SOURCE_COLUMNS) + (est.get((r["street_name"], r["block"])),)
            if payload[: len(identity)] not in seen:
                fresh.append(payload)
        fresh.sort(key=_order_key)
        after = len(stored)
        stored.extend((after + i + 1,) + p for i, p in enumerate(fresh))
    return stored


def test_replay_matches_brute_force(spark, scratch):
    current = snapshot(spark, ROWS)
    norm = [r.asDict() for r in normalize_current(current).collect()]
    expected = brute_force_replay(norm)
    assert replay_monthly(spark, current, scratch) == len(expected)
    got = [tuple(r) for r in read_table(spark, scratch).select("transaction_id", *PAYLOAD_COLUMNS).collect()]
    assert sorted(got, key=_order_key) == sorted(expected, key=_order_key)
    # Estimates moved, so some stored rows of a boundary month were stored again.
    assert len(expected) > len(ROWS)


def test_source_identity_stores_every_sale_once(spark, scratch):
    current = snapshot(spark, ROWS)
    expected = brute_force_replay([r.asDict() for r in normalize_current(current).collect()], SOURCE_COLUMNS)
    assert replay_monthly(spark, current, scratch, SOURCE_COLUMNS) == len(expected) == len(ROWS)
    got = [tuple(r) for r in read_table(spark, scratch).select("transaction_id", *PAYLOAD_COLUMNS).collect()]
    assert sorted(got, key=_order_key) == sorted(expected, key=_order_key)


def test_replay_resumes_without_repeating_months(spark, scratch):
    current = snapshot(spark, ROWS)
    replay_monthly(spark, current, scratch)
    first = sorted(tuple(r) for r in read_table(spark, scratch).collect())
    assert replay_monthly(spark, current, scratch) == 0
    assert sorted(tuple(r) for r in read_table(spark, scratch).collect()) == first


def test_one_month_of_running_parts_gives_the_whole_snapshot_mean(spark):
    _, parts = replay_sources(spark, snapshot(spark, ROWS))
    february = 12 * 2020 + 2
    found = snapshot_estimates(parts.where(f"month = {february}"), february, february).collect()
    assert {tuple(r) for r in found} == {("A ST", "1", 23701), ("B ST", "7", 23600)}
