"""Scorecard metrics on hand-derived residuals."""

import pytest

from lease_analytics.plans.scoring import histogram, score


def test_scorecard_metrics(spark):
    # residuals -1, 0, 0, 1, 2, 3 and one missing
    rows = [("m", d) for d in (-1, 0, 0, 1, 2, 3, None)]
    df = spark.createDataFrame(rows, "method string, delta int")
    r = score(df).first()
    assert r["n"] == 6
    assert r["variance"] == pytest.approx(2.1666666, rel=1e-6)
    assert (round(r["pct_within_0"], 2), round(r["pct_within_1"], 2), round(r["pct_within_2"], 2)) == (
        33.33,
        66.67,
        83.33,
    )
    assert r["pct_within_0"] <= r["pct_within_1"] <= r["pct_within_2"]
    assert {(h["delta"], h["n"]) for h in histogram(df).collect()} == {(-1, 1), (0, 2), (1, 1), (2, 1), (3, 1)}


def test_single_residual_has_no_variance(spark):
    df = spark.createDataFrame([("m", 4)], "method string, delta int")
    assert score(df).first()["variance"] is None


BASE = 24000


def _sales(street, block, offsets):
    """Current-extract rows sold 2017-01 whose implied starts are BASE + offsets."""
    rows = []
    for off in offsets:
        rem = BASE + off + 1188 - (2017 * 12 + 1)
        text = f"{rem // 12} years" + (f" {rem % 12:02d} months" if rem % 12 else "")
        rows.append(("2017-01", "TOWN", "4 ROOM", block, street, "01 TO 03", 90.0, "Model A", 1980, text, 1.0))
    return rows


def test_estimate_confidence_by_building(spark, tmp_path):
    from lease_analytics.plans.scoring import estimate_confidence_by_building
    from lease_analytics.schemas import CURRENT_SCHEMA

    rows = (
        _sales("HALF", "1", [1, 2])  # mean 1.5 rounds to the even 2
        + _sales("WIDE", "1", [0, 0, 0, 0, 5, 6])  # mean 2.5 rounds to 2, no sale within a month of it
        + _sales("SAME", "1", [3, 3])  # a repeated row counts twice
        + _sales(None, "1", [0, 1])  # a null key part belongs to no building
    )
    spark.createDataFrame(rows, CURRENT_SCHEMA).write.parquet(f"{tmp_path}/resale_current.parquet")
    got = {r["street_name"]: r.asDict() for r in estimate_confidence_by_building(spark, str(tmp_path)).collect()}
    assert set(got) == {"HALF", "WIDE", "SAME"}
    cols = ("n_sales", "n_distinct_starts", "min_start", "max_start", "spread", "lease_start_mth", "n_within_1")
    assert tuple(got["HALF"][c] for c in cols) == (2, 2, BASE + 1, BASE + 2, 1, BASE + 2, 2)
    assert tuple(got["WIDE"][c] for c in cols) == (6, 3, BASE, BASE + 6, 6, BASE + 2, 0)
    assert tuple(got["SAME"][c] for c in cols) == (2, 1, BASE + 3, BASE + 3, 0, BASE + 3, 2)
    assert got["HALF"]["pct_within_1"] == 100.0
    assert got["WIDE"]["pct_within_1"] == 0.0
