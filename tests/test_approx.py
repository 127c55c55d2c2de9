"""The approximate profiles stay within their stated error of the exact figures."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from lease_analytics.plans import reports, scoring
from lease_analytics.sources.extracts import read_catalog, scan_snapshot


def test_buildings_per_town_close_to_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    got = {r["town"]: (r["approx_buildings"], r["n_rows"]) for r in reports.approx_buildings_per_town(spark, folder).collect()}
    exact = defaultdict(set)
    rows = defaultdict(int)
    for e in read_catalog(spark, folder):
        for r in scan_snapshot(spark, e.path, e.schema).select("town", "street_name", "block").collect():
            rows[r["town"]] += 1
            if r["street_name"] is not None and r["block"] is not None:
                exact[r["town"]].add((r["street_name"], r["block"]))
    assert set(got) == set(rows)
    for town, (approx, n) in got.items():
        assert n == rows[town]
        true = len(exact[town])
        assert approx == true, town


def test_residual_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    accuracy = 10000
    got = scoring.approx_residual_quantiles(spark, folder, accuracy).collect()
    deltas = defaultdict(list)
    for r in scoring._residuals(spark, folder).where(F.col("delta").isNotNull()).select("method", "delta").collect():
        deltas[r["method"]].append(r["delta"])
    assert {r["method"] for r in got} == set(deltas)
    for r in got:
        values = sorted(deltas[r["method"]])
        n = len(values)
        assert r["n"] == n
        slack = n / accuracy + 1
        below = sum(v < r["value"] for v in values)
        at_most = sum(v <= r["value"] for v in values)
        assert below <= r["q"] * n + slack and at_most >= r["q"] * n - slack, (r, below, at_most, n)
