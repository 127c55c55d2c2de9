"""Reports over small hand-built extracts, with the expected rows written out."""

import pytest
from pyspark.sql import functions as F

from lease_analytics.plans import reports, scoring
from test_refresh import sale, snapshot


@pytest.fixture()
def folder(spark, scratch):
    def write(rows):
        snapshot(spark, rows).write.parquet(f"{scratch}/resale_current.parquet")
        return scratch

    return write


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_buildings_count_from_their_first_month_on(spark, folder):
    at = folder([sale("2020-01", "A ST", "1", 23700), sale("2020-02", "B ST", "1", 23700), sale("2020-03", "B ST", "1", 23704)])
    got = reports.estimate_stability_over_snapshots(spark, at)
    assert rows_of(got) == [(24241, 1, 1, 1, 0), (24242, 1, 2, 1, 0), (24243, 1, 2, 0, 1)]


def test_sales_without_a_building_have_no_residual(spark, folder):
    at = folder([sale("2020-01", "A ST", "1", 23700), sale("2020-01", None, "1", 23700)])
    assert scoring.sale_residuals(spark, at).count() == 1


def test_published_start_is_the_earliest_not_the_most_frequent(spark, folder):
    rows = [sale("2020-01", "A ST", "1", 23700)] * 2
    rows.append((*rows[0][:8], 1973, *rows[0][9:]))
    got = reports.published_vs_estimated_start(spark, folder(rows)).first()
    assert (got["published"], got["n_published_years"], got["gap"]) == (1973 * 12, 2, 23700 - 1973 * 12)


def test_text_checks(spark, folder):
    good = sale("2020-01", "A ST", "1", 23700)
    rows = [good]
    for text in ("61", "61 years 04 days", None):
        rows.append((*good[:9], text, good[10]))
    rows.append((*good[:4], "A ST\t", *good[5:]))
    got = dict(rows_of(reports.validate_current_extract(spark, folder(rows))))
    assert (got["bad_remaining_lease"], got["untrimmed_key"], got["repeated_row"]) == (3, 1, 0)


def test_no_sale_influences_the_estimate_that_scores_it(spark, folder):
    at = folder(
        [
            sale("2020-01", "A ST", "1", 23700),
            sale("2020-01", "A ST", "1", 23702),
            sale("2020-02", "A ST", "1", 23710),
            sale("2020-02", "B ST", "1", 23710),
        ]
    )
    got = {r["method"]: r for r in scoring.scorecard_out_of_sample(spark, at).collect()}
    # Only the building with an earlier month is scored: 23701 or 23700 against 23710.
    assert {k: (r["n"], r["variance"], r["pct_within_2"]) for k, r in got.items()} == {
        k: (1, None, 0.0) for k in ("weighted_avg", "longest_median", "mode")
    }


def test_scorecard_out_of_sample_lists_all_methods_without_sales(spark, folder):
    got = scoring.scorecard_out_of_sample(spark, folder([sale("2020-01", "A ST", "1", 23700)]))
    assert got.filter(F.col("n") == 0).count() == 3 and got.filter("pct_within_0 is not null").count() == 0


def test_lease_decay_compares_with_the_same_town_type_and_year(spark):
    """Two years of sales, one town twice as dear as the nameless one; -1 month left counts as year -1."""
    rows = [(24241, "T", "3", 100.0, 1.0, 130), (24241, "T", "3", 200.0, 1.0, 719), (24241, "T", "3", 300.0, 1.0, 719)]
    rows += [(24252, None, "3", 100.0, 1.0, -1), (24253, None, "3", 300.0, 1.0, -12), (24252, "T", "3", None, 1.0, 5), (24252, "T", "3", 9.0, 0.0, 5)]
    sales = spark.createDataFrame(rows, "month int, town string, flat_type string, resale_price double, floor_area_sqm double, est_remaining int")
    assert rows_of(reports.lease_decay(sales)) == rows_of(
        spark.createDataFrame([(10, 1, 100.0, 0.5), (59, 2, 250.0, 1.25), (-1, 2, 200.0, 1.0)], "y int, n long, p double, r double")
    )
