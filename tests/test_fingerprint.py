"""Content keys: equal exactly when the typed values are equal, null equal to null."""

from lease_analytics.plans.audits import add_fingerprint


def test_fingerprint_separates_and_matches(spark):
    rows = [
        ("1", "23 X", 1.0, None),
        ("12", "3 X", 1.0, None),  # same text concatenated, different values
        ("1", "23 X", 1.0, None),  # equal to the first, nulls included
        ("1", "23 X", None, "a"),  # a null moved to another column
        ("1", "23 X", -0.0, None),
        ("1", "23 X", 0.0, None),
    ]
    df = spark.createDataFrame(rows, "block string, street_name string, area double, model string")
    keys = [r["fingerprint"] for r in add_fingerprint(df, ["block", "street_name", "area", "model"]).collect()]
    assert keys[0] == keys[2]
    assert len({keys[0], keys[1], keys[3]}) == 3
    assert keys[4] == keys[5]
