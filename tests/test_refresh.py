"""Loading and refreshing the stored table on small hand-built snapshots."""

import pytest
from pyspark.sql import functions as F

from lease_analytics.operators.normalize import conform_columns
from lease_analytics.plans.refresh import (
    enriched_snapshot,
    incremental_refresh,
    initial_load,
    source_identity,
    start_refresh,
)
from lease_analytics.schemas import PAYLOAD_SCHEMA
from lease_analytics.sources.tables import append_rows, ensure_table, read_table, to_stored, write_version

SCHEMA = (
    "month string, town string, flat_type string, block string, street_name string, storey_range string, "
    "floor_area_sqm double, flat_model string, lease_commence_date int, remaining_lease string, resale_price double"
)


def sale(month, street, block, implied, price=100.0, flat_model="Model A"):
    """A raw current-extract row whose remaining lease implies the given lease start."""
    y, mo = (int(x) for x in month.split("-"))
    rem = implied + 1188 - (12 * y + mo)
    text = f"{rem // 12} years" + (f" {rem % 12:02d} months" if rem % 12 else "")
    return (month, "TOWN", "4 ROOM", block, street, "01 TO 03", 90.0, flat_model, 1975, text, price)


BASE = [
    sale("2020-01", "A ST", "1", 23700),
    sale("2020-02", "A ST", "1", 23700),
    sale("2020-03", "A ST", "1", 23700, price=100.0),
    sale("2020-03", "D ST", "1", 23500, flat_model=None),
    sale("2020-03", "23 X", "1", 23600),
]


def snapshot(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def appended(spark, table, after):
    return read_table(spark, table).where(F.col("transaction_id") > after).collect()


@pytest.fixture()
def loaded(spark, scratch):
    assert incremental_refresh(spark, snapshot(spark, BASE), scratch) == len(BASE)
    return scratch


def test_empty_table_takes_every_row(spark, loaded):
    rows = read_table(spark, loaded).collect()
    assert sorted(r["transaction_id"] for r in rows) == [1, 2, 3, 4, 5]
    assert {r["lease_start_mth"] for r in rows if r["street_name"] == "A ST"} == {23700}


def test_refresh_cases(spark, loaded):
    rows = BASE + [
        sale("2020-04", "A ST", "1", 23700),  # unseen, after the mark: appended
        sale("2020-02", "B ST", "1", 23650),  # unseen, before the mark: ignored
        sale("2020-03", "A ST", "1", 23700, price=200.0),  # corrected price: appended beside the old row
        sale("2020-04", "C ST", "1", 23800),  # two identical unseen copies: both appended
        sale("2020-04", "C ST", "1", 23800),
        sale("2020-03", "D ST", "1", 23500, flat_model=None),  # stored copy, null flat model: skipped
        sale("2020-03", "3 X", "12", 23600),  # ('12', '3 X') differs from ('1', '23 X'): appended
    ]
    n = incremental_refresh(spark, snapshot(spark, rows), loaded)
    got = appended(spark, loaded, 5)
    assert n == len(got) == 5
    assert sorted(r["transaction_id"] for r in got) == [6, 7, 8, 9, 10]
    keys = sorted((r["street_name"], r["month"], r["resale_price"]) for r in got)
    assert keys == [
        ("3 X", 24243, 100.0),
        ("A ST", 24243, 200.0),
        ("A ST", 24244, 100.0),
        ("C ST", 24244, 100.0),
        ("C ST", 24244, 100.0),
    ]
    # the stored row with the old price is still there beside the corrected one
    march = read_table(spark, loaded).where((F.col("street_name") == "A ST") & (F.col("month") == 24243)).collect()
    assert sorted(r["resale_price"] for r in march) == [100.0, 200.0]
    # ids follow month, then town, flat type, block, street and the rest
    ordered = [r["street_name"] for r in sorted(got, key=lambda r: r["transaction_id"])]
    assert ordered == ["A ST", "3 X", "A ST", "C ST", "C ST"]


def test_one_stored_copy_hides_all_equal_copies(spark, loaded):
    rows = BASE + [sale("2020-03", "A ST", "1", 23700, price=100.0)]
    assert incremental_refresh(spark, snapshot(spark, rows), loaded) == 0


def test_same_snapshot_again_adds_nothing(spark, loaded):
    assert incremental_refresh(spark, snapshot(spark, BASE), loaded) == 0


def test_moved_estimate_reinserts_by_default_only(spark, scratch):
    rows = BASE + [sale("2020-04", "A ST", "1", 23712)]
    for identity, expected in ((None, 2), (source_identity(), 1)):
        table = f"{scratch}-{expected}"
        incremental_refresh(spark, snapshot(spark, BASE), table)
        kwargs = {} if identity is None else {"identity": identity}
        assert incremental_refresh(spark, snapshot(spark, rows), table, **kwargs) == expected
        got = appended(spark, table, 5)
        assert {r["lease_start_mth"] for r in got} == {23703}


def test_resume_after_stop_equals_one_refresh(spark, scratch):
    rows = BASE + [sale("2020-04", "A ST", "1", 23700), sale("2020-05", "C ST", "1", 23800)]
    once, resumed = f"{scratch}-once", f"{scratch}-resumed"
    for t in (once, resumed):
        incremental_refresh(spark, snapshot(spark, BASE), t)
    incremental_refresh(spark, snapshot(spark, rows), once)
    stopped = start_refresh(spark, snapshot(spark, rows), resumed)
    append_rows(stopped.batch.where(F.col("month") == 24244), resumed)  # a run stopped after one month
    incremental_refresh(spark, snapshot(spark, rows), resumed)
    incremental_refresh(spark, snapshot(spark, rows), resumed)

    def content(t):
        return sorted(tuple(r) for r in read_table(spark, t).collect())

    assert content(once) == content(resumed)


def test_initial_load_refuses_a_filled_table(spark, loaded):
    legacy = [snapshot(spark, BASE).drop("remaining_lease")]
    with pytest.raises(ValueError, match="already holds rows"):
        initial_load(spark, legacy, snapshot(spark, BASE), loaded)
    assert read_table(spark, loaded).count() == len(BASE)


def test_initial_load_numbers_from_one(spark, scratch):
    legacy = [snapshot(spark, BASE[:2]).drop("remaining_lease")]
    assert initial_load(spark, legacy, snapshot(spark, BASE), scratch) == 7
    rows = read_table(spark, scratch).collect()
    assert sorted(r["transaction_id"] for r in rows) == list(range(1, 8))
    assert sum(1 for r in rows if r["remaining_lease"] is None) == 2


def test_payload_columns_are_checked_by_name(spark):
    names = [f.name for f in PAYLOAD_SCHEMA.fields]
    df = spark.createDataFrame([], PAYLOAD_SCHEMA)
    assert conform_columns(df.select(*reversed(names))).columns == names
    with pytest.raises(ValueError):
        conform_columns(df.drop("town"))
    with pytest.raises(ValueError):
        conform_columns(df.withColumn("extra", F.lit(1)))
    with pytest.raises(ValueError):
        conform_columns(df.withColumnRenamed("town", "towns"))


def test_ensure_table_keeps_an_existing_table(spark, loaded):
    assert ensure_table(spark, loaded) is False
    assert read_table(spark, loaded).count() == len(BASE)


def test_stopped_refresh_is_finished_from_its_own_rows(spark, scratch):
    """The next snapshot has more sales; none may be lost or stored twice."""
    rows = [sale("2020-01", "A ST", "1", 23700, price=float(p)) for p in (1, 2, 3)]
    stopped = start_refresh(spark, snapshot(spark, rows), scratch)
    append_rows(stopped.batch.where("resale_price = 2"), scratch)
    newer = [sale("2020-01", "A ST", "1", 23700, price=0.5), *rows, sale("2020-02", "A ST", "1", 23700, price=9.0)]
    incremental_refresh(spark, snapshot(spark, newer), scratch, source_identity())
    stored = read_table(spark, scratch)
    assert sorted(r["resale_price"] for r in stored.collect()) == [0.5, 1.0, 2.0, 3.0, 9.0]
    assert stored.select("transaction_id").distinct().count() == 5


def test_stopped_initial_load_leaves_nothing_behind(spark, scratch):
    """The next load stores its own extracts, whatever the stopped one had written."""
    current = lambda *prices: snapshot(spark, [sale("2020-01", "A ST", "1", 23700, price=p) for p in prices])
    legacy = [current(1.0).drop("remaining_lease").where("false")]
    ensure_table(spark, scratch)
    write_version(to_stored(enriched_snapshot(current(7.0, 8.0)), 0), scratch)
    assert read_table(spark, scratch).isEmpty()
    assert initial_load(spark, legacy, current(1.0, 2.0, 3.0), scratch) == 3
    stored = lambda: sorted((r["transaction_id"], r["resale_price"]) for r in read_table(spark, scratch).collect())
    assert stored() == [(1, 1.0), (2, 2.0), (3, 3.0)]
    with pytest.raises(ValueError, match="already holds rows"):
        initial_load(spark, legacy, current(4.0), scratch)
    assert stored() == [(1, 1.0), (2, 2.0), (3, 3.0)]
    later = snapshot(spark, [sale("2020-02", "A ST", "1", 23700, price=9.0)])
    assert incremental_refresh(spark, later, scratch) == 1 and stored()[-1] == (4, 9.0)
