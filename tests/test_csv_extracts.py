"""The history read from CSV extracts equals the history of the same rows as tables."""

import csv
import gzip
import io
from pathlib import Path

import pytest

from lease_analytics.plans.history import build_history, build_history_from_csv
from lease_analytics.schemas import CATALOG_SCHEMA, extract_schema
from test_refresh import sale

TABLES = ["old_a", "old_b", "old_c", "old_lease", "now"]


def as_csv(rows, names):
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(names)
    writer.writerows([["" if r[n] is None else r[n] for n in names] for r in rows])
    return out.getvalue()


@pytest.fixture()
def extracts(spark, scratch):
    """Rows of five invented extracts and a folder that holds them as CSV in different shapes."""
    folder = Path(scratch.removeprefix("file:"))
    catalog = [(i, t, f"d{i}", "", "current" if t == "now" else "legacy", i > 2) for i, t in enumerate(TABLES)]
    spark.createDataFrame(catalog, CATALOG_SCHEMA).write.parquet(f"{scratch}/extract_catalog.parquet")
    names = ["month", "town", "flat_type", "block", "street_name", "storey_range", "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease", "resale_price"]
    texts = [' A "B", C ', "two\r\nlines\n", " ", "plain", None, "NULL"]
    current = [dict(zip(names, sale("2020-01", street, "021", 23700 + k))) for k, street in enumerate(texts)]
    frames = []
    for i, table in enumerate(TABLES):
        rows = current + current[:1] if table == "now" else [r | {"remaining_lease": 60 if i == 3 else None, "month": f"20{i:02d}-03"} for r in current]
        schema = extract_schema(catalog[i][4], i > 2)
        frames.append(spark.createDataFrame([tuple(r[f.name] for f in schema) for r in rows], schema))
        order = [f.name for f in schema][:: -1 if i % 2 else 1]
        if i == 0:
            (folder / f"{table}.csv.gz").write_bytes(gzip.compress(as_csv(rows, order).encode()))
        elif table == "now":
            (folder / f"{table}.csv").mkdir()
            for k in range(3):
                (folder / f"{table}.csv" / f"{k}.csv").write_text(as_csv(rows[k::3], order), newline="")
        else:
            (folder / f"{table}.csv").write_text(as_csv(rows, order), newline="")
    return folder, frames


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_same_history_as_from_tables(spark, scratch, extracts):
    _, frames = extracts
    assert rows_of(build_history_from_csv(spark, scratch)) == rows_of(build_history(frames[:-1], frames[-1]))


def test_every_header_and_value_is_checked(spark, scratch, extracts):
    folder, _ = extracts
    for part in sorted((folder / "now.csv").iterdir()):
        text = part.read_bytes()
        part.write_bytes(text.replace(b"town", b"city", 1))
        with pytest.raises(Exception, match="(?i)header|missing expected columns"):
            build_history_from_csv(spark, scratch).collect()
        part.write_bytes(text)
    part.write_bytes(text.replace(b"90.0", b"large", 1))
    with pytest.raises(Exception, match="large"):
        build_history_from_csv(spark, scratch).collect()


def test_an_extract_in_two_forms_is_refused_and_backups_are_ignored(spark, scratch, extracts):
    folder, frames = extracts
    text = (folder / "old_b.csv").read_bytes()
    (folder / "old_b.csv.bak").write_bytes(text)
    assert build_history_from_csv(spark, scratch).count() == build_history(frames[:-1], frames[-1]).count()
    (folder / "old_b.csv.gz").write_bytes(gzip.compress(text))
    with pytest.raises(ValueError, match="old_b.csv exists twice"):
        build_history_from_csv(spark, scratch)
