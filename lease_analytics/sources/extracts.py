"""Reading the published extracts.

Each extract is read with its own declared schema and its columns are bound
by name.  Extracts are never read through one glob: their layouts differ, and
a positional reader would silently misalign them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lease_analytics.schemas import CATALOG_SCHEMA, extract_schema

#: Ends the path of a CSV extract that may be compressed or not.
EITHER_FORM = "{,.gz}"
#: Paths of CSV extracts: a file, a compressed file, a folder of files, or a pattern for any of these.
CSV_PATH = re.compile(r"\.csv(\.gz|\*|\{,\.gz\})?/?$", re.IGNORECASE)


@dataclass(frozen=True)
class ExtractEntry:
    """One catalogued extract: where it is and what it should hold."""

    vintage: int
    table_name: str
    role: str
    has_remaining_lease: bool
    period_label: str
    path: str

    @property
    def schema(self) -> StructType:
        return extract_schema(self.role, self.has_remaining_lease)


def _bind(df: DataFrame, schema: StructType, where: str) -> DataFrame:
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{where}: missing expected columns {missing}; found {df.columns}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _require_one_form(files: list[str], path: str) -> None:
    """Fail if an extract lies there both compressed and not, since its rows would be read twice."""
    name = path.removesuffix(EITHER_FORM).rsplit("/", 1)[-1]
    packed = [f"/{name}.gz" in f and f"/{name}/" not in f for f in files]
    if any(packed) and not all(packed):
        raise ValueError(f"extract {name} exists twice, compressed and not; remove one: {path}")


def _scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV fields as text under their header names; an empty field is null.

    Every file of the extract must have the same header as the first.  Quoted
    fields may span lines, so a file is read by one task: publish a large
    extract as a folder of several files.
    """
    reader = spark.read.options(header=True, escape='"', multiLine=True, emptyValue="")
    header = reader.csv(path).schema
    text = reader.schema(header).options(enforceSchema=False, mode="FAILFAST").csv(path)
    if path.endswith(EITHER_FORM):
        _require_one_form(text.inputFiles(), path)
    return text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns])


def scan_snapshot(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read one extract: Parquet, or CSV files with a header row, compressed or not.

    With a ``schema``, every declared column must be present by name and is
    cast to its declared type; extra columns are dropped.  Without one, the
    columns of a CSV extract stay text.
    """
    if CSV_PATH.search(path):
        raw = _scan_csv(spark, path)
        return raw if schema is None else _bind(raw, schema, path)
    raw = spark.read.parquet(path)
    return raw if schema is None else _bind(raw, schema, path)


def table_path(folder: str, table_name: str) -> str:
    """Path of a named table in a data folder of Parquet files."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def read_catalog(
    spark: SparkSession, folder: str, name: str = "extract_catalog", csv: bool = False
) -> list[ExtractEntry]:
    """The extract manifest, in union order.  It is a handful of rows, read to the driver.

    With ``csv`` the extracts are ``<table>.csv``, ``<table>.csv.gz`` or a folder of that name, but only one of them.
    """
    cat = scan_snapshot(spark, table_path(folder, name), CATALOG_SCHEMA)
    rows = cat.orderBy("vintage").collect()
    return [
        ExtractEntry(
            vintage=r["vintage"],
            table_name=r["table_name"],
            role=r["role"],
            has_remaining_lease=bool(r["has_remaining_lease"]),
            period_label=r["period_label"],
            path=f"{folder.rstrip('/')}/{r['table_name']}.csv{EITHER_FORM}" if csv else table_path(folder, r["table_name"]),
        )
        for r in rows
    ]


def scan_vintages(spark: SparkSession, entries: list[ExtractEntry]) -> list[DataFrame]:
    """Read every catalogued extract with its own declared schema, failing if one is missing."""
    out = []
    for e in entries:
        try:
            out.append(scan_snapshot(spark, e.path, e.schema))
        except Exception as exc:  # surfaced as a clear error naming the extract
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                raise FileNotFoundError(f"catalogued extract {e.table_name} not found at {e.path}") from exc
            raise
    return out


def legacy_and_current(spark: SparkSession, folder: str, csv: bool = False) -> tuple[list[DataFrame], DataFrame]:
    """The legacy extracts (in union order) and the current extract, as the catalog lists them."""
    entries = read_catalog(spark, folder, csv=csv)
    frames = scan_vintages(spark, entries)
    legacy = [f for e, f in zip(entries, frames) if e.role != "current"]
    current = [f for e, f in zip(entries, frames) if e.role == "current"]
    if len(current) != 1:
        raise ValueError(f"expected exactly one current extract in the catalog, found {len(current)}")
    return legacy, current[0]


def read_current(spark: SparkSession, folder: str, name: str = "resale_current") -> DataFrame:
    """The raw current extract with its declared schema."""
    return scan_snapshot(spark, table_path(folder, name), extract_schema("current", True))
