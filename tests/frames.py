"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable

import duckdb

TABLES = (
    "extract_catalog",
    "resale_1990s",
    "resale_2000s",
    "resale_2012",
    "resale_2015",
    "resale_current",
    "resale_store",
)


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables as views under their own names."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    return v


def rows_multiset(rows: Iterable) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Whether the Spark frame and the SQL result hold the same rows (columns by name)."""
    rel = con.sql(sql)
    cols = list(spark_df.columns)
    if sorted(rel.columns) != sorted(cols):
        return False, f"columns differ: spark {cols} sql {rel.columns}"
    expected = rows_multiset(con.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall())
    got = rows_multiset(tuple(r) for r in spark_df.collect())
    if got == expected:
        return True, f"{sum(got.values())} rows"
    missing = expected - got
    extra = got - expected
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(expected.values())}; "
        f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    )
