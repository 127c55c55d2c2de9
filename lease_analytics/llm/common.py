"""What the text jobs share: reading the tables, saving a step's rows, and small column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.sources.tables import new_table_path

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    Later steps then read stored rows: nothing is computed twice, and a lost
    executor costs no more than the tasks it was running.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column, separators: str = SPACES) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def bucket_of(key: Column, modulus: int) -> Column:
    """crc32 of a key written as text, modulo ``modulus``: a fixed split of rows into folds."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % modulus


#: Bits of a key filter, a power of two: 128 kB however many keys it holds.
FILTER_BITS = 1 << 20


def _bit(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 20).bitwiseAND(F.lit(FILTER_BITS - 1))


def key_filter(hashes: DataFrame) -> Column:
    """A constant that tells which 64-bit hashes may be in column ``h`` of ``hashes``.

    It spares rows that can't match a shuffle before an exact join.  The more
    keys it holds, the more rows pass it; it never holds back one that matches.
    """
    rows = (
        hashes.groupBy(F.shiftright(_bit(F.col("h")), 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(h, 20) & 63 as int))")).alias("bits"))
        .collect()
    )
    cells = ["0"] * (FILTER_BITS // 64)
    for row in rows:
        cells[row["cell"]] = str(row["bits"])
    return F.split(F.lit(",".join(cells)), ",").cast("array<bigint>")


def passes(hashed: Column, bits: Column) -> Column:
    """Whether a hash may be among the keys of a filter."""
    cell = _bit(hashed)
    return F.getbit(F.get(bits, F.shiftright(cell, 6).cast("int")), cell.bitwiseAND(F.lit(63)).cast("int")) == 1


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` behind as many underscores as make it differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_name(df: DataFrame) -> Column:
    """A 64-bit name of a row's whole content; equal rows share it.  Maps count as their JSON text."""
    quoted = {f.name: F.col(f"`{f.name}`") for f in df.schema.fields}
    return F.xxhash64(*[F.to_json(F.struct(quoted[f.name])) if "map<" in f.dataType.simpleString() else quoted[f.name] for f in df.schema.fields])


def without(df: DataFrame, key: Column, rejected: DataFrame) -> DataFrame:
    """The rows of ``df`` whose 64-bit ``key`` isn't in column ``h`` of ``rejected``.

    Only rows that may be rejected are shuffled; the others stay where they are.
    """
    bits = key_filter(rejected)
    h = unused_name(df, "h")
    named = df.withColumn(h, key)
    unsure = named.filter(passes(F.col(h), bits)).join(rejected.select(F.col("h").alias(h)), h, "left_anti")
    return named.filter(~passes(F.col(h), bits)).unionByName(unsure).drop(h)
