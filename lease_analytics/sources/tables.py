"""The stored resale table: a month-partitioned Parquet dataset addressed by path.

Reads always use the declared stored schema, so an empty table (a directory
with no data files yet) reads as zero rows of the right shape, and columns
are selected by name, never by position.

A table's rows lie in its own folder, or in the version that was published
last.  A version is written in full before a one-row file makes it the current
one, so readers see all of it or nothing, and a stopped write leaves no trace
that they could see.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lease_analytics.schemas import ID_COLUMN, PAYLOAD_COLUMNS, STORED_SCHEMA
from lease_analytics.operators.normalize import conform_columns
from lease_analytics.operators.partitions import tasks_for
from lease_analytics.schemas import PAYLOAD_SCHEMA

PARTITION_COLUMN = "month"
VERSION_SCHEMA = StructType([StructField("version", LongType()), StructField("name", StringType())])


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor can
    reach.  Only a local-mode session without one gets a fresh local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lease-analytics-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for a table this run creates."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """Rows written under the shared folder and read back, for steps that pass over them more than once."""
    path = new_table_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder exists at ``path``."""
    try:
        spark.read.schema(STORED_SCHEMA).parquet(path)
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return False
        raise


def _versions_path(table: str) -> str:
    return f"{table.rstrip('/')}/_versions"


def _newest_version(spark: SparkSession, table: str) -> tuple[int, str | None]:
    try:
        newest = spark.read.schema(VERSION_SCHEMA).parquet(_versions_path(table)).orderBy(F.desc("version")).first()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    return (0, None) if newest is None else (newest["version"], newest["name"])


def rows_folder(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's rows: its newest published version, or its own folder."""
    _, name = _newest_version(spark, table)
    return table if name is None else f"{table.rstrip('/')}/_data/{name}"


def write_version(rows: DataFrame, table: str) -> tuple[str, int]:
    """Write rows beside a table's current ones, where no reader sees them; return the version's name and the count."""
    name = uuid.uuid4().hex
    return name, append_rows_observed(rows, f"{table.rstrip('/')}/_data/{name}")[0]


def publish_version(spark: SparkSession, table: str, name: str) -> None:
    """Make a written version the table's rows, in one step.  Earlier versions stay on disk."""
    version, _ = _newest_version(spark, table)
    spark.createDataFrame([(version + 1, name)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(_versions_path(table))


def read_table(
    spark: SparkSession, path: str, schema: StructType = STORED_SCHEMA, base: str | None = None
) -> DataFrame:
    """The stored rows with the declared columns in declared order.

    With ``base``, ``path`` is one partition folder of the table at ``base``
    and only that folder is listed; the partition value comes from its name.
    """
    reader = spark.read.schema(schema)
    if base is not None:
        reader = reader.option("basePath", base)
    else:
        path = rows_folder(spark, path)
    return reader.parquet(path).select(*[f.name for f in schema.fields])


def ensure_table(spark: SparkSession, path: str, schema: StructType = STORED_SCHEMA) -> bool:
    """Create an empty month-partitioned table at ``path`` unless one exists.  True if created."""
    if table_exists(spark, path):
        return False
    spark.createDataFrame([], schema).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)
    return True


def append_rows(df: DataFrame, path: str) -> int:
    """Append every row, without deduplication, partitioned by month; return the count.

    Rows are rebalanced on the month before writing, so each month's rows
    land in few files; adaptive execution splits a month too large for one
    task and merges small ones.  The count is observed during the write
    itself, not by a second pass.
    """
    return append_rows_observed(df, rows_folder(df.sparkSession, path))[0]


def append_rows_observed(df: DataFrame, path: str) -> tuple[int, int | None]:
    """Append like ``append_rows``, to a folder of rows; return the count and the newest month written, both observed."""
    obs = Observation("appended")
    observed = df.hint("rebalance", PARTITION_COLUMN).observe(
        obs, F.count(F.lit(1)).alias("n"), F.max(PARTITION_COLUMN).alias("top_month")
    )
    observed.write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)
    got = obs.get
    return int(got.get("n", 0) or 0), got.get("top_month")


def high_water(stored: DataFrame) -> tuple[int | None, int]:
    """The newest stored month and the largest id (0 for an empty table), in one pass."""
    row = stored.agg(F.max(PARTITION_COLUMN).alias("mark"), F.max(ID_COLUMN).alias("top")).first()
    return row["mark"], int(row["top"] or 0)


def write_in_order(df: DataFrame, order: Sequence[str], place: str = "_place", most_rows: int = 0) -> DataFrame:
    """Write rows once, sorted over all partitions by ``order`` with nulls first, and read them back.

    ``place`` holds each row's partition in its upper 31 bits and its position
    there in the lower 33.  Spark cuts the partitions by ranges of the whole
    order, so rows that share only its first columns spread over many tasks.
    With ``most_rows``, which ``df`` doesn't exceed, a large table gets as many
    partitions as keep each task's sort small.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    tasks = tasks_for(df.sparkSession, most_rows)
    ordered = df.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys) if tasks else df.orderBy(*keys)
    ordered = ordered.withColumn(place, F.monotonically_increasing_id())
    path = new_table_path(df.sparkSession, "ordered-rows")
    ordered.write.parquet(path)
    return df.sparkSession.read.schema(ordered.schema).parquet(path)


def assign_ids(
    df: DataFrame, after: int = 0, order: Sequence[str] = PAYLOAD_COLUMNS, id_col: str = ID_COLUMN, most_rows: int = 0
) -> DataFrame:
    """Number rows ``after + 1 .. after + n`` without gaps, ordered by ``order`` ascending, nulls first.

    The rows are written in order first; a row's id is then its position in
    its partition plus the rows of all partitions before it.  Only the counts,
    one row per partition, are summed in one task and sent to all others.
    Rows equal in all of ``order`` receive consecutive ids in any order.
    """
    rows = write_in_order(df, order, most_rows=most_rows)
    part = F.shiftright("_place", 33)
    counts = rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    joined = rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.withColumn(id_col, F.lit(int(after)) + F.col("_offset") + position + 1).drop("_part", "_place", "_offset")


def to_stored(payload: DataFrame, after: int, most_rows: int = 0) -> DataFrame:
    """Validate the twelve payload columns by name and number the rows, ``most_rows`` at most, after ``after``."""
    rows = conform_columns(payload, PAYLOAD_SCHEMA)
    return assign_ids(rows, after, most_rows=most_rows).select(*[f.name for f in STORED_SCHEMA.fields])
