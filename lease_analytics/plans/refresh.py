"""Loading the resale table and keeping it current from newer snapshots.

The initial load publishes the whole history in one step, or nothing.  A refresh then appends the
snapshot rows not yet stored, from the newest stored month (the high-water
mark) on; stored rows never change.  Whether a row is already stored is
decided by comparing typed values, null equal to null, against the stored
rows of the mark month only: older months are closed, so late rows for them
are ignored, and the comparison side is one month, partition-pruned.

By default all twelve payload columns identify a row, the estimate included,
so a stored sale whose building's estimate has moved is stored again.
Passing the eleven source columns as the identity avoids that.

Each refresh records its high-water mark and largest id in a small log
beside the table before writing.  If a refresh stops part-way, the next run
finds the unfinished entry, plans the same batch again from the same mark
and ids, and writes only the rows still missing, so the table ends exactly
as after one complete refresh.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from lease_analytics.functions import months as m
from lease_analytics.operators import consensus
from lease_analytics.operators.normalize import normalize_current, observations, require_valid_text
from lease_analytics.plans.estimates import ESTIMATE_COLUMN, estimate_lease_starts
from lease_analytics.plans.history import attach_estimates, build_history
from lease_analytics.plans.sql_common import CURRENT_CTES, HISTORY_CTES, PAYLOAD_COLUMNS_SQL, order_nulls_first
from lease_analytics.schemas import ID_COLUMN, KEYS, PAYLOAD_COLUMNS, SOURCE_COLUMNS, STORED_SCHEMA
from lease_analytics.sources.extracts import legacy_and_current, read_current
from lease_analytics.sources.tables import (
    append_rows,
    append_rows_observed,
    assign_ids,
    ensure_table,
    high_water,
    new_table_path,
    publish_version,
    read_table,
    rows_folder,
    to_stored,
    write_in_order,
    write_version,
)

LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("phase", StringType()),
        StructField("mark", IntegerType()),
        StructField("after", LongType()),
        StructField("appended", LongType()),
        StructField("batch", StringType()),
    ]
)


def unseen_rows(incoming: DataFrame, stored: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Incoming rows whose identity columns equal no stored row, compared null-safely.

    A left anti join: one stored copy hides every equal incoming copy, and
    equal unseen copies all survive.
    """
    right = stored.select(*[F.col(c).alias(f"_r_{c}") for c in identity])
    cond = None
    for c in identity:
        e = incoming[c].eqNullSafe(right[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return incoming.join(right, cond, "left_anti")


def matched_rows(incoming: DataFrame, stored: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Incoming rows whose identity columns equal at least one stored row (null-safe semi join)."""
    right = stored.select(*[F.col(c).alias(f"_r_{c}") for c in identity])
    cond = None
    for c in identity:
        e = incoming[c].eqNullSafe(right[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return incoming.join(right, cond, "left_semi")


def latest_period_rows(stored: DataFrame, mark: int | None) -> DataFrame:
    """The stored rows of month ``mark`` (none when the table is empty)."""
    if mark is None:
        return stored.where(F.lit(False))
    return stored.where(F.col("month") == F.lit(mark))


def since_high_water(rows: DataFrame, mark: int | None) -> DataFrame:
    """Rows at or after the mark; every row when there is no mark."""
    return rows if mark is None else rows.where(F.col("month") >= F.lit(mark))


def enriched_snapshot(snapshot: DataFrame) -> DataFrame:
    """The snapshot normalised, each row with its building's mean estimate from the whole snapshot."""
    est = estimate_lease_starts(snapshot, "weighted_avg", validate=False)
    return attach_estimates(normalize_current(snapshot), est).select(*PAYLOAD_COLUMNS)


def plan_refresh(
    stored: DataFrame,
    snapshot: DataFrame,
    mark: int | None,
    after: int,
    identity: Sequence[str] = PAYLOAD_COLUMNS,
) -> DataFrame:
    """The rows a refresh appends, numbered after ``after``, with the stored columns.

    Estimates come from the whole snapshot before it is cut at the mark.
    """
    candidates = since_high_water(enriched_snapshot(snapshot), mark)
    fresh = unseen_rows(candidates, latest_period_rows(stored, mark), list(identity))
    return to_stored(fresh, after, snapshot.count())


def _log_path(table: str) -> str:
    return f"{table.rstrip('/')}/_refresh_log"


def _read_log(spark: SparkSession, table: str) -> DataFrame:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(table))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def _write_log(
    spark: SparkSession, table: str, run_id: str, phase: str, mark, after: int, appended=None, batch: str | None = None
) -> None:
    row = [(run_id, phase, mark, int(after), None if appended is None else int(appended), batch)]
    spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_log_path(table))


def stage_batch(spark: SparkSession, table: str, run_id: str, rows: DataFrame, mark: int | None, after: int) -> DataFrame:
    """Write a run's numbered rows beside the table, then log the run as started; return the written rows.

    From here on the run can be finished by whoever comes next, without
    planning it again from a snapshot that may have changed.
    """
    path = f"{table.rstrip('/')}/_batches/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    _write_log(spark, table, run_id, "started", mark, after, batch=path)
    return read_table(spark, path)


def is_committed(spark: SparkSession, table: str, run_id: str) -> bool:
    """Whether a run's rows are all in the table."""
    return not _read_log(spark, table).where((F.col("run_id") == run_id) & (F.col("phase") == "committed")).isEmpty()


def publish_unfinished(spark: SparkSession, table: str) -> int:
    """Append what stopped runs had staged but not yet written, and commit them; return the rows appended.

    A table has one writer at a time, so at most one run is unfinished.
    """
    log = _read_log(spark, table)
    done = log.where(F.col("phase") == "committed").select("run_id")
    total = 0
    for run in log.where(F.col("phase") == "started").join(done, "run_id", "left_anti").collect():
        written = read_table(spark, table).where(F.col(ID_COLUMN) > F.lit(run["after"])).select(ID_COLUMN)
        n = append_rows(read_table(spark, run["batch"]).join(written, ID_COLUMN, "left_anti"), table)
        _write_log(spark, table, run["run_id"], "committed", run["mark"], run["after"], n)
        total += n
    return total


@dataclass
class RefreshRun:
    """A refresh in progress: its log entry and the batch it appends."""

    run_id: str
    mark: int | None
    after: int
    batch: DataFrame


def start_refresh(
    spark: SparkSession, snapshot: DataFrame, table: str, identity: Sequence[str] = PAYLOAD_COLUMNS
) -> RefreshRun:
    """Resolve the mark and the largest id, plan the batch and stage it."""
    ensure_table(spark, table)
    stored = read_table(spark, table)
    mark, after = high_water(stored)
    run_id = uuid.uuid4().hex
    batch = stage_batch(spark, table, run_id, plan_refresh(stored, snapshot, mark, after, identity), mark, after)
    return RefreshRun(run_id, mark, after, batch)


def finish_refresh(spark: SparkSession, table: str, run: RefreshRun) -> int:
    """Append the planned batch and commit the log entry; return the rows appended now."""
    n = append_rows(run.batch, table)
    _write_log(spark, table, run.run_id, "committed", run.mark, run.after, n)
    return n


def incremental_refresh(
    spark: SparkSession,
    snapshot: DataFrame,
    table: str,
    identity: Sequence[str] = PAYLOAD_COLUMNS,
    validate: bool = True,
) -> int:
    """Append the unseen snapshot rows from the newest stored month on; return the count.

    Invalid month or remaining-lease text anywhere in the snapshot fails the
    refresh before anything is written.  With an empty table every row is
    appended.  A run that stopped earlier is finished first, from the rows it
    had staged.
    """
    if validate:
        require_valid_text(snapshot)
    ensure_table(spark, table)
    finished = publish_unfinished(spark, table)
    return finished + finish_refresh(spark, table, start_refresh(spark, snapshot, table, identity))


def initial_load(spark: SparkSession, legacy: Sequence[DataFrame], current: DataFrame, table: str) -> int:
    """Write the whole history into a new or empty table with ids 1..n; return the count.

    A table that already holds rows is refused and left unchanged.  The rows
    appear together, once all are written, so a load that stopped has left
    none and doesn't stand in the way of the next one.
    """
    ensure_table(spark, table)
    publish_unfinished(spark, table)
    if not read_table(spark, table).limit(1).isEmpty():
        raise ValueError(f"table at {table} already holds rows; the initial load only fills an empty table")
    n_rows = sum(extract.count() for extract in (*legacy, current))
    name, count = write_version(to_stored(build_history(legacy, current, "weighted_avg"), 0, n_rows), table)
    publish_version(spark, table, name)
    return count


def source_identity() -> list[str]:
    """The eleven source columns, the identity that ignores the estimate."""
    return list(SOURCE_COLUMNS)


def appended_since(spark: SparkSession, table: str, after: int) -> DataFrame:
    """Rows of the table with an id above ``after``: what later appends added."""
    return read_table(spark, table).where(F.col(ID_COLUMN) > F.lit(int(after)))


def refresh_report_frames(store: DataFrame, current: DataFrame):
    """The mark, the mark month's stored rows and the enriched snapshot, shared by refresh reports."""
    mark, _ = high_water(store)
    return mark, latest_period_rows(store, mark), enriched_snapshot(current)


__all__ = [
    "ESTIMATE_COLUMN",
    "KEYS",
    "RefreshRun",
    "appended_since",
    "enriched_snapshot",
    "finish_refresh",
    "incremental_refresh",
    "initial_load",
    "latest_period_rows",
    "matched_rows",
    "plan_refresh",
    "refresh_report_frames",
    "since_high_water",
    "source_identity",
    "start_refresh",
    "unseen_rows",
]


def initial_load_resale_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole history into a new month-partitioned table and return it as read back."""
    legacy, current = legacy_and_current(spark, folder)
    target = new_table_path(spark, "resales")
    initial_load(spark, legacy, current, target)
    return read_table(spark, target)


def refresh_into_empty_table(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a new, empty table from the current extract: with no mark every row is appended."""
    target = new_table_path(spark, "resales")
    ensure_table(spark, target)
    incremental_refresh(spark, read_current(spark, folder), target)
    return read_table(spark, target)


def replay_sources(spark: SparkSession, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse the extract once for a replay: normalised rows and each building's running mean parts.

    The rows carry their place in the order of all source columns as ``_place``.
    Both are written under the shared folder, partitioned by month, so each
    month's refresh reads only the months from the mark on.  The parts are the
    sum and count of a building's implied starts up to each month in which it
    has sales, which give any snapshot's mean estimate exactly.
    """
    facts_path = new_table_path(spark, "replay-rows")
    write_in_order(normalize_current(current), SOURCE_COLUMNS, most_rows=current.count()).hint("rebalance", "month").write.partitionBy("month").parquet(facts_path)
    parts_path = new_table_path(spark, "replay-parts")
    parts = consensus.mean_parts(observations(current, KEYS), [*KEYS, "month"], "implied_start")
    so_far = Window.partitionBy(*KEYS).orderBy("month")
    running = parts.select(*KEYS, "month", *[F.sum(c).over(so_far).alias(c) for c in ("value_sum", "n_rows")])
    running.hint("rebalance", "month").write.partitionBy("month").parquet(parts_path)
    return spark.read.parquet(facts_path), spark.read.parquet(parts_path)


def snapshot_estimates(parts: DataFrame, upto: int, mark: int | None = None) -> DataFrame:
    """Mean estimates over the snapshot of months up to ``upto``, rounded half to even.

    Only buildings with sales from ``mark`` on get one.  Their newest running
    parts lie in these months too, so older ones aren't read.
    """
    rows = since_high_water(parts.where(F.col("month") <= F.lit(int(upto))), mark)
    newest = rows.groupBy(*KEYS).agg(F.max(F.struct("month", "value_sum", "n_rows")).alias("_p"))
    return newest.where("_p.n_rows > 0").select(*KEYS, m.round_half_even_ratio("_p.value_sum", "_p.n_rows").alias(ESTIMATE_COLUMN))


def mark_month_rows(spark: SparkSession, folder: str, mark: int | None) -> DataFrame:
    """The stored rows of the mark month, read from that one partition of a table's folder of rows."""
    if mark is None:
        return spark.createDataFrame([], STORED_SCHEMA)
    return read_table(spark, f"{folder.rstrip('/')}/month={int(mark)}", base=folder)


def replay_monthly(
    spark: SparkSession, current: DataFrame, table: str, identity: Sequence[str] = PAYLOAD_COLUMNS
) -> int:
    """Backfill by refreshing once per month, in month order, from the snapshot up to that month.

    Each month is one refresh of the snapshot of all rows up to that month,
    logged and committed before the next starts.  The extract is parsed once
    (see ``replay_sources``); a month's refresh then reads the parsed rows
    and running mean parts from the mark on and the stored rows of the mark
    month.  The mark and the largest id are read from the table
    once; after that each append reports how many rows it wrote and the
    newest month among them, which is all the next month needs.  A replay
    that stopped is resumed: an unfinished month is completed from the rows
    it had staged, and committed months are not repeated.  ``identity`` names
    the columns by which a row counts as stored.
    """
    require_valid_text(current)
    month = m.period_index("month")
    bounds = current.agg(F.min(month).alias("lo"), F.max(month).alias("hi")).first()
    if bounds["lo"] is None:
        return 0
    ensure_table(spark, table)
    total = publish_unfinished(spark, table)
    replayed = _read_log(spark, table).where("phase = 'committed' and run_id like 'replay-%'")
    last = replayed.agg(F.max(F.substring_index("run_id", "-", -1).cast("int"))).first()[0]
    first = int(bounds["lo"]) if last is None else last + 1
    if first > int(bounds["hi"]):
        return total
    facts, parts = replay_sources(spark, current)
    mark, after = high_water(read_table(spark, table))
    folder = rows_folder(spark, table)
    for mi in range(first, int(bounds["hi"]) + 1):
        run_id = f"replay-{mi}"
        rows = facts.where(F.col("month") <= F.lit(mi))
        candidates = since_high_water(attach_estimates(rows, snapshot_estimates(parts, mi, mark)), mark)
        # Every month's stored rows would otherwise be collected and sent to all tasks.
        stored = mark_month_rows(spark, folder, mark).hint("merge")
        fresh = unseen_rows(candidates.select(*PAYLOAD_COLUMNS, "_place"), stored, identity)
        # Sales of a building share one estimate here, so the source columns alone decide the order.
        numbered = assign_ids(fresh.withColumnRenamed("_place", "_rank"), after, ["_rank"]).select(*STORED_SCHEMA.names)
        n, top = append_rows_observed(stage_batch(spark, table, run_id, numbered, mark, after), folder)
        _write_log(spark, table, run_id, "committed", mark, after, n)
        total += n
        after += n
        if top is not None and (mark is None or top > mark):
            mark = top
    return total


def monthly_refresh_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the current extract month by month into a new table and return the final table."""
    target = new_table_path(spark, "resales")
    ensure_table(spark, target)
    replay_monthly(spark, read_current(spark, folder), target)
    return read_table(spark, target)


def monthly_refresh_replay_source_identity(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly replay with rows compared by their source columns, so every sale is stored once.

    The default replay compares the estimate too and stores a month's sales
    again when it moved; its extra rows are the cost of that identity.
    """
    target = new_table_path(spark, "resales")
    ensure_table(spark, target)
    replay_monthly(spark, read_current(spark, folder), target, SOURCE_COLUMNS)
    return read_table(spark, target)


# Reference SQL (DuckDB) for the load queries: ids follow the payload order, nulls first.
INITIAL_LOAD_SQL = f"""WITH {CURRENT_CTES}, {HISTORY_CTES}
SELECT CAST(row_number() OVER (ORDER BY {order_nulls_first(PAYLOAD_COLUMNS_SQL)}) AS BIGINT) AS transaction_id,
       {PAYLOAD_COLUMNS_SQL}
FROM history"""

REFRESH_INTO_EMPTY_SQL = f"""WITH {CURRENT_CTES}, snap AS (
  SELECT c.*, e.lease_start_mth FROM cur c
  LEFT JOIN est_weighted_avg e ON c.street_name = e.street_name AND c.block = e.block
)
SELECT CAST(row_number() OVER (ORDER BY {order_nulls_first(PAYLOAD_COLUMNS_SQL)}) AS BIGINT) AS transaction_id,
       {PAYLOAD_COLUMNS_SQL}
FROM snap"""
