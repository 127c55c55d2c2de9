"""Reports on the stored resale table and on what a refresh would do to it.

All of them read the stored table and the current snapshot and write
nothing, except the restatement, which writes a new table beside the old.
Row comparisons use typed values with null equal to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.operators.consensus import _without_null_keys, group_equal_rows
from lease_analytics.operators.normalize import normalize_current, require_valid_text
from lease_analytics.plans.estimates import ESTIMATE_COLUMN, estimate_lease_starts
from lease_analytics.plans.history import attach_estimates
from lease_analytics.plans.refresh import (
    enriched_snapshot,
    latest_period_rows,
    matched_rows,
    since_high_water,
    unseen_rows,
)
from lease_analytics.plans.sql_common import (
    CURRENT_CTES,
    PAYLOAD_COLUMNS_SQL,
    SOURCE_COLUMNS_SQL,
    STORE_CTES,
    STORED_COLUMNS_SQL,
    same,
)
from lease_analytics.schemas import ID_COLUMN, KEYS, PAYLOAD_COLUMNS, SOURCE_COLUMNS, STORED_SCHEMA
from lease_analytics.sources.extracts import read_current, table_path
from lease_analytics.sources.tables import append_rows, high_water, new_table_path, read_table

# First month of the current extract's period (2017-01) on the month axis.
CURRENT_PERIOD_START = 2017 * 12 + 1

_SOURCE = list(SOURCE_COLUMNS)
_PAYLOAD = list(PAYLOAD_COLUMNS)


def read_store(spark: SparkSession, folder: str, name: str = "resale_store") -> DataFrame:
    """The stored resale table of a data folder."""
    return read_table(spark, table_path(folder, name))


def _store_and_current(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    current = read_current(spark, folder)
    require_valid_text(current)
    return read_store(spark, folder), current


def _null_safe_join(left: DataFrame, right: DataFrame, cols, how: str) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[
        c for c in right.columns if c not in cols
    ])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in cols])


def latest_stored_month_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored sale of the newest stored month: what the next refresh compares against."""
    store = read_store(spark, folder)
    mark, _ = high_water(store)
    return latest_period_rows(store, mark)


def late_rows_ignored_by_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot sales older than the mark that were never stored; the refresh skips them."""
    store, current = _store_and_current(spark, folder)
    mark, _ = high_water(store)
    if mark is None:
        return normalize_current(current).where(F.lit(False))
    older = normalize_current(current).where(F.col("month") < F.lit(mark))
    return unseen_rows(older, store.where(F.col("month") < F.lit(mark)), _SOURCE).select(*_SOURCE)


def boundary_reinsert_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the default refresh would store again because their building's estimate moved.

    ``stored_lease_start_mth`` is the smallest non-null estimate among the
    stored copies of the same sale.
    """
    store, current = _store_and_current(spark, folder)
    mark, _ = high_water(store)
    stored_mark = latest_period_rows(store, mark)
    appended = unseen_rows(since_high_water(enriched_snapshot(current), mark), stored_mark, _PAYLOAD)
    previous = stored_mark.groupBy(*_SOURCE).agg(F.min(ESTIMATE_COLUMN).alias("stored_lease_start_mth"))
    return _null_safe_join(appended, previous, _SOURCE, "inner").select(*_PAYLOAD, "stored_lease_start_mth")


def refresh_corrected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Mark-month sales that reappear with a changed price; the refresh stores them beside the old row."""
    store, current = _store_and_current(spark, folder)
    mark, _ = high_water(store)
    stored_mark = latest_period_rows(store, mark)
    if mark is None:
        cands = normalize_current(current).where(F.lit(False))
    else:
        cands = normalize_current(current).where(F.col("month") == F.lit(mark))
    changed = unseen_rows(cands, stored_mark, _SOURCE)
    rest = [c for c in _SOURCE if c != "resale_price"]
    old = stored_mark.groupBy(*rest).agg(F.min("resale_price").alias("old_price"))
    return _null_safe_join(changed, old, rest, "inner").select(
        *rest, F.col("resale_price").alias("new_price"), "old_price"
    )


def refresh_preview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row counting what a refresh would see, skip and append under both identities."""
    store, current = _store_and_current(spark, folder)
    mark, _ = high_water(store)
    stored_mark = latest_period_rows(store, mark)
    snap = enriched_snapshot(current)
    cands = since_high_water(snap, mark)
    if mark is None:
        late = snap.where(F.lit(False))
    else:
        older = snap.where(F.col("month") < F.lit(mark))
        late = unseen_rows(older, store.where(F.col("month") < F.lit(mark)), _SOURCE)

    def n(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(name))

    out = (
        n(stored_mark, "stored_in_mark")
        .crossJoin(n(cands, "candidates"))
        .crossJoin(n(late, "late_ignored"))
        .crossJoin(n(unseen_rows(cands, stored_mark, _PAYLOAD), "appended_default"))
        .crossJoin(n(unseen_rows(cands, stored_mark, _SOURCE), "appended_source"))
    )
    return out.select(
        F.lit(mark).cast("int").alias("mark"),
        "stored_in_mark",
        "candidates",
        "late_ignored",
        "appended_default",
        "appended_source",
    )


def snapshot_rows_missing_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """Full reconciliation: snapshot sales of any month whose content is not stored."""
    store, current = _store_and_current(spark, folder)
    return unseen_rows(enriched_snapshot(current), store, _SOURCE).select(*_PAYLOAD)


def stored_rows_missing_from_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Stored sales of the current-extract period that the newest snapshot no longer holds."""
    store, current = _store_and_current(spark, folder)
    recent = store.where(F.col("month") >= F.lit(CURRENT_PERIOD_START))
    return unseen_rows(recent, normalize_current(current), _SOURCE).select(*[f.name for f in STORED_SCHEMA.fields])


def estimate_drift_since_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each building's stored estimate beside a fresh one from the current snapshot.

    The stored estimate is the one on the building's most recently stored
    row (largest id), picked by an aggregation rather than a sort.
    """
    store, current = _store_and_current(spark, folder)
    stored = _without_null_keys(store, KEYS).groupBy(*KEYS).agg(
        F.max_by(ESTIMATE_COLUMN, ID_COLUMN).cast("int").alias("stored_estimate")
    )
    fresh = estimate_lease_starts(current, "weighted_avg", validate=False).withColumnRenamed(
        ESTIMATE_COLUMN, "new_estimate"
    )
    both = stored.join(fresh, list(KEYS), "full_outer")
    return both.select(
        "street_name",
        "block",
        "stored_estimate",
        "new_estimate",
        (~F.col("new_estimate").eqNullSafe(F.col("stored_estimate"))).alias("moved"),
        (F.col("new_estimate") - F.col("stored_estimate")).cast("int").alias("shift"),
    )


def restate(store: DataFrame, current: DataFrame) -> DataFrame:
    """Stored rows with every estimate re-derived from the snapshot; ids and other values kept."""
    fresh = estimate_lease_starts(current, "weighted_avg", validate=False)
    return attach_estimates(store.drop(ESTIMATE_COLUMN), fresh).select(*[f.name for f in STORED_SCHEMA.fields])


def restate_stored_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Write the restated table to a new location and return it as read back."""
    store, current = _store_and_current(spark, folder)
    target = new_table_path(spark, "restated_resales")
    append_rows(restate(store, current), target)
    return read_table(spark, target)


def fingerprint(cols) -> F.Column:
    """A SHA-256 content key over typed values.

    Each value is encoded with a null marker or its text length, so
    ``('1', '23')`` and ``('12', '3')`` differ, as do a null in one column and
    a value in another.  Doubles are normalised so that ``-0.0`` equals ``0.0``.
    """
    parts = []
    for name, dtype in cols:
        c = F.col(name)
        if dtype in ("double", "float"):
            c = c + F.lit(0.0)
        s = c.cast("string")
        parts.append(F.coalesce(F.concat(F.lit("v"), F.length(s).cast("string"), F.lit(":"), s), F.lit("n")))
    return F.sha2(F.concat(*parts), 256)


def add_fingerprint(df: DataFrame, cols=PAYLOAD_COLUMNS, out: str = "fingerprint") -> DataFrame:
    """Add a content key from the listed columns, in that fixed order."""
    types = dict(df.dtypes)
    return df.withColumn(out, fingerprint([(c, types[c]) for c in cols]))


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored row's id and a key that is equal exactly when the twelve payload values are."""
    return add_fingerprint(read_store(spark, folder)).select(ID_COLUMN, "fingerprint")


def integrity_checks(store: DataFrame) -> DataFrame:
    """Five health counts of a stored table, one row per check, always all five."""
    ids = store.agg(
        (F.count(F.lit(1)) - F.countDistinct(ID_COLUMN)).alias("duplicate_id"),
        F.coalesce(
            F.max(ID_COLUMN) - F.min(ID_COLUMN) + F.lit(1) - F.countDistinct(ID_COLUMN), F.lit(0)
        ).alias("id_gaps"),
        F.count(F.when(F.col("month").isNull(), 1)).alias("null_month"),
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct_payloads = group_equal_rows(store.select(*_PAYLOAD), _PAYLOAD).agg(F.lit(1)).agg(F.count(F.lit(1)).alias("_distinct"))
    per_building = (
        _without_null_keys(store, KEYS)
        .where(F.col(ESTIMATE_COLUMN).isNotNull())
        .groupBy(*KEYS)
        .agg(F.countDistinct(ESTIMATE_COLUMN).alias("_k"))
        .agg(F.count(F.when(F.col("_k") >= 2, 1)).alias("inconsistent_estimate"))
    )
    wide = ids.crossJoin(distinct_payloads).crossJoin(per_building)
    checks = ["duplicate_id", "id_gaps", "null_month", "repeated_content", "inconsistent_estimate"]
    wide = wide.withColumn("repeated_content", F.col("_rows") - F.col("_distinct"))
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n")) for c in checks])
        ).alias("c")
    ).select("c.check", "c.n")


def store_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Id uniqueness and gaps, null months, repeated content and inconsistent estimates of the store."""
    return integrity_checks(read_store(spark, folder))


# Reference SQL (DuckDB) for the store reports.
LATEST_STORED_MONTH_SQL = f"""SELECT {STORED_COLUMNS_SQL} FROM resale_store
WHERE month = (SELECT max(month) FROM resale_store)"""

LATE_ROWS_SQL = f"""WITH {CURRENT_CTES}, {STORE_CTES}
SELECT {SOURCE_COLUMNS_SQL} FROM cur a
WHERE a.month < (SELECT m FROM mark)
  AND NOT EXISTS (SELECT 1 FROM resale_store b WHERE {same(SOURCE_COLUMNS_SQL)})"""

BOUNDARY_REINSERT_SQL = f"""WITH {CURRENT_CTES}, {STORE_CTES},
appended AS (
  SELECT * FROM candidates a WHERE NOT EXISTS (SELECT 1 FROM stored_mark b WHERE {same(PAYLOAD_COLUMNS_SQL)})
)
SELECT {", ".join("a." + c.strip() for c in PAYLOAD_COLUMNS_SQL.split(","))},
       (SELECT min(b.lease_start_mth) FROM stored_mark b WHERE {same(SOURCE_COLUMNS_SQL)}) AS stored_lease_start_mth
FROM appended a
WHERE EXISTS (SELECT 1 FROM stored_mark b WHERE {same(SOURCE_COLUMNS_SQL)})"""

_TEN = "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, lease_commence_date, remaining_lease"

REFRESH_CORRECTED_SQL = f"""WITH {CURRENT_CTES}, {STORE_CTES}
SELECT {", ".join("a." + c.strip() for c in _TEN.split(","))}, a.resale_price AS new_price,
       (SELECT min(b.resale_price) FROM stored_mark b WHERE {same(_TEN)}) AS old_price
FROM cur a
WHERE a.month = (SELECT m FROM mark)
  AND NOT EXISTS (SELECT 1 FROM stored_mark b WHERE {same(SOURCE_COLUMNS_SQL)})
  AND EXISTS (SELECT 1 FROM stored_mark b WHERE {same(_TEN)})"""

REFRESH_PREVIEW_SQL = f"""WITH {CURRENT_CTES}, {STORE_CTES}
SELECT CAST((SELECT m FROM mark) AS INTEGER) AS mark,
  (SELECT count(*) FROM stored_mark) AS stored_in_mark,
  (SELECT count(*) FROM candidates) AS candidates,
  (SELECT count(*) FROM cur a WHERE a.month < (SELECT m FROM mark)
     AND NOT EXISTS (SELECT 1 FROM resale_store b WHERE {same(SOURCE_COLUMNS_SQL)})) AS late_ignored,
  (SELECT count(*) FROM candidates a
     WHERE NOT EXISTS (SELECT 1 FROM stored_mark b WHERE {same(PAYLOAD_COLUMNS_SQL)})) AS appended_default,
  (SELECT count(*) FROM candidates a
     WHERE NOT EXISTS (SELECT 1 FROM stored_mark b WHERE {same(SOURCE_COLUMNS_SQL)})) AS appended_source"""

SNAPSHOT_MISSING_SQL = f"""WITH {CURRENT_CTES}, {STORE_CTES}
SELECT {PAYLOAD_COLUMNS_SQL} FROM snap a
WHERE NOT EXISTS (SELECT 1 FROM resale_store b WHERE {same(SOURCE_COLUMNS_SQL)})"""

STORED_MISSING_SQL = f"""WITH {CURRENT_CTES}
SELECT {STORED_COLUMNS_SQL} FROM resale_store a
WHERE a.month >= {CURRENT_PERIOD_START}
  AND NOT EXISTS (SELECT 1 FROM cur b WHERE {same(SOURCE_COLUMNS_SQL)})"""

ESTIMATE_DRIFT_SQL = f"""WITH {CURRENT_CTES},
stored AS (
  SELECT street_name, block, CAST(arg_max_null(lease_start_mth, transaction_id) AS INTEGER) AS stored_estimate
  FROM resale_store WHERE street_name IS NOT NULL AND block IS NOT NULL GROUP BY street_name, block
)
SELECT coalesce(s.street_name, e.street_name) AS street_name, coalesce(s.block, e.block) AS block,
       s.stored_estimate, e.lease_start_mth AS new_estimate,
       (e.lease_start_mth IS DISTINCT FROM s.stored_estimate) AS moved,
       CAST(e.lease_start_mth - s.stored_estimate AS INTEGER) AS shift
FROM stored s FULL OUTER JOIN est_weighted_avg e ON s.street_name = e.street_name AND s.block = e.block"""

RESTATE_SQL = f"""WITH {CURRENT_CTES}
SELECT s.transaction_id, s.month, s.town, s.flat_type, s.block, s.street_name, s.storey_range, s.floor_area_sqm,
       s.flat_model, s.lease_commence_date, s.remaining_lease, s.resale_price, e.lease_start_mth
FROM resale_store s LEFT JOIN est_weighted_avg e ON s.street_name = e.street_name AND s.block = e.block"""

STORE_INTEGRITY_SQL = f"""WITH ids AS (
  SELECT count(*) - count(DISTINCT transaction_id) AS duplicate_id,
         coalesce(max(transaction_id) - min(transaction_id) + 1 - count(DISTINCT transaction_id), 0) AS id_gaps,
         count(*) FILTER (WHERE month IS NULL) AS null_month,
         count(*) AS n_rows
  FROM resale_store
),
payloads AS (SELECT count(*) AS n_distinct FROM (SELECT DISTINCT {PAYLOAD_COLUMNS_SQL} FROM resale_store)),
per_building AS (
  SELECT count(*) AS inconsistent_estimate FROM (
    SELECT street_name, block FROM resale_store
    WHERE street_name IS NOT NULL AND block IS NOT NULL AND lease_start_mth IS NOT NULL
    GROUP BY street_name, block HAVING count(DISTINCT lease_start_mth) >= 2
  )
)
SELECT 'duplicate_id' AS "check", CAST(duplicate_id AS BIGINT) AS n FROM ids
UNION ALL SELECT 'id_gaps', CAST(id_gaps AS BIGINT) FROM ids
UNION ALL SELECT 'null_month', CAST(null_month AS BIGINT) FROM ids
UNION ALL SELECT 'repeated_content', CAST(n_rows - n_distinct AS BIGINT) FROM ids, payloads
UNION ALL SELECT 'inconsistent_estimate', CAST(inconsistent_estimate AS BIGINT) FROM per_building"""
