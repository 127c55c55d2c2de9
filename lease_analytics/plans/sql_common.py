"""Shared pieces of the reference SQL (DuckDB dialect) that state what the jobs compute.

Each query module keeps its own reference SQL as a constant beside the query;
these common table expressions are the parts they share.  The tables are
expected as views under their own names.
"""

# Month index of period text, and months of duration text.
MONTH_INDEX = (
    "(CAST(split_part({c}, '-', 1) AS INTEGER) * 12 + CAST(split_part({c}, '-', 2) AS INTEGER))"
)
DURATION_MONTHS = (
    r"(CAST(regexp_extract({c}, '^\s*(\d+)', 1) AS INTEGER) * 12"
    r" + COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, 'years\s*(\d+)', 1), '') AS INTEGER), 0))"
)

# The current extract normalised (11 source columns), plus implied starts.
CURRENT_CTES = f"""
cur AS (
  SELECT
    CAST({MONTH_INDEX.format(c='month')} AS INTEGER) AS month,
    town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
    CAST(lease_commence_date * 12 AS INTEGER) AS lease_commence_date,
    CAST({DURATION_MONTHS.format(c='remaining_lease')} AS INTEGER) AS remaining_lease,
    resale_price
  FROM resale_current
),
obs_all AS (
  SELECT street_name, block, month, remaining_lease, CAST(month + remaining_lease - 1188 AS INTEGER) AS s
  FROM cur
),
obs AS (
  SELECT street_name, block, s FROM obs_all WHERE street_name IS NOT NULL AND block IS NOT NULL
),
freq AS (
  SELECT street_name, block, s, count(*) AS n FROM obs GROUP BY street_name, block, s
),
est_weighted_avg AS (
  SELECT street_name, block,
         CAST(round_even(sum(s)::DOUBLE / count(*), 0) AS INTEGER) AS lease_start_mth
  FROM obs GROUP BY street_name, block
),
est_mode AS (
  SELECT street_name, block, CAST(s AS INTEGER) AS lease_start_mth FROM (
    SELECT *, row_number() OVER (PARTITION BY street_name, block ORDER BY n DESC, s ASC) AS rn FROM freq
  ) WHERE rn = 1
),
islands AS (
  SELECT street_name, block, s,
         s - row_number() OVER (PARTITION BY street_name, block ORDER BY s) AS g
  FROM (SELECT DISTINCT street_name, block, s FROM obs)
),
runs AS (
  SELECT street_name, block, CAST(min(s) AS INTEGER) AS lo, CAST(max(s) AS INTEGER) AS hi,
         CAST(count(*) AS INTEGER) AS length
  FROM islands GROUP BY street_name, block, g
),
best_run AS (
  SELECT *, count(*) OVER (PARTITION BY street_name, block) AS n_runs FROM (
    SELECT *, row_number() OVER (PARTITION BY street_name, block ORDER BY length DESC, lo ASC) AS rn FROM runs
  )
),
est_longest_median AS (
  SELECT street_name, block, CAST(round_even((lo + hi) / 2.0, 0) AS INTEGER) AS lease_start_mth
  FROM best_run WHERE rn = 1
),
est_all AS (
  SELECT 'weighted_avg' AS method, * FROM est_weighted_avg
  UNION ALL SELECT 'longest_median', * FROM est_longest_median
  UNION ALL SELECT 'mode', * FROM est_mode
),
residuals AS (
  SELECT e.method, o.street_name, o.block, o.month, o.remaining_lease,
         CAST(e.lease_start_mth - o.s AS INTEGER) AS delta
  FROM obs_all o JOIN est_all e ON o.street_name = e.street_name AND o.block = e.block
)"""

# The legacy extracts stacked by name on their common columns, then the full history.
HISTORY_CTES = f"""
legacy AS (
  SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         lease_commence_date, resale_price FROM resale_1990s
  UNION ALL SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         lease_commence_date, resale_price FROM resale_2000s
  UNION ALL SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         lease_commence_date, resale_price FROM resale_2012
  UNION ALL SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
         lease_commence_date, resale_price FROM resale_2015
),
sales AS (
  SELECT CAST({MONTH_INDEX.format(c='month')} AS INTEGER) AS month, town, flat_type, block, street_name,
         storey_range, floor_area_sqm, flat_model, CAST(lease_commence_date * 12 AS INTEGER) AS lease_commence_date,
         CAST(NULL AS INTEGER) AS remaining_lease, resale_price
  FROM legacy
  UNION ALL SELECT * FROM cur
),
history AS (
  SELECT s.*, e.lease_start_mth FROM sales s
  LEFT JOIN est_weighted_avg e ON s.street_name = e.street_name AND s.block = e.block
)"""

# Null-safe equality of the eleven source columns between aliases a and b.
SOURCE_COLUMNS_SQL = (
    "month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model, "
    "lease_commence_date, remaining_lease, resale_price"
)
PAYLOAD_COLUMNS_SQL = SOURCE_COLUMNS_SQL + ", lease_start_mth"
STORED_COLUMNS_SQL = "transaction_id, " + PAYLOAD_COLUMNS_SQL


def same(cols: str, a: str = "a", b: str = "b") -> str:
    """Null-safe equality of a comma-separated column list between two aliases."""
    return " AND ".join(f"{a}.{c.strip()} IS NOT DISTINCT FROM {b}.{c.strip()}" for c in cols.split(","))


def order_nulls_first(cols: str) -> str:
    """An ORDER BY list, ascending with nulls first."""
    return ", ".join(f"{c.strip()} ASC NULLS FIRST" for c in cols.split(","))


# Newest stored month and the enriched snapshot, for refresh reports.
STORE_CTES = f"""
mark AS (SELECT max(month) AS m FROM resale_store),
stored_mark AS (SELECT * FROM resale_store WHERE month = (SELECT m FROM mark)),
snap AS (
  SELECT c.*, e.lease_start_mth FROM cur c
  LEFT JOIN est_weighted_avg e ON c.street_name = e.street_name AND c.block = e.block
),
candidates AS (SELECT * FROM snap WHERE (SELECT m FROM mark) IS NULL OR month >= (SELECT m FROM mark))"""
