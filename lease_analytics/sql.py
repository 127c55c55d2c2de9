"""Reference SQL for the queries whose results SQL can state, keyed by query name.

Each statement is DuckDB SQL over the data folder's tables registered as
views under their own names; it lives beside its query's code and is
gathered here so tests can compare every query with its statement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lease_analytics.plans import audits, buildings, comparables, estimates, history, refresh, reports, scoring

# query name -> (query function of (spark, data folder), reference SQL)
REFERENCE_QUERIES: dict[str, tuple[Callable[[SparkSession, str], DataFrame], str]] = {
    "estimate_lease_starts_weighted_avg": (
        estimates.estimate_lease_starts_weighted_avg,
        estimates.WEIGHTED_AVG_ESTIMATES_SQL,
    ),
    "estimate_lease_starts_mode": (estimates.estimate_lease_starts_mode, estimates.MODE_ESTIMATES_SQL),
    "estimate_lease_starts_longest_median": (
        estimates.estimate_lease_starts_longest_median,
        estimates.LONGEST_MEDIAN_ESTIMATES_SQL,
    ),
    "build_resale_history": (history.build_resale_history, history.HISTORY_SQL),
    "build_resale_history_all_methods": (
        history.build_resale_history_all_methods,
        history.HISTORY_ALL_METHODS_SQL,
    ),
    "remaining_lease_at_sale": (history.remaining_lease_at_sale, history.REMAINING_LEASE_AT_SALE_SQL),
    "buildings_without_estimate": (history.buildings_without_estimate, history.BUILDINGS_WITHOUT_ESTIMATE_SQL),
    "building_register": (buildings.building_register, buildings.BUILDING_REGISTER_SQL),
    "legacy_building_lease_starts": (buildings.legacy_building_lease_starts, buildings.LEGACY_STARTS_SQL),
    "price_against_comparable_sales": (comparables.price_against_comparable_sales, comparables.COMPARABLE_SALES_SQL),
    "initial_load_resale_table": (refresh.initial_load_resale_table, refresh.INITIAL_LOAD_SQL),
    "refresh_into_empty_table": (refresh.refresh_into_empty_table, refresh.REFRESH_INTO_EMPTY_SQL),
    "estimator_scorecard": (scoring.estimator_scorecard, scoring.SCORECARD_SQL),
    "scorecard_by_town": (scoring.scorecard_by_town, scoring.SCORECARD_BY_TOWN_SQL),
    "scorecard_by_flat_type": (scoring.scorecard_by_flat_type, scoring.SCORECARD_BY_FLAT_TYPE_SQL),
    "scorecard_by_sale_year": (scoring.scorecard_by_sale_year, scoring.SCORECARD_BY_SALE_YEAR_SQL),
    "residual_histogram": (scoring.residual_histogram, scoring.RESIDUAL_HISTOGRAM_SQL),
    "sale_residuals": (scoring.sale_residuals, scoring.SALE_RESIDUALS_SQL),
    "estimate_confidence_by_building": (
        scoring.estimate_confidence_by_building,
        scoring.ESTIMATE_CONFIDENCE_SQL,
    ),
    "normalize_current_extract": (reports.normalize_current_extract, reports.NORMALIZED_CURRENT_SQL),
    "implied_starts": (reports.implied_starts, reports.IMPLIED_STARTS_SQL),
    "implied_start_frequencies": (reports.implied_start_frequencies, reports.IMPLIED_START_FREQUENCIES_SQL),
    "distinct_implied_starts": (reports.distinct_implied_starts, reports.DISTINCT_IMPLIED_STARTS_SQL),
    "modal_candidates": (reports.modal_candidates, reports.MODAL_CANDIDATES_SQL),
    "consecutive_runs": (reports.consecutive_runs, reports.CONSECUTIVE_RUNS_SQL),
    "longest_runs": (reports.longest_runs, reports.LONGEST_RUNS_SQL),
    "estimate_method_disagreement": (reports.estimate_method_disagreement, reports.METHOD_DISAGREEMENT_SQL),
    "published_vs_estimated_start": (reports.published_vs_estimated_start, reports.PUBLISHED_VS_ESTIMATED_SQL),
    "latest_sale_per_building": (reports.latest_sale_per_building, reports.LATEST_SALE_SQL),
    "duplicate_sales_report": (reports.duplicate_sales_report, reports.DUPLICATE_SALES_SQL),
    "validate_current_extract": (reports.validate_current_extract, reports.VALIDATE_CURRENT_SQL),
    "approx_buildings_per_town": (reports.approx_buildings_per_town, reports.BUILDINGS_PER_TOWN_SQL),
    "price_per_sqm_by_town_month": (reports.price_per_sqm_by_town_month, reports.PRICE_PER_SQM_SQL),
    "lease_decay_curve": (reports.lease_decay_curve, reports.LEASE_DECAY_SQL),
    "extract_inventory": (reports.extract_inventory, reports.EXTRACT_INVENTORY_SQL),
    "estimate_stability_over_snapshots": (
        reports.estimate_stability_over_snapshots,
        reports.ESTIMATE_STABILITY_SQL,
    ),
    "latest_stored_month_rows": (audits.latest_stored_month_rows, audits.LATEST_STORED_MONTH_SQL),
    "late_rows_ignored_by_refresh": (audits.late_rows_ignored_by_refresh, audits.LATE_ROWS_SQL),
    "boundary_reinsert_rows": (audits.boundary_reinsert_rows, audits.BOUNDARY_REINSERT_SQL),
    "refresh_corrected_rows": (audits.refresh_corrected_rows, audits.REFRESH_CORRECTED_SQL),
    "refresh_preview_counts": (audits.refresh_preview_counts, audits.REFRESH_PREVIEW_SQL),
    "snapshot_rows_missing_from_store": (audits.snapshot_rows_missing_from_store, audits.SNAPSHOT_MISSING_SQL),
    "stored_rows_missing_from_snapshot": (audits.stored_rows_missing_from_snapshot, audits.STORED_MISSING_SQL),
    "estimate_drift_since_load": (audits.estimate_drift_since_load, audits.ESTIMATE_DRIFT_SQL),
    "restate_stored_estimates": (audits.restate_stored_estimates, audits.RESTATE_SQL),
    "store_integrity_check": (audits.store_integrity_check, audits.STORE_INTEGRITY_SQL),
}


def reference_sql() -> dict[str, str]:
    """Query name to reference SQL."""
    return {name: sql for name, (_, sql) in REFERENCE_QUERIES.items()}
