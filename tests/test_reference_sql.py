"""Every query with reference SQL returns exactly the rows DuckDB computes from it."""

import pytest

from brewlayer.plans import gold, history, silver

from .conftest import assert_same_rows, data_dir, duck

CASES = {
    "latest_snapshot_key": (silver.latest_snapshot_key, silver.LATEST_SNAPSHOT_KEY_SQL),
    "snapshot_listing": (silver.snapshot_listing, silver.SNAPSHOT_LISTING_SQL),
    "snapshot_name_time": (silver.snapshot_name_time, silver.SNAPSHOT_NAME_TIME_SQL),
    "snapshot_integrity_check": (silver.snapshot_integrity_check, silver.SNAPSHOT_INTEGRITY_SQL),
    "silver_clean": (silver.silver_clean, silver.SILVER_CLEAN_SQL),
    "conform_silver_schema": (silver.conform_silver_schema, silver.CONFORM_SILVER_SCHEMA_SQL),
    "partitioned_silver_roundtrip": (silver.partitioned_silver_roundtrip, silver.PARTITIONED_SILVER_ROUNDTRIP_SQL),
    "dedup_by_id": (silver.dedup_by_id, silver.DEDUP_BY_ID_SQL),
    "required_fields_filter": (silver.required_fields_filter, silver.REQUIRED_FIELDS_FILTER_SQL),
    "quarantine_rejected_rows": (silver.quarantine_rejected_rows, silver.QUARANTINE_REJECTED_ROWS_SQL),
    "normalize_text_profiles": (silver.normalize_text_profiles, silver.NORMALIZE_TEXT_PROFILES_SQL),
    "merge_address": (silver.merge_address, silver.MERGE_ADDRESS_SQL),
    "cast_coordinates": (silver.cast_coordinates, silver.CAST_COORDINATES_SQL),
    "active_flag": (silver.active_flag, silver.ACTIVE_FLAG_SQL),
    "drop_unused_columns": (silver.drop_unused_columns, silver.DROP_UNUSED_COLUMNS_SQL),
    "invalid_coordinates": (silver.invalid_coordinates, silver.INVALID_COORDINATES_SQL),
    "type_spelling_variants": (silver.type_spelling_variants, silver.TYPE_SPELLING_VARIANTS_SQL),
    "silver_partition_counts": (silver.silver_partition_counts, silver.SILVER_PARTITION_COUNTS_SQL),
    "silver_country_slice": (silver.silver_country_slice, silver.SILVER_COUNTRY_SLICE_SQL),
    "ascii_fold": (silver.ascii_fold_documents, silver.ASCII_FOLD_SQL),
    "gold_type_country_report": (gold.gold_type_country_report, gold.GOLD_TYPE_COUNTRY_REPORT_SQL),
    "report_parquet_roundtrip": (gold.report_parquet_roundtrip, gold.REPORT_PARQUET_ROUNDTRIP_SQL),
    "active_count_by_state": (gold.active_count_by_state, gold.ACTIVE_COUNT_BY_STATE_SQL),
    "gold_top_active_states": (gold.gold_top_active_states, gold.GOLD_TOP_ACTIVE_STATES_SQL),
    "top_k_states": (gold.top_k_states, gold.TOP_K_STATES_SQL),
    "active_filter": (gold.active_filter, gold.ACTIVE_FILTER_SQL),
    "count_by_country": (gold.count_by_country, gold.COUNT_BY_COUNTRY_SQL),
    "top_states_by_country": (gold.top_states_by_country, gold.TOP_STATES_BY_COUNTRY_SQL),
    "top_cities": (gold.top_cities, gold.TOP_CITIES_SQL),
    "coordinate_coverage_by_country": (gold.coordinate_coverage_by_country, gold.COORDINATE_COVERAGE_BY_COUNTRY_SQL),
    "state_name_collisions": (gold.state_name_collisions, gold.STATE_NAME_COLLISIONS_SQL),
    "silver_validation": (gold.silver_validation, gold.SILVER_VALIDATION_SQL),
    "approx_top_states": (gold.approx_top_states, gold.APPROX_TOP_STATES_SQL),
    "silver_all_snapshots": (history.silver_all_snapshots, history.SILVER_ALL_SNAPSHOTS_SQL),
    "active_counts_by_snapshot": (history.active_counts_by_snapshot, history.ACTIVE_COUNTS_BY_SNAPSHOT_SQL),
    "type_country_trend": (history.type_country_trend, history.TYPE_COUNTRY_TREND_SQL),
    "brewery_lifetimes": (history.brewery_lifetimes, history.BREWERY_LIFETIMES_SQL),
    "openings_and_closures_by_snapshot": (history.openings_and_closures_by_snapshot,
                                          history.OPENINGS_AND_CLOSURES_BY_SNAPSHOT_SQL),
    "snapshot_diff_latest": (history.snapshot_diff_latest, history.SNAPSHOT_DIFF_LATEST_SQL),
    "brewery_history_scd2": (history.brewery_history_scd2, history.BREWERY_HISTORY_SCD2_SQL),
    "silver_incremental_upsert": (history.silver_incremental_upsert, history.SILVER_INCREMENTAL_UPSERT_SQL),
    "duplicate_ids_in_snapshot": (history.duplicate_ids_in_snapshot, history.DUPLICATE_IDS_IN_SNAPSHOT_SQL),
    "null_profile_by_column": (history.null_profile_by_column, history.NULL_PROFILE_BY_COLUMN_SQL),
    "dedup_by_id_ordered": (history.dedup_by_id_ordered, history.DEDUP_BY_ID_ORDERED_SQL),
    "brewery_moves": (history.brewery_moves_between_snapshots, history.BREWERY_MOVES_SQL),
    "brewery_survival": (history.brewery_survival, history.BREWERY_SURVIVAL_SQL),
    "silver_freshness": (silver.silver_freshness, silver.SILVER_FRESHNESS_SQL),
    "counts_with_subtotals": (gold.counts_with_subtotals, gold.COUNTS_WITH_SUBTOTALS_SQL),
    "misspelt_places": (gold.misspelt_places, gold.MISSPELT_PLACES_SQL),
    "row_count_jumps": (history.row_count_jumps, history.ROW_COUNT_JUMPS_SQL),
    "silver_live_during_fetch": (silver.silver_live_during_fetch, silver.SILVER_LIVE_DURING_FETCH_SQL),
    "silver_rebuild_times": (silver.silver_rebuild_times, silver.SILVER_REBUILD_TIMES_SQL),
    "type_transitions": (history.brewery_type_transitions, history.TYPE_TRANSITIONS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, scale):
    query, sql = CASES[name]
    root = data_dir(scale)
    assert_same_rows(query(spark, root), duck(root), sql)
