"""Every query with a reference statement returns the same rows as DuckDB does."""

import pytest

import starmart.plans.sql as reference
from starmart.plans import deliveries, feed, fleet, loads, open_data, pipeline, quality, reload, reports, taxi, zones
from tests.compare import compare, data_root

JOBS = {
    "trips_clean": taxi.trips_clean_job,
    "datetime_dim": taxi.datetime_dim_job,
    "datetime_dim_per_trip": taxi.datetime_dim_per_trip_job,
    "passenger_count_dim": taxi.passenger_count_dim_job,
    "trip_distance_dim": taxi.trip_distance_dim_job,
    "rate_code_dim": taxi.rate_code_dim_job,
    "pickup_location_dim": taxi.pickup_location_dim_job,
    "dropoff_location_dim": taxi.dropoff_location_dim_job,
    "payment_type_dim": taxi.payment_type_dim_job,
    "fact_table": taxi.fact_table_job,
    "fact_table_positional": taxi.fact_table_positional_job,
    "tbl_analytics": taxi.tbl_analytics_job,
    "tbl_analytics_positional": taxi.tbl_analytics_positional_job,
    "relationship_audit": taxi.relationship_audit_job,
    "preview_limit": taxi.preview_limit_job,
    "star_tables_publish": pipeline.star_tables_publish_job,
    "trip_star_schema_build": pipeline.trip_star_schema_build_job,
    "report_summary": pipeline.report_summary_job,
    "trips_by_pickup_date_write": pipeline.trips_by_pickup_date_write_job,
    "wildcard_table_copy": pipeline.wildcard_table_copy_job,
    "merge_part_files": pipeline.merge_part_files_job,
    "raw_trip_landing": pipeline.raw_trip_landing_job,
    "hourly_trip_profile": reports.hourly_trip_profile_job,
    "daily_vendor_kpis": reports.daily_vendor_kpis_job,
    "payment_mix": reports.payment_mix_job,
    "tip_rate_by_hour": reports.tip_rate_by_hour_job,
    "rate_code_fare_per_mile": reports.rate_code_fare_per_mile_job,
    "top_pickup_locations": reports.top_pickup_locations_job,
    "top_routes": reports.top_routes_job,
    "airport_rate_share_daily": reports.airport_rate_share_daily_job,
    "trip_duration_histogram": reports.trip_duration_histogram_job,
    "passenger_count_distribution": reports.passenger_count_distribution_job,
    "distance_band_summary": reports.distance_band_summary_job,
    "monthly_revenue_rollup": reports.monthly_revenue_rollup_job,
    "revenue_cube_payment_rate": reports.revenue_cube_payment_rate_job,
    "running_daily_revenue": reports.running_daily_revenue_job,
    "top_fares_per_day": reports.top_fares_per_day_job,
    "week_over_week_change": reports.week_over_week_change_job,
    "weekday_hour_pivot": reports.weekday_hour_pivot_job,
    "vendor_share_by_week": reports.vendor_share_by_week_job,
    "trip_duration_percentiles": reports.trip_duration_percentiles_job,
    "hot_pickup_point_profile": reports.hot_pickup_point_profile_job,
    "store_and_forward_share": reports.store_and_forward_share_job,
    "location_grid_summary": reports.location_grid_summary_job,
    "trip_validity_flags": reports.trip_validity_flags_job,
    "vendor_quality_scorecard": reports.vendor_quality_scorecard_job,
    "star_reconciliation": reports.star_reconciliation_job,
    "fare_per_mile_regression": reports.fare_per_mile_regression_job,
    "column_profile": quality.column_profile_job,
    "duplicate_trip_report": quality.duplicate_trip_report_job,
    "late_arrival_report": quality.late_arrival_report_job,
    "trip_speed_outliers": quality.trip_speed_outliers_job,
    "fare_component_check": quality.fare_component_check_job,
    "daily_report_restatement": quality.daily_report_restatement_job,
    "dimension_growth_by_week": quality.dimension_growth_by_week_job,
    "file_manifest_reconcile": loads.file_manifest_reconcile_job,
    "load_run_summary": loads.load_run_summary_job,
    "trip_load_resume": reload.trip_load_resume_job,
    "duplicate_delivery_report": loads.duplicate_delivery_report_job,
    "trip_revenue_by_zone": zones.trip_revenue_by_zone_job,
    "peak_trips_under_way": fleet.peak_trips_under_way_job,
    "publish_lag_by_week": fleet.publish_lag_by_week_job,
    "delivery_receipts": deliveries.delivery_receipts_job,
    "fact_scd_vendor": fleet.fact_scd_vendor_job,
    "report_feed_refresh": feed.report_feed_refresh_job,
    "open_data_release": open_data.open_data_release_job,
}

SQL = reference.reference_sql()
CHECKED = sorted(n for n in JOBS if n in SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_query_matches_reference_sql(spark, name, sf):
    root = data_root(sf)
    compare(JOBS[name](spark, root), root, SQL[name])
