"""Registry of jobs by name. Each job takes a session and the input table directory, and returns a DataFrame."""

from skytally.learning import arrivals, imputation, paths, profiles, timing
from skytally.plans import (
    airlines,
    airports,
    archive,
    backfill,
    cleaning,
    current_flights,
    directories,
    estimates,
    extraction,
    interchange,
    monitoring,
    network,
    operations,
    positions,
    quality,
    questions,
    reports,
    snapshot,
    trails,
)
from skytally.streaming import continents, flights, records, sessions

_JOBS = (
    snapshot.snapshot_etl_run,
    snapshot.preview_reports,
    snapshot.reconcile_null_spelling,
    snapshot.snapshot_changes,
    archive.archive_current_run,
    archive.flight_logbook,
    extraction.extract_live_flights,
    extraction.parse_detail_responses,
    extraction.failed_enrichments,
    cleaning.clean_flight_records,
    cleaning.flatten_nested_fields,
    cleaning.cast_nested_leaves,
    interchange.load_landed_records,
    interchange.export_flights_csv,
    quality.validate_flight_records,
    quality.missing_value_profile,
    current_flights.upsert_current_flights,
    backfill.backfill_daily_reports,
    reports.busiest_airline,
    reports.airline_flights_by_continent_pair,
    reports.active_route_distances,
    reports.longest_active_route,
    reports.avg_route_by_continent,
    reports.manufacturer_flight_counts,
    reports.model_flight_counts,
    reports.top_models_by_origin_country,
    reports.top_destination_by_continent,
    reports.airport_inout_difference,
    reports.avg_speed_by_continent,
    questions.top_regional_airline_by_continent,
    questions.avg_route_by_known_continent,
    questions.top_active_manufacturer,
    questions.top_model_by_continent,
    questions.top_models_by_airline_country,
    questions.top_destination_by_known_continent,
    questions.airport_traffic_balance,
    questions.greatest_inout_gap,
    questions.avg_speed_by_known_continent,
    questions.continent_scorecard,
    trails.assemble_trails,
    trails.merge_flight_trails,
    trails.trail_segments,
    trails.route_distance_without_spikes,
    trails.resample_trails,
    trails.flight_phase_durations,
    trails.holding_patterns,
    trails.simplify_trails,
    airlines.airline_fleet_profile,
    airlines.manufacturer_share_by_region,
    airlines.airline_punctuality,
    airlines.aircraft_turnarounds,
    airlines.airline_peak_airborne,
    airlines.airline_daily_rank_change,
    airports.busiest_routes_by_continent,
    airports.route_detour_ratio,
    airports.airport_hourly_balance,
    airports.infer_missing_origin,
    positions.hourly_active_flights,
    positions.reports_with_known_details,
    positions.traffic_density_grid,
    positions.close_encounters,
    monitoring.detail_call_health,
    monitoring.feed_delay_profile,
    monitoring.coverage_gaps,
    monitoring.missed_flights,
    directories.aircraft_registry,
    directories.complete_airport_directory,
    operations.flight_diversions,
    operations.delay_propagation,
    operations.airport_connections,
    operations.route_competition,
    records.stream_clean_records,
    records.stream_enrich_flights,
    flights.stream_active_flights_by_airline,
    flights.stream_route_distance,
    flights.stream_takeoffs_and_landings,
    sessions.stream_tracking_sessions,
    continents.stream_speed_by_continent,
    continents.stream_top_destinations,
    network.airport_hub_rank,
    network.airline_network_components,
    network.shortest_routes_from_hub,
    network.earliest_arrival_from_hub,
    network.airport_communities,
    estimates.approx_aircraft_by_airline,
    estimates.approx_rolling_aircraft_by_airport,
    estimates.approx_route_distance_quantiles,
    estimates.approx_frequent_routes,
    timing.predict_flight_duration,
    timing.predict_late_arrival,
    arrivals.predict_arrival_time,
    imputation.predict_destination,
    imputation.infer_missing_manufacturer,
    profiles.cluster_flight_profiles,
    paths.route_corridors,
    paths.unusual_trajectories,
)

JOBS = {job.__name__: job for job in _JOBS}
