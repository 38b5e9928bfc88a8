"""The queries that the command line can run by name. Each takes a session and a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rainfare.fleet import detours, flows, rebalancing, routes
from rainfare.insights import (
    dashboard,
    demand,
    sensitivity,
    sketches,
    weather_bands,
    weather_impact,
)
from rainfare.models import (
    durations,
    fares,
    forecasts,
    price_experiment,
    pricing,
    zone_clusters,
)
from rainfare.plans import (
    extract,
    gated_publish,
    incremental,
    load,
    marts,
    reissues,
    transform,
    upload_ingest,
    weather_upkeep,
    zone_upkeep,
)
from rainfare.quality import (
    audits,
    clipping,
    data_tests,
    joins,
    outliers,
    profiles,
    reconciliation,
    weather_archive,
)
from rainfare.sources import uploads, weather, zone_csv
from rainfare.streaming import trips as trip_streams
from rainfare.streaming import uploads as upload_streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query
    for query in (
        zone_csv.read_zone_csv,
        weather.flatten_weather_docs,
        weather.prepare_flat_weather,
        weather.validate_weather_docs,
        uploads.upload_schema_check,
        extract.extract_raw_snapshots,
        transform.transform_processed_trips,
        transform.daily_aggregations,
        transform.hourly_patterns,
        transform.vendor_performance,
        load.load_analytics_tables,
        load.vw_daily_revenue,
        load.vw_vendor_summary,
        marts.daily_weather_impact,
        marts.export_weather_mart,
        marts.filter_weather_mart,
        marts.dashboard_ready_mart,
        upload_ingest.ingest_trip_uploads,
        upload_ingest.upload_revenue_share,
        gated_publish.quality_gated_publish,
        incremental.incremental_monthly_load,
        reissues.apply_trip_reissues,
        reissues.reissue_row_changes,
        weather_upkeep.upsert_site_weather,
        weather_upkeep.refresh_mart_for_weather_updates,
        zone_upkeep.upsert_zone_lookup,
        zone_upkeep.zone_borough_history,
        data_tests.mart_quality_tests,
        joins.unmatched_join_keys,
        profiles.null_rates,
        profiles.valid_record_rate,
        profiles.approx_column_profile,
        outliers.outliers_3sigma,
        outliers.route_fare_outliers,
        audits.rejected_trips,
        audits.monthly_file_audit,
        audits.charge_total_mismatches,
        audits.reversed_fare_matching,
        weather_archive.site_weather_gaps,
        weather_archive.site_weather_revisions,
        reconciliation.stage_reconciliation,
        clipping.iterative_sigma_clipping,
        weather_impact.weather_impact_scores,
        weather_impact.severity_waterfall,
        weather_impact.weather_correlation,
        weather_impact.revenue_fit_quadrants,
        weather_impact.monthly_pricing_opportunity,
        weather_impact.wet_spell_revenue,
        weather_bands.severity_threshold_sweep,
        weather_bands.temperature_revenue_matrix,
        weather_impact.weather_loss_interval,
        sensitivity.borough_sensitivity,
        sensitivity.weather_loss_breakdown,
        sensitivity.hourly_weather_impact,
        sensitivity.zone_weather_loss,
        sensitivity.weather_price_multipliers,
        demand.peak_hours,
        demand.revenue_trend,
        demand.borough_summary,
        demand.vendor_monthly_share,
        demand.zone_demand_anomalies,
        dashboard.drilldown_rollup,
        dashboard.executive_summary,
        dashboard.cross_filter_cube,
        dashboard.dashboard_trip_sample,
        sketches.approx_trip_percentiles,
        sketches.approx_distinct_routes,
        flows.fleet_allocation,
        flows.zone_net_flow,
        flows.trips_in_progress,
        flows.zone_flow_rank,
        routes.top_routes_by_borough,
        routes.route_weather_slowdown,
        routes.zone_travel_times,
        detours.vendor_detours,
        rebalancing.fleet_rebalancing_plan,
        forecasts.daily_revenue_forecast,
        forecasts.zone_hour_demand_forecast,
        durations.trip_duration_model,
        fares.fare_weather_regression,
        zone_clusters.zone_demand_clusters,
        price_experiment.price_experiment_readout,
        pricing.dynamic_pricing_policy,
        trip_streams.stream_processed_trips,
        trip_streams.stream_daily_weather_impact,
        trip_streams.stream_borough_demand_windows,
        trip_streams.stream_zone_busy_periods,
        upload_streams.stream_upload_monitor,
    )
}
