"""Name-based registry of stored tables and of reports that run on a directory of input tables."""

from functools import partial

from staylens.jobs.backfill import summary_backfill_years
from staylens.jobs.named_exports import summary_by_header_names
from staylens.jobs.replay import weather_quarantine_replay
from staylens.jobs.stored_summary import (
    BOOKING_REJECTS,
    COUNTS,
    MERGED_FILES,
    stored_counts,
    summary_merge_delivery,
)
from staylens.jobs.topic_archive import ARCHIVE, topic_archive_resume
from staylens.jobs.upserts import (
    HOTEL_REJECTS,
    HOTELS,
    READINGS,
    WEATHER_REJECTS,
    hotels_incremental_upsert,
    weather_incremental_upsert,
)
from staylens.jobs.yearly_summary import (
    hotel_stay_summary,
    hotel_stay_summary_files,
    strict_run_check,
)
from staylens.models.demand import demand_temperature_fit, hotel_demand_forecast
from staylens.models.segments import hotel_segments
from staylens.models.stay_class import stay_class_model
from staylens.models.temperature_gaps import temperature_gap_model
from staylens.plans.estimates.sketches import (
    approx_busy_hotels,
    approx_profile_counts,
    approx_stay_quantiles,
)
from staylens.plans.hotels.commas import hotel_address_repair, hotel_field_recovery
from staylens.plans.hotels.history import (
    hotel_as_text,
    hotel_change_history,
    hotel_exact_duplicates,
)
from staylens.plans.hotels.places import (
    hotel_districts,
    hotel_duplicate_clusters,
    hotel_geohash_check,
    summary_by_house,
)
from staylens.plans.ingest.bookings import (
    bookings_cleaned,
    bookings_quarantine,
    bookings_typed,
    lenient_dates,
    stay_classes,
)
from staylens.plans.ingest.deliveries import (
    booking_files_audit,
    delivery_column_profile,
    scan_bookings_csv,
)
from staylens.plans.ingest.topics import (
    hotel_quarantine,
    hotels_latest,
    hotels_parsed,
    topic_offsets_report,
    weather_latest,
    weather_parsed,
    weather_quarantine,
)
from staylens.plans.quality.columns import input_column_profile
from staylens.plans.quality.doubts import doubtful_stay_causes, repeated_booking_ids
from staylens.plans.quality.losses import (
    booking_funnel,
    bookings_without_weather,
    hotel_source_reconciliation,
    hotels_without_record,
)
from staylens.plans.summary.hotel_summary import (
    hotel_drilldown,
    profile_counts,
    summary_preview_top20,
)
from staylens.plans.summary.what_if import (
    summary_custom_bands,
    summary_restatement,
    summary_without_repeats,
    temperature_threshold_sweep,
)
from staylens.plans.trends.guests import family_stay_preference, stay_mix_by_temperature
from staylens.plans.trends.periods import (
    hotel_nightly_occupancy,
    stay_summary_by_month,
    summary_year_over_year,
)
from staylens.plans.trends.regions import stay_summary_by_region, top_hotels_per_country
from staylens.plans.weather.climate import geohash_monthly_climate, whole_stay_weather
from staylens.plans.weather.coverage import weather_coverage_gaps, weather_revisions
from staylens.plans.weather.delays import weather_delay_sweep
from staylens.plans.weather.outliers import weather_outliers
from staylens.plans.weather.rescue import (
    checkin_weather_asof,
    checkin_weather_nearby,
    summary_with_rescued_weather,
)
from staylens.storage.table_store import TableStore
from staylens.streaming.amendments import (
    AMENDED_SUMMARY,
    CURRENT_BOOKINGS,
    amended_summary,
    stream_booking_amendments,
)
from staylens.streaming.arriving_bookings import (
    WARM_BOOKINGS,
    stream_booking_files,
    stream_running_summary,
)
from staylens.streaming.closing_summary import (
    EXCLUDED_EVENTS,
    stream_summary_bounded_lateness,
)
from staylens.streaming.latest_tables import (
    LIVE_HOTELS,
    LIVE_READINGS,
    REJECTED_MESSAGES,
    stream_hotels_latest,
    stream_weather_latest,
)
from staylens.streaming.live_summary import (
    SUMMARY,
    live_summary,
    stream_summary_corrections,
)
from staylens.streaming.topic_health import DAILY_METRICS, stream_topic_health

REPORTS_BY_CATEGORY = {
    "Publishing the summary": (
        hotel_stay_summary,
        hotel_stay_summary_files,
        strict_run_check,
        summary_backfill_years,
        summary_by_header_names,
        summary_preview_top20,
        profile_counts,
        hotel_drilldown,
    ),
    "Loading bookings": (
        scan_bookings_csv,
        booking_files_audit,
        delivery_column_profile,
        bookings_typed,
        bookings_quarantine,
        lenient_dates,
        stay_classes,
        bookings_cleaned,
    ),
    "Loading the topics": (
        hotels_parsed,
        hotels_latest,
        hotel_quarantine,
        weather_parsed,
        weather_latest,
        weather_quarantine,
        topic_offsets_report,
    ),
    "Incremental loads": (
        hotels_incremental_upsert,
        weather_incremental_upsert,
        weather_quarantine_replay,
        summary_merge_delivery,
        topic_archive_resume,
    ),
    "Streams": (
        stream_hotels_latest,
        stream_weather_latest,
        stream_topic_health,
        stream_booking_files,
        stream_running_summary,
        stream_booking_amendments,
        stream_summary_corrections,
        stream_summary_bounded_lateness,
    ),
    "Data quality": (
        input_column_profile,
        booking_funnel,
        bookings_without_weather,
        hotels_without_record,
        hotel_source_reconciliation,
        repeated_booking_ids,
        doubtful_stay_causes,
    ),
    "Hotel records": (
        hotel_address_repair,
        hotel_field_recovery,
        hotel_exact_duplicates,
        hotel_change_history,
        hotel_as_text,
        hotel_geohash_check,
        hotel_duplicate_clusters,
        hotel_districts,
    ),
    "Weather": (
        weather_coverage_gaps,
        weather_revisions,
        weather_outliers,
        weather_delay_sweep,
        checkin_weather_asof,
        checkin_weather_nearby,
        whole_stay_weather,
        geohash_monthly_climate,
    ),
    "The summary under other rules": (
        temperature_threshold_sweep,
        summary_custom_bands,
        summary_restatement,
        summary_without_repeats,
        summary_with_rescued_weather,
        summary_by_house,
    ),
    "Trends": (
        stay_summary_by_region,
        top_hotels_per_country,
        stay_summary_by_month,
        summary_year_over_year,
        hotel_nightly_occupancy,
        family_stay_preference,
        stay_mix_by_temperature,
    ),
    "Estimates and models": (
        approx_profile_counts,
        approx_stay_quantiles,
        approx_busy_hotels,
        hotel_segments,
        stay_class_model,
        temperature_gap_model,
        demand_temperature_fit,
        hotel_demand_forecast,
    ),
}

REPORTS = {
    report.__name__: report
    for reports in REPORTS_BY_CATEGORY.values()
    for report in reports
}

_PLAIN_TABLES = (
    HOTELS,
    READINGS,
    LIVE_HOTELS,
    LIVE_READINGS,
    DAILY_METRICS,
    MERGED_FILES,
    BOOKING_REJECTS,
    HOTEL_REJECTS,
    WEATHER_REJECTS,
    REJECTED_MESSAGES,
    EXCLUDED_EVENTS,
    WARM_BOOKINGS,
    CURRENT_BOOKINGS,
    ARCHIVE,
)

# Maps each table name to its reader. Summaries are stored as counts and ranked on read.
STORED_TABLES = {
    COUNTS.name: stored_counts,
    SUMMARY.name: live_summary,
    AMENDED_SUMMARY.name: amended_summary,
    **{table.name: partial(TableStore.read, table=table) for table in _PLAIN_TABLES},
}
