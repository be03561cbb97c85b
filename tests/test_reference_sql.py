"""Spark jobs against independent DuckDB reference SQL over the same tables."""

import pytest
from helpers import assert_same, duckdb_rows

from tarmac.plans import events, gold, governance
from tarmac.plans import feed_reports
from tarmac.plans.reference_sql import REFERENCE_SQL

JOBS = {
    "bookings_clean_view": gold.bookings_clean_view,
    "passengers_clean_view": gold.passengers_clean_view,
    "flights_clean_view": gold.flights_clean_view,
    "airports_clean_view": gold.airports_clean_view,
    "silver_bookings": gold.silver_bookings,
    "silver_passengers": gold.silver_passengers,
    "silver_flights": gold.silver_flights,
    "silver_airports": gold.silver_airports,
    "fact_bookings": gold.fact_bookings,
    "dim_flights": gold.dim_flights,
    "revenue_by_airline": gold.revenue_by_airline,
    "daily_revenue": gold.daily_revenue,
    "revenue_by_route": gold.revenue_by_route,
    "quality_rule_metrics": gold.quality_rule_metrics,
    "events_type_history": events.events_type_history,
    "events_latest_state": events.events_latest_state,
    "stale_landing_files": feed_reports.stale_landing_files,
    "effective_privileges": governance.effective_privileges,
    "access_audit": governance.access_audit,
    "dim_passengers": gold.dim_passengers,
    "dim_airports": gold.dim_airports,
    "revenue_by_nationality": gold.revenue_by_nationality,
    "revenue_by_airline_month": gold.revenue_by_airline_month,
    "top_passengers_by_revenue": gold.top_passengers_by_revenue,
    "orphan_bookings": gold.orphan_bookings,
    "invalid_route_flights": gold.invalid_route_flights,
    "negative_amount_bookings": gold.negative_amount_bookings,
    "flight_booking_load": gold.flight_booking_load,
    "airline_route_network": gold.airline_route_network,
    "bookings_star": gold.bookings_star,
    "booking_history_as_of": gold.booking_history_as_of,
    "booking_change_summary": feed_reports.booking_change_summary,
    "booking_status_transitions": feed_reports.booking_status_transitions,
    "airport_city_collisions": feed_reports.airport_city_collisions,
    "events_dedup_changes": events.events_dedup_changes,
    "events_history_day_ties": events.events_history_day_ties,
    "file_ingest_report": feed_reports.file_ingest_report,
    "rescued_rows_report": feed_reports.rescued_rows_report,
    "denied_reads_by_principal": governance.denied_reads_by_principal,
    "revenue_by_airline_as_of": gold.revenue_by_airline_as_of,
    "hot_key_report": feed_reports.hot_key_report,
    "duplicate_rows_report": feed_reports.duplicate_rows_report,
    "quality_quarantine": gold.quality_quarantine,
    "append_only_commits": feed_reports.append_only_commits,
    "flight_reschedules": feed_reports.flight_reschedules,
    "resent_files": feed_reports.resent_files,
    "schema_drift_report": feed_reports.schema_drift_report,
    "daily_fact_snapshot": gold.daily_fact_snapshot,
    "passenger_history": gold.passenger_history,
    "booking_curve_by_airline": gold.booking_curve_by_airline,
    "revenue_bridge_by_airline": gold.revenue_bridge_by_airline,
    "revenue_by_tier_at_booking": gold.revenue_by_tier_at_booking,
    "privilege_usage": governance.privilege_usage,
    "booking_line_fates": feed_reports.booking_line_fates,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, sf_small, name):
    got = JOBS[name](spark, sf_small).collect()
    assert_same(got, duckdb_rows(sf_small, REFERENCE_SQL[name]))


@pytest.mark.parametrize("name", ["silver_bookings", "revenue_by_airline", "quality_rule_metrics",
                                  "silver_passengers", "access_audit", "events_type_history",
                                  "file_ingest_report", "bookings_star", "events_dedup_changes",
                                  "booking_change_summary", "flight_booking_load", "top_passengers_by_revenue",
                                  "passenger_history", "booking_curve_by_airline", "revenue_bridge_by_airline",
                                  "revenue_by_tier_at_booking", "privilege_usage", "quality_quarantine", "booking_line_fates"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    got = JOBS[name](spark, odd_dir).collect()
    assert_same(got, duckdb_rows(odd_dir, REFERENCE_SQL[name]))
