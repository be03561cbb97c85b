"""Batch jobs over the bronze-shaped raw tables of a data folder.

Each function takes ``(spark, data_dir)`` where ``data_dir`` holds the tables
as ``<name>.parquet``. The silver, quarantine and gold tables are built and stored
first (``tarmac.plans.layers``). Views and reports are lazy: Spark plans the whole
chain (clean, rules, merge, star join, aggregation) from the raw scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cdc
from tarmac.plans import layers, reports
from tarmac.plans.airline import FEEDS, Lake, read_raw, rule_metrics, silver


def _lake(spark: SparkSession, data_dir: str) -> Lake:
    return Lake.from_raw(spark, data_dir)


# ------------------------------------------------------------------ silver layer

def bookings_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).clean_view("bookings")


def passengers_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).clean_view("passengers")


def flights_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).clean_view("flights")


def airports_clean_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lake(spark, data_dir).clean_view("airports")


def silver_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_table(spark, data_dir, FEEDS["bookings"])


def silver_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_table(spark, data_dir, FEEDS["passengers"])


def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_table(spark, data_dir, FEEDS["flights"])


def silver_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.silver_table(spark, data_dir, FEEDS["airports"])


def quality_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for feed in FEEDS.values():
        m = rule_metrics(read_raw(spark, data_dir, feed), feed)
        out = m if out is None else out.unionByName(m)
    return out


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.quarantine_table(spark, data_dir)


def passenger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a passenger's profile and loyalty tier, as versions."""
    return layers.silver_table(spark, data_dir, layers.PASSENGER_HISTORY)


# ------------------------------------------------------------------ gold layer

def dim_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_table(spark, data_dir, "dim_passengers")


def dim_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_table(spark, data_dir, "dim_flights")


def dim_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_table(spark, data_dir, "dim_airports")


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers.gold_table(spark, data_dir, "fact_bookings")


def revenue_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.revenue_by_airline(lake.fact(), lake.dim("flights"))


def revenue_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.revenue_by_route(lake.fact(), lake.dim("flights"))


def revenue_by_airline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.revenue_by_airline_month(lake.fact(), lake.dim("flights"))


def revenue_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.revenue_by_nationality(lake.fact(), lake.dim("passengers"))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_revenue(_lake(spark, data_dir).fact())


def top_passengers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.top_passengers_by_revenue(lake.fact(), lake.dim("passengers"))


def bookings_star(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.bookings_star(lake.fact(), lake.dim("flights"), lake.dim("passengers"))


def orphan_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.orphan_bookings(lake.fact(), lake.dim("flights"), lake.dim("passengers"))


def invalid_route_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.invalid_route_flights(_lake(spark, data_dir).dim("flights"))


def negative_amount_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.negative_amount_bookings(_lake(spark, data_dir).fact())


def flight_booking_load(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.flight_booking_load(lake.fact(), lake.dim("flights"))


def airline_route_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airline_route_network(_lake(spark, data_dir).dim("flights"))


def amount_percentiles_by_airline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.amount_percentiles_by_airline(lake.fact(), lake.dim("flights"))


def distinct_passengers_by_airline_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.distinct_passengers_by_airline(lake.fact(), lake.dim("flights"))


def top_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = _lake(spark, data_dir)
    return reports.top_routes(lake.fact(), lake.dim("flights"))


# ------------------------------------------------------------------ history reports

def booking_history_as_of(spark: SparkSession, data_dir: str, instant: str = "2025-02-15T00:00:00Z") -> DataFrame:
    hist = _lake(spark, data_dir).silver("bookings")
    at = F.lit(instant).cast("timestamp")
    return cdc.as_of(hist, at).select(
        "booking_id", "passenger_id", "flight_id", "amount", "booking_date", "status", cdc.START_AT
    )


def revenue_by_airline_as_of(spark: SparkSession, data_dir: str, instant: str = "2025-02-15T00:00:00Z") -> DataFrame:
    """Revenue per airline restated as the bookings stood at ``instant`` (the
    version of each booking valid then), against today's flight dimension."""
    lake = _lake(spark, data_dir)
    at = F.lit(instant).cast("timestamp")
    then = cdc.as_of(lake.silver("bookings"), at).select("booking_id", "flight_id", "passenger_id", "amount")
    return reports.revenue_by_airline(then, lake.dim("flights"))


def daily_fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-in-time fact: bookings and revenue as they stood at the end of each day."""
    return reports.daily_snapshot(_lake(spark, data_dir).silver("bookings"))


def booking_curve_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early each airline's flights sell, by days before departure."""
    lake = _lake(spark, data_dir)
    return reports.booking_curve(lake.fact(), lake.dim("flights"))


def revenue_bridge_by_airline(spark: SparkSession, data_dir: str, opening: str = "2025-02-15T00:00:00Z",
                              closing: str = "2025-03-15T00:00:00Z") -> DataFrame:
    """What moved each airline's revenue between two instants."""
    lake = _lake(spark, data_dir)
    return reports.revenue_bridge(lake.silver("bookings"), lake.dim("flights"),
                                  F.lit(opening).cast("timestamp"), F.lit(closing).cast("timestamp"))


def revenue_by_tier_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per loyalty tier that passengers held when their booking came in."""
    lake = _lake(spark, data_dir)
    passengers = silver(lake.bronze["passengers"], layers.PASSENGER_HISTORY)
    return reports.revenue_by_tier_at_booking(lake.silver("bookings"), passengers)
