"""Stored tables and event histories on rows with known results, all made up for the test."""

import datetime as dt

import pytest

from tarmac.plans import events, maintenance


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


@pytest.fixture()
def folder(spark, tmp_lake):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_lake}/{name}.parquet")

    lineage = "last_updated timestamp, source_file string, _rescued_data string"
    write("raw_bookings", [
        ("B1", "P1", "F1", "10.00", "2025-02-01", None, at(1), "f1", None),
        ("B1", "P1", "F1", "10.00", "2025-02-03", None, at(2), "f2", None),  # its date moves
        ("B2", "P1", "F1", "5.50", "2025-02-03", None, at(1), "f1", None),
        ("B3", "P2", "F1", "n/a", "no date", None, at(1), "f1", None),
    ], f"booking_id string, passenger_id string, flight_id string, amount string, booking_date string, status string, {lineage}")
    write("raw_passengers", [("P1", "ada", "F", "x", None, at(1), "f", None)] * 2,
          f"passenger_id string, name string, gender string, nationality string, loyalty_tier string, {lineage}")
    write("raw_flights", [(f"F{i}", "a", "b", "c", f"2025-03-0{i}", at(1), "f", None) for i in (1, 2)],
          f"flight_id string, airline string, origin string, destination string, flight_date string, {lineage}")
    write("raw_airports", [("A1", "a", "b", "c", at(1), "f", None)],
          f"airport_id string, airport_name string, city string, country string, {lineage}")
    write("events", [
        (1, at(1), 7, "view", 1.0, "a"), (2, at(1, 5), 7, "view", 2.0, "b"), (3, at(2), 7, "buy", 3.0, "c"),
        (4, at(2), 7, "view", 4.0, "d"),  # wins over event 3, which shares its time
        (5, at(3), 7, "buy", 5.0, "e"), (6, at(1), 8, "buy", 6.0, "f"), (7, at(1), None, "buy", 7.0, "g"),
    ], "event_id long, ts timestamp, user_id long, event_type string, value double, props string")
    return tmp_lake


def test_fact_partitions_hold_current_bookings_only(spark, folder):
    got = {str(r.booking_date): (r.n_rows, r.revenue) for r in maintenance.fact_bookings_by_date_partition(spark, folder).collect()}
    assert got == {"2025-02-03": (2, 15.5), "None": (1, None)}


def test_balanced_write_keeps_rows_and_reports_files(spark, folder):
    got = {r.table_name: r for r in maintenance.balanced_silver_write(spark, folder).collect()}
    assert {name: r.n_rows for name, r in got.items()} == {
        "silver_bookings": 4, "silver_passengers": 1, "silver_flights": 2, "silver_airports": 1}
    assert got["silver_flights"].n_files == 2 and got["silver_airports"].n_files == 1  # one a partition
    assert all(0 < r.min_file_bytes <= r.max_file_bytes <= r.total_bytes for r in got.values())


def test_untracked_columns_come_from_the_latest_event_of_a_version(spark, folder):
    got = sorted((r.user_id, r.event_type, r.event_id, r.value, r["__START_AT"], r["__END_AT"])
                 for r in events.events_history_untracked(spark, folder).collect())
    assert got == [(7, "buy", 5, 5.0, at(3), None), (7, "view", 4, 4.0, at(1), at(3)), (8, "buy", 6, 6.0, at(1), None)]


def test_current_versions_agree_with_latest_state(spark, folder):
    got = {(r.user_id, r.event_type) for r in events.events_current_versions(spark, folder).collect()}
    assert got == {(7, "buy"), (8, "buy")} == {(r.user_id, r.event_type) for r in events.events_latest_state(spark, folder).collect()}
