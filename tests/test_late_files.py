"""Stale files: what they change, and their withdrawal. All rows are made up for the test."""

import datetime as dt

import pytest
from helpers import assert_same

from tarmac.operators import cdc
from tarmac.plans import late_files
from tarmac.plans.airline import  silver
from tarmac.sources import tables as stored_tables

HEADER = "booking_id,passenger_id,flight_id,amount,booking_date\n"


def day(n):
    return dt.datetime(2025, 3, n)


@pytest.fixture()
def tables(spark, tmp_lake):
    raw = [("B1", "100.00", day(1)), ("B2", "200.00", day(1)), ("B2", "250.00", day(2)), (None, "5.00", day(2))]
    spark.createDataFrame(
        [(b, "P1", "F1", a, "2025-01-01", None, t, f"file:/raw/{t.day}", None) for b, a, t in raw],
        "booking_id string, passenger_id string, flight_id string, amount string, booking_date string, status string,"
        "last_updated timestamp, source_file string, _rescued_data string",
    ).write.parquet(f"{tmp_lake}/raw_bookings.parquet")

    def line(booking, amount):
        return f"{booking},P1,F1,{amount},2025-01-01\n"

    files = {
        "landing_files": [
            ("file:/l/a", day(10), day(10), line("B1", "110.00") + line("B3", "30.00")),
            ("file:/l/b", day(11), day(2), line("B2", "200.00") + line("B1", "110.0") + line("B4", "4") * 2 + line("", "9")),
            ("file:/l/empty", day(12), day(3), ""),
        ],
        "late_files": [
            ("file:/l/c", day(13), day(13), line("B2", "300.00")),
            ("file:/l/d", day(14), day(1), line("B2", "200.00") + line("B3", "30.00") + line("B4", "5.00")),
        ],
    }
    for name, rows in files.items():
        spark.createDataFrame([(p, "bookings", at, m, HEADER + body if body else "") for p, at, m, body in rows],
                              "file_path string, dataset string, landed_at timestamp, modified_at timestamp, body string"
                              ).write.parquet(f"{tmp_lake}/{name}.parquet")
    return tmp_lake


def test_impact_of_stale_files(spark, tables):
    got = {r.file_path: (r.n_bookings, r.n_new, r.n_changed) for r in late_files.late_file_impact(spark, tables).collect()}
    assert got == {"file:/l/b": (3, 1, 1), "file:/l/empty": (0, 0, 0), "file:/l/d": (3, 0, 2)}


def test_many_changed_bookings_give_the_same_feed(spark, tables, monkeypatch):
    few = late_files.fact_change_feed(spark, tables).collect()
    monkeypatch.setattr(cdc, "MANY_CHANGES", 0)
    monkeypatch.setattr(stored_tables, "MANY_KEYS_BYTES", 0)
    assert_same(late_files.fact_change_feed(spark, tables).collect(), few)


def test_change_feed_turns_one_fact_into_the_next(spark, tables):
    got = {(r.refresh, r.booking_id): (r.change, r.amount) for r in late_files.fact_change_feed(spark, tables).collect()}
    assert got == {
        (1, "B1"): ("update", 110.0), (1, "B2"): ("update", 200.0), (1, "B3"): ("insert", 30.0),
        (1, "B4"): ("insert", 4.0), (2, "B4"): ("update", 5.0),  # B2 ends at 200 again, B3 is sent unchanged
    }
