"""Reports on landed files and raw tables. All rows are made up for the test."""

import datetime as dt

from tarmac.plans import feed_reports
from tarmac.plans.maintenance import compact
from tarmac.sources.tables import VersionedTable


def _day(n, hour=0):
    return dt.datetime(2025, 1, n, hour)


def test_resent_files_are_found_and_changed_ones_are_not(spark, tmp_lake):
    def rows(name, day, *bookings):
        return [(b, "P1", "F1", amount, "2024-12-01", None, None, _day(day), f"file:/{name}.csv") for b, amount in bookings]

    spark.createDataFrame(
        rows("a", 1, ("B1", "1.00"), ("B2", "2.00"))
        + rows("again", 2, ("B2", "2.00"), ("B1", "1.00"), ("B1", "1.00"))  # other order, a row twice
        + rows("changed", 3, ("B1", "1.00"), ("B2", "3.00"))
        + rows("part", 4, ("B1", "1.00"))
        + rows("third", 5, ("B1", "1.00"), ("B2", "2.00")),
        "booking_id string, passenger_id string, flight_id string, amount string, booking_date string, "
        "status string, _rescued_data string, last_updated timestamp, source_file string",
    ).write.parquet(f"{tmp_lake}/raw_bookings.parquet")
    got = {tuple(r) for r in feed_reports.resent_files(spark, tmp_lake).collect()}
    assert got == {("file:/again.csv", _day(2), "file:/a.csv", 2), ("file:/third.csv", _day(5), "file:/a.csv", 2)}


def test_stale_files_within_and_across_days(spark, tmp_lake):
    files = [
        ("a", "bookings", _day(5, 1), _day(4)),
        ("b", "bookings", _day(5, 2), _day(3)),  # older than a file of the same day
        ("c", "bookings", _day(5, 3), _day(4)),  # as old as the newest is not stale
        ("d", "bookings", _day(7, 1), _day(2)),  # older than a file two days before
        ("e", "bookings", _day(8, 1), _day(6)),
        ("f", "flights", _day(9, 1), _day(1)),  # another feed
    ]
    spark.createDataFrame(
        [(*f, "") for f in files], "file_path string, dataset string, landed_at timestamp, modified_at timestamp, body string"
    ).write.parquet(f"{tmp_lake}/landing_files.parquet")
    assert {r.file_path for r in feed_reports.stale_landing_files(spark, tmp_lake).collect()} == {"b", "d"}


def test_compaction_keeps_every_row(spark, tmp_lake):
    table = VersionedTable(spark, tmp_lake, "day")
    rows = [(i % 7, f"2025-01-0{1 + i % 2}", None if i % 5 == 0 else "ü") for i in range(60)]
    table.write(spark.createDataFrame(rows, "n int, day string, note string").repartition(6), 0)
    version = compact(table)
    back = table.read(version).select("n", "day", "note").collect()
    assert sorted(map(str, back)) == sorted(map(str, table.read(0).select("n", "day", "note").collect()))
    assert len(back) == len(rows)
