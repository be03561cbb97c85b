"""Silver and gold stay complete across old files, compaction and missing feeds.

All rows are made up for the test.
"""

import datetime as dt
import os

import pytest

from tarmac.plans import pipeline
from tarmac.plans.airline import FEEDS, accepted_changes, silver_from_changes
from tarmac.plans.maintenance import compact
from tarmac.sources import catalog
from tarmac.sources.tables import VersionedTable
from tarmac.streaming import silver


def _land(layout, dataset, name, text):
    folder = layout.landing(dataset).removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as out:
        out.write(text)


def _bookings(*ids):
    return "booking_id,passenger_id,flight_id,amount,booking_date\n" + "".join(
        f"{i},P1,F1,10.00,2024-12-01\n" for i in ids)


def test_one_feed_compaction_old_files_and_gold_versions(spark, tmp_lake):
    layout = pipeline.Layout(tmp_lake)
    _land(layout, "bookings", "a", _bookings("B1"))
    counts = {r.table_name: r.n_rows for r in pipeline.run(spark, layout).collect()}
    assert counts["fact_bookings"] == 1 and counts["dim_passengers"] == 0

    # Feeds that have not landed have empty tables. Rows that rules drop leave a table as it is.
    assert pipeline.silver_table(spark, layout, "flights").count() == 0
    _land(layout, "flights", "a", "flight_id,airline,origin,destination,flight_date\nF1,a,b,c,not a date\n")

    # Compaction makes a table version; the next batch must still be applied.
    compact(silver.table(spark, layout.silver_spec("bookings")))
    _land(layout, "bookings", "b", _bookings("B2", "B3"))
    pipeline.ingest_bronze(spark, layout)
    # Bronze files may look a month old when silver reads them.
    month_ago = dt.datetime.now().timestamp() - 30 * 86400
    for folder, _, files in os.walk(layout.silver_spec("bookings").bronze_dir.removeprefix("file:")):
        for name in files:
            os.utime(f"{folder}/{name}", (month_ago, month_ago))
    pipeline.build_silver(spark, layout)
    assert {r.booking_id for r in pipeline.silver_table(spark, layout, "bookings").collect()} == {"B1", "B2", "B3"}

    assert silver.table(spark, layout.silver_spec("flights")).versions() == [0]

    pipeline.refresh_gold(spark, layout)
    before = VersionedTable(spark, layout.gold("fact_bookings")).versions()
    _land(layout, "airports", "a", "airport_id,airport_name,city,country\nA1,a,b,c\n")
    pipeline.run(spark, layout)
    assert VersionedTable(spark, layout.gold("fact_bookings")).versions() == before


def test_changes_are_reduced_before_the_history(spark):
    """A booking sent many times at one instant is one change."""
    rows = [("B1", f"{n}.00", "2024-12-01", dt.datetime(2025, 1, 1 + n % 2), f"file:/{n}") for n in range(50)]
    bronze = spark.createDataFrame(rows, "booking_id string, amount string, booking_date string, "
                                         "last_updated timestamp, source_file string")
    for column in ("passenger_id", "flight_id"):
        bronze = bronze.selectExpr("*", f"'x' as {column}")
    got = silver_from_changes(accepted_changes(bronze, FEEDS["bookings"]), FEEDS["bookings"]).collect()
    assert len(got) == 2


def test_publishing_refuses_to_drop_a_managed_table(spark, tmp_lake):
    spark.sql("CREATE SCHEMA IF NOT EXISTS upkeep")
    spark.range(3).write.mode("overwrite").saveAsTable("upkeep.kept")
    table = catalog.Published("upkeep", "kept", tmp_lake, spark.range(1).schema, "made up")
    with pytest.raises(ValueError, match="managed"):
        catalog.publish(spark, table)
    assert spark.table("upkeep.kept").count() == 3
    spark.sql("DROP TABLE upkeep.kept")
