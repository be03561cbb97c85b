"""What stale copies of bookings files change when they are merged, and how to undo it.

A file is late or stale when it was modified before the newest file that landed ahead
of it. Its lines carry the time they landed, so they overwrite newer bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators import cdc
from tarmac.plans import pipeline
from tarmac.plans.airline import BOOKINGS, LAST_UPDATED, RESCUED, SOURCE_FILE, accepted_changes, read_raw
from tarmac.plans.feed_reports import older_than_seen
from tarmac.plans.incremental import landed_rows
from tarmac.session import scratch_dir
from tarmac.streaming import ingest

LANDED = ("landing_files", "late_files")
KEY = BOOKINGS.key
TRACKED = ("passenger_id", "flight_id", "amount", "booking_date", "status", "channel")


def stale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late or stale bookings files: ``file_path, landed_at, modified_at``."""
    files = spark.read.parquet(*[f"{data_dir}/{t}.parquet" for t in LANDED]).where(F.col("dataset") == BOOKINGS.name)
    return older_than_seen(files).select("file_path", "landed_at", "modified_at")


def late_file_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bookings each late or stale file touched, added and changed when merged.

    Files are merged in the order they landed. What a merge changes is found without
    merging: a booking's current version before a file is the greatest by ingest time
    among all rows that arrived before, a running maximum over its files.
    """
    stale = stale_files(spark, data_dir)
    landed = accepted_changes(landed_rows(spark, data_dir, BOOKINGS.name, *LANDED).drop(RESCUED), BOOKINGS)
    per_file = cdc.dedup(landed, [KEY, SOURCE_FILE], LAST_UPDATED).withColumn(
        "arrival", F.struct(F.col(LAST_UPDATED).alias("at"), F.col(SOURCE_FILE).alias("file")))
    before = cdc.latest(accepted_changes(read_raw(spark, data_dir, BOOKINGS).drop(RESCUED), BOOKINGS),
                        [KEY], LAST_UPDATED, [SOURCE_FILE])
    touched = per_file.join(stale, F.col(SOURCE_FILE) == F.col("file_path"), "left_semi").select(KEY).distinct()
    # Stored bookings have no arrival, which sorts first.
    rows = per_file.unionByName(before, allowMissingColumns=True).join(touched, KEY, "left_semi").select(
        KEY, "arrival", F.struct(LAST_UPDATED, SOURCE_FILE, F.struct(*TRACKED).alias("values")).alias("version"))
    earlier = Window.partitionBy(KEY).orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    merged = rows.withColumn("was", F.max("version").over(earlier)).where("arrival is not null")
    changed = F.col("was").isNotNull() & ~F.greatest("was", "version")["values"].eqNullSafe(F.col("was.values"))
    impact = merged.groupBy(F.col("arrival.file").alias("file_path")).agg(
        F.count(F.lit(1)).alias("n_bookings"), F.count_if(F.col("was").isNull()).alias("n_new"),
        F.count_if(changed).alias("n_changed"))
    return stale.join(impact, "file_path", "left").fillna(0, ["n_bookings", "n_new", "n_changed"])


def withdraw_stale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking history after stale files were merged and then withdrawn."""
    layout = pipeline.Layout(scratch_dir(spark, "withdrawal"))
    bronze = layout.ingest_spec(BOOKINGS.name)
    ingest.import_rows(spark, bronze, read_raw(spark, data_dir, BOOKINGS), "stored")
    ingest.import_rows(spark, bronze, landed_rows(spark, data_dir, BOOKINGS.name, *LANDED), "landed")
    pipeline.build_silver(spark, layout, [BOOKINGS.name])
    pipeline.refresh_gold(spark, layout)
    stale = stale_files(spark, data_dir).select(F.col("file_path").alias(SOURCE_FILE))
    pipeline.withdraw_files(spark, layout, BOOKINGS.name, stale)
    return pipeline.silver_table(spark, layout, BOOKINGS.name).select(
        KEY, *TRACKED, LAST_UPDATED, SOURCE_FILE, cdc.START_AT, cdc.END_AT)


def fact_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bookings that each of two refreshes of the fact inserted or changed, for copies of the fact elsewhere."""
    layout = pipeline.Layout(scratch_dir(spark, "change-feed"))
    deliveries = {"stored": read_raw(spark, data_dir, BOOKINGS)}
    deliveries |= {t: landed_rows(spark, data_dir, BOOKINGS.name, t) for t in LANDED}
    for name, rows in deliveries.items():
        ingest.import_rows(spark, layout.ingest_spec(BOOKINGS.name), rows, name)
        pipeline.build_silver(spark, layout, [BOOKINGS.name])
        pipeline.refresh_gold(spark, layout)
    return pipeline.gold_changes(spark, layout, "fact_bookings").select(
        "refresh", KEY, "change", "flight_id", "passenger_id", "booking_date", "amount",
        F.col("was.booking_date").alias("old_booking_date"))
