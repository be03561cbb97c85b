import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans.airline import BOOKINGS, read_raw
from tarmac.session import MOST_SPLIT_BYTES, SPLIT_BYTES

TINY = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}


def test_partitions_follow_the_data(spark, tmp_lake):
    """A table of many partitions' size isn't dealt out to the session's few."""
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("booking_id"), F.lit(at).alias("last_updated"))
    rows.write.parquet(f"{tmp_lake}/{BOOKINGS.raw_table}.parquet")
    for name, value in TINY.items():
        spark.conf.set(name, value)
    try:
        dealt = read_raw(spark, tmp_lake, BOOKINGS).repartition("booking_id")
        n = dealt.select(F.spark_partition_id().alias("part")).distinct().count()
    finally:
        for name in TINY:
            spark.conf.unset(name)
    assert n > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_tasks_scan_small_splits(spark, sf_small):
    """Reports hold what a task scans in memory; a session's own smaller limit stays."""
    try:
        for usual, expected in (("128m", MOST_SPLIT_BYTES), ("1m", 2**20)):
            spark.conf.set(SPLIT_BYTES, usual)
            read_raw(spark, sf_small, BOOKINGS)
            assert spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() == expected
    finally:
        spark.conf.unset(SPLIT_BYTES)
