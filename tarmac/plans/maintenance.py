"""Table maintenance: partitioned gold writes, balanced silver files, compaction.

All writes publish a new immutable version folder (``VersionedTable``), so a
reader sees either the old files or the new ones, never a mix, and rows that
moved to another partition cannot linger in the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.money import cents
from tarmac.plans.airline import FEEDS, Lake
from tarmac.session import scratch_dir
from tarmac.sources.tables import VersionedTable

SILVER_TABLES = {f"silver_{name}": name for name in FEEDS}


def file_stats(spark: SparkSession, table: VersionedTable, name: str, version: int | None = None) -> DataFrame:
    """Row and file counts of one table version; file sizes come from the
    listing (driver metadata), rows from a count over the version."""
    files = table.files(version)
    sizes = [size for _, size in files]
    rows = table.read(version).select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.lit(name).alias("table_name"),
        rows.alias("n_rows"),
        F.lit(len(files)).cast("bigint").alias("n_files"),
        F.lit(sum(sizes)).cast("bigint").alias("total_bytes"),
        F.lit(min(sizes) if sizes else 0).cast("bigint").alias("min_file_bytes"),
        F.lit(max(sizes) if sizes else 0).cast("bigint").alias("max_file_bytes"),
    )


def compact(table: VersionedTable) -> int:
    """Rewrite the latest version whole, into fewer, larger files, as a new version,
    keeping partitioning; returns the new version number.

    Safe beside a running merge: whoever publishes second starts again on top of
    the other's version.
    """
    return table.compact()


def fact_bookings_by_date_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact partitioned by booking_date (a new version replaces any
    earlier copy), read it back and count each partition."""
    fact = Lake.from_raw(spark, data_dir).fact()
    table = VersionedTable(spark, scratch_dir(spark, "fact-by-date"), "booking_date")
    version = (table.latest() or 0) + 1
    table.write(fact, version)
    back = table.read(version)
    return back.groupBy("booking_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(cents("amount")).cast("double").alias("revenue"),
    )


def balanced_silver_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every silver table with rebalanced output (adaptive execution sizes
    the files) and report rows, files and file sizes per table."""
    lake = Lake.from_raw(spark, data_dir)
    root = scratch_dir(spark, "balanced-silver")
    out = None
    for name, feed_name in SILVER_TABLES.items():
        table = VersionedTable(spark, f"{root}/{name}", FEEDS[feed_name].partition_by)
        table.write(lake.silver(feed_name), 0, balanced=True)
        stats = file_stats(spark, table, name, 0)
        out = stats if out is None else out.unionByName(stats)
    return out
