"""Silver and gold tables of a data folder, built by stream and kept in storage.

The raw tables are read as bronze streams: rules run on each batch, accepted rows are
merged, and the table is written partitioned and with balanced files. Gold tables are
refreshed from the stored silver tables. Each call builds its tables in a new folder of
the shared scratch area and returns a DataFrame that reads the stored files.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import pipeline
from tarmac.plans.airline import FEEDS, PASSENGERS, Feed, quarantined, read_raw
from tarmac.session import scratch_dir
from tarmac.sources.tables import BatchTable
from tarmac.streaming import silver

# Passengers with every change kept, beside the table of their latest state.
PASSENGER_HISTORY = replace(PASSENGERS, scd_type=2)


def _stream(spark: SparkSession, data_dir: str, layout: pipeline.Layout, feed: Feed) -> silver.SilverSpec:
    """Bring the feed's silver table up to date with its bronze table."""
    spec = replace(layout.silver_spec(feed.name), feed=feed, bronze_dir=f"{data_dir}/{feed.raw_table}.parquet")
    silver.start(spark, spec, read_raw(spark, data_dir, feed).schema).awaitTermination()
    return spec


def silver_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    layout = pipeline.Layout(scratch_dir(spark, f"silver-{feed.name}"))
    return silver.read(spark, _stream(spark, data_dir, layout, feed))


def gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    layout = pipeline.Layout(scratch_dir(spark, name))
    _stream(spark, data_dir, layout, FEEDS["bookings" if name == "fact_bookings" else name.removeprefix("dim_")])
    pipeline.refresh_gold(spark, layout)
    return pipeline.gold_table(spark, layout, name)


def quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that drop rules remove, one stored batch per feed."""
    table = BatchTable(spark, scratch_dir(spark, "quarantine"))
    for i, feed in enumerate(FEEDS.values()):
        table.append(quarantined(read_raw(spark, data_dir, feed), feed), i)
    return table.read()
