"""Checking deliveries before their rows reach silver and gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cdc
from tarmac.plans import pipeline
from tarmac.plans.airline import FEEDS, SOURCE_FILE, read_raw
from tarmac.plans.incremental import landed_rows
from tarmac.session import scratch_dir
from tarmac.streaming import ingest


def hold_bad_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files with their bad lines, whether each is held, and its rows that are current in silver."""
    layout = pipeline.Layout(scratch_dir(spark, "deliveries"))
    files = spark.read.parquet(f"{data_dir}/landing_files.parquet").select("dataset", "file_path")
    checked, current = [], []
    for name, feed in FEEDS.items():
        spec, landed = layout.ingest_spec(name), landed_rows(spark, data_dir, name)
        ingest.import_rows(spark, spec, read_raw(spark, data_dir, feed), "stored")
        ingest.import_rows(spark, spec, landed, "landed")
        checked.append(pipeline.hold_bad_files(spark, layout, name, landed))
    pipeline.build_silver(spark, layout)
    pipeline.refresh_gold(spark, layout)
    for name, feed in FEEDS.items():
        rows = pipeline.silver_table(spark, layout, name)
        rows = cdc.current(rows) if feed.scd_type == 2 else rows
        current.append(rows.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("n_current")))
    for reports in (checked, current):
        every = reports[0]
        for report in reports[1:]:
            every = every.unionByName(report)
        files = files.join(every.withColumnRenamed(SOURCE_FILE, "file_path"), "file_path", "left")
    return files.fillna(0, ["n_lines", "n_bad", "n_current"]).fillna(False, ["held"]).select(
        "dataset", "file_path", "n_lines", "n_bad", "held", "n_current")
