"""Bronze ingestion stream over a landing folder (files made up for the test)."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tarmac.plans.pipeline import Layout
from tarmac.streaming import ingest


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _land(spec, name, text, mtime=None):
    path = os.path.join(_local(spec.landing_dir), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    if mtime is not None:
        os.utime(path, (mtime, mtime))


def _run(spark, spec, clock):
    ingest.start(spark, spec, ingest_time=clock).awaitTermination()
    return ingest.read_bronze(spark, spec)


def test_old_files_widening_and_rerun(spark, tmp_lake):
    spec = Layout(tmp_lake).ingest_spec("bookings")
    t1, t2 = dt.datetime(2025, 3, 1, 12, 0, 0, 123456), dt.datetime(2025, 3, 2, 8, 30, 0, 654321)
    _land(spec, "2025/03/01/a.csv", "booking_id,amount\nB1,10\nB2,20\n")
    clock = spark.createDataFrame(
        [("file:" + os.path.join(_local(spec.landing_dir), "2025/03/01/a.csv"), t1),
         ("file:" + os.path.join(_local(spec.landing_dir), "2025/03/02/old copy.csv"), t2)],
        ingest.ARRIVAL_LOG_SCHEMA,
    ).withColumn("source_file", F.regexp_replace("source_file", " ", "%20"))
    first = _run(spark, spec, clock)
    assert first.count() == 2

    # A late copy whose modification time is two months old, bringing a new column.
    sixty_days_ago = time.time() - 60 * 86400
    _land(spec, "2025/03/02/old copy.csv", "BOOKING_ID,amount,Promo\nB3,30,spring\n", mtime=sixty_days_ago)
    second = _run(spark, spec, clock)
    rows = {r.booking_id: r for r in second.collect()}
    assert set(rows) == {"B1", "B2", "B3"}
    assert "promo" in second.columns and rows["B3"].promo == "spring" and rows["B1"].promo is None
    assert rows["B3"].last_updated == t2 and rows["B1"].last_updated == t1
    assert rows["B3"].source_file.endswith("/2025/03/02/old%20copy.csv")

    third = _run(spark, spec, clock)
    assert third.count() == 3
