"""Revenue per airline maintained continuously from the silver streams.

The booking fact is never rescanned. After each booking batch, the open
versions of the touched bookings before and after the merge are compared and
their difference, rolled up per flight, is added to a stored per-flight table
(bookings, non-NULL amounts, revenue in cents). A booking that changes flight or
amount thus moves its contribution instead of counting twice. The airline
report is the per-flight table joined to the latest flight dimension, so a
refresh costs one pass over the flights, whichever stream triggered it.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.money import cents
from tarmac.operators import cdc
from tarmac.sources.tables import BatchTable, VersionedTable
from tarmac.streaming.silver import SilverSpec
from tarmac.streaming.silver import table as silver_table

_LOCK = threading.Lock()


@dataclass(frozen=True)
class RevenueSpec:
    bookings: SilverSpec
    flights: SilverSpec
    root: str

    @property
    def per_flight(self) -> str:
        return f"{self.root}/per_flight"

    @property
    def report(self) -> str:
        return f"{self.root}/revenue_by_airline"


def _per_flight(open_versions: DataFrame, sign: int) -> DataFrame:
    return open_versions.groupBy("flight_id").agg(
        (F.count(F.lit(1)) * sign).alias("n"),
        (F.count("amount") * sign).alias("n_amounts"),
        (F.coalesce(F.sum(cents("amount")), F.lit(0).cast("decimal(38,2)")) * sign).alias("rev"),
    )


def apply_bookings_batch(spark: SparkSession, spec: RevenueSpec, batch_id: int) -> None:
    """Fold one merged booking batch into the per-flight table."""
    state = VersionedTable(spark, spec.per_flight)
    if state.has_version(batch_id):
        return
    hist = silver_table(spark, spec.bookings)
    # The batch's accepted changes name the bookings it touched.
    log = BatchTable(spark, spec.bookings.change_log)
    if not log.has_batch(batch_id):
        return  # no row of the batch was accepted
    keys = spark.read.parquet(f"{log.root}/{log.name(batch_id)}").select("booking_id").distinct()
    after_version, before_version = hist.latest_with(batch_id), hist.latest_with(batch_id - 1)
    # A merge writes the rows of just these bookings, unless the table was rewritten since.
    merged_alone = before_version is not None and after_version == before_version + 1
    after = hist.replacing_rows(after_version) if merged_alone else None
    after = hist.read(after_version).join(keys, "booking_id", "left_semi") if after is None else after
    delta = _per_flight(cdc.current(after), 1)
    if before_version is not None:
        before = cdc.current(hist.read(before_version)).join(keys, "booking_id", "left_semi")
        delta = delta.unionByName(_per_flight(before, -1))
    previous = state.read(below=batch_id)
    if previous is not None:
        delta = delta.unionByName(previous)
    merged = delta.groupBy("flight_id").agg(F.sum("n").alias("n"), F.sum("n_amounts").alias("n_amounts"),
                                            F.sum("rev").alias("rev"))
    state.write(merged.where(F.col("n") != 0), batch_id)


def refresh_report(spark: SparkSession, spec: RevenueSpec) -> None:
    """Publish the airline report from the per-flight table and latest flights."""
    with _LOCK:
        state = VersionedTable(spark, spec.per_flight).read()
        flights = silver_table(spark, spec.flights).read()
        if state is None:
            return
        dims = flights.select("flight_id", "airline") if flights is not None else spark.createDataFrame(
            [], "flight_id string, airline string"
        )
        joined = state.join(dims, "flight_id", "left")
        report = joined.groupBy("airline").agg(
            F.sum("n").alias("n_bookings"),
            F.when(F.sum("n_amounts") > 0, F.sum("rev")).cast("double").alias("revenue"),
        )
        table = VersionedTable(spark, spec.report)
        table.write(report, (table.latest() or 0) + 1)


def read_report(spark: SparkSession, spec: RevenueSpec) -> DataFrame | None:
    return VersionedTable(spark, spec.report).read()


def start(
    spark: SparkSession,
    spec: RevenueSpec,
    bookings_schema: str,
    flights_schema: str,
    bookings_per_trigger: int | None = None,
    flights_per_trigger: int | None = None,
    on_bookings_batch=None,
):
    """Start the booking and flight silver streams with the report maintained
    after every batch of either; returns (bookings query, flights query).
    ``on_bookings_batch`` runs after the report update of each booking batch."""
    from tarmac.streaming import silver

    def after_bookings(batch_id: int) -> None:
        apply_bookings_batch(spark, spec, batch_id)
        refresh_report(spark, spec)
        if on_bookings_batch is not None:
            on_bookings_batch(batch_id)

    def after_flights(batch_id: int) -> None:
        refresh_report(spark, spec)

    flights = silver.start(spark, spec.flights, flights_schema, max_files_per_trigger=flights_per_trigger,
                           on_batch_written=after_flights)
    bookings = silver.start(spark, spec.bookings, bookings_schema, max_files_per_trigger=bookings_per_trigger,
                            on_batch_written=after_bookings)
    return bookings, flights
