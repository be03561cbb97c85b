"""The airline-bookings lakehouse: four feeds through bronze, silver and gold.

Feeds: bookings (history kept, type 2), passengers, flights and airports
(latest row kept, type 1). Each feed has a cleaning step and quality rules that
run before its change merge, so rules see cleaned values.

Every function here is a pure DataFrame transformation; the streaming jobs in
``tarmac.streaming`` and the batch reports call the same functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import parse_date, parse_double, tidy_text
from tarmac.operators import cdc
from tarmac.operators.quality import DROP, FAILED_RULES, WARN, Rule, keep_valid, metrics, quarantine
from tarmac.session import ensure_fine_shuffles, ensure_small_splits

LAST_UPDATED = "last_updated"
SOURCE_FILE = "source_file"
RESCUED = "_rescued_data"
LINEAGE = (LAST_UPDATED, SOURCE_FILE, RESCUED)


@dataclass(frozen=True)
class Feed:
    """One CSV feed: its key, expected columns, cleaning, rules and silver shape."""

    name: str
    key: str
    columns: tuple[str, ...]
    optional: tuple[str, ...] = ()
    cleaning: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()
    scd_type: int = 1
    partition_by: str | None = None
    raw_table: str = ""

    @property
    def data_columns(self) -> tuple[str, ...]:
        return self.columns + self.optional

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        return self.data_columns + LINEAGE


BOOKINGS = Feed(
    name="bookings",
    key="booking_id",
    columns=("booking_id", "passenger_id", "flight_id", "amount", "booking_date"),
    optional=("status", "channel"),
    cleaning={"amount": parse_double, "booking_date": parse_date},
    rules=(
        Rule("valid_booking_id", "booking_id IS NOT NULL", DROP),
        Rule("valid_price", "amount >= 0", WARN),
    ),
    scd_type=2,
    partition_by="booking_date",
    raw_table="raw_bookings",
)

PASSENGERS = Feed(
    name="passengers",
    key="passenger_id",
    columns=("passenger_id", "name", "gender", "nationality"),
    optional=("loyalty_tier",),
    cleaning={"name": tidy_text, "gender": tidy_text, "nationality": tidy_text},
    rules=(
        Rule("valid_passenger_id", "passenger_id IS NOT NULL", DROP),
        Rule("valid_name", "name IS NOT NULL", DROP),
        Rule("valid_gender", "gender IN ('Male', 'Female', 'Other')", WARN),
    ),
    raw_table="raw_passengers",
)

FLIGHTS = Feed(
    name="flights",
    key="flight_id",
    columns=("flight_id", "airline", "origin", "destination", "flight_date"),
    cleaning={"airline": tidy_text, "origin": tidy_text, "destination": tidy_text, "flight_date": parse_date},
    rules=(
        Rule("valid_flight_id", "flight_id IS NOT NULL", DROP),
        Rule("valid_flight_date", "flight_date IS NOT NULL", DROP),
        Rule("valid_route", "origin != destination", WARN),
    ),
    partition_by="flight_date",
    raw_table="raw_flights",
)

AIRPORTS = Feed(
    name="airports",
    key="airport_id",
    columns=("airport_id", "airport_name", "city", "country"),
    cleaning={"airport_name": tidy_text, "city": tidy_text, "country": tidy_text},
    rules=(
        Rule("valid_airport_id", "airport_id IS NOT NULL", DROP),
        Rule("valid_airport_name", "airport_name IS NOT NULL", DROP),
        Rule("valid_airport_city", "city IS NOT NULL", DROP),
        Rule("valid_airport_country", "country IS NOT NULL", DROP),
    ),
    raw_table="raw_airports",
)

FEEDS: dict[str, Feed] = {f.name: f for f in (BOOKINGS, PASSENGERS, FLIGHTS, AIRPORTS)}


# ---------------------------------------------------------------- bronze input

def read_raw(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """A bronze-shaped table stored as ``<data_dir>/<raw_table>.parquet``."""
    ensure_fine_shuffles(spark)
    ensure_small_splits(spark)
    return spark.read.parquet(f"{data_dir}/{feed.raw_table}.parquet")


def order_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """Known data columns first, then other data columns, then lineage."""
    known = [c for c in feed.data_columns if c in df.columns]
    extra = [c for c in df.columns if c not in known and c not in LINEAGE]
    lineage = [c for c in LINEAGE if c in df.columns]
    return df.select(*known, *extra, *lineage)


# ---------------------------------------------------------------- silver

def cleaned(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's cleaning; the rescue column is left out. Unknown
    columns flow through unchanged."""
    df = bronze.withColumns({c: fn(F.col(c)) for c, fn in feed.cleaning.items() if c in bronze.columns})
    return df.drop(RESCUED)


def clean_view(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Cleaned rows that pass the drop rules, with the warn rules they fail
    (a feed without warn rules gets no flag column)."""
    has_warn = any(r.action == WARN for r in feed.rules)
    return keep_valid(cleaned(bronze, feed), feed.rules, FAILED_RULES if has_warn else None)


def rule_metrics(bronze: DataFrame, feed: Feed) -> DataFrame:
    return metrics(cleaned(bronze, feed), feed.rules, feed.name)


def quarantined(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Rows a drop rule removes, shaped for the shared quarantine table."""
    df = bronze.withColumns({c: fn(F.col(c)) for c, fn in feed.cleaning.items() if c in bronze.columns})
    q = quarantine(df, feed.rules, FAILED_RULES)
    raw_line = F.col(RESCUED) if RESCUED in bronze.columns else F.lit(None).cast("string")
    return q.select(
        F.lit(feed.name).alias("dataset"),
        F.col(feed.key).alias("record_key"),
        F.col(SOURCE_FILE),
        F.col(LAST_UPDATED),
        raw_line.alias("raw_line"),
        F.col(FAILED_RULES),
    )


def tracked_columns(columns: list[str], feed: Feed) -> list[str]:
    return [c for c in columns if c not in (feed.key, LAST_UPDATED, SOURCE_FILE, RESCUED, FAILED_RULES)]


def accepted_changes(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Rows that reach the change merge."""
    return clean_view(bronze, feed).drop(FAILED_RULES)


def silver_from_changes(changes: DataFrame, feed: Feed) -> DataFrame:
    """Type 1 latest state or type 2 history of accepted changes, sequenced by
    ingest time with the source file as first tie-break.
    """
    if feed.scd_type == 2:
        return cdc.history(
            changes,
            keys=[feed.key],
            sequence=LAST_UPDATED,
            tracked=tracked_columns(changes.columns, feed),
            carry=[LAST_UPDATED, SOURCE_FILE],
            tie_break=[SOURCE_FILE],
        )
    return cdc.latest(changes, [feed.key], LAST_UPDATED, tie_break=[SOURCE_FILE])


def silver(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Silver state from bronze rows. The rescue column is not read: silver never uses it."""
    return silver_from_changes(accepted_changes(bronze.drop(RESCUED), feed), feed)


def rebuilt_silver(
    stored: DataFrame, batch_changes: DataFrame, feed: Feed, change_log: DataFrame | None = None
) -> DataFrame:
    """The silver rows of every key in a batch of accepted changes, after the batch.

    They replace the stored rows of these keys. A type 2 table also needs the retained
    change log of earlier batches.
    """
    if feed.scd_type == 2:
        if change_log is None:
            raise ValueError(f"{feed.name}: merging into a history needs the change log")
        columns = list(dict.fromkeys([*change_log.columns, *batch_changes.columns]))
        return cdc.rebuilt_history(
            change_log,
            batch_changes,
            keys=[feed.key],
            sequence=LAST_UPDATED,
            tracked=tracked_columns(columns, feed),
            carry=[LAST_UPDATED, SOURCE_FILE],
            tie_break=[SOURCE_FILE],
        )
    return cdc.rebuilt_latest(stored, batch_changes, [feed.key], LAST_UPDATED, tie_break=[SOURCE_FILE])


# ---------------------------------------------------------------- gold

DIM_COLUMNS = {
    "passengers": ("passenger_id", "name", "gender", "nationality"),
    "flights": ("flight_id", "airline", "origin", "destination", "flight_date"),
    "airports": ("airport_id", "airport_name", "city", "country"),
}
FACT_COLUMNS = ("booking_id", "flight_id", "passenger_id", "booking_date", "amount")


def dimension(silver_latest: DataFrame, feed_name: str) -> DataFrame:
    return silver_latest.select(*DIM_COLUMNS[feed_name])


def fact(silver_bookings: DataFrame) -> DataFrame:
    """Open versions only, so each booking counts once."""
    return cdc.current(silver_bookings).select(*FACT_COLUMNS)


class Lake:
    """Lazy handles on every dataset, computed from bronze-shaped inputs.

    ``bronze`` maps a feed name to its bronze DataFrame. Nothing but the search for hot
    booking keys runs until an action; Spark plans each request from the raw scans.
    """

    def __init__(self, bronze: dict[str, DataFrame]):
        self.bronze = bronze

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> Lake:
        return cls({name: read_raw(spark, data_dir, feed) for name, feed in FEEDS.items()})

    def clean_view(self, name: str) -> DataFrame:
        return clean_view(self.bronze[name], FEEDS[name])

    def silver(self, name: str) -> DataFrame:
        return silver(self.bronze[name], FEEDS[name])

    def dim(self, name: str) -> DataFrame:
        return dimension(self.silver(name), name)

    def fact(self) -> DataFrame:
        """Current bookings. A booking's open version has the values of its latest
        change, so no history is built; and since only rows without a booking id are
        dropped, rows of older files need no cleaning."""
        rows = cdc.newest(self.bronze["bookings"].drop(RESCUED), [BOOKINGS.key], [LAST_UPDATED, SOURCE_FILE])
        changes = accepted_changes(rows, BOOKINGS).withColumn("__key", cdc.key_hash([BOOKINGS.key]))
        return cdc.latest(changes, ["__key", BOOKINGS.key], LAST_UPDATED).select(*FACT_COLUMNS)
