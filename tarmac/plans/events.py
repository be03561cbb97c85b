"""Generic change-capture operators applied to an event stream.

``events(event_id, ts, user_id, event_type, value, props)`` is read as a change
stream keyed by ``user_id`` and sequenced by ``ts``. Ties on one sequence value
keep the greatest row by event_id, event_type, value, props (then ts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cdc

KEYS = ["user_id"]
TIE_BREAK = ["event_id", "event_type", "value", "props"]
TRACKED = ["event_type"]


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/events.parquet")


def with_day_sequence(events: DataFrame) -> DataFrame:
    """Add ``seq_day``: ``ts`` truncated to its day, in ``ts``'s own type."""
    return events.withColumn("seq_day", F.date_trunc("day", "ts").cast(events.schema["ts"].dataType))


def events_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.dedup(with_day_sequence(read_events(spark, data_dir)), KEYS, "seq_day", TIE_BREAK)


def events_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.latest(read_events(spark, data_dir), KEYS, "ts", TIE_BREAK)


def bucket_of(sequence: str, unit: str = "day") -> Column:
    """Sequencing bucket: a user's changes are ordered per (user, ``unit``), so
    one very active user does not end up sorted in a single task."""
    return F.date_trunc(unit, F.col(sequence))


def type_history(events: DataFrame, sequence: str = "ts", unit: str = "day") -> DataFrame:
    return cdc.history(events, KEYS, sequence, TRACKED, tie_break=TIE_BREAK, bucket=bucket_of(sequence, unit))


def events_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_history(read_events(spark, data_dir))


def events_history_day_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = with_day_sequence(read_events(spark, data_dir))
    return type_history(daily, "seq_day", unit="week")


def events_history_untracked(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_events(spark, data_dir)
    return cdc.history(events, KEYS, "ts", TRACKED, carry=["event_id", "ts", "value", "props"], tie_break=TIE_BREAK,
                       bucket=bucket_of("ts"))


def events_current_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.current(events_type_history(spark, data_dir)).select("user_id", "event_type", cdc.START_AT)


def apply_type_history_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of events into the stored event-type history under
    ``root`` (history versions plus the retained change log). A batch id that
    was already applied is skipped, so replays change nothing."""
    from tarmac.sources.tables import BatchTable, VersionedTable

    history = VersionedTable(spark, f"{root}/history")
    log = BatchTable(spark, f"{root}/changes")
    if history.has_version(batch_id):
        return
    stored = history.read(below=batch_id)
    earlier = log.read(below=batch_id)
    log.append(cdc.compact_log(batch, KEYS, "ts", TIE_BREAK), batch_id)
    if stored is None or earlier is None:
        merged = cdc.history(batch, KEYS, "ts", TRACKED, tie_break=TIE_BREAK, bucket=bucket_of("ts"))
    else:
        merged = cdc.merge_history(stored, earlier, batch, KEYS, "ts", TRACKED, tie_break=TIE_BREAK,
                                   bucket=bucket_of("ts"))
    history.write(merged, batch_id)


def stored_type_history(spark: SparkSession, root: str) -> DataFrame:
    from tarmac.sources.tables import VersionedTable

    return VersionedTable(spark, f"{root}/history").read().select("user_id", "event_type", cdc.START_AT, cdc.END_AT)
