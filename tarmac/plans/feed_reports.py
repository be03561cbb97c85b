"""Operational reports over bronze feeds, landing files and silver history.

These answer the questions an operator asks of incoming data: which files were
bad, resent or stale, where the schema drifted, which keys are hot, and how
entities changed over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.money import CENTS, cents
from tarmac.plans.airline import (BOOKINGS, FEEDS, LAST_UPDATED, RESCUED, SOURCE_FILE, Lake, accepted_changes, cdc, read_raw,
                                  silver_from_changes)
from tarmac.sources import landing


def _raw_tables(spark: SparkSession, data_dir: str):
    for name, feed in FEEDS.items():
        yield name, feed, read_raw(spark, data_dir, feed)


def _union(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


# ------------------------------------------------------------------ bronze files

def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset and file: rows, NULL keys, rescued lines and in-file duplicates.

    Duplicates come from a two-level aggregation (identical rows, then files),
    so no per-file distinct set is ever built in memory.
    """
    frames = []
    for name, feed, raw in _raw_tables(spark, data_dir):
        per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n"))
        per_file = per_row.groupBy(SOURCE_FILE).agg(
            F.min(LAST_UPDATED).alias(LAST_UPDATED),
            F.sum("__n").alias("n_rows"),
            F.sum(F.when(F.col(feed.key).isNull(), F.col("__n")).otherwise(0)).alias("n_null_key"),
            F.sum(F.when(F.col(RESCUED).isNotNull(), F.col("__n")).otherwise(0)).alias("n_rescued"),
            F.count(F.lit(1)).alias("__distinct"),
        )
        frames.append(per_file.select(
            F.lit(name).alias("dataset"), SOURCE_FILE, LAST_UPDATED, "n_rows",
            F.col("n_null_key").cast("bigint").alias("n_null_key"),
            F.col("n_rescued").cast("bigint").alias("n_rescued"),
            (F.col("n_rows") - F.col("__distinct")).alias("n_duplicates"),
        ))
    return _union(frames)


def rescued_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for name, _feed, raw in _raw_tables(spark, data_dir):
        per_file = raw.groupBy(SOURCE_FILE).agg(
            F.count_if(F.col(RESCUED).isNotNull()).alias("n_rescued"),
            F.count(F.lit(1)).alias("n_rows"),
            F.min(RESCUED).alias("sample_line"),
        )
        frames.append(per_file.where(F.col("n_rescued") > 0).select(
            F.lit(name).alias("dataset"), SOURCE_FILE, "n_rescued", "n_rows", "sample_line"
        ))
    return _union(frames)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for name, feed, raw in _raw_tables(spark, data_dir):
        counts = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__n")).agg(
            F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
        )
        repeated = (
            raw.where(F.col(feed.key).isNotNull())
            .groupBy(SOURCE_FILE, feed.key).agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") >= 2)
            .agg(F.count_distinct(feed.key).alias("n_keys_repeated_in_file"))
        )
        frames.append(counts.select(
            F.lit(name).alias("dataset"),
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            "n_distinct",
            (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_distinct")).cast("bigint").alias("n_duplicate"),
            repeated.scalar().alias("n_keys_repeated_in_file"),
        ))
    return _union(frames)


HOT_KEY_COLUMNS = (
    ("raw_bookings", "bookings", "booking_id"),
    ("raw_bookings", "bookings", "passenger_id"),
    ("raw_bookings", "bookings", "flight_id"),
    ("raw_passengers", "passengers", "passenger_id"),
    ("raw_flights", "flights", "flight_id"),
)


def hot_key_report(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The most frequent values of each key column and their share of the table.

    Each column is counted with a partial aggregation; only the top values per
    column leave the aggregation (a distributed top-k, not a global sort).
    """
    frames = []
    for table, feed_name, column in HOT_KEY_COLUMNS:
        raw = read_raw(spark, data_dir, FEEDS[feed_name])
        total = raw.select(F.count(F.lit(1))).scalar()
        counts = raw.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
        best = counts.orderBy(F.desc("n_rows"), F.asc(column)).limit(top)
        ranked = best.withColumn(
            "rank", F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc(column))).cast("int")
        )
        frames.append(ranked.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "rank",
            F.col(column).alias("value"), "n_rows", (F.col("n_rows") / total).alias("share"),
        ))
    return _union(frames)


CONTENT_COLUMNS = ("booking_id", "passenger_id", "flight_id", "amount", "booking_date", "status", RESCUED)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Booking files whose set of distinct rows equals an earlier file's.

    Each file gets an order-independent fingerprint of its distinct rows: the
    row count and two sums of 64-bit row hashes with different salts. Files are
    then grouped by fingerprint, so no file is compared with every other; each
    candidate is finally verified row by row against its original only.
    """
    raw = read_raw(spark, data_dir, FEEDS["bookings"])
    row_text = F.to_json(F.struct(*CONTENT_COLUMNS))
    rows = raw.select(SOURCE_FILE, LAST_UPDATED, row_text.alias("__row")).distinct()
    per_file = rows.groupBy(SOURCE_FILE).agg(
        F.min(LAST_UPDATED).alias(LAST_UPDATED),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.sum(F.xxhash64("__row").cast("decimal(38,0)")).alias("__h1"),
        F.sum(F.xxhash64(F.lit("resend"), "__row").cast("decimal(38,0)")).alias("__h2"),
    )
    by_content = Window.partitionBy("n_distinct_rows", "__h1", "__h2").orderBy(LAST_UPDATED, SOURCE_FILE)
    ranked = per_file.withColumn("original_file", F.first(SOURCE_FILE).over(by_content)).withColumn(
        "__pos", F.row_number().over(by_content)
    )
    candidates = ranked.where(F.col("__pos") > 1).select(SOURCE_FILE, LAST_UPDATED, "original_file", "n_distinct_rows")
    # Same row count and every row of the resend found in the original: equal sets.
    lines = rows.select(SOURCE_FILE, "__row")
    originals = lines.withColumnRenamed(SOURCE_FILE, "original_file")
    matched = candidates.select(SOURCE_FILE, "original_file").join(lines, SOURCE_FILE).join(
        originals, ["original_file", "__row"]
    ).groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("__matched"))
    verified = candidates.join(matched, SOURCE_FILE).where(F.col("__matched") == F.col("n_distinct_rows"))
    return verified.select(SOURCE_FILE, LAST_UPDATED, "original_file", "n_distinct_rows")


def append_only_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze bookings read as an append-only feed: each source file is a
    commit (ordered by ingest time, then file); commits that repeat an earlier
    booking are skipped whole."""
    raw = read_raw(spark, data_dir, FEEDS["bookings"])
    return cdc.skip_changing_commits(raw, ["booking_id"], [LAST_UPDATED, SOURCE_FILE])


# ------------------------------------------------------------------ landing files

def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/landing_files.parquet")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column each feed's files carry, the first file to bring it, and
    how many files carry or lack it."""
    files = _landing(spark, data_dir)
    header = landing.header_line(F.col("body"))
    headers = [r[0] for r in files.select(header).distinct().collect()]
    mapping = spark.createDataFrame(
        [(h, landing.header_names(h)) for h in headers], "header string, names array<string>"
    )
    with_names = files.select("file_path", "dataset", "landed_at", header.alias("header")).join(
        F.broadcast(mapping), "header"
    )
    with_header = with_names.where(F.size("names") > 0)
    n_headed = with_header.groupBy("dataset").agg(F.count(F.lit(1)).alias("__headed"))
    per_col = with_header.select("dataset", "file_path", "landed_at", F.explode("names").alias("column_name"))
    agg = per_col.groupBy("dataset", "column_name").agg(
        F.min(F.struct("landed_at", "file_path")).alias("__first"),
        F.count(F.lit(1)).alias("n_files"),
    )
    out = agg.join(n_headed, "dataset")
    return out.select(
        "dataset", "column_name",
        F.col("__first.file_path").alias("first_file"),
        F.col("__first.landed_at").alias("first_landed_at"),
        "n_files",
        (F.col("__headed") - F.col("n_files")).alias("n_files_without"),
    )


def stale_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files modified before the newest modification time already landed: a
    listing that only takes files newer than the last one seen would skip them."""
    return older_than_seen(_landing(spark, data_dir))


def older_than_seen(files: DataFrame) -> DataFrame:
    """Files of each dataset modified before the newest one among those that landed earlier."""
    files = files.select("file_path", "dataset", "landed_at", "modified_at").withColumn("day", F.to_date("landed_at"))
    # Files are ranked within their day; earlier days count by their newest time only.
    earlier = Window.partitionBy("dataset").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy("dataset", "day").agg(F.max("modified_at").alias("newest")).select(
        F.col("dataset").alias("feed"), F.col("day").alias("on_day"), F.max("newest").over(earlier).alias("newest_before"))
    before = Window.partitionBy("dataset", "day").orderBy("landed_at", "file_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_day = F.col("dataset").eqNullSafe(F.col("feed")) & F.col("day").eqNullSafe(F.col("on_day"))
    seen = files.withColumn("newest_today", F.max("modified_at").over(before)).join(days, same_day).withColumn(
        "newest_seen", F.greatest("newest_today", "newest_before"))
    return seen.where(F.col("modified_at") < F.col("newest_seen")).select(
        "file_path", "dataset", "landed_at", "modified_at", "newest_seen"
    )


# ------------------------------------------------------------------ silver history

def booking_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = Lake.from_raw(spark, data_dir).silver("bookings")
    w = Window.partitionBy("booking_id").orderBy(cdc.START_AT)
    flagged = hist.withColumn("__prev_amount", F.lag("amount").over(w)).withColumn("__pos", F.row_number().over(w))
    changed = (F.col("__pos") > 1) & ~F.col("__prev_amount").eqNullSafe(F.col("amount"))
    return flagged.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min(cdc.START_AT).alias("first_start"),
        F.max(F.when(F.col(cdc.END_AT).isNull(), F.col(cdc.START_AT))).alias("current_start"),
        F.min_by("amount", cdc.START_AT).alias("first_amount"),
        F.max_by("amount", cdc.START_AT).alias("current_amount"),
        F.count_if(changed).alias("amount_changes"),
    )


def booking_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = Lake.from_raw(spark, data_dir).silver("bookings")
    w = Window.partitionBy("booking_id").orderBy(cdc.START_AT)
    pairs = hist.select(
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("__pos"),
    ).where(F.col("__pos") > 1)
    return pairs.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions"))


def flight_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose date changed after first publication (versions of flight_date)."""
    feed = FEEDS["flights"]
    changes = Lake.from_raw(spark, data_dir).clean_view("flights").drop("failed_rules")
    hist = cdc.history(changes, [feed.key], LAST_UPDATED, tracked=["flight_date"], tie_break=[SOURCE_FILE])
    return hist.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("flight_date", cdc.START_AT).alias("first_date"),
        F.max_by("flight_date", cdc.START_AT).alias("current_date"),
    ).where(F.col("n_versions") >= 2)


def airport_city_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    dim = Lake.from_raw(spark, data_dir).dim("airports")
    return dim.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_airports"),
        F.array_sort(F.collect_list("airport_id")).alias("airport_ids"),
    ).where(F.col("n_airports") >= 2)


# ------------------------------------------------------------------ booking lines

def booking_line_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every bronze booking line, counted per file, and the revenue each file still stands for."""
    return line_fates(read_raw(spark, data_dir, BOOKINGS))


def line_fates(bronze: DataFrame) -> DataFrame:
    """Per file of bronze bookings: lines dropped for want of a booking id, replaced by another line of the same
    ingest time, unchanged against the version before, and starting a superseded or the current version.

    Lines and versions are counted apart and added up per file, so a file without a name is reported like any other.
    """
    key = BOOKINGS.key
    changes = accepted_changes(bronze.drop(RESCUED), BOOKINGS)
    kept = cdc.dedup(changes, [key], LAST_UPDATED, tie_break=[SOURCE_FILE]).select(key, LAST_UPDATED, SOURCE_FILE, "amount")
    versions = silver_from_changes(changes, BOOKINGS).select(
        key, F.col(cdc.START_AT).alias(LAST_UPDATED), F.col(cdc.END_AT).isNull().alias("open"))
    started = kept.join(versions, [key, LAST_UPDATED], "left")

    none = F.lit(0).cast("long")
    lines = bronze.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(key).isNull()).alias("n_dropped"))
    lines = lines.select("*", *[none.alias(c) for c in ("n_kept", "n_unchanged", "n_superseded", "n_current")],
                         F.lit(None).cast(CENTS).alias("revenue"))
    fates = started.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("n_kept"), F.count_if(F.col("open").isNull()).alias("n_unchanged"),
        F.count_if(~F.col("open")).alias("n_superseded"), F.count_if("open").alias("n_current"),
        F.sum(F.when(F.col("open"), cents("amount"))).cast(CENTS).alias("revenue"))
    fates = fates.select("*", none.alias("n_rows"), none.alias("n_dropped"))
    counts = ("n_rows", "n_dropped", "n_kept", "n_unchanged", "n_superseded", "n_current", "revenue")
    files = lines.unionByName(fates).groupBy(SOURCE_FILE).agg(*[F.sum(c).alias(c) for c in counts])
    return files.select(
        SOURCE_FILE, "n_rows", "n_dropped", (F.col("n_rows") - F.col("n_dropped") - F.col("n_kept")).alias("n_replaced"),
        "n_unchanged", "n_superseded", "n_current", F.col("revenue").cast("double").alias("current_revenue"))
