"""Silver maintenance: tail a bronze table and merge each batch into silver.

Per micro-batch of new bronze files (a ``foreachBatch`` sink, because ranking
windows are not allowed directly on streams):

1. the batch is skipped when its silver version already exists (replay after a
   crash between the write and the checkpoint commit);
2. rule metrics and quarantined rows are written under the batch id;
3. the rows of the keys in the batch are built anew; a type 2 table also appends
   the batch to its change log, which rebuilds of late-touched keys read;
4. these rows alone are written, as a new version that names the batch and
   replaces the stored rows of its keys; a batch without accepted rows leaves the
   table as it is;
5. once reads have to put many such versions together, the table is compacted.

The bronze table is append-only (new batch folders only), so the stream never
sees rewritten rows and needs no change-commit filtering.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators import cdc, keyset
from tarmac.plans.airline import (
    Feed,
    LAST_UPDATED,
    accepted_changes,
    quarantined,
    rebuilt_silver,
    rule_metrics,
    silver_from_changes,
)
from tarmac.session import ensure_checkpoint_dir
from tarmac.sources.tables import BatchTable, LeftOut, VersionedTable


@dataclass(frozen=True)
class SilverSpec:
    feed: Feed
    bronze_dir: str
    silver_dir: str
    state_dir: str
    quality_dir: str
    # Versions that reads put together before the stream compacts the table.
    most_parts: int = 8

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    @property
    def change_log(self) -> str:
        return f"{self.state_dir}/changes"

    @property
    def metrics_dir(self) -> str:
        return f"{self.quality_dir}/metrics/{self.feed.name}"

    @property
    def quarantine_dir(self) -> str:
        return f"{self.quality_dir}/quarantine/{self.feed.name}"


def table(spark: SparkSession, spec: SilverSpec) -> VersionedTable:
    return VersionedTable(spark, spec.silver_dir, spec.feed.partition_by)


def merge_batch(spark: SparkSession, spec: SilverSpec, batch: DataFrame, batch_id: int) -> bool:
    """Apply one batch of bronze rows; returns False when it was already applied."""
    silver = table(spark, spec)
    applied = silver.last_batch()
    if applied is not None and batch_id <= applied:
        return False
    feed = spec.feed
    files = LeftOut(spark, spec.bronze_dir)
    admitted = files.admitted(batch)
    metrics = rule_metrics(admitted, feed).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    BatchTable(spark, spec.metrics_dir).append(metrics, batch_id)
    BatchTable(spark, spec.quarantine_dir).append(quarantined(admitted, feed), batch_id)
    changes = accepted_changes(admitted, feed)
    earlier = None
    if feed.scd_type == 2:
        log = BatchTable(spark, spec.change_log)
        earlier = log.read(below=batch_id)
        earlier = earlier and files.admitted(earlier)
        # All files are logged, so that held ones can be released later and another file's
        # change takes the place of a withdrawn one.
        everything = accepted_changes(batch, feed)
        if not everything.isEmpty():
            log.append(everything, batch_id, balanced=False)
            # The merge reads its rows several times; in the log they are cleaned already.
            changes = files.admitted(log.batch(batch_id))
    if applied is not None and changes.isEmpty():
        return True  # the table stays as it is

    def merge(version: int | None, stored: DataFrame | None) -> str:
        if stored is None or feed.scd_type == 2 and earlier is None:
            return silver.write(silver_from_changes(changes, feed), 0 if version is None else version + 1,
                                batch_id=batch_id)
        return silver.replace(rebuilt_silver(stored, changes, feed, earlier), cdc.touched(changes, [feed.key]),
                              version, batch_id)

    silver.update(merge)
    if len(silver.parts()) > spec.most_parts:
        silver.compact()
    return True


def rebuild(spark: SparkSession, spec: SilverSpec, bronze: DataFrame, files: DataFrame) -> None:
    """Build all keys that occur in some files (``source_file``) anew from ``bronze``.

    ``files`` are rows of the bronze table that joined or left it after their batch was
    merged; ``bronze`` holds the rows that count now. A key without any disappears.
    """
    silver, feed = table(spark, spec), spec.feed
    # Both are read several times and hold few rows of the bronze table.
    ensure_checkpoint_dir(spark)
    keys = cdc.touched(accepted_changes(files, feed), [feed.key]).checkpoint()
    changes = accepted_changes(keyset.having(bronze, keys, [feed.key]), feed).checkpoint()
    silver.update(lambda version, stored: version is not None and silver.replace(
        silver_from_changes(changes, feed), keys, version, silver.batch_of(version)))


def ensure_table(spark: SparkSession, spec: SilverSpec, bronze_schema: str) -> None:
    """Give a feed without any rows so far an empty silver table."""
    silver = table(spark, spec)
    if silver.latest() is None:
        nothing = accepted_changes(spark.createDataFrame([], bronze_schema), spec.feed)
        silver.write(silver_from_changes(nothing, spec.feed), 0, batch_id=-1)


def start(
    spark: SparkSession,
    spec: SilverSpec,
    bronze_schema: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    on_batch_written: Callable[[int], None] | None = None,
    keep_superseded: bool = True,
) -> StreamingQuery:
    """Start maintaining one silver table from its bronze folder.

    ``on_batch_written`` runs after a batch's output is published and before
    Spark records the batch as done. With ``keep_superseded`` off, table versions that
    this stream wrote are then removed once neither the latest version nor a reader
    needs them.
    """
    reader = spark.readStream.schema(bronze_schema).option("recursiveFileLookup", "true")
    # Bronze files count as new whatever their age; the checkpoint alone says what was read.
    reader = reader.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(spec.bronze_dir)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, spec, batch, batch_id)
        if on_batch_written is not None:
            on_batch_written(batch_id)
        if not keep_superseded:
            table(spark, spec).remove_superseded()

    writer = source.writeStream.foreachBatch(run_batch).option("checkpointLocation", spec.checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.queryName(f"silver_{spec.feed.name}").start()


def read(spark: SparkSession, spec: SilverSpec) -> DataFrame | None:
    return table(spark, spec).read()


def read_metrics(spark: SparkSession, spec: SilverSpec) -> DataFrame | None:
    return BatchTable(spark, spec.metrics_dir).read()


def read_quarantine(spark: SparkSession, spec: SilverSpec) -> DataFrame | None:
    return BatchTable(spark, spec.quarantine_dir).read()


def metric_totals(spark: SparkSession, spec: SilverSpec) -> DataFrame | None:
    """Rule counts summed over every recorded batch (each batch id once)."""
    m = read_metrics(spark, spec)
    if m is None:
        return None
    return m.groupBy("dataset", "rule", "action").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_failed").alias("n_failed"), F.sum("n_null").alias("n_null")
    )
