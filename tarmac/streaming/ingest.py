"""Bronze ingestion: landed CSV files to an append-only table, exactly once.

A file stream (Spark's ``binaryFile`` source) lists new files in a landing
folder and remembers them in its checkpoint, so a restart neither skips nor
repeats a file. Each micro-batch:

1. is skipped when its batch folder already exists (a replay after a crash
   between the write and the checkpoint commit);
2. collects the batch's distinct header lines, widens the dataset's stored
   column list with new names and stores the new list;
3. parses every line by its file's header (``tarmac.sources.landing``) and adds
   lineage: ``last_updated`` (ingest time) and ``source_file`` (file URI);
4. publishes the rows as one batch folder of the bronze ``BatchTable``, and a
   manifest of the files it took in (Spark's file scan skips zero-byte files,
   which hold no rows, so they are absent from the manifest).

``maxFilesPerTrigger`` bounds what one batch reads; ``maxFileAge`` is set very
high so a late copy with an old modification time is still picked up. One
stream writes each dataset's table; run a dataset's ingestion from one place.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources import landing
from tarmac.sources.storage import Storage
from tarmac.sources.tables import COMPRESSION, BatchTable, LeftOut

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
NOW = "now"
MODIFIED = "modified"
ARRIVAL_LOG_SCHEMA = "source_file string, arrived_at timestamp"


@dataclass(frozen=True)
class IngestSpec:
    """Where one dataset lands, where its bronze table and state live."""

    dataset: str
    landing_dir: str
    table_dir: str
    state_dir: str
    columns: tuple[str, ...]

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    @property
    def schema_dir(self) -> str:
        return f"{self.state_dir}/schema"

    @property
    def manifest_dir(self) -> str:
        return f"{self.state_dir}/manifest"


def _schema_docs(store: Storage, spec: IngestSpec) -> list[str]:
    names = (p.rsplit("/", 1)[-1] for p, _ in store.list_files(spec.schema_dir, recursive=False))
    return sorted(n for n in names if n.endswith(".json"))


def stored_columns(spark: SparkSession, spec: IngestSpec) -> list[str]:
    """The dataset's widened column list, or its declared columns at first.
    Each widening is stored as a new numbered document; the last one wins."""
    store = Storage(spark)
    docs = _schema_docs(store, spec)
    if not docs:
        return list(spec.columns)
    return store.read_json(f"{spec.schema_dir}/{docs[-1]}")


def _store_columns(spark: SparkSession, spec: IngestSpec, columns: list[str]) -> None:
    store = Storage(spark)
    store.write_json(f"{spec.schema_dir}/{len(_schema_docs(store, spec)):010d}.json", columns)


def bronze_schema(columns: Sequence[str]) -> str:
    data = ", ".join(f"`{c}` string" for c in columns)
    return f"{data}, last_updated timestamp, source_file string, {landing.RESCUED} string"


def ingest_batch(
    spark: SparkSession,
    spec: IngestSpec,
    files: DataFrame,
    batch_id: int,
    ingest_time: str | DataFrame = NOW,
) -> None:
    """Ingest one listing of landed files (``binaryFile`` rows) as a bronze batch.

    ``ingest_time`` is ``"now"`` (the batch's start), ``"modified"`` (each
    file's modification time) or an arrival log: a DataFrame of
    (source_file, arrived_at) naming when each file URI arrived, as storage
    event notifications record it; files missing from the log get the batch's
    start time.
    """
    table = BatchTable(spark, spec.table_dir)
    if table.has_batch(batch_id):
        return
    files = files.withColumn("uri", landing.file_uri(F.col("path")))
    if isinstance(ingest_time, DataFrame):
        log = ingest_time.select(F.col("source_file").alias("uri"), F.col("arrived_at"))
        files = files.join(log, "uri", "left")
        clock = F.coalesce(F.col("arrived_at"), F.current_timestamp())
    elif ingest_time == MODIFIED:
        clock = F.col("modificationTime")
    else:
        clock = F.current_timestamp()
    files = files.select(
        "uri",
        F.col("content").cast("string").alias("text"),
        clock.alias("at"),
        F.col("length"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        columns = stored_columns(spark, spec)
        rows, wide = landing.read_landed(files, F.col("uri"), F.col("text"), F.col("at"), columns)
        if wide != columns:
            _store_columns(spark, spec, wide)
        manifest = files.select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), F.col("uri").alias("source_file"),
            F.col("at").alias("last_updated"), "length",
        )
        BatchTable(spark, spec.manifest_dir).append(manifest, batch_id)
        table.append(rows, batch_id)
    finally:
        files.unpersist()


def start(
    spark: SparkSession,
    spec: IngestSpec,
    trigger: dict | None = None,
    max_files_per_trigger: int = 1000,
    ingest_time: str | DataFrame = NOW,
    on_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the ingestion stream of one dataset. ``trigger`` defaults to
    ``availableNow`` (process the backlog, then stop); pass
    ``{"processingTime": "5 seconds"}`` to ingest files as they arrive."""
    Storage(spark).mkdirs(spec.landing_dir)
    source = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", "36500d")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(spec.landing_dir)
    )

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, spec, batch, batch_id, ingest_time)
        if on_batch is not None:
            on_batch(batch_id)

    writer = source.writeStream.foreachBatch(run_batch).option("checkpointLocation", spec.checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.queryName(f"bronze_{spec.dataset}").start()


def ingest_all(spark: SparkSession, specs: Sequence[IngestSpec], **options) -> dict[str, Exception | None]:
    """Ingest several datasets concurrently, one stream each; a failure in one
    does not stop or undo the others. Returns each dataset's error, if any."""
    queries = {}
    errors: dict[str, Exception | None] = {}
    for spec in specs:
        try:
            queries[spec.dataset] = start(spark, spec, **options)
        except Exception as exc:
            errors[spec.dataset] = exc
    for name, q in queries.items():
        try:
            q.awaitTermination()
            errors[name] = q.exception()
        except Exception as exc:
            errors[name] = exc
    return errors


def import_rows(spark: SparkSession, spec: IngestSpec, rows: DataFrame, name: str) -> None:
    """Load rows already in bronze shape (data columns as text plus lineage),
    for example the history of a previous system, as a one-off import folder
    of the bronze table; the stored column list is widened with its columns.
    Importing the same ``name`` twice is a no-op."""
    store = Storage(spark)
    folder = f"{spec.table_dir}/import-{name}"
    if store.exists(folder):
        return
    columns = stored_columns(spark, spec)
    data = [c for c in rows.columns if c not in ("last_updated", "source_file", landing.RESCUED)]
    wide = columns + [c for c in data if c not in columns]
    if wide != columns:
        _store_columns(spark, spec, wide)
    tmp = f"{spec.table_dir}/_tmp-import-{name}"
    rows.write.mode("errorifexists").option("compression", COMPRESSION).parquet(tmp)
    store.publish(tmp, folder)


def read_bronze(spark: SparkSession, spec: IngestSpec) -> DataFrame:
    """The bronze table under the dataset's widened schema (columns a batch
    did not carry read as NULL), without withdrawn files."""
    schema = bronze_schema(stored_columns(spark, spec))
    folders = Storage(spark).list_dirs(spec.table_dir)
    if not any(f.startswith((BatchTable.PREFIX, "import-")) for f in folders):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(spec.table_dir)
    return LeftOut(spark, spec.table_dir).without(rows, LeftOut.WITHDRAWN)


def read_manifest(spark: SparkSession, spec: IngestSpec) -> DataFrame:
    m = BatchTable(spark, spec.manifest_dir).read()
    if m is None:
        return spark.createDataFrame([], "batch_id bigint, source_file string, last_updated timestamp, length bigint")
    return m


def ingest_report(spark: SparkSession, specs: Sequence[IngestSpec]) -> DataFrame:
    """Per dataset: landed files (empty and header-only ones included, counted
    from the landing folder), rows in its bronze table, and rescued rows."""
    rows = None
    for spec in specs:
        n_files = len([p for p, _ in Storage(spark).list_files(spec.landing_dir) if p.endswith(".csv")])
        row = read_bronze(spark, spec).agg(
            F.count(F.lit(1)).alias("n_rows"), F.count(landing.RESCUED).alias("n_rescued")
        ).select(F.lit(spec.dataset).alias("dataset"), F.lit(n_files).cast("bigint").alias("n_files"),
                 "n_rows", "n_rescued")
        rows = row if rows is None else rows.unionByName(row)
    return rows
