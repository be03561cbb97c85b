"""The whole flow as jobs over one lake folder: bronze, then silver, then gold.

Layout under ``root``::

    landing/<dataset>/...            landed CSV files (input)
    bronze/<dataset>/batch-*/        append-only bronze tables
    silver/<table>/v-*/              silver tables, one version per merged batch
    gold/<table>/v-*/                gold star schema, one version per refresh that changed it
    changes/<table>/batch-*/         rows each refresh inserted, updated or deleted
    quality/metrics|quarantine/...   per-batch rule counts and dropped rows
    state/...                        stream checkpoints, stored schemas, change logs

Every step is incremental and idempotent: a rerun with no new files ingests
nothing, merges nothing and leaves gold unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import cdc, keyset
from tarmac.operators.quality import dropped
from tarmac.plans.airline import FEEDS, RESCUED, SOURCE_FILE, cleaned, dimension, fact
from tarmac.sources.catalog import Published, publish
from tarmac.sources.storage import Storage
from tarmac.sources.tables import BatchTable, LeftOut, VersionedTable
from tarmac.streaming import ingest, silver

SILVER_NAMES = {name: f"silver_{name}" for name in FEEDS}
GOLD_TABLES = ("fact_bookings", "dim_passengers", "dim_flights", "dim_airports")


@dataclass(frozen=True)
class Layout:
    root: str

    def landing(self, dataset: str) -> str:
        return f"{self.root}/landing/{dataset}"

    def ingest_spec(self, dataset: str) -> ingest.IngestSpec:
        return ingest.IngestSpec(
            dataset=dataset,
            landing_dir=self.landing(dataset),
            table_dir=f"{self.root}/bronze/{dataset}",
            state_dir=f"{self.root}/state/bronze/{dataset}",
            columns=FEEDS[dataset].data_columns,
        )

    def silver_spec(self, dataset: str) -> silver.SilverSpec:
        return silver.SilverSpec(
            feed=FEEDS[dataset],
            bronze_dir=f"{self.root}/bronze/{dataset}",
            silver_dir=f"{self.root}/silver/{SILVER_NAMES[dataset]}",
            state_dir=f"{self.root}/state/silver/{dataset}",
            quality_dir=f"{self.root}/quality",
        )

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def gold_changes(self, name: str) -> str:
        return f"{self.root}/changes/{name}"

    def gold_state(self, name: str) -> str:
        return f"{self.root}/state/gold/{name}"


def ingest_bronze(spark: SparkSession, layout: Layout, **options) -> dict[str, Exception | None]:
    """Ingest new landed files of every dataset, concurrently."""
    return ingest.ingest_all(spark, [layout.ingest_spec(d) for d in FEEDS], **options)


def build_silver(spark: SparkSession, layout: Layout, datasets: Iterable[str] = FEEDS, **options) -> None:
    """Merge new bronze rows into every silver table, one stream per table."""
    queries, schemas = [], {}
    for d in datasets:
        # A feed that has not landed yet is an empty table, not an error.
        Storage(spark).mkdirs(layout.silver_spec(d).bronze_dir)
        schemas[d] = ingest.bronze_schema(ingest.stored_columns(spark, layout.ingest_spec(d)))
        queries.append(silver.start(spark, layout.silver_spec(d), schemas[d], **options))
    for q in queries:
        q.awaitTermination()
    for d in schemas:
        silver.ensure_table(spark, layout.silver_spec(d), schemas[d])


def _change_files(spark: SparkSession, layout: Layout, dataset: str, files: DataFrame, state: str) -> bool:
    spec = layout.ingest_spec(dataset)
    left_out = LeftOut(spark, spec.table_dir)
    known = left_out.files(state)
    files = files.select(SOURCE_FILE).dropna().distinct()
    files = files if known is None else files.join(known, SOURCE_FILE, "left_anti")
    if files.isEmpty():
        return False
    # Lists of files are small, but Spark can't tell before it has shuffled the bronze rows too.
    files = F.broadcast(files)
    bronze = ingest.read_bronze(spark, spec)
    chosen = bronze.join(files, SOURCE_FILE, "left_semi").select(*bronze.columns)
    counts = left_out.admitted(bronze).join(files, SOURCE_FILE, "left_anti").select(*bronze.columns)
    if state == LeftOut.RELEASED:
        counts = counts.unionByName(chosen)
    # Silver comes first: a run that breaks off here is repeated whole.
    silver.rebuild(spark, layout.silver_spec(dataset), counts, chosen)
    left_out.put(files, state)
    refresh_gold(spark, layout)
    return True


def withdraw_files(spark: SparkSession, layout: Layout, dataset: str, files: DataFrame) -> bool:
    """Take landed files (``source_file``) back out of bronze, silver and gold.

    Everything ends as if they had never landed. Streams go on from where they were and
    don't meet the remaining rows again. Run it while no stream writes this dataset.
    Returns False, and changes nothing, when all files are withdrawn already. After a
    failure it can be run again.
    """
    return _change_files(spark, layout, dataset, files, LeftOut.WITHDRAWN)


def release_files(spark: SparkSession, layout: Layout, dataset: str, files: DataFrame) -> bool:
    """Let held files (``source_file``) reach silver and gold, as if they had never been held.

    Files that aren't held are left alone. As for withdrawals, no stream may write this
    dataset meanwhile, and a failed run can be repeated.
    """
    held = LeftOut(spark, layout.ingest_spec(dataset).table_dir).files(LeftOut.HELD)
    return held is not None and _change_files(
        spark, layout, dataset, files.join(held, SOURCE_FILE, "left_semi"), LeftOut.RELEASED)


def hold_bad_files(spark: SparkSession, layout: Layout, dataset: str, rows: DataFrame, most_bad: float = 0.01) -> DataFrame:
    """Keep newly ingested files with too many bad lines from silver until they are released.

    ``rows`` are the files' bronze rows, not yet merged. Lines that were rescued or that a
    drop rule removes are bad. Returns one row per file: ``source_file, n_lines, n_bad, held``.
    """
    bad = F.col("rescued") | dropped(FEEDS[dataset].rules)
    checked = cleaned(rows.withColumn("rescued", F.col(RESCUED).isNotNull()), FEEDS[dataset])
    files = checked.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("n_lines"), F.count_if(bad).alias("n_bad"))
    files = files.withColumn("held", F.col("n_bad") > most_bad * F.col("n_lines"))
    LeftOut(spark, layout.ingest_spec(dataset).table_dir).put(files.where("held"), LeftOut.HELD)
    return files


def silver_table(spark: SparkSession, layout: Layout, dataset: str) -> DataFrame | None:
    return silver.read(spark, layout.silver_spec(dataset))


def source_of(name: str) -> str:
    """The feed that a gold table is made from."""
    return "bookings" if name == "fact_bookings" else name.removeprefix("dim_")


def _gold_versions(spark: SparkSession, layout: Layout, name: str) -> VersionedTable:
    return VersionedTable(spark, layout.gold(name), "booking_date" if name == "fact_bookings" else None)


# Versions that reads put together before a refresh compacts a gold table.
MOST_PARTS = 8


def refresh_gold(spark: SparkSession, layout: Layout) -> dict[str, str]:
    """Bring every gold table up to date with its silver table; returns their latest folders.

    A refresh compares only keys that silver has changed since the last one (all keys
    once silver was compacted), stores the differences under ``gold_changes`` and writes
    no other rows. A table without differences keeps its version.
    """
    published = {}
    for name in GOLD_TABLES:
        source = source_of(name)
        with silver.table(spark, layout.silver_spec(source)).reading() as (version, rows):
            if version is not None:
                published[name] = _refresh(spark, layout, name, source, version, rows)
    return published


def _refresh(spark: SparkSession, layout: Layout, name: str, source: str, version: int, rows: DataFrame) -> str:
    storage, table, key = Storage(spark), _gold_versions(spark, layout, name), FEEDS[source].key

    def shaped(rows: DataFrame) -> DataFrame:
        return fact(rows) if name == "fact_bookings" else dimension(rows, source)

    new = shaped(rows)
    changes = BatchTable(spark, layout.gold_changes(name))
    # One document per finished refresh names the silver version it took in.
    docs = sorted(path for path, _ in storage.list_files(layout.gold_state(name)))
    turn, seen = len(docs), storage.read_json(docs[-1]) if docs else None

    def finish(version: int | None) -> None:
        storage.write_json(f"{layout.gold_state(name)}/{turn:010d}.json", version)

    if table.latest() is None:
        # Files of one silver version are dealt out by date already, as the fact's are to be.
        dealt = table.partition_by is not None and table.partition_by == FEEDS[source].partition_by and len(
            silver.table(spark, layout.silver_spec(source)).parts(version)) == 1
        table.write(new, 0, balanced=not dealt, batch_id=0)
        finish(version)
    elif changes.has_batch(turn):  # a refresh that broke off; what it took in isn't known
        _apply(table, changes.batch(turn), new.columns, key, turn)
        finish(None)
        return _refresh(spark, layout, name, source, version, rows)
    elif seen != version:
        old = table.read()
        since = seen is not None and silver.table(spark, layout.silver_spec(source)).replaced_since(seen, version)
        if since:
            keys, rows, many = since
            old, new = keyset.having(old, keys, [key], many), shaped(rows)
        changes.append(cdc.row_changes(old, new, key), turn)
        _apply(table, changes.batch(turn), new.columns, key, turn)
        finish(version)
    return table.path(table.latest())


def _apply(table: VersionedTable, changes: DataFrame, columns: list[str], key: str, turn: int) -> None:
    if changes.isEmpty():
        return
    table.update(lambda version, _: table.replace(
        changes.where("change != 'delete'").select(*columns), changes.select(key), version, turn))
    if len(table.parts()) > MOST_PARTS:
        table.compact()


def gold_table(spark: SparkSession, layout: Layout, name: str) -> DataFrame | None:
    return _gold_versions(spark, layout, name).read()


def gold_changes(spark: SparkSession, layout: Layout, name: str) -> DataFrame | None:
    """What each refresh of a gold table changed: ``refresh``, the key, ``change``, new values and old ones (``was``)."""
    table = BatchTable(spark, layout.gold_changes(name))
    batches = [table.batch(i).withColumn("refresh", F.lit(i)) for i in table.batch_ids()]
    return reduce(DataFrame.unionByName, batches) if batches else None


def run(spark: SparkSession, layout: Layout, **ingest_options) -> DataFrame:
    """Bronze, silver, gold in order; returns each gold table's row count."""
    errors = {k: v for k, v in ingest_bronze(spark, layout, **ingest_options).items() if v is not None}
    if errors:
        raise RuntimeError(f"bronze ingestion failed for {sorted(errors)}: {errors}")
    build_silver(spark, layout)
    refresh_gold(spark, layout)
    counts = None
    for name in GOLD_TABLES:
        t = gold_table(spark, layout, name)
        n = F.lit(0).cast("bigint") if t is None else t.select(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(F.lit(name).alias("table_name"), n.alias("n_rows"))
        counts = row if counts is None else counts.unionByName(row)
    return counts


COMMENTS = {
    "bookings": "Raw booking lines as landed, with ingest time, source file and rescued lines.",
    "passengers": "Raw passenger lines as landed, with ingest time, source file and rescued lines.",
    "flights": "Raw flight lines as landed, with ingest time, source file and rescued lines.",
    "airports": "Raw airport lines as landed, with ingest time, source file and rescued lines.",
    "silver_bookings": "Cleaned bookings with full change history; one row per version, [__START_AT, __END_AT).",
    "silver_passengers": "Cleaned passengers, latest accepted row per passenger_id.",
    "silver_flights": "Cleaned flights, latest accepted row per flight_id.",
    "silver_airports": "Cleaned airports, latest accepted row per airport_id.",
    "fact_bookings": "Current version of every booking; partitioned by booking_date.",
    "dim_passengers": "Passenger dimension of the bookings star schema.",
    "dim_flights": "Flight dimension of the bookings star schema.",
    "dim_airports": "Airport dimension (not joined to the fact: it has no airport key).",
}


def published_tables(spark: SparkSession, layout: Layout) -> list[Published]:
    """Every table with its folder. SQL reads one folder a table, so tables whose rows
    are spread over several versions are compacted first."""
    out = []
    for d in FEEDS:
        spec = layout.ingest_spec(d)
        schema = spark.createDataFrame([], ingest.bronze_schema(ingest.stored_columns(spark, spec))).schema
        out.append(Published("bronze", d, spec.table_dir, schema, COMMENTS[d], recursive=True))
    for d in FEEDS:
        t = silver.table(spark, layout.silver_spec(d))
        v = t.compact() if len(t.parts()) > 1 else t.latest()
        if v is not None:
            name = SILVER_NAMES[d]
            out.append(Published("silver", name, t.path(v), t.schema(v), COMMENTS[name], FEEDS[d].partition_by))
    for name in GOLD_TABLES:
        t = _gold_versions(spark, layout, name)
        v = t.compact() if len(t.parts()) > 1 else t.latest()
        if v is not None:
            out.append(Published("gold", name, t.path(v), t.schema(v), COMMENTS[name], t.partition_by))
    return out


def publish_all(spark: SparkSession, layout: Layout) -> DataFrame:
    """Register every layer's tables for SQL and count each through SQL."""
    counts = None
    for table in published_tables(spark, layout):
        qualified = publish(spark, table)
        row = spark.sql(
            f"SELECT '{table.schema}' AS schema_name, '{table.name}' AS table_name, "
            f"count(*) AS n_rows FROM {qualified}"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts
