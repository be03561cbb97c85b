"""Table layouts on plain Parquet folders, safe for concurrent readers.

Two layouts, both built from immutable folders that appear by rename, so a
reader sees a folder whole or not at all, and a replayed write is a no-op:

* ``BatchTable``      append-only: one ``batch-NNNNNNNNNN`` folder per batch
                      id (bronze tables, change logs, metrics, quarantine). The
                      table is every batch folder, read recursively; columns
                      added by later batches read as NULL in earlier ones.
* ``VersionedTable``  one ``v-NNNNNNNNNN`` folder per version (silver and gold
                      tables). Readers take the highest version, so a rewrite
                      or compaction is never seen half done. A version holds
                      all rows, or only those of the keys it replaces in the
                      version before; reads then leave older copies of these
                      keys out, until compaction writes all rows again.

Writers don't lock. Each builds the next version from the latest one; when another
writer has taken its number, it gets a ``Conflict`` and builds on that version anew.

Each folder stores its schema in ``_schema.json``; names starting with ``_``
are hidden from Spark's readers, as are in-progress ``_tmp-*`` folders.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tarmac.operators import keyset
from tarmac.sources.storage import Storage

SCHEMA_FILE = "_schema.json"
BATCH_FILE = "_batch.json"  # the last batch a table version holds
PART_FILE = "_part.json"  # the version whose keys a partial version replaces, and their columns
KEYS_DIR = "_keys"  # the keys it replaces
READERS_DIR = "_readers"  # a file for each version that a reader holds


MOST_TRIES = 10  # versions lost to other writers before giving up
COMPRESSION = "zstd"  # a third smaller than Spark's default
COMPACT_BYTES = 128 * 2**20  # size of a compacted file
MANY_KEYS_BYTES = 2**20  # stored size from which keys may be too many to broadcast

T = TypeVar("T")


class Conflict(RuntimeError):
    """Another writer has published this version first."""


def widen_schema(schemas: list[StructType]) -> StructType:
    """Union of fields by name, in order of first appearance."""
    fields: dict[str, StructField] = {}
    for s in schemas:
        for f in s.fields:
            fields.setdefault(f.name, f)
    return StructType(list(fields.values()))


def _write_folder(
    spark: SparkSession, df: DataFrame, root: str, final_name: str,
    partition_by: str | None = None, balanced: bool = True,
    notes: dict[str, object] | None = None, keys: DataFrame | None = None, schema: StructType | None = None,
) -> bool:
    """Write a folder whole and publish it; False when it exists already.
    ``notes`` are small documents kept beside the data."""
    store = Storage(spark)
    final = f"{root}/{final_name}"
    if store.exists(final):
        return False
    tmp = f"{root}/_tmp-{final_name}-{uuid.uuid4().hex[:8]}"
    store.made(tmp)
    out = df
    if balanced:
        # Rebalance lets adaptive execution size the output files from the data
        # instead of writing one file per upstream task.
        out = out.hint("rebalance", partition_by) if partition_by else out.hint("rebalance")
    writer = out.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(tmp)
    if keys is not None:
        keys.write.option("compression", COMPRESSION).parquet(f"{tmp}/{KEYS_DIR}")
    store.write_text(f"{tmp}/{SCHEMA_FILE}", (schema or df.schema).json())
    for name, note in (notes or {}).items():
        store.write_json(f"{tmp}/{name}", note)
    if store.publish(tmp, final):
        return True
    store.remove(tmp)
    return False


def _folder_schema(spark: SparkSession, folder: str) -> StructType | None:
    doc = Storage(spark).read_text(f"{folder}/{SCHEMA_FILE}")
    return None if doc is None else StructType.fromJson(json.loads(doc))


class BatchTable:
    PREFIX = "batch-"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.storage = Storage(spark)

    def name(self, batch_id: int) -> str:
        return f"{self.PREFIX}{batch_id:010d}"

    def batch_ids(self) -> list[int]:
        return [int(d[len(self.PREFIX):]) for d in self.storage.list_dirs(self.root) if d.startswith(self.PREFIX)]

    def has_batch(self, batch_id: int) -> bool:
        return self.storage.exists(f"{self.root}/{self.name(batch_id)}")

    def append(self, df: DataFrame, batch_id: int, partition_by: str | None = None, balanced: bool = True) -> str:
        """Write one batch; a batch id already present is left as it is. With ``balanced``
        off each task writes its own file, which saves a shuffle of large batches."""
        _write_folder(self.spark, df, self.root, self.name(batch_id), partition_by, balanced)
        return f"{self.root}/{self.name(batch_id)}"

    def batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch."""
        path = f"{self.root}/{self.name(batch_id)}"
        return self.spark.read.schema(_folder_schema(self.spark, path)).parquet(path)

    def schema(self, below: int | None = None) -> StructType | None:
        ids = [i for i in self.batch_ids() if below is None or i < below]
        schemas = [_folder_schema(self.spark, f"{self.root}/{self.name(i)}") for i in ids]
        schemas = [s for s in schemas if s is not None]
        return widen_schema(schemas) if schemas else None

    def read(self, schema: StructType | None = None, below: int | None = None) -> DataFrame | None:
        """All batches (or those with id < ``below``) under the widened schema."""
        schema = schema or self.schema(below)
        if schema is None:
            return None
        ids = [i for i in self.batch_ids() if below is None or i < below]
        if not ids:
            return self.spark.createDataFrame([], schema)
        if below is None:
            return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.root)
        paths = [f"{self.root}/{self.name(i)}" for i in ids]
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*paths)


class LeftOut:
    """Files of a bronze table whose rows its readers leave out.

    ``HELD`` files stay in bronze but don't reach silver until they are released;
    ``WITHDRAWN`` ones are gone from bronze too. Bronze folders are never rewritten,
    since streams would then meet the remaining rows again; the state of files is kept
    beside them instead, the latest entry of a file counting.
    """

    HELD, WITHDRAWN, RELEASED = "held", "withdrawn", "released"

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = BatchTable(spark, f"{table_dir}/_files")

    def files(self, *states: str) -> DataFrame | None:
        """Files (``source_file``) that are in one of these states; None when no file ever had a state."""
        entries = [self.table.batch(i).withColumn("turn", F.lit(i)) for i in self.table.batch_ids()]
        if not entries:
            return None
        latest = reduce(DataFrame.unionByName, entries).groupBy("source_file").agg(F.max_by("state", "turn").alias("state"))
        return latest.where(F.col("state").isin(*states)).select("source_file")

    def put(self, files: DataFrame, state: str) -> None:
        entries = files.select("source_file").dropna().distinct().withColumn("state", F.lit(state))
        self.table.append(entries, max(self.table.batch_ids(), default=-1) + 1)

    def without(self, rows: DataFrame, *states: str) -> DataFrame:
        """``rows`` without those from files in one of these states."""
        files = self.files(*states)
        return rows if files is None else rows.join(F.broadcast(files), "source_file", "left_anti").select(*rows.columns)

    def admitted(self, rows: DataFrame) -> DataFrame:
        """``rows`` that may reach silver."""
        return self.without(rows, self.HELD, self.WITHDRAWN)


class VersionedTable:
    PREFIX = "v-"

    def __init__(self, spark: SparkSession, root: str, partition_by: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by
        self.storage = Storage(spark)

    def name(self, version: int) -> str:
        return f"{self.PREFIX}{version:010d}"

    def versions(self) -> list[int]:
        return [int(d[len(self.PREFIX):]) for d in self.storage.list_dirs(self.root) if d.startswith(self.PREFIX)]

    def latest(self, below: int | None = None) -> int | None:
        vs = [v for v in self.versions() if below is None or v < below]
        return max(vs) if vs else None

    def path(self, version: int) -> str:
        return f"{self.root}/{self.name(version)}"

    def has_version(self, version: int) -> bool:
        return self.storage.exists(self.path(version))

    def write(self, df: DataFrame, version: int, balanced: bool = True, batch_id: int | None = None) -> str:
        """Publish ``df`` as ``version``.

        ``batch_id`` names the last batch it holds, published with the data. An existing
        version stays as it is; with a ``batch_id`` that raises ``Conflict``, since
        another writer has built it.
        """
        notes = {} if batch_id is None else {BATCH_FILE: batch_id}
        new = _write_folder(self.spark, df, self.root, self.name(version), self.partition_by, balanced, notes)
        if not new and batch_id is not None:
            raise Conflict(f"{self.path(version)} exists")
        return self.path(version)

    def replace(self, rows: DataFrame, keys: DataFrame, base: int, batch_id: int) -> str:
        """Publish the version after ``base`` by writing only what changes.

        All rows of ``keys`` (one row per key) are replaced by ``rows``; a key without new
        rows disappears. Other rows are not read or written. New columns are NULL in them.
        """
        schema = widen_schema([self.schema(base), rows.schema])
        notes = {BATCH_FILE: batch_id, PART_FILE: {"base": base, "keys": keys.columns}}
        new = _write_folder(self.spark, rows, self.root, self.name(base + 1), self.partition_by,
                            notes=notes, keys=keys, schema=schema)
        if not new:
            raise Conflict(f"{self.path(base + 1)} exists")
        return self.path(base + 1)

    def parts(self, version: int | None = None) -> list[int]:
        """The versions whose folders make up a version, newest first; the last one holds all rows of its time."""
        at = self.latest() if version is None else version
        found = []
        while at is not None:
            found.append(at)
            at = self.storage.read_json(f"{self.path(at)}/{PART_FILE}", {}).get("base")
        return found

    def batch_of(self, version: int) -> int:
        """The last batch a version holds. It is kept apart from version numbers,
        since rewrites such as compaction make versions too."""
        return self.storage.read_json(f"{self.path(version)}/{BATCH_FILE}", version)

    def last_batch(self) -> int | None:
        current = self.latest()
        return None if current is None else self.batch_of(current)

    def latest_with(self, batch_id: int) -> int | None:
        """The newest version that holds no batch after ``batch_id``."""
        return next((v for v in sorted(self.versions(), reverse=True) if self.batch_of(v) <= batch_id), None)

    def schema(self, version: int) -> StructType | None:
        return _folder_schema(self.spark, self.path(version))

    def read(self, version: int | None = None, below: int | None = None) -> DataFrame | None:
        v = self.latest(below) if version is None else version
        if v is None:
            return None
        schema = self.schema(v)

        def stored(part: int) -> DataFrame:
            return self.spark.read.schema(schema).parquet(self.path(part)).select(*schema.fieldNames())

        *newer, full = self.parts(v)
        if not newer:
            return stored(full)
        keys = self.storage.read_json(f"{self.path(v)}/{PART_FILE}")["keys"]
        replaced = self._replaced(newer, keys, schema)
        rows = keyset.without(stored(full), replaced, keys, self._many_keys(newer))
        return rows.unionByName(self._replacing(newer, replaced, keys, schema))

    def _many_keys(self, parts: Sequence[int]) -> bool:
        return sum(size for p in parts for _, size in self.storage.list_files(f"{self.path(p)}/{KEYS_DIR}")) > MANY_KEYS_BYTES

    def _replacing(self, parts: Sequence[int], replaced: DataFrame, keys: list[str], schema: StructType) -> DataFrame:
        """The newest rows that partial versions hold for the keys they replace."""
        found = []
        for part in parts:
            rows = self.spark.read.schema(schema).parquet(self.path(part)).select(*schema.fieldNames())
            latest = replaced.where(F.col("__part") == part)
            found.append(rows.join(latest, keys, "left_semi") if len(parts) > 1 else rows)
        return reduce(DataFrame.unionByName, found)

    def replacing_rows(self, version: int) -> DataFrame | None:
        """The rows that a version put in place of its keys' older ones; None where it holds all rows."""
        if not self.storage.exists(f"{self.path(version)}/{PART_FILE}"):
            return None
        schema = self.schema(version)
        return self.spark.read.schema(schema).parquet(self.path(version)).select(*schema.fieldNames())

    def _replaced(self, parts: Sequence[int], keys: list[str], schema: StructType) -> DataFrame:
        """Keys that partial versions replace, each with the newest of them (``__part``)."""
        key_schema = StructType([schema[k] for k in keys])
        found = [self.spark.read.schema(key_schema).parquet(f"{self.path(p)}/{KEYS_DIR}").withColumn(
            "__part", F.lit(p)) for p in parts]
        if len(found) == 1:
            return found[0]
        return reduce(DataFrame.unionByName, found).groupBy(*keys).agg(F.max("__part").alias("__part"))

    def replaced_since(self, seen: int, version: int) -> tuple[DataFrame, DataFrame, bool] | None:
        """Keys replaced after ``seen`` and up to ``version``, all their rows in it, and whether they
        are many; None where a rewrite of the whole table came between. Older parts aren't read."""
        newer = [v for v in self.parts(version) if v > seen]
        if not newer:
            return None
        oldest = self.storage.read_json(f"{self.path(newer[-1])}/{PART_FILE}")
        if oldest is None or oldest["base"] != seen:
            return None
        keys, schema = oldest["keys"], self.schema(version)
        replaced = self._replaced(newer, keys, schema)
        return replaced.select(*keys), self._replacing(newer, replaced, keys, schema), self._many_keys(newer)

    def files(self, version: int | None = None) -> list[tuple[str, int]]:
        return [f for v in self.parts(version) for f in self.storage.list_files(self.path(v))]

    @contextmanager
    def reading(self) -> Iterator[tuple[int | None, DataFrame | None]]:
        """The latest version and its rows, kept from removal until the block ends."""
        while True:
            version = self.latest()
            if version is None:
                yield None, None
                return
            mark = f"{self.root}/{READERS_DIR}/{self.name(version)}.{uuid.uuid4().hex[:12]}"
            self.storage.made(mark)
            self.storage.write_text(mark, "")
            # Whoever removes a version hides it first and then looks for marks.
            if self.has_version(version):
                break
            self.storage.remove(mark)
        try:
            yield version, self.read(version)
        finally:
            self.storage.remove(mark)

    def update(self, build: Callable[[int | None, DataFrame | None], T]) -> T:
        """Build a version on top of the latest one, again if another writer was faster.

        ``build`` gets the latest version and its rows (None in a new table) and
        publishes the next one by ``write`` or ``replace``.
        """
        for _ in range(MOST_TRIES):
            with self.reading() as (version, rows):
                try:
                    return build(version, rows)
                except Conflict:
                    continue
        raise Conflict(f"{self.root} was changed by other writers {MOST_TRIES} times in a row")

    def compact(self) -> int:
        """Write all rows of the latest version to few, large files as the next one; returns its number.

        The number of files follows from the stored size, whatever the number of cores.
        """

        def whole(version: int | None, rows: DataFrame | None) -> int:
            if version is None:
                raise ValueError(f"nothing to compact under {self.root}")
            sizes: dict[str, int] = {}  # by table partition; a table without any has one
            for path, size in self.files(version):
                folder = path.rsplit("/", 1)[0] if self.partition_by else ""
                value = folder.rsplit("/", 1)[-1]
                sizes[value] = sizes.get(value, 0) + size
            n = max(1, -(-max(sizes.values(), default=0) // COMPACT_BYTES))
            if not self.partition_by:
                rows = rows.repartition(n)
            elif n == 1:
                rows = rows.repartition(self.partition_by)
            else:
                share = F.pmod(F.xxhash64(*[c for c, kind in rows.dtypes if not kind.startswith("map")]), F.lit(n))
                rows = rows.repartition(self.partition_by, share)
            self.write(rows, version + 1, balanced=False, batch_id=self.batch_of(version))
            return version + 1

        return self.update(whole)

    def _in_use(self) -> set[int]:
        """Versions that make up the latest one or one that a reader holds."""
        marks = self.storage.list_files(f"{self.root}/{READERS_DIR}")
        held = {int(path.rsplit("/", 1)[1].split(".")[0][len(self.PREFIX):]) for path, _ in marks}
        return {part for v in {self.latest(), *held} if v is not None and self.has_version(v) for part in self.parts(v)}

    def remove_superseded(self) -> list[int]:
        """Remove versions that no current row and no reader needs any more, and return them.

        Only versions that this process wrote are removed. Readers that hold a version
        longer than it is the latest must read it in a ``reading`` block.
        """
        gone = []
        for version in self.versions():
            if not self.storage.is_own(self.path(version)) or version in self._in_use():
                continue
            hidden = f"{self.root}/_old-{self.name(version)}-{uuid.uuid4().hex[:8]}"
            self.storage.publish(self.path(version), hidden)
            late = any(self.name(version) in path for path, _ in self.storage.list_files(f"{self.root}/{READERS_DIR}"))
            if late:  # a reader came just before
                self.storage.publish(hidden, self.path(version))
            else:
                self.storage.remove(hidden)
                gone.append(version)
        return gone
