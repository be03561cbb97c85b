"""Change data capture: turn a stream of row changes into table state.

Vocabulary: ``keys`` identify an entity, ``sequence`` orders its changes. Rows
with a NULL key or sequence are left out.

* ``dedup``   one row per key and sequence value, chosen by a fixed tie-break:
              the greatest by ``tie_break`` columns, then by the remaining
              columns in schema order, NULL lowest, text by code point.
* ``latest``  type 1 slowly changing dimension: the newest row per key.
* ``history`` type 2 slowly changing dimension: one row per version, with a
              validity interval ``[__START_AT, __END_AT)``; only ``tracked``
              columns open versions, ``carry`` columns come from the version's
              last row.
* ``rebuilt_latest`` / ``rebuilt_history`` give the new rows of the keys that a
              batch of changes touches, all that a merge has to write;
              ``merge_latest`` / ``merge_history`` add the stored rows of
              other keys. The result equals a one-pass computation over all
              changes, whatever the batching or arrival order (late rows are
              placed by sequence).

Skew: ``dedup`` and ``latest`` are aggregations, so Spark combines a hot key's
rows map-side before the shuffle. ``newest`` and ``history`` reduce the rows of hot
keys alone that way and shuffle all other rows once, by key; with a ``bucket``
expression ``history`` is split per (key, bucket), so no single task has to order
all changes of a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tarmac.operators import keyset
from tarmac.session import ensure_checkpoint_dir

START_AT = "__START_AT"
END_AT = "__END_AT"

# Changes in a batch from which its keys may be too many to broadcast.
MANY_CHANGES = 100_000


def _orderable(df: DataFrame, name: str) -> Column:
    """An orderable stand-in for a column: maps compare by their sorted entries."""
    if isinstance(df.schema[name].dataType, MapType):
        return F.array_sort(F.map_entries(F.col(name)))
    return F.col(name)


def _non_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def key_hash(keys: Sequence[str]) -> Column:
    """A number to sort rows by before their keys. Ids often begin alike, which makes them
    slow to sort as text."""
    return F.xxhash64(*keys)


def _tie_order(df: DataFrame, exclude: Sequence[str], tie_break: Sequence[str]) -> Column:
    others = [c for c in df.columns if c not in set(exclude) | set(tie_break)]
    return F.struct(*[_orderable(df, c).alias(f"o{i}") for i, c in enumerate([*tie_break, *others])])


def dedup(df: DataFrame, keys: Sequence[str], sequence: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """One row per (keys, sequence), the greatest by the tie-break order."""
    keys = list(keys)
    df = _non_null(df, [*keys, sequence])
    payload_cols = [c for c in df.columns if c not in keys and c != sequence]
    if not payload_cols:
        return df.select(*df.columns).distinct()
    order = _tie_order(df, [*keys, sequence], tie_break)
    payload = F.struct(*payload_cols)
    out = df.groupBy(*keys, sequence).agg(F.max_by(payload, order).alias("__row"))
    return out.select(*keys, sequence, "__row.*").select(*df.columns)


def latest(df: DataFrame, keys: Sequence[str], sequence: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Type 1: the row with the greatest sequence per key (ties as in ``dedup``).

    The chosen row replaces older ones whole, NULLs included.
    """
    keys = list(keys)
    df = _non_null(df, [*keys, sequence])
    payload_cols = [c for c in df.columns if c not in keys]
    tie = _tie_order(df, [*keys, sequence], tie_break)
    order = F.struct(F.col(sequence).alias("s"), tie.alias("t"))
    out = df.groupBy(*keys).agg(F.max_by(F.struct(*payload_cols), order).alias("__row"))
    return out.select(*keys, "__row.*").select(*df.columns)


def _split_hot(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame, int]:
    """The rows of ordinary keys, those of hot ones, which hold a notable share of all rows, and the number of all.

    Hot keys come from a small sketch of key hashes, made by a job of its own: at most 100
    hashes come back. A key taken for hot by mistake does no harm, as long as both parts are
    put together again.
    """
    key = key_hash(keys)
    found = df.select(key.alias("__key")).agg(
        F.expr("approx_top_k(__key, 100, 10000)").alias("top"), F.count(F.lit(1)).alias("n")).first()
    is_hot = key.isin([hot.item for hot in found.top or []])
    return df.where(~is_hot), df.where(is_hot), found.n


def newest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows of each key that are greatest by ``order``, all of them where several are.

    Older rows of a hot key are dropped before the shuffle, so it doesn't land whole in
    one task. Rows with a NULL key or first order column are left out.
    """
    df = _non_null(df, [*keys, order[0]])
    by_order = Window.partitionBy(key_hash(keys), *keys).orderBy(*[F.col(c).desc() for c in order])

    def first(rows: DataFrame) -> DataFrame:
        return rows.withColumn("__rank", F.rank().over(by_order)).where(F.col("__rank") == 1).drop("__rank")

    ordinary, hot, _ = _split_hot(df, keys)
    # Dealt out by key first: Spark would otherwise sort each input split to find few rows to drop.
    return first(ordinary.unionByName(first(hot)).repartition(*keys))


def history(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    carry: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    start_col: str = START_AT,
    end_col: str = END_AT,
    bucket: Column | None = None,
) -> DataFrame:
    """Type 2: one row per version of each key.

    A version starts at a key's first change and at every change whose
    ``tracked`` values differ from the previous change's (NULL equals NULL);
    unchanged resends extend it. ``start_col`` is the sequence of its first
    change, ``end_col`` the next version's start (NULL while open). ``carry``
    columns take their values from the version's last change.

    ``bucket`` (an expression over the sequence, such as its day) splits each
    key's changes into ordered buckets that are sequenced in separate tasks,
    so a key holding a large share of all changes is spread over many tasks;
    see ``_bucketed_history``. Without it each key is sequenced in one task.

    Output columns: keys, tracked, carry, start_col, end_col.
    """
    keys, tracked, carry = list(keys), list(tracked), list(carry)
    if bucket is not None:
        return _bucketed_history(df, keys, sequence, tracked, carry, tie_break, start_col, end_col, bucket)
    return _versions(_one_per_instant(df, keys, sequence, tie_break)[0], keys, sequence, tracked, carry, tie_break,
                     start_col, end_col)


def _one_per_instant(df: DataFrame, keys: Sequence[str], sequence: str, tie_break: Sequence[str]) -> tuple[DataFrame, int]:
    """Changes with those of hot keys reduced to one per sequence value, before any shuffle by key,
    and how many there were."""
    ordinary, hot, n = _split_hot(_non_null(df, [*keys, sequence]), keys)
    return ordinary.unionByName(dedup(hot, keys, sequence, tie_break)).select(*df.columns), n


def _versions(
    df: DataFrame, keys: list[str], sequence: str, tracked: list[str], carry: list[str], tie_break: Sequence[str],
    start_col: str, end_col: str,
) -> DataFrame:
    """Versions from windows that share one shuffle and one sort."""
    tie = _tie_order(df, [*keys, sequence], tie_break)
    df = df.repartition(*keys).withColumn("__key", key_hash(keys))
    by_seq_tie = Window.partitionBy("__key", *keys).orderBy(F.col(sequence).asc(), tie.desc())
    d = df.withColumn("__prev_seq", F.lag(sequence).over(by_seq_tie))
    d = d.where(F.col("__prev_seq").isNull() | (F.col("__prev_seq") != F.col(sequence)))
    d = d.select("__key", *keys, F.col(sequence).alias("__seq"), F.struct(*tracked).alias("__t"),
                 F.struct(F.lit(0).alias("__"), *carry).alias("__c"))
    by_seq = Window.partitionBy("__key", *keys).orderBy("__seq")
    whole = by_seq.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    d = d.withColumns({"__prev": F.lag("__t").over(by_seq), "__before": F.lag("__c").over(by_seq),
                       "__last": F.last("__c").over(whole)})
    starts = d.where(F.col("__prev").isNull() | ~F.col("__prev").eqNullSafe(F.col("__t")))
    # A version's last change is the one before the next version's start.
    starts = starts.withColumns({"__end": F.lead("__seq").over(by_seq), "__c": F.coalesce(
        F.lead("__before").over(by_seq), F.col("__last"))})
    cols = [*keys, *[F.col(f"__t.{c}").alias(c) for c in tracked], *[F.col(f"__c.{c}").alias(c) for c in carry]]
    return starts.select(*cols, F.col("__seq").alias(start_col), F.col("__end").alias(end_col))


def _bucketed_history(
    df: DataFrame,
    keys: list[str],
    sequence: str,
    tracked: list[str],
    carry: list[str],
    tie_break: Sequence[str],
    start_col: str,
    end_col: str,
    bucket: Column,
) -> DataFrame:
    """Two-level sequencing of changes.

    Rows are shuffled once, by (key, bucket); ties on a sequence value and the
    row-level windows are resolved inside that partitioning. What crosses a
    bucket boundary (the previous bucket's last tracked values, the next
    bucket's first version start, the latest earlier version start) comes from
    one summary row per (key, bucket), whose windows per key are small.
    Equivalent to the single-window form for any bucket expression that does
    not decrease with the sequence.
    """
    seq = F.col(sequence)
    df = _non_null(df, [*keys, sequence])
    tie = _tie_order(df, [*keys, sequence], tie_break)
    d = df.withColumn("__g", bucket).repartition(*keys, "__g")
    same_seq = Window.partitionBy(*keys, "__g", sequence).orderBy(tie.desc())
    d = d.withColumn("__dup", F.row_number().over(same_seq)).where(F.col("__dup") == 1).drop("__dup")
    d = d.withColumn("__t", F.struct(*tracked))
    in_bucket = Window.partitionBy(*keys, "__g").orderBy(sequence)
    by_bucket = Window.partitionBy(*keys).orderBy("__g")

    # 1. Change detection: compare with the previous row, across buckets too.
    d = d.withColumn("__prev_local", F.lag("__t").over(in_bucket)).withColumn(
        "__rn", F.row_number().over(in_bucket)
    )
    # The row-level frame feeds several summaries; materialize it once in the
    # shared checkpoint folder instead of re-sorting it for every branch.
    ensure_checkpoint_dir(d.sparkSession)
    d = d.checkpoint(eager=True)
    last_t = d.groupBy(*keys, "__g").agg(F.max_by("__t", seq).alias("__last_t"))
    last_t = last_t.select(*keys, "__g", F.lag("__last_t").over(by_bucket).alias("__prev_bucket_t"))
    d = d.join(last_t, [*keys, "__g"])
    prev = F.when(F.col("__rn") == 1, F.col("__prev_bucket_t")).otherwise(F.col("__prev_local"))
    d = d.withColumn("__new", prev.isNull() | ~prev.eqNullSafe(F.col("__t")))

    # 2. Version starts per bucket, and their neighbours in other buckets.
    starts_of = F.when(F.col("__new"), seq)
    summary = d.groupBy(*keys, "__g").agg(F.min(starts_of).alias("__first_start"), F.max(starts_of).alias("__last_start"))
    summary = summary.select(
        *keys, "__g",
        F.first("__first_start", ignorenulls=True).over(
            by_bucket.rowsBetween(1, Window.unboundedFollowing)).alias("__next_bucket_start"),
        F.last("__last_start", ignorenulls=True).over(
            by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("__prev_bucket_start"),
    )
    d = d.join(summary, [*keys, "__g"])
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("__vstart", F.coalesce(F.last(starts_of, ignorenulls=True).over(running),
                                            F.col("__prev_bucket_start")))

    # 3. One row per version: its start row, end, and carried values of its last row.
    starts = d.where(F.col("__new")).select(
        *keys, "__g", "__t", "__next_bucket_start", seq.alias(start_col)
    )
    starts = starts.withColumn(
        end_col,
        F.coalesce(F.lead(start_col).over(Window.partitionBy(*keys, "__g").orderBy(start_col)),
                   F.col("__next_bucket_start")),
    )
    cols = [*keys, *[F.col(f"__t.{c}").alias(c) for c in tracked]]
    if carry:
        last_rows = d.groupBy(*keys, "__vstart").agg(F.max_by(F.struct(*carry), seq).alias("__c"))
        last_rows = last_rows.withColumnRenamed("__vstart", start_col)
        starts = starts.join(last_rows, [*keys, start_col])
        cols += [F.col(f"__c.{c}").alias(c) for c in carry]
    return starts.select(*cols, start_col, end_col)


def current(hist: DataFrame, end_col: str = END_AT) -> DataFrame:
    """Open versions of a type 2 history: one per key."""
    return hist.where(F.col(end_col).isNull())


def as_of(hist: DataFrame, instant, start_col: str = START_AT, end_col: str = END_AT) -> DataFrame:
    """The version of each key valid at ``instant`` (keys first seen later are absent)."""
    t = instant if isinstance(instant, Column) else F.lit(instant)
    return hist.where((F.col(start_col) <= t) & (F.col(end_col).isNull() | (t < F.col(end_col))))


def touched(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys of a batch, one row each."""
    return _non_null(batch.select(*keys), keys).distinct()


def rebuilt_latest(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], sequence: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """The rows a stored type 1 table gets for the keys of a batch of changes."""
    keys = list(keys)
    redo = stored.join(touched(batch, keys), keys, "left_semi").unionByName(batch, allowMissingColumns=True)
    return latest(redo, keys, sequence, tie_break)


def merge_latest(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Apply a batch of changes to a stored type 1 table.

    Keys absent from the batch keep their stored row untouched; only touched
    keys are re-ranked. The batch may bring new columns (NULL in stored rows).
    Adaptive execution broadcasts the touched-key set when it is small at run
    time, so the stored table is filtered without being shuffled.
    """
    keys = list(keys)
    kept = stored.join(touched(batch, keys), keys, "left_anti")
    redo = rebuilt_latest(stored, batch, keys, sequence, tie_break)
    return kept.unionByName(redo, allowMissingColumns=True)


def rebuilt_history(
    change_log: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    carry: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    start_col: str = START_AT,
    end_col: str = END_AT,
    bucket: Column | None = None,
) -> DataFrame:
    """The versions a stored type 2 history gets for the keys of a batch of changes.

    A late change can split a collapsed run, so they are rebuilt from the retained
    change log plus the batch.
    """
    keys, redone, many = list(keys), touched(batch, keys), False
    if bucket is None:  # hot keys are found before the join, which would run again for each part
        batch, n = _one_per_instant(batch, keys, sequence, tie_break)
        change_log, _ = _one_per_instant(change_log, keys, sequence, tie_break)
        many = n > MANY_CHANGES
    changes = keyset.having(change_log, redone, keys, many).unionByName(batch, allowMissingColumns=True)
    if bucket is None:
        return _versions(changes, keys, sequence, list(tracked), list(carry), tie_break, start_col, end_col)
    return history(changes, keys, sequence, tracked, carry, tie_break, start_col, end_col, bucket)


def merge_history(
    stored: DataFrame,
    change_log: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    sequence: str,
    tracked: Sequence[str],
    carry: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    start_col: str = START_AT,
    end_col: str = END_AT,
    bucket: Column | None = None,
) -> DataFrame:
    """Apply a batch of changes to a stored type 2 history.

    Touched keys are rebuilt (see ``rebuilt_history``); the stored history of other
    keys is kept as it is. Returns the new history; the caller also appends the
    batch to the change log (see ``compact_log``).
    """
    keys = list(keys)
    kept = stored.join(touched(batch, keys), keys, "left_anti")
    redo = rebuilt_history(change_log, batch, keys, sequence, tracked, carry, tie_break, start_col, end_col, bucket)
    return kept.unionByName(redo, allowMissingColumns=True)


def row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What turns ``old`` into ``new``, two tables with one row per key.

    One row per key that differs in any column of ``new``, NULL being equal to NULL: the
    new values, ``change`` (insert, update or delete) and ``was``, the old values.
    """
    others = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*others).alias("was"))
    after = new.select(key, F.struct(*others).alias("now"))
    change = F.when(F.col("was").isNull(), "insert").when(F.col("now").isNull(), "delete").otherwise("update")
    both = before.join(after, key, "full").where(~F.col("was").eqNullSafe(F.col("now")))
    return both.select(key, change.alias("change"), "now.*", "was")


def skip_changing_commits(changes: DataFrame, keys: Sequence[str], commit: Sequence[str]) -> DataFrame:
    """Read a change feed as append-only: keep whole commits that only add new
    keys, skip whole commits holding any key seen in an earlier commit.

    ``commit`` names the columns identifying a commit, in commit order (for
    example a commit number, or ingest time then file). Only (key, commit)
    pairs are shuffled, once, partitioned by key; the skipped-commit list is
    as small as the number of commits.
    """
    keys, commit = list(keys), list(commit)
    order = F.struct(*commit)
    pairs = _non_null(changes, keys).select(*keys, order.alias("__c")).distinct()
    pairs = pairs.withColumn("__first", F.min("__c").over(Window.partitionBy(*keys)))
    changing = pairs.where(F.col("__c") > F.col("__first")).select(
        *[F.col(f"__c.{c}").alias(c) for c in commit]
    ).distinct()
    return changes.join(changing, commit, "left_anti").select(*changes.columns)


def compact_log(changes: DataFrame, keys: Sequence[str], sequence: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Reduce a change log to what rebuilds need: one row per key and sequence value."""
    return dedup(changes, keys, sequence, tie_break)
