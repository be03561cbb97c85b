"""Change capture: hand-worked cases, batching independence and replay."""

import random

from pyspark.sql import functions as F

from tarmac.operators import cdc

SCHEMA = "k string, v string, s bigint"


def _changes(spark, text):
    rows = []
    for part in text.split(","):
        part = part.strip()
        if part:
            v, s = part.split("@")
            rows.append(("K", None if v == "NULL" else v, int(s)))
    return spark.createDataFrame(rows, SCHEMA)


def _apply(spark, batches):
    """Apply ';'-separated batches one after another with merge_history."""
    stored, log = None, None
    for text in batches.split(";"):
        batch = _changes(spark, text)
        if stored is None:
            stored = cdc.history(batch, ["k"], "s", ["v"])
            log = cdc.compact_log(batch, ["k"], "s")
        else:
            stored = cdc.merge_history(stored, log, batch, ["k"], "s", ["v"])
            log = cdc.compact_log(log.unionByName(batch), ["k"], "s")
        stored = stored.cache()
    return stored


def _versions(df):
    return sorted(((r.v, r["__START_AT"], r["__END_AT"]) for r in df.collect()), key=repr)


def _latest(spark, batches):
    all_rows = _changes(spark, batches.replace(";", ","))
    r = cdc.latest(all_rows, ["k"], "s").first()
    return (r.v, r.s)


CASES = [
    ("A@1, A@3 ; B@2", ("A", 3), [("A", 1, 2), ("A", 3, None), ("B", 2, 3)]),
    ("B@2 ; A@1", ("B", 2), [("A", 1, 2), ("B", 2, None)]),
    ("A@2 ; A@1", ("A", 2), [("A", 1, None)]),
    ("B@1 ; A@1", ("B", 1), [("B", 1, None)]),
    ("A@1, B@2 ; A@1, B@2", ("B", 2), [("A", 1, 2), ("B", 2, None)]),
]


def test_hand_worked_cases(spark):
    for batches, latest, history in CASES:
        assert _latest(spark, batches) == latest, batches
        assert _versions(_apply(spark, batches)) == sorted(history, key=repr), batches


def test_null_is_a_value(spark):
    got = [(v, s, e) for v, s, e in _versions(_apply(spark, "NULL@1 ; NULL@2 ; A@3"))]
    assert sorted(got, key=lambda x: x[1]) == [(None, 1, 3), ("A", 3, None)]


def test_any_batching_gives_the_one_pass_history(spark):
    rng = random.Random(7)
    rows = [(f"K{rng.randrange(5)}", rng.choice(["a", "b", None]), rng.randrange(30)) for _ in range(120)]
    full = cdc.history(spark.createDataFrame(rows, SCHEMA), ["k"], "s", ["v"])
    expected = sorted((tuple(r) for r in full.collect()), key=repr)
    for _ in range(3):
        rng.shuffle(rows)
        cut = sorted(rng.sample(range(1, len(rows)), 3))
        parts = [rows[i:j] for i, j in zip([0, *cut], [*cut, len(rows)])]
        stored = cdc.history(spark.createDataFrame(parts[0], SCHEMA), ["k"], "s", ["v"])
        log = spark.createDataFrame(parts[0], SCHEMA)
        for p in parts[1:]:
            batch = spark.createDataFrame(p, SCHEMA)
            stored = cdc.merge_history(stored, log, batch, ["k"], "s", ["v"]).cache()
            log = log.unionByName(batch)
        assert sorted((tuple(r) for r in stored.collect()), key=repr) == expected


def test_intervals_touch_and_one_open_version(spark):
    rng = random.Random(3)
    rows = [(f"K{rng.randrange(8)}", rng.choice("abc"), rng.randrange(50)) for _ in range(300)]
    hist = cdc.history(spark.createDataFrame(rows, SCHEMA), ["k"], "s", ["v"]).collect()
    by_key = {}
    for r in hist:
        by_key.setdefault(r.k, []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["__START_AT"])
        assert sum(r["__END_AT"] is None for r in versions) == 1
        for a, b in zip(versions, versions[1:]):
            assert a["__END_AT"] == b["__START_AT"] and a.v != b.v


def test_ties_keep_greatest_by_tie_break_then_columns(spark):
    df = spark.createDataFrame(
        [("K", "x", 1, "f1"), ("K", "y", 1, "f1"), ("K", "a", 1, "f2"), ("K", None, 1, "f2")],
        "k string, v string, s bigint, f string",
    )
    r = cdc.dedup(df, ["k"], "s", ["f"]).collect()
    assert [(x.v, x.f) for x in r] == [("a", "f2")]


def test_current_equals_latest(spark):
    rng = random.Random(11)
    rows = [(f"K{rng.randrange(20)}", rng.choice("abcd"), rng.randrange(100)) for _ in range(400)]
    df = spark.createDataFrame(rows, SCHEMA)
    cur = cdc.current(cdc.history(df, ["k"], "s", ["v"])).select("k", "v")
    lat = cdc.latest(df, ["k"], "s").select("k", "v")
    assert sorted(cur.collect(), key=repr) == sorted(lat.collect(), key=repr)


def test_as_of(spark):
    hist = _apply(spark, "A@1, B@5, C@9")
    at = cdc.as_of(hist, F.lit(5).cast("bigint")).collect()
    assert [(r.v, r["__START_AT"]) for r in at] == [("B", 5)]


def test_bucketed_history_equals_single_window(spark):
    rng = random.Random(5)
    # One hot key holding most rows, plus cold keys; buckets of 10 sequence units.
    rows = [("HOT" if rng.random() < 0.6 else f"K{rng.randrange(6)}", rng.choice(["a", "b", "c", None]),
             rng.randrange(200)) for _ in range(600)]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("x", F.col("s") * 2)
    plain = cdc.history(df, ["k"], "s", ["v"], carry=["x"])
    bucketed = cdc.history(df, ["k"], "s", ["v"], carry=["x"], bucket=(F.col("s") / 10).cast("bigint"))
    assert sorted((tuple(r) for r in bucketed.collect()), key=repr) == sorted(
        (tuple(r) for r in plain.collect()), key=repr)
    merged = cdc.merge_history(
        cdc.history(df.where("s < 100"), ["k"], "s", ["v"], carry=["x"]), df.where("s < 100"),
        df.where("s >= 100"), ["k"], "s", ["v"], carry=["x"], bucket=(F.col("s") / 7).cast("bigint"))
    assert sorted((tuple(r) for r in merged.collect()), key=repr) == sorted(
        (tuple(r) for r in plain.collect()), key=repr)


def test_append_only_reader_skips_changing_commits(spark):
    feed = spark.createDataFrame(
        [(1, "insert", 1), (1, "insert", 2), (2, "update", 1), (2, "insert", 3), (3, "delete", 2), (4, "insert", 4)],
        "commit_id bigint, op string, id bigint",
    )
    kept = cdc.skip_changing_commits(feed, ["id"], ["commit_id"])
    assert sorted(r.id for r in kept.collect()) == [1, 2, 4]


def test_hot_keys_alone_are_reduced_before_the_shuffle_by_key(spark):
    """One made-up key holds half of all rows, many of them at one instant."""
    rows = spark.range(40_000).selectExpr("if(id % 2 = 0, 0, id) as k", "id % 5 as s", "id % 7 as v", "id as x")
    hist = cdc.history(rows, ["k"], "s", ["v"], carry=["x"])
    # Only the reduction of hot keys aggregates whole rows; all others are sorted once, for the windows.
    assert hist._jdf.queryExecution().executedPlan().toString().count("SortAggregate") <= 2
    last = {}
    for i in range(0, 40_000, 2):
        last[i % 5] = max(last.get(i % 5, (-1, -1)), (i % 7, i))  # the greatest values win a tie
    got = {r["__START_AT"]: (r.v, r.x) for r in hist.where("k = 0").collect()}
    assert got == {0: last[4]}  # the greatest value is 6 each time, so there is one version
    assert hist.count() == 20_001
    newest = cdc.newest(rows, ["k"], ["s", "x"])
    assert newest.where("k = 0").collect()[0].x == 39_994 and newest.count() == 20_001
