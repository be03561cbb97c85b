"""Table versions that hold only what changed, beside other writers and readers.

All rows are made up for the test.
"""

import pytest

from tarmac.sources import storage
from tarmac.sources.tables import Conflict, VersionedTable


@pytest.fixture()
def table(spark, tmp_lake):
    made = VersionedTable(spark, tmp_lake, "day")
    rows = [(k, f"v{k}", k % 3) for k in range(3000)]
    made.write(spark.createDataFrame(rows, "k long, v string, day int"), 0, batch_id=0)
    return made


def change(spark, table, base, batch, rows, keys):
    return table.replace(spark.createDataFrame(rows, "k long, v string, day int, extra string"),
                         spark.createDataFrame([(k,) for k in keys], "k long"), base, batch)


def content(frame):
    return {tuple(r) for r in frame.collect()}


def test_small_changes_write_small_folders(spark, table):
    change(spark, table, 0, 1, [(1, "new", 7, "x"), (1, "newer", 1, None), (5000, "added", 0, None)], [1, 2, 5000])
    change(spark, table, 1, 2, [(1, "last", 2, "y")], [1, 3])
    expected = {(k, f"v{k}", k % 3, None) for k in range(3000) if k not in (1, 2, 3)}
    expected |= {(1, "last", 2, "y"), (5000, "added", 0, None)}
    assert content(table.read()) == expected and table.read().columns == ["k", "v", "day", "extra"]
    assert len(content(table.read(1))) == 3001 and len(content(table.read(0))) == 3000
    size = {v: sum(n for _, n in table.storage.list_files(table.path(v))) for v in (0, 2)}
    assert size[2] < size[0] / 5
    assert table.parts() == [2, 1, 0]
    assert table.compact() == 3 and table.parts() == [3] and table.last_batch() == 2
    assert content(table.read()) == expected


def test_second_writer_of_a_version_builds_on_the_first(spark, table):
    def late(version, rows):
        if version == 0:
            table.compact()  # takes the version that this change is about to publish
        return change(spark, table, version, 1, [(1, "new", 1, None)], [1])

    table.update(late)
    assert table.versions() == [0, 1, 2] and table.parts() == [2, 1]
    assert (1, "new", 1, None) in content(table.read()) and table.read().count() == 3000
    with pytest.raises(Conflict):
        change(spark, table, 0, 3, [(1, "lost", 1, None)], [1])
    folders = table.storage.list_dirs(table.root)
    assert not [f for f in folders if f.startswith("_tmp")]


def test_superseded_versions_go_once_nobody_reads_them(spark, table):
    with table.reading() as (version, rows):
        table.compact()
        change(spark, table, 1, 1, [(1, "new", 1, None)], [1])
        assert table.remove_superseded() == []  # a reader, and the latest version, need them all
        assert rows.count() == 3000
    assert table.remove_superseded() == [0]
    assert table.read().count() == 3000
    storage._made.discard(table.path(1))  # as if another run had written it
    table.compact()
    assert table.remove_superseded() == [2] and table.versions() == [1, 3]


def test_compaction_sizes_files_by_stored_bytes(spark, tmp_lake):
    """Small shuffle targets stand for larger tables here: they must not split compacted files."""
    rows = spark.range(200_000).selectExpr("id as k", "sha1(string(id)) as v", "id % 3 as day")
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        for by, files in ((None, 1), ("day", 3)):
            made = VersionedTable(spark, f"{tmp_lake}/{by}", by)
            made.write(rows.repartition(4), 0, balanced=False)
            assert len(made.files(made.compact())) == files and made.read().count() == 200_000
    finally:
        for name in small:
            spark.conf.unset(name)


def test_a_version_tells_the_rows_it_replaced(spark, tmp_lake):
    table = VersionedTable(spark, f"{tmp_lake}/replacing")
    table.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    table.replace(spark.createDataFrame([("b", 2)], "k string, v int"), spark.createDataFrame([("b",)], "k string"), 0, 1)
    assert table.replacing_rows(0) is None
    assert [tuple(r) for r in table.replacing_rows(1).collect()] == [("b", 2)]
