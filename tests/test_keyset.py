"""Joins with many keys, and merges and refreshes that use them. All rows are made up for the test."""

import pytest
from helpers import assert_same
from pyspark.sql import functions as F

from tarmac.operators import keyset
from tarmac.sources import tables
from tarmac.sources.tables import VersionedTable


@pytest.fixture()
def no_broadcast(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in names:
        spark.conf.set(name, "-1")
    yield
    for name in names:
        spark.conf.unset(name)


def test_same_rows_as_plain_joins(spark, no_broadcast):
    rows = spark.range(3000).select(F.when(F.col("id") > 5, F.concat(F.lit("K"), F.col("id") % 1000)).alias("k"), "id")
    keys = spark.range(0, 1200, 7).select(F.concat(F.lit("K"), "id").alias("k"))
    assert_same(keyset.having(rows, keys, ["k"]).collect(), rows.join(keys, "k", "left_semi").collect())
    assert_same(keyset.without(rows, keys, ["k"]).collect(), rows.join(keys, "k", "left_anti").collect())
    assert_same(keyset.without(rows, keys.limit(0), ["k"]).collect(), rows.collect())
    assert keyset.candidates(rows, keys, ["k"]).count() < 600  # 429 have a key


def test_replaced_rows_come_from_new_parts_alone(spark, tmp_lake, monkeypatch, no_broadcast):
    monkeypatch.setattr(tables, "MANY_KEYS_BYTES", 0)
    table = VersionedTable(spark, tmp_lake)
    table.write(spark.range(100).selectExpr("id AS k", "0 AS v"), 0, batch_id=0)
    table.replace(spark.range(5, 8).selectExpr("id AS k", "1 AS v"), spark.range(5, 10).toDF("k"), 0, 1)
    table.replace(spark.range(7, 9).selectExpr("id AS k", "2 AS v"), spark.range(7, 9).toDF("k"), 1, 2)
    now = {5: 1, 6: 1, 7: 2, 8: 2}
    assert dict(table.read().collect()) == {k: 0 for k in range(100) if k != 9} | now
    keys, rows, many = table.replaced_since(0, 2)
    assert many and {r.k for r in keys.collect()} == {5, 6, 7, 8, 9} and dict(rows.collect()) == now
    assert not any(table.name(0) in path for path in rows.inputFiles())
    assert dict(table.replaced_since(0, 1)[1].collect()) == {5: 1, 6: 1, 7: 1}
    assert table.replaced_since(2, 2) is None
