"""Scalar cleaning and parsing expressions, including inputs engines disagree on."""

import datetime as dt

from pyspark.sql import functions as F

from tarmac.functions import parse_date, parse_double, tidy_text
from tarmac.operators.quality import DROP, WARN, Rule, keep_valid, metrics, quarantine


def _one(spark, expr, value, ddl="string"):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


def test_parse_double(spark):
    cases = {
        "123.45": 123.45, " 12 ": 12.0, "-5": -5.0, "1e3": 1000.0, "+2.5": 2.5, "7.": 7.0,
        "n/a": None, "USD 5.00": None, "1,234.56": None, "5d": None, "1_000": None, "NaN": None,
        "Infinity": None, "": None, None: None, ".5": None, "\x0b\f5\r\n": 5.0, "\u00a05": None, "5\x01": None,
    }
    for text, expected in cases.items():
        assert _one(spark, parse_double, text) == expected, text


def test_parse_date(spark):
    cases = {
        "2025-02-28": dt.date(2025, 2, 28), "2024-11-13T10:15:00": dt.date(2024, 11, 13),
        "2025-02-30": None, "01/02/2025": None, "not-a-date": None, "2025-03": None, "2025": None,
        "2025/03/04": None, " 2025-01-01": None, None: None,
        "0001-01-01": dt.date(1, 1, 1), "2025-01-01Tx": dt.date(2025, 1, 1), "2025-13-01": None,
    }
    for text, expected in cases.items():
        assert _one(spark, parse_date, text) == expected, text


def test_typed_columns_parse_without_slow_patterns(spark):
    """Every row of a feed is parsed several times on its way to silver."""
    plan = spark.range(1).select(F.col("id").cast("string").alias("x")).select(parse_double("x"), parse_date("x"))
    steps = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in steps and "gettimestamp" not in steps


def test_tidy_text(spark):
    cases = {
        "  aDA  lovelace ": "Ada  Lovelace", "sean o'BRIEN": "Sean O'brien", "jean-LUC": "Jean-luc",
        "   ": "", "\tjohn DOE": "\tjohn Doe", "x ": "X", None: None,
    }
    for text, expected in cases.items():
        assert _one(spark, tidy_text, text) == expected, text


def test_rules_partition_rows_and_count(spark):
    rules = [Rule("has_id", "id IS NOT NULL", DROP), Rule("positive", "v > 0", WARN)]
    df = spark.createDataFrame([(1, 5), (2, -1), (None, 3), (4, None), (None, None)], "id int, v int")
    kept = keep_valid(df, rules)
    dropped = quarantine(df, rules)
    assert sorted((r.id, r.failed_rules) for r in kept.collect()) == [
        (1, []), (2, ["positive"]), (4, ["positive"])]
    assert sorted((r.v is None, r.failed_rules) for r in dropped.collect()) == [
        (False, ["has_id"]), (True, ["has_id", "positive"])]
    m = {r.rule: (r.n_rows, r.n_failed, r.n_null) for r in metrics(df, rules, "t").collect()}
    assert m == {"has_id": (5, 2, 0), "positive": (5, 3, 2)}
