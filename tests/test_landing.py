"""CSV landing parser against a brute-force parser built on Python's csv module."""

import csv
import datetime as dt
import re

from helpers import assert_same
from pyspark.sql import functions as F

from tarmac.sources import landing

T0 = dt.datetime(2025, 1, 1)


def brute_force(files, columns):
    """Reference parse: one file at a time, line by line."""
    rows = []
    wide = list(columns)
    parsed = []
    for path, body in files:
        text = body[1:] if body.startswith("﻿") else body
        lines = re.split(r"\r?\n", text)
        if lines[0] == "":
            continue
        names = [n.lower() for n in next(csv.reader([lines[0]]))]
        wide += sorted(set(names) - set(wide))
        parsed.append((path, names, [ln for ln in lines[1:] if ln != ""]))
    wide = list(columns) + sorted({n for _, names, _ in parsed for n in names} - set(columns))
    for path, names, lines in parsed:
        for line in lines:
            fields = [None if f == "" else f for f in next(csv.reader([line]))]
            values = {n: (fields[i] if i < len(fields) else None) for i, n in enumerate(names)}
            rescued = line if len(fields) != len(names) else None
            rows.append(tuple(values.get(c) for c in wide) + (T0, path, rescued))
    return rows, wide


# Made-up file bodies for the test, covering the awkward cases.
FILES = [
    ("file:/land/a.csv", "id,amount,date\nB1,10.00,2025-01-01\nB2, 5 ,\n"),
    ("file:/land/b.csv", "﻿AMOUNT,Id,Date\r\n7,B3,2025-01-02\r\n\"1,234.50\",B4,x\r\n"),
    ("file:/land/c.csv", '"id","amount","date","status"\n"B5","","2025-01-03","held"\n"B6","say ""hi""",,\n'),
    ("file:/land/d.csv", "id,amount,date\nB7,1,2025-01-04,surplus\nB8,2\n\nB9,3,2025-01-05"),
    ("file:/land/e.csv", "id,amount,date\n"),
    ("file:/land/f.csv", ""),
    ("file:/land/g.csv", "id,amount,date\nB1,10.00,2025-01-01\nB1,10.00,2025-01-01\n"),
]


def test_parse_matches_brute_force(spark):
    files = spark.createDataFrame(FILES, "path string, body string").withColumn("at", F.lit(T0))
    rows, wide = landing.read_landed(files, F.col("path"), F.col("body"), F.col("at"), ["id", "amount", "date"])
    expected, expected_wide = brute_force(FILES, ["id", "amount", "date"])
    assert wide == expected_wide
    assert rows.columns == [*wide, "last_updated", "source_file", "_rescued_data"]
    assert_same(rows.collect(), expected)


def test_rescued_line_keeps_leading_fields(spark):
    files = spark.createDataFrame([FILES[3]], "path string, body string").withColumn("at", F.lit(T0))
    rows, _ = landing.read_landed(files, F.col("path"), F.col("body"), F.col("at"), ["id", "amount", "date"])
    got = {r.id: r for r in rows.collect()}
    assert got["B7"]._rescued_data == "B7,1,2025-01-04,surplus" and got["B7"].date == "2025-01-04"
    assert got["B8"]._rescued_data == "B8,2" and got["B8"].date is None
    assert got["B9"]._rescued_data is None


def test_landing_table_matches_brute_force(spark, sf_small):
    table = spark.read.parquet(f"{sf_small}/landing_files.parquet").where("dataset = 'bookings'")
    files = [(r.file_path, r.body) for r in table.select("file_path", "body").collect()]
    cols = ["booking_id", "passenger_id", "flight_id", "amount", "booking_date", "status", "channel"]
    rows, wide = landing.read_landed(table, F.col("file_path"), F.col("body"), F.lit(T0), cols)
    expected, expected_wide = brute_force(files, cols)
    assert wide == expected_wide
    assert_same(rows.collect(), expected)


def test_header_names_reject_duplicates():
    import pytest

    with pytest.raises(landing.HeaderError):
        landing.header_names("id,ID")
    assert landing.header_names('"A b",C') == ["a b", "c"]


def test_file_uri_escapes_like_lineage(spark):
    df = spark.createDataFrame([("file:/lake/x y/Ångström (1).csv",)], "p string")
    assert df.select(landing.file_uri(F.col("p"))).first()[0] == "file:/lake/x%20y/%C3%85ngstr%C3%B6m%20(1).csv"
