"""Access audit on a small made-up grant log."""

import datetime as dt

from tarmac.operators import access

GRANTS = "seq bigint, issued_at timestamp, action string, privilege string, securable_type string, " \
         "securable string, principal string"
READS = "read_id bigint, read_at timestamp, principal string, catalog_name string, schema_name string, " \
        "table_name string"


def t(day):
    return dt.datetime(2025, 1, day)


BASE = [
    (1, t(1), "GRANT", "USE CATALOG", "CATALOG", "lake", "analysts"),
    (2, t(1), "GRANT", "USE SCHEMA", "SCHEMA", "lake.gold", "analysts"),
    (3, t(1), "GRANT", "SELECT", "SCHEMA", "lake.gold", "analysts"),
    (4, t(1), "REVOKE", "ALL PRIVILEGES", "SCHEMA", "lake.raw", "analysts"),
    (5, t(5), "REVOKE", "SELECT", "SCHEMA", "lake.gold", "analysts"),
    (6, t(7), "GRANT", "ALL PRIVILEGES", "CATALOG", "lake", "analysts"),
]


def _audit(spark, reads):
    grants = spark.createDataFrame(BASE, GRANTS)
    out = access.audit(spark.createDataFrame(reads, READS), grants)
    return {r.read_id: r.allowed for r in out.collect()}


def test_read_needs_all_three_privileges_in_force(spark):
    got = _audit(spark, [
        (1, t(2), "analysts", "LAKE", "Gold", "fact_bookings"),   # names match ignoring case
        (2, t(2), "analysts", "lake", "raw", "bookings"),          # no USE SCHEMA / SELECT on raw
        (3, t(2), "others", "lake", "gold", "fact_bookings"),      # other principal
        (4, t(2), None, "lake", "gold", "fact_bookings"),          # unattributed read
        (5, t(6), "analysts", "lake", "gold", "fact_bookings"),    # SELECT revoked on day 5
        (6, t(8), "analysts", "lake", "gold", "fact_bookings"),    # ALL on the catalog restores
        (7, t(8), "analysts", "lake", "raw", "bookings"),          # catalog grant reaches every schema
        (8, dt.datetime(2024, 12, 31), "analysts", "lake", "gold", "dim_flights"),  # before any grant
    ])
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True, 7: True, 8: False}


def test_effective_privileges_spell_out_all(spark):
    grants = spark.createDataFrame(BASE, GRANTS)
    got = sorted((r.securable, r.privilege, r.granted_seq) for r in access.effective(grants).collect())
    assert got == [
        ("lake", "MODIFY", 6), ("lake", "SELECT", 6), ("lake", "USE CATALOG", 6), ("lake", "USE SCHEMA", 6),
        ("lake.gold", "USE SCHEMA", 2),
    ]
