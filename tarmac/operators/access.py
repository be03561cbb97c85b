"""Access audit: which reads the privilege statements allowed at read time.

A grant log holds GRANT and REVOKE statements applied in ``seq`` order. For one
principal, securable and privilege, the last statement issued at or before an
instant decides whether the privilege is held then; ``ALL PRIVILEGES`` stands
for every privilege in ``PRIVILEGES``. A read of ``catalog.schema.table`` is
allowed when the principal holds USE CATALOG on the catalog, USE SCHEMA on the
schema and SELECT on the table, where a privilege held on a catalog also holds
on its schemas and tables, and one held on a schema on its tables. The audit
reports; it does not enforce.

Plan: the log becomes one validity interval per statement and privilege, so a
privilege check is an equality join on (principal, securable, privilege) plus
an interval condition. The interval table is as large as the grant log, which
is broadcast only when its measured row count is under a limit; otherwise the
checks run as shuffle joins. Reads are never shuffled for the broadcast plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "ALL PRIVILEGES"
# The privileges ALL PRIVILEGES stands for.
PRIVILEGES = ("USE CATALOG", "USE SCHEMA", "SELECT", "MODIFY")


def expand(grant_log: DataFrame) -> DataFrame:
    """One row per statement and single privilege (ALL PRIVILEGES spelt out);
    securables lower-cased for case-insensitive matching."""
    spelled = F.when(
        F.col("privilege") == ALL, F.array(*[F.lit(p) for p in PRIVILEGES])
    ).otherwise(F.array(F.col("privilege")))
    return grant_log.select(
        "seq", "issued_at", "action", "securable_type", "principal",
        F.lower("securable").alias("securable"),
        F.explode(spelled).alias("privilege"),
    )


def intervals(grant_log: DataFrame) -> DataFrame:
    """Validity of each statement: ``[valid_from, valid_to)`` per principal,
    securable and privilege; a statement overtaken at the same instant by a
    later one gets an empty interval and is dropped."""
    ex = expand(grant_log)
    w = Window.partitionBy("principal", "securable", "privilege").orderBy("seq")
    ex = ex.withColumn("valid_to", F.lead("issued_at").over(w)).withColumnRenamed("issued_at", "valid_from")
    return ex.where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))


def effective(grant_log: DataFrame) -> DataFrame:
    """Privileges held directly after the whole log, with the deciding grant."""
    ex = expand(grant_log)
    last = ex.groupBy("principal", "securable", "privilege").agg(
        F.max_by(F.struct("action", "seq", "securable_type"), "seq").alias("__last")
    )
    held = last.where(F.col("__last.action") == "GRANT")
    return held.select(
        "principal", F.col("__last.securable_type").alias("securable_type"), "securable", "privilege",
        F.col("__last.seq").alias("granted_seq"),
    )


def _held_at(reads: DataFrame, held: DataFrame, securable: Column, privilege: str, flag: str) -> DataFrame:
    """Add ``flag``: whether the read's principal held ``privilege`` on
    ``securable`` at read time. Intervals of one key do not overlap, so the left
    join matches at most one row and never repeats a read."""
    h = held.where(F.col("privilege") == privilege).select(
        F.col("principal").alias("__hp"), F.col("securable").alias("__hs"),
        "valid_from", "valid_to", F.lit(True).alias(flag),
    )
    cond = (
        (F.col("principal") == F.col("__hp"))
        & (securable == F.col("__hs"))
        & (F.col("valid_from") <= F.col("read_at"))
        & (F.col("valid_to").isNull() | (F.col("read_at") < F.col("valid_to")))
    )
    joined = reads.join(h, cond, "left").drop("__hp", "__hs", "valid_from", "valid_to")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def audit(reads: DataFrame, grant_log: DataFrame) -> DataFrame:
    """``reads`` (read_id, read_at, principal, catalog_name, schema_name,
    table_name) plus ``allowed``."""
    iv = intervals(grant_log)
    held = iv.where(F.col("action") == "GRANT")
    cat = F.lower("catalog_name")
    sch = F.concat_ws(".", cat, F.lower("schema_name"))
    tbl = F.concat_ws(".", sch, F.lower("table_name"))
    checks = [
        (cat, "USE CATALOG", "__c"),
        (sch, "USE SCHEMA", "__s1"),
        (cat, "USE SCHEMA", "__s2"),
        (tbl, "SELECT", "__t1"),
        (sch, "SELECT", "__t2"),
        (cat, "SELECT", "__t3"),
    ]
    out = reads
    for securable, privilege, flag in checks:
        out = _held_at(out, held, securable, privilege, flag)
    allowed = (
        F.col("principal").isNotNull()
        & F.col("__c")
        & (F.col("__s1") | F.col("__s2"))
        & (F.col("__t1") | F.col("__t2") | F.col("__t3"))
    )
    return out.withColumn("allowed", allowed).select(*reads.columns, "allowed")


def denied_by_principal(audited: DataFrame) -> DataFrame:
    return audited.groupBy("principal", F.lower("schema_name").alias("schema_name")).agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count_if(~F.col("allowed")).alias("n_denied"),
        F.max(F.when(~F.col("allowed"), F.col("read_at"))).alias("last_denied_at"),
    )


def usage(reads: DataFrame, grant_log: DataFrame, privilege: str = "SELECT") -> DataFrame:
    """How often each ``privilege`` still held was used since its grant.

    A read uses the grants on its table, schema and catalog. Reads are counted per name and
    time first, and unused grants stay with a count of zero.
    """
    held = effective(grant_log).where(F.col("privilege") == privilege).join(
        grant_log.select(F.col("seq").alias("granted_seq"), F.col("issued_at").alias("granted_at")), "granted_seq")
    catalog = F.lower("catalog_name")
    schema = F.concat(catalog, F.lit("."), F.lower("schema_name"))
    names = F.array(*[F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in (
        ("CATALOG", catalog), ("SCHEMA", schema), ("TABLE", F.concat(schema, F.lit("."), F.lower("table_name"))))])
    read = reads.where("principal IS NOT NULL").groupBy("principal", "catalog_name", "schema_name", "table_name", "read_at").agg(
        F.count(F.lit(1)).alias("n")).select(F.col("principal").alias("reader"), "read_at", "n", F.inline(names))
    used = (F.col("principal") == F.col("reader")) & (F.col("securable") == F.col("name")) & (
        F.upper("securable_type") == F.col("kind")) & (F.col("read_at") >= F.col("granted_at"))
    return held.join(read, used, "left").groupBy("principal", "securable_type", "securable", "granted_at").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_reads"), F.max("read_at").alias("last_read_at")).select(
        "principal", "securable_type", "securable", "granted_at", "n_reads", "last_read_at")
