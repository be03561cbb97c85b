"""Catalog governance reports: read audit and effective privileges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import access


def _grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/grant_log.parquet")


def _reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/table_reads.parquet")


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.audit(_reads(spark, data_dir), _grants(spark, data_dir))


def denied_reads_by_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.denied_by_principal(access_audit(spark, data_dir))


def effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.effective(_grants(spark, data_dir))


def privilege_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.usage(_reads(spark, data_dir), _grants(spark, data_dir))
