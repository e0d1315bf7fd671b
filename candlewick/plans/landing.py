"""Jobs on the landing zone: parse, decode, type, quarantine and audit landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.quality import ingest_audit
from candlewick.plans import inputs
from candlewick.sources import landing as landing_ops
from candlewick.storage import new_run_dir


def payload_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its body parsed into positional bar arrays."""
    return landing_ops.payload_scan(inputs.landing(spark, tables_dir))


def kline_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar of each distinct readable response as twelve text columns."""
    return landing_ops.kline_decode(inputs.landing(spark, tables_dir))


def cast_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded bars with epoch times as bigint and measures as double."""
    decoded = landing_ops.kline_decode(inputs.landing(spark, tables_dir))
    typed = landing_ops.cast_measures(decoded)
    return typed.drop("symbol", "ignore")


def write_quarantine(quarantine: DataFrame, path: str) -> None:
    """Store quarantined responses in their own folder, apart from bronze."""
    quarantine.write.mode("overwrite").parquet(path)


def landing_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses that cannot be loaded cleanly, stored in a quarantine folder."""
    path = f"{new_run_dir(spark, 'quarantine')}/quarantine"
    write_quarantine(landing_ops.landing_quarantine(inputs.landing(spark, tables_dir)), path)
    return spark.read.parquet(path)


def ingest_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed fetch: its contents and how much of it bronze lacks."""
    return ingest_audit(inputs.landing(spark, tables_dir), inputs.bronze(spark, tables_dir))


def parquet_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bronze table with its declared schema."""
    return inputs.bronze(spark, tables_dir)
