"""Stored tables: bronze (appended bars), silver (features) and their sinks.

Bronze and silver are Parquet folders laid out by ``bar_date`` (the UTC day of the bar), so
a date filter prunes whole folders and a merge rewrites only the days it touches. Every write first
finishes a replacement that an earlier job left pending, so that none is put in place over newer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from candlewick.sources.replacement import by_partition_values, finish_replacement
from candlewick.storage import read_parquet_table

BAR_DATE = "bar_date"


def with_bar_date(df: DataFrame, ts: str = "open_time_ts") -> DataFrame:
    """Add ``bar_date``, the UTC calendar day of ``ts`` (independent of the session zone)."""
    return df.withColumn(BAR_DATE, F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int")))


def _with_date_field(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BAR_DATE, T.DateType())])


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every stored bronze row with the declared bronze columns, order and types.

    Raises FileNotFoundError naming the path if the table is missing. Works on a plain Parquet
    file and on a folder laid out by ``bar_date``.
    """
    df = read_parquet_table(spark, path, _with_date_field(BRONZE_SCHEMA))
    return df.select(*BRONZE_COLUMNS)


def dated_bars(spark: SparkSession, path: str) -> DataFrame:
    """Stored bronze rows with ``bar_date``, from a table laid out by it."""
    return read_parquet_table(spark, path, _with_date_field(BRONZE_SCHEMA))


def on_dates(column: str, rows: DataFrame) -> Column:
    """True where the stored date ``column`` is one that ``rows`` have in it, NULL included.

    The dates are literals, so only their folders are read. They are few: one for each day.
    """
    dates = [r[0] for r in rows.select(column).distinct().collect()]
    known = F.col(column).isin([d for d in dates if d is not None])
    return known | F.col(column).isNull() if None in dates else known


def bronze_on_dates_of(spark: SparkSession, path: str, bars: DataFrame) -> DataFrame:
    """Stored bronze rows of the days that ``bars`` fall on, from a table laid out by ``bar_date``."""
    df = dated_bars(spark, path)
    return df.where(on_dates(BAR_DATE, with_bar_date(bars))).select(*BRONZE_COLUMNS)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """The stored silver table with its declared columns."""
    df = read_parquet_table(spark, path, _with_date_field(SILVER_SCHEMA))
    return df.select(*SILVER_COLUMNS)


def bronze_append(bars: DataFrame, path: str) -> None:
    """Append typed bars to the bronze table, keeping every existing row, copies included."""
    finish_replacement(bars.sparkSession, path)
    out = by_partition_values(with_bar_date(bars.select(*BRONZE_COLUMNS)), BAR_DATE)
    out.write.mode("append").partitionBy(BAR_DATE).parquet(path)


def write_bronze(bars: DataFrame, path: str) -> None:
    """Write a whole bronze table, laid out by bar date, replacing what the folder held."""
    finish_replacement(bars.sparkSession, path)
    out = by_partition_values(with_bar_date(bars.select(*BRONZE_COLUMNS)), BAR_DATE)
    out.write.mode("overwrite").partitionBy(BAR_DATE).parquet(path)


def table_overwrite(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Replace a whole stored table: no row of the previous version survives."""
    finish_replacement(df.sparkSession, path)
    if partition_by:
        by_partition_values(df, *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_silver(silver: DataFrame, path: str) -> None:
    """Replace the silver table, laid out by bar date and sorted by pair and time in files."""
    finish_replacement(silver.sparkSession, path)
    out = by_partition_values(with_bar_date(silver.select(*SILVER_COLUMNS)), BAR_DATE)
    out = out.sortWithinPartitions("symbol", "open_time_ts")
    out.write.mode("overwrite").partitionBy(BAR_DATE).parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, timestamps as ISO-8601 text in UTC."""
    (
        df.write.mode("overwrite")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timeZone", "UTC")
        .json(path)
    )


def json_scan(spark: SparkSession, path: str, schema: T.StructType = SILVER_SCHEMA) -> DataFrame:
    """Read JSON lines with a declared schema; no type is inferred.

    A line that does not parse gives a row of NULLs rather than an error.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .option("timeZone", "UTC")
        .json(path)
    )
