"""Keeping silver current after landed bars are merged into bronze.

A new or revised bar changes the features and labels of the rows up to ten bars away from it. Silver
is stored by pair and month, and the number of each pair's bars on each day is kept beside it. These
counts tell which days lie within ten bars of a change, so only those days are read from bronze and
only their months of the changed pairs are written. Which days are due is stored before bronze changes, so
a job that dies midway is made good by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.features import HORIZON, silver_features
from candlewick.plans.ingest import merge_bars_into
from candlewick.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from candlewick.sources.landing import typed_bars
from candlewick.sources.replacement import finish_replacement, replace_rows
from candlewick.sources.tables import BAR_DATE, bronze_on_dates_of, dated_bars, on_dates, with_bar_date
from candlewick.storage import path_exists, read_parquet_table

BAR_MONTH = "bar_month"
PAIR_SILVER_SCHEMA = T.StructType([*SILVER_SCHEMA.fields, T.StructField(BAR_MONTH, T.DateType())])
DAYS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("bars", T.LongType()),
        T.StructField(BAR_DATE, T.DateType()),
    ]
)
PAIR_DAY = ["symbol", BAR_DATE]


def _with_month(silver: DataFrame) -> DataFrame:
    return with_bar_date(silver.select(*SILVER_COLUMNS)).withColumn(BAR_MONTH, F.trunc(BAR_DATE, "month"))


def write_pair_silver(silver: DataFrame, path: str) -> None:
    """Replace a whole silver table that is stored by pair and month."""
    replace_rows(_with_month(silver).drop(BAR_DATE), path, ["symbol", BAR_MONTH], whole=True)


def read_pair_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver stored by pair and month."""
    rows = read_parquet_table(spark, path, PAIR_SILVER_SCHEMA).select(*SILVER_COLUMNS)
    return rows.where(F.col("open_time_ts").isNotNull())


def changed_days(landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Pairs and days with a landed bar that is new to ``bronze`` or comes from a later fetch."""
    minute = ["symbol", "open_time"]
    new = with_bar_date(landed).groupBy(*minute, BAR_DATE).agg(F.max("ingest_seq").alias("new"))
    held = bronze.join(new.select(*minute), minute, "left_semi").groupBy(*minute).agg(F.max("ingest_seq").alias("held"))
    changed = new.join(held, minute, "left").where(F.col("held").isNull() | (F.col("new") > F.col("held")))
    return changed.select(*PAIR_DAY).distinct()


def days_within_reach(days: DataFrame, marked: DataFrame, reach: int = HORIZON) -> DataFrame:
    """The pairs and days of ``days`` with a bar at most ``reach`` bars away from a marked day.

    ``days`` counts the ``bars`` of each pair and day. Marked days are within reach themselves.
    """
    by_date = Window.partitionBy("symbol").orderBy(BAR_DATE)
    ranked = days.join(marked.select(*PAIR_DAY, F.lit(True).alias("_marked")), PAIR_DAY, "left")
    ranked = ranked.withColumn("_end", F.sum("bars").over(by_date)).withColumn("_start", F.col("_end") - F.col("bars"))
    last_end = F.last(F.when(F.col("_marked"), F.col("_end")), ignorenulls=True).over(by_date)
    onwards = by_date.rowsBetween(0, Window.unboundedFollowing)
    next_start = F.first(F.when(F.col("_marked"), F.col("_start")), ignorenulls=True).over(onwards)
    between = F.least(F.col("_start") - last_end, next_start - F.col("_end"))
    return ranked.withColumn("_between", between).where(F.col("_between") < reach).select(*PAIR_DAY)


def _count_days(bars: DataFrame) -> DataFrame:
    return bars.groupBy(*PAIR_DAY).agg(F.countDistinct("open_time").alias("bars")).select("symbol", "bars", BAR_DATE)


def _current_counts(spark: SparkSession, bronze_path: str, path: str, changed: DataFrame) -> DataFrame:
    """The stored number of bars per pair and day, counted anew for the dates that changed."""
    bars = dated_bars(spark, bronze_path)
    if path_exists(spark, path):
        replace_rows(_count_days(bars.where(on_dates(BAR_DATE, changed))), path, [BAR_DATE])
    else:
        replace_rows(_count_days(bars), path, [BAR_DATE], whole=True)
    return read_parquet_table(spark, path, DAYS_SCHEMA)


def incremental_silver_refresh(spark: SparkSession, landing: DataFrame, bronze_path: str, silver_path: str) -> DataFrame:
    """Merge landed bars into bronze, then bring silver up to date where they changed something.

    Bronze is laid out by bar date. Of each changed pair, only the months with changed rows are
    written; other pairs keep their files. A month left without complete rows loses its silver. Returns the
    whole silver table.
    """
    due_path, counts_path = f"{silver_path}_due", f"{silver_path}_days"
    for path in (bronze_path, silver_path, due_path, counts_path):
        finish_replacement(spark, path)
    landed = typed_bars(landing).checkpoint(eager=True)
    due = changed_days(landed, bronze_on_dates_of(spark, bronze_path, landed))
    if path_exists(spark, due_path):
        due = due.unionByName(spark.read.parquet(due_path)).distinct()
    due = due.checkpoint(eager=True)
    replace_rows(due, due_path, [], whole=True)
    merge_bars_into(spark, landed, bronze_path, only_touched_dates=True)

    if not path_exists(spark, silver_path):
        write_pair_silver(silver_features(dated_bars(spark, bronze_path).select(*BRONZE_COLUMNS)), silver_path)
    elif not due.isEmpty():
        days = _current_counts(spark, bronze_path, counts_path, due)
        changed = days_within_reach(days, due).checkpoint(eager=True)
        _replace_days(spark, bronze_path, silver_path, changed, days_within_reach(days, changed).checkpoint(eager=True))
    replace_rows(due.limit(0), due_path, [], whole=True)
    return read_pair_silver(spark, silver_path)


def _replace_days(spark: SparkSession, bronze_path: str, silver_path: str, changed: DataFrame, needed: DataFrame) -> None:
    """Compute silver anew for the ``changed`` days from the bars of the ``needed`` ones."""
    bars = dated_bars(spark, bronze_path).where(on_dates(BAR_DATE, needed)).join(needed, PAIR_DAY, "left_semi")
    fresh = _with_month(silver_features(bars.select(*BRONZE_COLUMNS))).join(changed, PAIR_DAY, "left_semi")
    months = changed.select("symbol", F.trunc(BAR_DATE, "month").alias(BAR_MONTH)).distinct()
    held = read_parquet_table(spark, silver_path, PAIR_SILVER_SCHEMA).where(on_dates(BAR_MONTH, months))
    held = with_bar_date(held.join(months, ["symbol", BAR_MONTH], "left_semi").where("open_time_ts is not null"))
    kept = held.join(changed, PAIR_DAY, "left_anti")
    current = kept.unionByName(fresh.select(kept.columns)).drop(BAR_DATE).checkpoint(eager=True)
    # Spark replaces only folders that get a row, so an emptied month gets one without a bar.
    emptied = months.join(current.select(months.columns).distinct(), months.columns, "left_anti")
    replace_rows(current.unionByName(emptied, allowMissingColumns=True), silver_path, ["symbol", BAR_MONTH])
