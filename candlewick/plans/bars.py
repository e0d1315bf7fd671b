"""Jobs on bronze bars: the silver table, single features, deduplication and quality views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import quality, sanity
from candlewick.operators.correlations import pair_correlations
from candlewick.operators.features import (
    drop_incomplete,
    feature_rows,
    forward_target_column,
    moving_average_column,
    bars_with_windows,
    silver_features,
    silver_projection,
    simple_returns_column,
    taker_ratio_column,
    with_calendar_features,
)
from candlewick.operators.indicators import technical_indicators
from candlewick.operators.reports import hourly_bars
from candlewick.operators.series import latest_fetch
from candlewick.operators.volatility import volatility_report
from candlewick.plans import inputs
from candlewick.schemas import BRONZE_COLUMNS, FEATURE_COLUMNS, LABEL_COLUMN
from candlewick.sources.tables import BAR_DATE, read_silver, table_overwrite, with_bar_date, write_silver
from candlewick.storage import new_run_dir


def build_silver(spark: SparkSession, bronze: DataFrame, silver_path: str) -> dict[str, int]:
    """Derive silver from bronze, replace the stored silver table, return the row counts.

    The silver count is observed while the table is written; the bronze count comes from
    the Parquet footers. Both are also stored beside the table, in ``<silver>_counts``.
    """
    obs = Observation("silver_rows")
    silver = silver_features(bronze).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_silver(silver, silver_path)
    counts = {"bronze_rows": bronze.count(), "silver_rows": int(obs.get["rows"])}
    spark.createDataFrame([counts], "bronze_rows long, silver_rows long").coalesce(1).write.mode(
        "overwrite"
    ).json(f"{silver_path}_counts")
    return counts


def silver_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze to a stored silver table; returns the table as stored."""
    path = f"{new_run_dir(spark, 'silver')}/silver"
    build_silver(spark, inputs.bronze(spark, tables_dir), path)
    return read_silver(spark, path)


def forward_target_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated bar with the close ten rows later."""
    out = bars_with_windows(
        inputs.bronze(spark, tables_dir),
        lambda w: {LABEL_COLUMN: forward_target_column(w)},
        reach=10,
    )
    return out.select("symbol", "open_time_ts", "close_price", LABEL_COLUMN)


def simple_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated bar with its one-bar simple return."""
    out = bars_with_windows(
        inputs.bronze(spark, tables_dir), lambda w: {"returns": simple_returns_column(w)}, reach=1
    )
    return out.select("symbol", "open_time_ts", "close_price", "returns")


def moving_averages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated bar with the 5- and 10-bar trailing means of earlier closes."""
    out = bars_with_windows(
        inputs.bronze(spark, tables_dir),
        lambda w: {"MA_5": moving_average_column(w, 5), "MA_10": moving_average_column(w, 10)},
        reach=10,
    )
    return out.select("symbol", "open_time_ts", "MA_5", "MA_10")


def taker_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated bar's taker buy base volume over volume."""
    bars = latest_fetch(inputs.bronze(spark, tables_dir))
    return bars.select(
        "symbol", "open_time_ts", "volume", "taker_buy_base_volume", taker_ratio_column().alias("taker_ratio")
    )


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deduplicated bar's UTC hour, day of week (Sunday = 1) and minute."""
    bars = with_calendar_features(latest_fetch(inputs.bronze(spark, tables_dir)))
    return bars.select("symbol", "open_time_ts", "hour", "day_of_week", "minute")


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated bars with features and label, without rows missing any of them."""
    rows = drop_incomplete(feature_rows(inputs.bronze(spark, tables_dir)))
    return rows.select("symbol", "open_time_ts", *FEATURE_COLUMNS, LABEL_COLUMN)


def silver_projection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned feature rows (which carry every bronze column) shaped to the silver columns."""
    rows = with_calendar_features(drop_incomplete(feature_rows(inputs.bronze(spark, tables_dir))))
    return silver_projection(rows)


def dedup_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One bronze row per pair and minute, from the latest fetch."""
    return latest_fetch(inputs.bronze(spark, tables_dir)).select(*BRONZE_COLUMNS)


def epoch_timestamps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and close epoch times of every bronze row as whole-second timestamps."""
    return quality.epoch_timestamps(inputs.bronze(spark, tables_dir))


def bar_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-minute stretches in each pair's bars."""
    return quality.bar_gaps(inputs.bronze(spark, tables_dir))


def revised_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close or volume changed between first and latest fetch."""
    return quality.revised_bars(inputs.bronze(spark, tables_dir))


def zone_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: bronze rows, distinct minutes and silver rows."""
    bronze = inputs.bronze(spark, tables_dir)
    return quality.zone_counts(bronze, silver_features(bronze))


def pair_registry_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with bars that are unlisted or not trading."""
    return quality.pair_registry_check(inputs.bronze(spark, tables_dir), inputs.pairs(spark, tables_dir))


def hourly_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's deduplicated minute bars rolled up to hourly bars."""
    return hourly_bars(latest_fetch(inputs.bronze(spark, tables_dir)))


def volatility_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, the deviation of its pair's last 60 and 1,440 one-bar returns."""
    return volatility_report(inputs.bronze(spark, tables_dir))


def technical_indicators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bar, exponential averages, MACD with its signal line, and relative strength."""
    return technical_indicators(inputs.bronze(spark, tables_dir))


def pair_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two pairs, the correlation of their one-minute returns."""
    return pair_correlations(inputs.bronze(spark, tables_dir))


def bar_sanity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars that cannot be true, stored in a quarantine table with the rules they break."""
    path = f"{new_run_dir(spark, 'sanity')}/untrue_bars"
    table_overwrite(with_bar_date(sanity.bar_sanity_check(inputs.bronze(spark, tables_dir))), path, partition_by=[BAR_DATE])
    return spark.read.parquet(path).select("symbol", "open_time_ts", "ingest_seq", "broken_rules")
