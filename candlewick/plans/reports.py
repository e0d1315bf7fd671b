"""Report jobs over silver derived from the stored bronze table.

``as_of`` is the reporting instant for the time-bounded reports; by default the current time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import reports
from candlewick.plans import inputs


def market_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: current price, 24-hour change, percent, volume and last update."""
    return reports.market_summary(inputs.silver(spark, tables_dir))


def price_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: change from the 24-hour base price to the current price."""
    return reports.price_change(inputs.silver(spark, tables_dir))


def trailing_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: volume of the 24 hours ending at its newest silver bar."""
    return reports.trailing_volume(inputs.silver(spark, tables_dir))


def lookback_bar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: the base bar of the 24-hour change."""
    return reports.lookback_bar(inputs.silver(spark, tables_dir))


def latest_bar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: its newest silver row."""
    return reports.latest_bar(inputs.silver(spark, tables_dir))


def price_trends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: its newest 100 closes, oldest first."""
    return reports.price_trends(inputs.silver(spark, tables_dir))


def top_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pairs with the largest 24-hour percent rise."""
    return reports.top_movers(reports.market_summary(inputs.silver(spark, tables_dir)))


def bars_since_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Silver bars from 24 hours before ``as_of`` onwards."""
    return reports.bars_since(inputs.silver(spark, tables_dir), as_of)


def volume_metrics_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Per pair: total, mean and maximum volume of the 24 hours before ``as_of``."""
    return reports.volume_metrics(inputs.silver(spark, tables_dir), as_of)


def full_analytics_job(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Per pair: summary, trend and volume statistics in one nested row."""
    return reports.full_analytics(inputs.silver(spark, tables_dir), as_of)
