"""Data-quality views of bronze and the landing zone.

Distinct counts per pair are done in two levels - first per (pair, minute), then per pair -
so the wide level shuffles on a key that spreads one busy pair over many tasks, and the narrow
level is combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions import epoch_ms_to_ts
from candlewick.functions.columns import MINUTE_MS
from candlewick.operators.features import SILVER_CTE
from candlewick.operators.series import (
    DEFAULT_BLOCK_ROWS,
    day_partitioned_bars,
    index_series,
    with_row_windows,
)
from candlewick.sources.landing import distinct_responses, parsed_bars, spread_responses


def per_pair_bar_counts(bronze: DataFrame) -> DataFrame:
    """Per pair: ``bronze_rows`` (copies included), ``distinct_bars`` and ``last_bar_ts``."""
    per_minute = bronze.groupBy("symbol", "open_time").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("open_time_ts").alias("_ts")
    )
    return per_minute.groupBy("symbol").agg(
        F.sum("_rows").alias("bronze_rows"),
        F.count(F.lit(1)).alias("distinct_bars"),
        F.max("_ts").alias("last_bar_ts"),
    )


def zone_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Per pair in bronze: its rows, its distinct minutes and its silver rows (0 if none)."""
    counts = per_pair_bar_counts(bronze).select("symbol", "bronze_rows", "distinct_bars")
    silver_rows = silver.groupBy("symbol").agg(F.count(F.lit(1)).alias("silver_rows"))
    out = counts.join(silver_rows, "symbol", "left")
    return out.select(
        "symbol",
        "bronze_rows",
        "distinct_bars",
        F.coalesce(F.col("silver_rows"), F.lit(0)).cast("long").alias("silver_rows"),
    )


def pair_registry_check(bronze: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs with bars that the registry lacks or does not list as TRADING."""
    counts = per_pair_bar_counts(bronze)
    registry = pairs.select("symbol", F.col("status").alias("registry_status"))
    out = counts.join(registry, "symbol", "left")
    flagged = out.where(
        F.col("registry_status").isNull() | (F.col("registry_status") != F.lit("TRADING"))
    )
    return flagged.select("symbol", "registry_status", F.col("distinct_bars").alias("bars"), "last_bar_ts")


def revised_bars(bronze: DataFrame) -> DataFrame:
    """Minutes fetched more than once whose close or volume differs between first and last fetch.

    NULL equals only NULL and NaN equals only NaN.
    """
    per_minute = bronze.groupBy("symbol", "open_time").agg(
        F.count_distinct("ingest_seq").alias("fetches"),
        F.min("open_time_ts").alias("open_time_ts"),
        F.min_by("close_price", "ingest_seq").alias("first_close"),
        F.max_by("close_price", "ingest_seq").alias("final_close"),
        F.min_by("volume", "ingest_seq").alias("first_volume"),
        F.max_by("volume", "ingest_seq").alias("final_volume"),
    )
    changed = ~F.col("first_close").eqNullSafe(F.col("final_close")) | ~F.col(
        "first_volume"
    ).eqNullSafe(F.col("final_volume"))
    return per_minute.where((F.col("fetches") >= 2) & changed).select(
        "symbol",
        "open_time_ts",
        "fetches",
        "first_close",
        "final_close",
        "first_volume",
        "final_volume",
    )


def bar_gaps(bronze: DataFrame, *, block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Missing-minute stretches between consecutive distinct bars of each pair."""
    if block_rows is None:
        bars = bronze.select("symbol", "open_time", "open_time_ts").distinct()
    else:
        bars = index_series(
            day_partitioned_bars(bronze).select("symbol", "open_time", "open_time_ts", "_day"),
            key="symbol",
            order="open_time",
            keys=bronze.select("symbol", "open_time").distinct(),
        )
    with_next = with_row_windows(
        bars,
        lambda w: {"_next": F.lead("open_time", 1).over(w)},
        reach=1,
        order="open_time",
        block_rows=block_rows,
    )
    diff = F.col("_next") - F.col("open_time")
    gaps = with_next.where(diff > F.lit(MINUTE_MS))
    return gaps.select(
        "symbol",
        epoch_ms_to_ts(F.col("open_time") + F.lit(MINUTE_MS)).alias("gap_start_ts"),
        epoch_ms_to_ts("_next").alias("gap_end_ts"),
        (F.floor(diff / F.lit(MINUTE_MS)) - F.lit(1)).cast("long").alias("missing_minutes"),
    )


def epoch_timestamps(bronze: DataFrame) -> DataFrame:
    """Open and close epoch milliseconds as timestamps cut to whole seconds, per bronze row."""
    return bronze.select(
        "symbol",
        "ingest_seq",
        "open_time",
        "close_time",
        epoch_ms_to_ts("open_time").alias("open_time_ts"),
        epoch_ms_to_ts("close_time").alias("close_time_ts"),
    )


def ingest_audit(landing: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per landed fetch: what it holds and how much of it bronze does not have yet.

    Bodies are parsed where they are read; the per-fetch aggregation shuffles only small
    columns. Bronze is first narrowed to the (pair, minute) keys and fetches that the landing
    zone mentions - a semi join that adaptive execution turns into a broadcast filter when the
    landed keys are small - so the bar-level check does not shuffle all of bronze.
    """
    open_times = F.transform(parsed_bars(), lambda b: F.get(b, 0).try_cast("long"))
    per_row = spread_responses(landing).select(
        "ingest_seq",
        "symbol",
        "status",
        "fetched_at",
        "landed_at",
        F.coalesce(F.size(open_times), F.lit(0)).alias("_bars"),
        F.array_min(open_times).alias("_first"),
        F.array_max(open_times).alias("_last"),
    ).withColumn("_bars", F.greatest(F.col("_bars"), F.lit(0)).cast("long"))
    per_fetch = per_row.groupBy("ingest_seq").agg(
        F.first("symbol").alias("symbol"),
        F.first("status").alias("status"),
        F.first("fetched_at").alias("fetched_at"),
        F.min("landed_at").alias("first_landed_at"),
        F.count(F.lit(1)).alias("deliveries"),
        F.first("_bars").alias("bars"),
        F.first("_first").alias("_first"),
        F.first("_last").alias("_last"),
    )
    landed_bars = distinct_responses(landing).select(
        "ingest_seq",
        "symbol",
        F.explode(F.transform(parsed_bars(), lambda b: F.get(b, 0).try_cast("long"))).alias(
            "open_time"
        ),
    )
    landed_keys = landed_bars.select("symbol", "open_time").distinct()
    bronze_keys = (
        bronze.select("symbol", "open_time")
        .join(landed_keys, ["symbol", "open_time"], "left_semi")
        .distinct()
    )
    new_bars = (
        landed_bars.join(bronze_keys, ["symbol", "open_time"], "left_anti")
        .groupBy("ingest_seq")
        .agg(F.count(F.lit(1)).alias("new_bars"))
    )
    landed_seqs = landing.select("ingest_seq").distinct()
    loaded = (
        bronze.select("ingest_seq")
        .join(landed_seqs, "ingest_seq", "left_semi")
        .distinct()
        .withColumn("already_loaded", F.lit(True))
    )
    out = per_fetch.join(new_bars, "ingest_seq", "left").join(loaded, "ingest_seq", "left")
    has_bars = F.col("bars") > F.lit(0)
    return out.select(
        "ingest_seq",
        "symbol",
        "status",
        "fetched_at",
        "first_landed_at",
        "deliveries",
        "bars",
        F.when(has_bars, epoch_ms_to_ts("_first")).alias("first_bar_ts"),
        F.when(has_bars, epoch_ms_to_ts("_last")).alias("last_bar_ts"),
        F.coalesce(F.col("new_bars"), F.lit(0)).cast("long").alias("new_bars"),
        F.coalesce(F.col("already_loaded"), F.lit(False)).alias("already_loaded"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the same results over the stored tables, used by the tests.

PARQUET_SCAN_SQL = "SELECT * FROM kline_bronze"

EPOCH_TIMESTAMPS_SQL = """
SELECT symbol, ingest_seq, open_time, close_time,
       to_timestamp(open_time // 1000) AS open_time_ts,
       to_timestamp(close_time // 1000) AS close_time_ts
FROM kline_bronze"""

BAR_GAPS_SQL = """
WITH b AS (SELECT DISTINCT symbol, open_time FROM kline_bronze),
n AS (
  SELECT symbol, open_time, lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS nxt
  FROM b
)
SELECT symbol,
       to_timestamp((open_time + 60000) // 1000) AS gap_start_ts,
       to_timestamp(nxt // 1000) AS gap_end_ts,
       CAST((nxt - open_time) // 60000 - 1 AS BIGINT) AS missing_minutes
FROM n WHERE nxt - open_time > 60000"""

REVISED_BARS_SQL = """
WITH f AS (
  SELECT DISTINCT ON (symbol, open_time, ingest_seq)
         symbol, open_time, ingest_seq, open_time_ts, close_price, volume
  FROM kline_bronze
),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY symbol, open_time ORDER BY ingest_seq) AS a,
    row_number() OVER (PARTITION BY symbol, open_time ORDER BY ingest_seq DESC) AS d,
    count(*) OVER (PARTITION BY symbol, open_time) AS fetches
  FROM f
)
SELECT x.symbol, x.open_time_ts, x.fetches,
       x.close_price AS first_close, y.close_price AS final_close,
       x.volume AS first_volume, y.volume AS final_volume
FROM r x JOIN r y ON x.symbol = y.symbol AND x.open_time = y.open_time AND x.a = 1 AND y.d = 1
WHERE x.fetches >= 2
  AND (x.close_price IS DISTINCT FROM y.close_price OR x.volume IS DISTINCT FROM y.volume)"""

ZONE_COUNTS_SQL = f"""WITH {SILVER_CTE},
c AS (
  SELECT symbol, count(*) AS bronze_rows, count(DISTINCT open_time) AS distinct_bars
  FROM kline_bronze GROUP BY symbol
),
s AS (SELECT symbol, count(*) AS silver_rows FROM silver GROUP BY symbol)
SELECT c.symbol, bronze_rows, distinct_bars, CAST(coalesce(silver_rows, 0) AS BIGINT) AS silver_rows
FROM c LEFT JOIN s ON c.symbol = s.symbol"""

PAIR_REGISTRY_CHECK_SQL = """
WITH c AS (
  SELECT symbol, count(DISTINCT open_time) AS bars, max(open_time_ts) AS last_bar_ts
  FROM kline_bronze GROUP BY symbol
)
SELECT c.symbol, p.status AS registry_status, bars, last_bar_ts
FROM c LEFT JOIN trading_pairs p ON c.symbol = p.symbol
WHERE p.symbol IS NULL OR p.status <> 'TRADING'"""
