"""Bar features and the silver table.

Per pair, in open-time order, with offsets counted in rows (a gap in minutes is not filled):

* ``target_close`` - the close ``horizon`` rows later, the forecast label
* ``returns``      - close over the previous close, minus 1
* ``MA_n``         - mean of the previous ``n`` closes, the current bar excluded
* ``taker_ratio``  - taker buy base volume over volume

Silver keeps bars whose label and four features are all present and not NaN, after the
windows, so a dropped bar still feeds its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions import calendar_parts, safe_ratio
from candlewick.operators.series import (
    DEFAULT_BLOCK_ROWS,
    day_partitioned_bars,
    index_series,
    latest_fetch,
    with_row_windows,
)
from candlewick.schemas import FEATURE_COLUMNS, LABEL_COLUMN, SILVER_COLUMNS

HORIZON = 10
MA_SIZES = (5, 10)


def forward_target_column(w: WindowSpec, horizon: int = HORIZON) -> Column:
    """The close ``horizon`` rows later; NULL for the last ``horizon`` rows."""
    return F.lead("close_price", horizon).over(w)


def simple_returns_column(w: WindowSpec) -> Column:
    """close / previous close - 1; NULL on the first row, after a zero close or with a NULL."""
    return safe_ratio(F.col("close_price"), F.lag("close_price", 1).over(w)) - F.lit(1.0)


def moving_average_column(w: WindowSpec, size: int) -> Column:
    """Mean of the non-NULL closes of the ``size`` previous rows, current row excluded."""
    return F.avg("close_price").over(w.rowsBetween(-size, -1))


def taker_ratio_column() -> Column:
    """Taker buy base volume / volume; NULL when volume is 0 or either side is NULL."""
    return safe_ratio(F.col("taker_buy_base_volume"), F.col("volume"))


def window_features(
    w: WindowSpec,
    *,
    horizon: int = HORIZON,
    sizes: tuple[int, ...] = MA_SIZES,
    label: bool = True,
) -> dict[str, Column]:
    """All row-offset features over one window spec, so Spark plans one sort and one Window."""
    cols: dict[str, Column] = {}
    if label:
        cols[LABEL_COLUMN] = forward_target_column(w, horizon)
    cols["returns"] = simple_returns_column(w)
    for n in sizes:
        cols[f"MA_{n}"] = moving_average_column(w, n)
    return cols


def feature_reach(horizon: int = HORIZON, sizes: tuple[int, ...] = MA_SIZES) -> int:
    """How many rows away the features look, for blocked windows."""
    return max([horizon, 1, *sizes])


def sequenced_bars(bronze: DataFrame) -> DataFrame:
    """Bronze reduced to one row per (pair, minute), latest fetch, with ``row_idx`` added."""
    minutes = bronze.select("symbol", "open_time").distinct()
    return index_series(day_partitioned_bars(bronze), key="symbol", order="open_time", keys=minutes)


def bars_with_windows(
    bronze: DataFrame,
    build,
    *,
    reach: int,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate bronze and add the window columns ``build(w)`` over each pair's series.

    ``block_rows`` is a block size, or ``None`` for plain windows with a whole pair in one task.
    """
    if block_rows is None:
        bars = latest_fetch(bronze)
        return with_row_windows(bars, build, reach=reach, order="open_time", block_rows=None)
    bars = sequenced_bars(bronze)
    out = with_row_windows(bars, build, reach=reach, order="open_time", block_rows=block_rows)
    return out.drop("row_idx", "_day")


def feature_rows(
    bronze: DataFrame,
    *,
    horizon: int = HORIZON,
    sizes: tuple[int, ...] = MA_SIZES,
    label: bool = True,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Every deduplicated bar with its features (and label), before any row is dropped."""
    out = bars_with_windows(
        bronze,
        lambda w: window_features(w, horizon=horizon, sizes=sizes, label=label),
        reach=feature_reach(horizon, sizes),
        block_rows=block_rows,
    )
    return out.withColumn("taker_ratio", taker_ratio_column())


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows where any of ``cols`` (label and four features) is NULL or NaN; infinity stays."""
    cols = cols or [LABEL_COLUMN, *FEATURE_COLUMNS]
    return df.dropna(how="any", subset=cols)


def with_calendar_features(df: DataFrame, ts: str = "open_time_ts") -> DataFrame:
    """Add UTC ``hour``, ``day_of_week`` (1 = Sunday) and ``minute`` of the open time."""
    return df.withColumns(calendar_parts(ts))


def silver_projection(df: DataFrame) -> DataFrame:
    """The silver table's fixed columns, in order."""
    return df.select(*SILVER_COLUMNS)


def silver_features(
    bronze: DataFrame,
    *,
    horizon: int = HORIZON,
    sizes: tuple[int, ...] = MA_SIZES,
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Bronze to silver: deduplicate fetches, add features and label, keep complete rows."""
    rows = with_calendar_features(
        feature_rows(bronze, horizon=horizon, sizes=sizes, block_rows=block_rows)
    )
    return silver_projection(drop_incomplete(rows))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the same results over the stored tables, used by the tests.

DEDUP_BARS_CTE = """
bars AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY ingest_seq DESC) AS _rn
    FROM kline_bronze
  ) WHERE _rn = 1
)"""

FEATURES_CTE = DEDUP_BARS_CTE + """,
feats AS (
  SELECT *,
    lead(close_price, 10) OVER w AS target_close,
    close_price / NULLIF(lag(close_price) OVER w, 0) - 1 AS returns,
    avg(close_price) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS MA_5,
    avg(close_price) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS MA_10,
    taker_buy_base_volume / NULLIF(volume, 0) AS taker_ratio
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY open_time)
)"""

COMPLETE_ROW = " AND ".join(
    f"{c} IS NOT NULL AND NOT isnan({c})"
    for c in ("returns", "MA_5", "MA_10", "taker_ratio", "target_close")
)

SILVER_CTE = FEATURES_CTE + f""",
silver AS (
  SELECT symbol, open_time_ts, open_price, high_price, low_price, close_price, volume,
         returns, MA_5, MA_10, taker_ratio, target_close
  FROM feats WHERE {COMPLETE_ROW}
)"""

SILVER_FEATURES_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver"

DEDUP_BRONZE_SQL = f"WITH {DEDUP_BARS_CTE} SELECT * FROM bars"

FORWARD_TARGET_SQL = (
    f"WITH {FEATURES_CTE} SELECT symbol, open_time_ts, close_price, target_close FROM feats"
)

SIMPLE_RETURNS_SQL = f"WITH {FEATURES_CTE} SELECT symbol, open_time_ts, close_price, returns FROM feats"

MOVING_AVERAGES_SQL = f"WITH {FEATURES_CTE} SELECT symbol, open_time_ts, MA_5, MA_10 FROM feats"

TAKER_RATIO_SQL = (
    f"WITH {FEATURES_CTE} SELECT symbol, open_time_ts, volume, taker_buy_base_volume, taker_ratio "
    "FROM feats"
)

CALENDAR_FEATURES_SQL = f"""WITH {DEDUP_BARS_CTE}
SELECT symbol, open_time_ts,
  CAST(CAST(floor(epoch(open_time_ts) / 3600) AS BIGINT) % 24 AS INTEGER) AS hour,
  CAST((CAST(floor(epoch(open_time_ts) / 86400) AS BIGINT) + 4) % 7 + 1 AS INTEGER) AS day_of_week,
  CAST(CAST(floor(epoch(open_time_ts) / 60) AS BIGINT) % 60 AS INTEGER) AS minute
FROM bars"""

DROP_INCOMPLETE_SQL = (
    f"WITH {FEATURES_CTE} SELECT symbol, open_time_ts, returns, MA_5, MA_10, taker_ratio, "
    f"target_close FROM feats WHERE {COMPLETE_ROW}"
)

SILVER_PROJECTION_SQL = SILVER_FEATURES_SQL
