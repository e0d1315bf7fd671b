"""Technical indicators: exponential moving averages, MACD with its signal line, relative strength.

An exponential mean depends on every bar before it, so a plain version walks each pair's whole history
in one task. Here a series is cut into blocks of rows. Within a block the mean is a running sum whose
terms grow as the weights of older rows shrink. What earlier blocks hand on comes from one sum for
each block, and fades by the same factor from block to block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.series import DEFAULT_BLOCK_ROWS, ROW_INDEX, index_series, latest_fetch, with_row_windows

BAR_COLUMNS = ["symbol", "open_time", "open_time_ts", "close_price", "ingest_seq"]
INDICATORS = ["ema_12", "ema_26", "macd", "macd_signal", "rsi_14"]
#: exp(-FADED) is zero in double precision; weights within a block stay well inside its range.
FADED = 745
GROWN = 600


@dataclass(frozen=True)
class ExponentialMean:
    """Starts at the value of row ``first``, then moves by ``weight`` of the way to each new value."""

    value: Column
    weight: float
    first: int = 1


def with_exponential_means(rows: DataFrame, means: dict[str, ExponentialMean], block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add one column for each of ``means`` to ``rows``, which has ``symbol`` and a gapless ``row_idx``.

    Values must be finite from a mean's first row on; rows before it get NULL.
    """
    place, row = F.pmod(F.col(ROW_INDEX) - 1, F.lit(block_rows)), F.col(ROW_INDEX)
    rows = rows.withColumn("_block", F.floor((row - 1) / block_rows))
    to_here = Window.partitionBy("symbol", "_block").orderBy(ROW_INDEX).rowsBetween(Window.unboundedPreceding, 0)
    by_block = Window.partitionBy("symbol").orderBy("_block")
    within, ends, handed_on, whole = {}, [], [], {}
    for name, mean in means.items():
        kept = F.lit(1 - mean.weight)
        fading = -math.log1p(-mean.weight) * block_rows
        if fading > GROWN:
            raise ValueError(f"blocks of {block_rows} rows are too long for a weight of {mean.weight}")
        term = mean.value * F.when(row == mean.first, F.lit(1.0)).when(row > mean.first, F.lit(mean.weight))
        within[name] = F.sum(term * F.pow(kept, -place)).over(to_here) * F.pow(kept, place)
        ends.append(F.sum(term * F.pow(kept, block_rows - 1 - place)).alias(name))
        earlier = F.collect_list(name).over(by_block.rowsBetween(-math.ceil(FADED / fading), -1))
        fade = F.lit(math.exp(-fading))
        handed_on.append(F.aggregate(earlier, F.lit(0.0), lambda held, end: held * fade + end).alias(f"_before_{name}"))
        whole[name] = F.col(name) + F.col(f"_before_{name}") * F.pow(kept, place + 1)
    before = rows.groupBy("symbol", "_block").agg(*ends).select("symbol", "_block", *handed_on)
    return rows.withColumns(within).join(before, ["symbol", "_block"]).withColumns(whole).drop("_block", *(f"_before_{name}" for name in means))


def technical_indicators(bronze: DataFrame) -> DataFrame:
    """Per bar with a finite close: EMA over 12 and 26 bars, MACD, its signal over 9, and RSI over 14.

    Offsets count rows. RSI is NULL until the close has moved, and again after some ten thousand equal
    closes, when both of its sums have faded to zero.
    """
    bars = latest_fetch(bronze.select(*BAR_COLUMNS)).where(F.abs("close_price") < F.lit(float("inf")))
    moved = with_row_windows(index_series(bars), lambda w: {"_change": F.col("close_price") - F.lag("close_price").over(w)}, reach=1)
    rise, fall = F.greatest("_change", F.lit(0.0)), F.greatest(-F.col("_change"), F.lit(0.0))
    close = F.col("close_price")
    rows = with_exponential_means(
        moved,
        {
            "ema_12": ExponentialMean(close, 2 / 13),
            "ema_26": ExponentialMean(close, 2 / 27),
            "_rise": ExponentialMean(rise, 1 / 14, first=2),
            "_fall": ExponentialMean(fall, 1 / 14, first=2),
        },
    )
    rows = rows.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    rows = with_exponential_means(rows, {"macd_signal": ExponentialMean(F.col("macd"), 2 / 10)})
    strength = F.try_divide(100 * F.col("_rise"), F.col("_rise") + F.col("_fall"))
    return rows.withColumn("rsi_14", strength).select("symbol", "open_time_ts", "close_price", *INDICATORS)
