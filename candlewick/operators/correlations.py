"""How closely the returns of different pairs move together, for spreading risk over a portfolio."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.features import FEATURES_CTE, bars_with_windows, simple_returns_column

BAR_COLUMNS = ["symbol", "open_time", "open_time_ts", "close_price", "ingest_seq"]
MINUTE_MS = 60_000
DAY_MS = 86_400_000
#: There is one block of pairs more each time the returns grow to the next square number of times this.
BLOCK_ROWS = 400_000
#: Share of the mean square below which a variance is not taken from sums.
NEARLY_EQUAL = 1e-4


def minute_returns(bronze: DataFrame) -> DataFrame:
    """Finite returns over exactly one minute; those that span a gap are left out."""
    rows = bars_with_windows(
        bronze.select(*BAR_COLUMNS),
        lambda w: {"returns": simple_returns_column(w), "_before": F.lag("open_time").over(w)},
        reach=1,
    )
    whole = (F.abs("returns") < F.lit(float("inf"))) & (F.col("open_time") - F.col("_before") == MINUTE_MS)
    return rows.where(whole).select("symbol", "open_time", "returns")


def _moments(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], sums: np.ndarray) -> None:
    """Add to ``sums`` what every two columns of ``a`` and ``b`` have in common over one day.

    Each side has (column, minute, return). The sums are: common minutes, a, b, a * a, b * b, a * b.
    """
    minutes = np.intersect1d(a[1], b[1])
    sides = []
    for columns, times, returns in (a, b):
        place = np.minimum(np.searchsorted(minutes, times), max(len(minutes) - 1, 0))
        common = minutes[place] == times if len(minutes) else np.zeros(len(times), bool)
        present, column = np.unique(columns[common], return_inverse=True)
        held, values = np.zeros((2, len(minutes), len(present)))
        held[place[common], column] = 1
        values[place[common], column] = returns[common]
        sides.append((present, held, values))
    (rows, held_a, x), (columns, held_b, y) = sides
    at = np.ix_(rows, columns)
    for total, left, right in zip(sums, (held_a, x, held_a, x * x, held_a, x), (held_b, held_b, y, held_b, y * y, y), strict=True):
        total[at] += left.T @ right


def _correlate_blocks(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Correlations of each pair in one block of pairs with each in another, or within one block."""
    first, second = (k.as_py() for k in key)
    table = table.sort_by("day")
    names, codes = np.unique(table["symbol"].to_numpy(), return_inverse=True)
    lengths = pc.list_value_length(table["times"]).to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths)])
    times, returns = (pc.list_flatten(table[c]).to_numpy() for c in ("times", "returns"))
    symbols, in_first = np.repeat(codes, lengths), np.repeat(table["block"].to_numpy() == first, lengths)
    in_second = in_first if first == second else ~in_first
    # Each side numbers its own pairs.
    sides = [np.unique(symbols[x]) for x in (in_first, in_second)]
    sums = np.zeros((6, len(sides[0]), len(sides[1])))
    days = np.flatnonzero(np.diff(table["day"].to_numpy(), prepend=np.nan) != 0)
    for start, stop in zip(ends[days], ends[np.append(days[1:], len(table))], strict=True):
        day = slice(start, stop)
        parts = [(np.searchsorted(s, symbols[day][x[day]]), times[day][x[day]], returns[day][x[day]]) for s, x in zip(sides, (in_first, in_second), strict=True)]
        _moments(*parts, sums)
    n, a, b, aa, bb, ab = sums
    met = n >= 2
    if first == second:
        met &= np.triu(np.ones(met.shape, bool), 1)
    rows, columns = np.nonzero(met)
    n, a, b, aa, bb, ab = (x[rows, columns] for x in sums)
    spread_a, spread_b = n * aa - a * a, n * bb - b * b
    with np.errstate(all="ignore"):
        found = (n * ab - a * b) / (np.sqrt(spread_a) * np.sqrt(spread_b))
    found[(aa == 0) | (bb == 0)] = np.nan
    # Where returns differ little from their mean, sums of squares cancel out: these are taken one by one.
    close = (aa > 0) & (bb > 0) & ~((spread_a > NEARLY_EQUAL * n * aa) & (spread_b > NEARLY_EQUAL * n * bb))
    order = np.lexsort((times, symbols))
    bounds = np.searchsorted(symbols[order], np.arange(len(names) + 1))
    for k in np.flatnonzero(close):
        one, other = (order[bounds[s] : bounds[s + 1]] for s in (sides[0][rows[k]], sides[1][columns[k]]))
        _, i, j = np.intersect1d(times[one], times[other], assume_unique=True, return_indices=True)
        x, y = returns[one][i], returns[other][j]
        x, y, equal = x - x.mean(), y - y.mean(), np.ptp(x) == 0 or np.ptp(y) == 0
        scale = np.sqrt(x @ x) * np.sqrt(y @ y)
        found[k] = np.nan if equal or scale == 0 else x @ y / scale
    left, right = names[sides[0][rows]], names[sides[1][columns]]
    swap = left > right
    out = [np.where(swap, right, left), np.where(swap, left, right), n.astype(np.int64)]
    return pa.table([pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(out[2]), pa.array(found, from_pandas=True)], names=["symbol_a", "symbol_b", "minutes", "correlation"])


def pair_correlations(bronze: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Pearson correlation of every two pairs' returns over the minutes that both have.

    Pairs are dealt into blocks, and every two blocks meet in one task, which multiplies their returns as
    matrices, day by day. There are more blocks the more returns there are, so a task's share grows with
    the square root of the history. Two common minutes are needed; the correlation is NULL if either
    pair's returns are all equal there.
    """
    returns = minute_returns(bronze).where("symbol is not null")
    bar = F.struct(F.col("open_time").alias("times"), "returns")
    days = returns.groupBy("symbol", F.floor(F.col("open_time") / DAY_MS).alias("day")).agg(F.collect_list(bar).alias("bars"))
    days = days.select("symbol", "day", "bars.times", "bars.returns").checkpoint(eager=True)
    total = days.agg(F.sum(F.size("times"))).first()[0] or 0
    blocks = math.isqrt(total // block_rows) + 1
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks))
    dealt = days.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    met = dealt.groupBy(F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return met.applyInArrow(_correlate_blocks, "symbol_a string, symbol_b string, minutes long, correlation double")


PAIR_CORRELATIONS_SQL = f"""WITH {FEATURES_CTE}, steps AS (
  SELECT symbol, open_time, returns, lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS before FROM feats
), minute_returns AS (
  SELECT symbol, open_time, returns FROM steps WHERE isfinite(returns) AND open_time - before = 60000
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS minutes,
       CASE WHEN min(a.returns) < max(a.returns) AND min(b.returns) < max(b.returns) THEN corr(a.returns, b.returns) END AS correlation
FROM minute_returns a JOIN minute_returns b ON a.open_time = b.open_time AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2"""
