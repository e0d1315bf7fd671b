"""Rolling volatility: the standard deviation of a pair's latest one-bar returns.

A window of 1,440 bars is too wide to be summed up anew at every bar, and running sums that subtract
what leaves the window lose their digits. So each series is cut into blocks as long as the window.
Running moments (count, mean, squared deviations) are taken from each block's start to the bar and from
the bar to the block's end. Every window is the end of one block and the start of the next, and its
deviation follows from merging the two, at the same cost whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.operators.features import FEATURES_CTE, sequenced_bars, simple_returns_column
from candlewick.operators.series import ROW_INDEX, with_row_windows

VOLATILITY_BARS = (60, 1440)
BAR_COLUMNS = ["symbol", "open_time", "open_time_ts", "close_price", "ingest_seq"]
MOMENTS = ["n", "mean", "squares", "low", "high", "infinite"]


def _running_moments(value: str, w: WindowSpec) -> Column:
    """Moments of the finite values in the frame, and how many infinite ones it has."""
    finite = F.when(F.abs(value) < F.lit(float("inf")), F.col(value))
    return F.struct(
        F.count(finite).over(w).alias("n"),
        F.avg(finite).over(w).alias("mean"),
        (F.var_pop(finite).over(w) * F.count(finite).over(w)).alias("squares"),
        F.min(finite).over(w).alias("low"),
        F.max(finite).over(w).alias("high"),
        F.count_if(F.abs(value) == F.lit(float("inf"))).over(w).alias("infinite"),
    )


def _merged_deviation(a: str, b: str) -> Column:
    """Sample deviation of the values behind two sets of moments, either of which may be NULL or empty."""
    one, two = ({m: F.col(f"{side}.{m}") for m in MOMENTS} for side in (a, b))
    n_one, n_two = (F.coalesce(side["n"], F.lit(0)) for side in (one, two))
    n = n_one + n_two
    apart = F.coalesce(one["mean"] - two["mean"], F.lit(0.0))
    squares = F.coalesce(one["squares"], F.lit(0.0)) + F.coalesce(two["squares"], F.lit(0.0))
    squares = squares + apart * apart * n_one * n_two / F.greatest(n, F.lit(1))
    infinite = F.coalesce(one["infinite"], F.lit(0)) + F.coalesce(two["infinite"], F.lit(0))
    equal = F.least(one["low"], two["low"]) == F.greatest(one["high"], two["high"])
    return (
        F.when(n + infinite < 2, F.lit(None).cast("double"))
        .when(infinite > 0, F.lit(float("nan")))
        .when(equal, F.lit(0.0))
        .otherwise(F.sqrt(squares / F.greatest(n - 1, F.lit(1))))
    )


def rolling_deviation(rows: DataFrame, value: str, sizes: tuple[int, ...], name: str) -> DataFrame:
    """Add ``<name>_<size>``: the sample deviation of ``value`` over the last ``size`` rows of the pair.

    ``rows`` has ``symbol`` and ``row_idx``, and the widest size is a multiple of the others. The
    current row counts, and early rows use the shorter window there is. NULL and NaN values keep their
    place but are left out. The result is NULL with fewer than two values, 0 if all are equal and NaN
    if one is infinite.
    """
    widest, place = max(sizes), F.col(ROW_INDEX) - 1
    if any(widest % size for size in sizes):
        raise ValueError(f"{widest} is not a multiple of every size in {sizes}")
    moments = {"_row": F.struct(*rows.columns)}
    for size in sizes:
        # The widest block is part of every key, so that one shuffle serves all sizes.
        block = Window.partitionBy("symbol", "_widest", F.floor(place / size))
        to_here = block.orderBy(ROW_INDEX).rowsBetween(Window.unboundedPreceding, 0)
        from_here = block.orderBy(F.col(ROW_INDEX).desc()).rowsBetween(Window.unboundedPreceding, 0)
        moments |= {f"_to_{size}": _running_moments(value, to_here), f"_from_{size}": _running_moments(value, from_here)}
    measured = rows.withColumn("_widest", F.floor(place / widest)).withColumns(moments)

    # Each row goes to itself, and its moments up to its block's end to the row whose window begins
    # with it. A window that begins with a block needs no others.
    parts = ["_row", *(f"_to_{size}" for size in sizes), *(f"_from_{size}" for size in sizes)]
    types = measured.select(*parts).schema

    def sent(to: Column, names: list[str]) -> Column:
        held = [(F.col(p) if p in names else F.lit(None).cast(types[p].dataType)).alias(p) for p in parts]
        return F.struct(to.alias(ROW_INDEX), *held)

    begun = [F.when(place % size > 0, sent(F.col(ROW_INDEX) + size - 1, [f"_from_{size}"])) for size in sizes]
    spread = measured.select("symbol", F.inline(F.array_compact(F.array(sent(F.col(ROW_INDEX), parts[: 1 + len(sizes)]), *begun))))
    met = spread.groupBy("symbol", ROW_INDEX).agg(*(F.max(p).alias(p) for p in parts)).where("_row is not null")
    return met.select("_row.*", *(_merged_deviation(f"_from_{size}", f"_to_{size}").alias(f"{name}_{size}") for size in sizes))


def volatility_report(bronze: DataFrame, sizes: tuple[int, ...] = VOLATILITY_BARS) -> DataFrame:
    """Per bar, the deviation of its pair's last 60 and 1,440 one-bar returns, not annualised."""
    returns = with_row_windows(sequenced_bars(bronze.select(*BAR_COLUMNS)), lambda w: {"returns": simple_returns_column(w)}, reach=1)
    rows = returns.select("symbol", "open_time_ts", ROW_INDEX, "returns")
    return rolling_deviation(rows, "returns", sizes, "volatility").drop(ROW_INDEX, "returns")


def _deviation_sql(bars: int) -> str:
    """DuckDB's deviation fails on infinite values, so they are counted apart."""
    w = f"OVER (PARTITION BY symbol ORDER BY open_time ROWS BETWEEN {bars - 1} PRECEDING AND CURRENT ROW)"
    return f"""CASE WHEN count(known) {w} < 2 THEN NULL WHEN bool_or(isinf(known)) {w} THEN 'NaN'::DOUBLE
       WHEN min(known) {w} = max(known) {w} THEN 0 ELSE stddev_samp(finite) {w} END AS volatility_{bars}"""


VOLATILITY_REPORT_SQL = f"""WITH {FEATURES_CTE}, known AS (
  SELECT *, CASE WHEN NOT isnan(returns) THEN returns END AS known, CASE WHEN isfinite(returns) THEN returns END AS finite FROM feats
)
SELECT symbol, open_time_ts, {", ".join(_deviation_sql(bars) for bars in VOLATILITY_BARS)} FROM known"""
