"""Per-pair bar series: deduplication, row numbering and row-offset windows that scale.

A pair's series is its bars ordered by open time, and every feature is a row offset in it
(the previous close, the close ten rows ahead, the mean of the ten previous closes). A plain
``Window.partitionBy("symbol")`` puts a whole pair in one task, and one pair may hold a large
share of all bars. So the series is numbered without a per-pair task, then cut into blocks of
consecutive rows; each block also receives the ``reach`` rows on either side of it, the
window runs per (pair, block), and each block keeps only its own rows. Results equal the plain
window exactly, because offsets count rows and every offset stays within the copied margin.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlewick.functions.columns import DAY_MS

# Rows per block of a series. One day of one-minute bars: small enough to spread a long
# series over many tasks, large enough that the copied margins (2 x reach rows) cost ~1%.
DEFAULT_BLOCK_ROWS = 1440

ROW_INDEX = "row_idx"
_DAY = "_day"
_BLOCK = "_block"
_OWN = "_own"


def latest_fetch(bars: DataFrame, keys: tuple[str, ...] = ("symbol", "open_time")) -> DataFrame:
    """One row per key, the one from the greatest ``ingest_seq``; all columns unchanged.

    Rows equal in the key and ``ingest_seq`` are copies of one fetch, so the pick among them
    does not matter. ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, dropping co-located older fetches map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("ingest_seq").desc())
    return bars.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def day_partitioned_bars(bronze: DataFrame, key: str = "symbol", time_ms: str = "open_time") -> DataFrame:
    """Bronze deduplicated to one row per (pair, minute), with ``_day``, the UTC day.

    Repeated fetches are removed first, keyed by (pair, minute): Spark keeps each key's
    newest row in every task before the shuffle, so even a minute fetched a huge number of
    times sends at most one row per task. The per-day numbering that follows then works on
    groups of at most 1,440 distinct one-minute bars, however long a pair's history.
    """
    with_day = bronze.withColumn(_DAY, F.floor(F.col(time_ms) / F.lit(DAY_MS)))
    return latest_fetch(with_day, keys=(key, time_ms))


def index_series(
    df: DataFrame,
    *,
    key: str = "symbol",
    order: str = "open_time",
    bucket: Column | None = None,
    with_total: bool = False,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Add ``row_idx``, the 1-based position of each row in its key's series by ``order``.

    (key, order) must be unique. Rows are numbered within (key, bucket) - by default the UTC
    day of ``order`` - and shifted by the row counts of the key's earlier buckets, which come
    from a small per-(key, bucket) count table. With ``with_total``, ``series_rows`` holds the
    key's row count. ``keys`` may give the distinct (key, order) pairs of ``df`` from a cheaper
    source to count; by default ``df`` itself is counted.
    """
    if bucket is None:
        order_type = dict(df.dtypes)[order]
        if order_type == "timestamp":
            bucket = F.floor(F.unix_seconds(F.col(order)) / F.lit(86_400))
        else:
            bucket = F.floor(F.col(order) / F.lit(DAY_MS))
    dropped_day = _DAY not in df.columns
    if dropped_day:
        df = df.withColumn(_DAY, bucket)
    in_bucket = df.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(key, _DAY).orderBy(order))
    )
    counted = df if keys is None else keys.withColumn(_DAY, bucket)
    counts = counted.groupBy(key, _DAY).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cols = [key, _DAY, "_offset"]
    if with_total:
        offsets = offsets.withColumn("series_rows", F.sum("_n").over(Window.partitionBy(key)))
        cols.append("series_rows")
    indexed = in_bucket.join(offsets.select(*cols), [key, _DAY]).withColumn(
        ROW_INDEX, F.col("_offset") + F.col("_rn")
    )
    indexed = indexed.drop("_rn", "_offset")
    return indexed.drop(_DAY) if dropped_day else indexed


def with_row_windows(
    df: DataFrame,
    build: Callable[[WindowSpec], dict[str, Column]],
    *,
    reach: int,
    key: str = "symbol",
    order: str = "open_time",
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Add the window columns that ``build(w)`` returns, where ``w`` orders each key's series.

    Every window expression must look at most ``reach`` rows before or after the current row
    (``lag``/``lead`` offsets and ``rowsBetween`` frames). With ``block_rows`` the input needs
    ``row_idx`` from :func:`index_series` and is processed in blocks as described in the module
    docstring; with ``block_rows=None`` it is one plain window per key.
    """
    if block_rows is None:
        w = Window.partitionBy(key).orderBy(order)
        return df.withColumns(build(w))
    if block_rows < reach:
        raise ValueError(f"block_rows ({block_rows}) must be at least reach ({reach})")
    zero_based = F.col(ROW_INDEX) - F.lit(1)
    block = F.floor(zero_based / F.lit(block_rows))
    pos = F.pmod(zero_based, F.lit(block_rows))
    def copy(b: Column, own: bool) -> Column:
        return F.struct(b.alias(_BLOCK), F.lit(own).alias(_OWN))

    targets = F.array(
        copy(block, True),
        F.when(pos >= F.lit(block_rows - reach), copy(block + F.lit(1), False)),
        F.when((pos < F.lit(reach)) & (block > F.lit(0)), copy(block - F.lit(1), False)),
    )
    spread = df.withColumn("_copy", F.explode(F.filter(targets, lambda t: t.isNotNull())))
    spread = spread.withColumns(
        {_BLOCK: F.col("_copy").getField(_BLOCK), _OWN: F.col("_copy").getField(_OWN)}
    ).drop("_copy")
    w = Window.partitionBy(key, _BLOCK).orderBy(ROW_INDEX)
    out = spread.withColumns(build(w))
    return out.where(F.col(_OWN)).drop(_BLOCK, _OWN)
