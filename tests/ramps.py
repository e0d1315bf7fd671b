"""Small hand-built bar series for exact expectations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import BRONZE_SCHEMA

START = dt.datetime(2024, 1, 1, 10, 0, tzinfo=dt.timezone.utc)
START_MS = int(START.timestamp() * 1000)


def bar(symbol: str, i: int, close: float, *, volume: float = 1000.0, taker: float = 600.0,
        seq: int = 1, open_: float | None = None, minute: int | None = None) -> tuple:
    """One bronze row at minute ``minute`` (default ``i``) after 10:00 UTC on 2024-01-01."""
    m = i if minute is None else minute
    open_ms = START_MS + m * 60_000
    ts = START + dt.timedelta(minutes=m)
    return (
        symbol, open_ms, open_ if open_ is not None else close - 400.0, close + 100.0, close - 500.0,
        close, volume, open_ms + 59_999, close * volume, 10.0, taker, taker * close, "0",
        ts, ts + dt.timedelta(seconds=59), seq,
    )


def ramp_a(n: int = 20, symbol: str = "RAMPA") -> list[tuple]:
    """Closes 29400 + i, volume 1000, taker buy base volume 600, one bar a minute."""
    return [bar(symbol, i, 29400.0 + i, open_=29000.0 + i) for i in range(n)]


def ramp_b(n: int = 20, symbol: str = "RAMPB") -> list[tuple]:
    """Closes 45400 + i, volume 2000, taker buy base volume 1200."""
    return [bar(symbol, i, 45400.0 + i, volume=2000.0, taker=1200.0, open_=45000.0 + i) for i in range(n)]


def bronze_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BRONZE_SCHEMA)
