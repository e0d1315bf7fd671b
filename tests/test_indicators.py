"""Indicators, correlations and outcome lookup against plain Python, on series made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations
from statistics import correlation

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.operators.correlations import pair_correlations
from candlewick.operators.indicators import INDICATORS, ExponentialMean, technical_indicators, with_exponential_means
from candlewick.operators.served import bars_from_days_on
from candlewick.plans import bars as bar_jobs, inputs
from tests.ramps import bar, bronze_df


def walked(values: list[float], weight: float) -> list[float]:
    out = values[:1]
    for value in values[1:]:
        out.append(out[-1] + weight * (value - out[-1]))
    return out


def brute_indicators(closes: list[float]) -> list[tuple]:
    fast, slow = walked(closes, 2 / 13), walked(closes, 2 / 27)
    macd = [a - b for a, b in zip(fast, slow, strict=True)]
    steps = [b - a for a, b in zip(closes, closes[1:])]
    rise, fall = ([math.nan, *walked([max(0.0, sign * s) for s in steps], 1 / 14)] for sign in (1, -1))
    rsi = [100 * r / (r + f) if r + f > 0 else None for r, f in zip(rise, fall, strict=True)]
    return list(zip(fast, slow, macd, walked(macd, 0.2), rsi, strict=True))


def assert_indicators(found: list, series: dict[str, list[float]]) -> None:
    got = defaultdict(list)
    for row in sorted(found, key=lambda r: r.open_time_ts):
        got[row.symbol].append(row)
    assert got.keys() == series.keys()
    for symbol, closes in series.items():
        assert [r.close_price for r in got[symbol]] == closes
        for row, want in zip(got[symbol], brute_indicators(closes), strict=True):
            for name, value in zip(INDICATORS, want, strict=True):
                slack = 1e-9 * abs(want[1]) if name.startswith("macd") else 0
                assert row[name] == (None if value is None else pytest.approx(value, rel=1e-9, abs=slack)), (symbol, name)


def test_indicators_match_a_walk_over_each_series(spark):
    random = np.random.default_rng(3)
    long = (100 * np.exp(np.cumsum(random.normal(0, 0.001, 3200)))).tolist()
    series = {"LONG": long, "HALTED": [5.0, 7.0, 6.0] + [6.0] * 3000, "FLAT": [2.0] * 5, "ONE": [1.0]}
    rows = [bar(s, k, c) for s, closes in series.items() for k, c in enumerate(closes)]
    # Not finite, or from an earlier fetch: no part of the series.
    rows += [bar("FLAT", 5, math.nan), bar("FLAT", 6, math.inf), bar("ONE", 0, 9.0, seq=0), bar("NONE", 0, math.nan)]
    assert_indicators(technical_indicators(bronze_df(spark, rows).repartition(5)).collect(), series)


def test_indicators_of_the_stored_bars(spark, tables_small):
    newest = {}
    for r in inputs.bronze(spark, tables_small).select("symbol", "open_time", "ingest_seq", "close_price").collect():
        if r.ingest_seq >= newest.get((r.symbol, r.open_time), (-1,))[0]:
            newest[r.symbol, r.open_time] = (r.ingest_seq, r.close_price)
    series = defaultdict(list)
    for (symbol, _), (_, close) in sorted(newest.items()):
        if close is not None and math.isfinite(close):
            series[symbol].append(close)
    assert_indicators(bar_jobs.technical_indicators_job(spark, tables_small).collect(), series)


def test_short_blocks_hand_on_what_they_held(spark):
    rows = spark.createDataFrame([("A", k + 1, float(k * k % 17)) for k in range(60)], "symbol string, row_idx long, x double")
    found = with_exponential_means(rows, {"mean": ExponentialMean(F.col("x"), 0.01)}, block_rows=7).orderBy("row_idx").collect()
    assert [r.mean for r in found] == pytest.approx(walked([r.x for r in found], 0.01), rel=1e-12)
    with pytest.raises(ValueError, match="too long"):
        with_exponential_means(rows, {"mean": ExponentialMean(F.col("x"), 0.9)})


def test_correlations_skip_gaps_and_equal_returns(spark):
    moves = [100.0, 101.0, 99.0, 104.0, 103.0]
    rows = [bar("A", k, c) for k, c in enumerate(moves)] + [bar("B", k, 3 * c) for k, c in enumerate(moves)]
    rows += [bar("C", k, 1.0) for k in range(5)] + [bar("D", k, c) for k, c in zip((0, 2, 4), moves)]
    found = {(r.symbol_a, r.symbol_b): (r.minutes, r.correlation) for r in pair_correlations(bronze_df(spark, rows)).collect()}
    assert found == {("A", "B"): (4, pytest.approx(1.0)), ("A", "C"): (4, None), ("B", "C"): (4, None)}


def test_days_read_reach_far_enough(spark):
    day = 24 * 60
    # Three bars a day on ten days, two minutes apart: one slot a day, so ten further days would do.
    rows = [bar("S", 0, 1.0 + k, minute=d * day + 2 * k) for d in range(20) for k in range(3)] + [bar("T", 0, 1.0)]
    bronze = bronze_df(spark, rows)
    first = bronze.where("symbol = 'S'").selectExpr("symbol", "floor(open_time / 86400000) + 4 as day").groupBy("symbol").agg(F.min("day").alias("day"))
    kept = sorted(r.open_time for r in bars_from_days_on(bronze, first, 10).collect())
    all_bars = sorted(r[1] for r in rows if r[0] == "S")
    assert kept == all_bars[12 : 12 + len(kept)] and 3 + 10 <= len(kept) < len(all_bars) - 12


def test_correlations_meet_across_blocks(spark):
    pick = random.Random(5)
    closes = {f"P{s}": [(k, pick.choice((9.0, 10.0, 11.0, 12.0))) for k in range(2000) if pick.random() < 0.9] for s in range(9)}
    # Nearly equal returns, whose spread is far below their mean.
    closes["Q"] = [(k, 1.5**k * (1 + 1e-6 * (k % 3))) for k in range(60)]
    bronze = bronze_df(spark, [bar(s, 0, c, minute=k) for s, series in closes.items() for k, c in series])
    returns = {s: {k: c / b - 1 for (j, b), (k, c) in zip(series, series[1:]) if k == j + 1} for s, series in closes.items()}
    expected = {}
    for a, b in combinations(sorted(closes), 2):
        both = sorted(returns[a].keys() & returns[b].keys())
        expected[a, b] = (len(both), pytest.approx(correlation([returns[a][k] for k in both], [returns[b][k] for k in both]), abs=1e-9))
    found = pair_correlations(bronze, block_rows=1_000).collect()
    assert {(r.symbol_a, r.symbol_b): (r.minutes, r.correlation) for r in found} == expected
