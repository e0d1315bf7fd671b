"""Feature values on hand-built series, edge cases, and blocked windows against plain ones."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators.features import feature_rows, silver_features
from candlewick.operators.series import index_series, latest_fetch
from tests.compare import assert_same_rows
from tests.ramps import bar, bronze_df, ramp_a, ramp_b


def rows_by_minute(df):
    return {r["open_time_ts"].minute: r for r in df.collect()}


def test_ramp_a_values(spark):
    silver = rows_by_minute(silver_features(bronze_df(spark, ramp_a())))
    assert sorted(silver) == list(range(1, 10))
    expected = {
        1: (29400.0, 29400.0), 2: (29400.5, 29400.5), 3: (29401.0, 29401.0),
        4: (29401.5, 29401.5), 5: (29402.0, 29402.0), 6: (29403.0, 29402.5),
        7: (29404.0, 29403.0), 8: (29405.0, 29403.5), 9: (29406.0, 29404.0),
    }
    for i, (ma5, ma10) in expected.items():
        r = silver[i]
        assert r["close_price"] == 29400 + i
        assert r["MA_5"] == ma5 and r["MA_10"] == ma10
        assert r["target_close"] == 29410 + i
        assert r["taker_ratio"] == pytest.approx(0.6)
        assert r["returns"] == pytest.approx((29400 + i) / (29399 + i) - 1, rel=1e-12)


@pytest.mark.parametrize("n,expected", [(0, 0), (11, 0), (12, 1), (25, 14)])
def test_clean_series_gives_n_minus_11_rows(spark, n, expected):
    rows = ramp_a(n) if n else []
    assert silver_features(bronze_df(spark, rows)).count() == expected


def test_offsets_count_rows_not_minutes(spark):
    rows = [r for i, r in enumerate(ramp_a()) if i != 5]
    silver = rows_by_minute(silver_features(bronze_df(spark, rows)))
    assert len(silver) == 8
    assert silver[1]["target_close"] == 29412


def test_zero_volume_drops_only_that_row(spark):
    base = rows_by_minute(silver_features(bronze_df(spark, ramp_a())))
    rows = ramp_a()
    rows[3] = bar("RAMPA", 3, 29403.0, volume=0.0, open_=29003.0)
    silver = rows_by_minute(silver_features(bronze_df(spark, rows)))
    assert sorted(silver) == [1, 2, 4, 5, 6, 7, 8, 9]
    for i in silver:
        assert silver[i]["MA_10"] == base[i]["MA_10"]


def test_zero_close_gives_null_return_after_it(spark):
    rows = ramp_a()
    rows[3] = bar("RAMPA", 3, 0.0, open_=29003.0)
    silver = rows_by_minute(silver_features(bronze_df(spark, rows)))
    assert 4 not in silver
    assert silver[3]["returns"] == -1.0
    assert len(silver) == 8


def test_nan_and_null_inputs(spark):
    rows = ramp_a()
    rows[4] = bar("RAMPA", 4, float("nan"), open_=29004.0)
    rows[7] = bar("RAMPA", 7, 29407.0, volume=float("nan"), open_=29007.0)
    feats = rows_by_minute(feature_rows(bronze_df(spark, rows)))
    assert math.isnan(feats[4]["returns"]) and math.isnan(feats[5]["MA_5"])
    assert math.isnan(feats[7]["taker_ratio"])
    silver = rows_by_minute(silver_features(bronze_df(spark, rows)))
    assert 4 not in silver and 7 not in silver and 5 not in silver


def test_latest_fetch_wins_and_copies_collapse(spark):
    rows = ramp_a(3)
    rows += [bar("RAMPA", 1, 1.0, seq=0)]
    rows += [bar("RAMPA", 2, 99.0, seq=5), bar("RAMPA", 2, 99.0, seq=5)]
    out = {r["open_time_ts"].minute: r for r in latest_fetch(bronze_df(spark, rows)).collect()}
    assert len(out) == 3
    assert out[1]["close_price"] == 29401.0
    assert out[2]["close_price"] == 99.0 and out[2]["ingest_seq"] == 5


def test_pairs_are_independent_and_order_free(spark):
    alone_a = silver_features(bronze_df(spark, ramp_a())).toPandas()
    mixed = ramp_a() + ramp_b()
    random.Random(7).shuffle(mixed)
    both = silver_features(bronze_df(spark, mixed).repartition(5)).where(F.col("symbol") == "RAMPA")
    assert_same_rows(both, alone_a)


def test_blocked_windows_equal_plain_windows(spark):
    rng = random.Random(3)
    rows = []
    for sym, n in (("HOT", 900), ("MID", 140), ("ONE", 1), ("TWO", 12)):
        minute = 0
        for i in range(n):
            minute += rng.choice([1, 1, 1, 2, 7, 1500])
            close = rng.choice([0.0, float("nan"), None]) if rng.random() < 0.03 else 100 + rng.random()
            volume = 0.0 if rng.random() < 0.05 else rng.random() * 10
            rows.append(bar(sym, i, close if close is not None else 1.0, volume=volume, minute=minute,
                            seq=rng.randint(1, 3)))
            if close is None:
                rows[-1] = rows[-1][:5] + (None,) + rows[-1][6:]
    df = bronze_df(spark, rows)
    plain = feature_rows(df, block_rows=None).toPandas()
    for block in (10, 16, 1440):
        assert_same_rows(feature_rows(df, block_rows=block), plain, rel=0, abs_=0)


def test_index_series_numbers_without_gaps(spark):
    rows = [bar("HOT", i, 1.0, minute=i * 977) for i in range(300)] + [bar("ONE", 0, 1.0)]
    idx = index_series(bronze_df(spark, rows), key="symbol", order="open_time", with_total=True)
    got = sorted((r["symbol"], r["open_time"], r["row_idx"], r["series_rows"]) for r in idx.collect())
    hot = [g for g in got if g[0] == "HOT"]
    assert [g[2] for g in hot] == list(range(1, 301)) and {g[3] for g in hot} == {300}
