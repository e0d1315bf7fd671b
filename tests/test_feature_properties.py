"""Random series against a plain-Python statement of the feature rules."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from candlewick.operators.features import feature_rows
from tests.ramps import bar, bronze_df

CLOSES = st.one_of(
    st.floats(min_value=0.001, max_value=60_000, allow_nan=False),
    st.sampled_from([0.0, float("nan"), None]),
)
VOLUMES = st.one_of(st.floats(min_value=0, max_value=1e6, allow_nan=False), st.just(0.0), st.just(float("nan")))
SERIES = st.lists(
    st.tuples(st.integers(min_value=1, max_value=3000), CLOSES, VOLUMES, st.integers(min_value=1, max_value=3)),
    min_size=1,
    max_size=40,
)


def expected_features(rows):
    """Latest fetch per minute, then row offsets over the pair's minutes in order."""
    latest = {}
    for minute, close, volume, seq in rows:
        if minute not in latest or seq >= latest[minute][2]:
            latest[minute] = (close, volume, seq)
    minutes = sorted(latest)
    closes = [latest[m][0] for m in minutes]
    out = {}
    for i, m in enumerate(minutes):
        close, volume, _ = latest[m]
        prev = closes[i - 1] if i > 0 else None
        ret = None if prev is None or close is None or prev == 0 else close / prev - 1
        mas = []
        for n in (5, 10):
            window = [c for c in closes[max(0, i - n):i] if c is not None]
            mas.append(sum(window) / len(window) if window else None)
        target = closes[i + 10] if i + 10 < len(closes) else None
        taker = 600.0
        ratio = None if volume == 0 else taker / volume
        out[m] = (ret, mas[0], mas[1], ratio, target)
    return out


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(series=SERIES)
def test_features_follow_the_rules(spark, series):
    rows = []
    for minute, close, volume, seq in series:
        row = bar("P", 0, close if close is not None else 1.0, volume=volume, minute=minute, seq=seq)
        if close is None:
            row = row[:5] + (None,) + row[6:]
        rows.append(row)
    # Copies of one fetch must be identical: keep the first row per (minute, fetch).
    unique = {}
    for r, s in zip(rows, series):
        unique.setdefault((s[0], s[3]), (r, s))
    rows = [v[0] for v in unique.values()]
    expected = expected_features([v[1] for v in unique.values()])
    df = bronze_df(spark, rows)
    for block in (None, 10):
        got = {
            (r["open_time"] - 1704103200000) // 60_000: (
                r["returns"], r["MA_5"], r["MA_10"], r["taker_ratio"], r["target_close"]
            )
            for r in feature_rows(df, block_rows=block).collect()
        }
        assert set(got) == set(expected)
        for m, vals in expected.items():
            assert all(same(g, e) for g, e in zip(got[m], vals)), (m, got[m], vals, block)
