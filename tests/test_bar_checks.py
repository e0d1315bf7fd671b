"""Rolling volatility and bar sanity rules on small series made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from candlewick.operators.sanity import bar_sanity_check, sanity_rules
from candlewick.operators.volatility import rolling_deviation, volatility_report
from candlewick.schemas import BRONZE_COLUMNS
from tests.ramps import bar, bronze_df, ramp_a


def brute_deviation(values: list) -> float | None:
    known = [v for v in values if v is not None and not math.isnan(v)]
    if len(known) < 2:
        return None
    if any(math.isinf(v) for v in known):
        return math.nan
    return 0.0 if len(set(known)) == 1 else float(np.std(known, ddof=1))


@pytest.mark.parametrize("sizes", [(3, 12), (1, 4)])
def test_rolling_deviation_matches_brute_force(spark, sizes):
    random = np.random.default_rng(6)
    series = {"A": random.normal(size=50).tolist(), "B": [0.1] * 20, "C": [None, 1e9, 1e9 + 1, math.nan, 1e9, math.inf, 2.0, None] * 4 + [5.0] * 14, "D": [1.0]}
    rows = [(s, k + 1, None if v is None else float(v)) for s, values in series.items() for k, v in enumerate(values)]
    found = rolling_deviation(spark.createDataFrame(rows, "symbol string, row_idx long, x double").repartition(3), "x", sizes, "dev").collect()
    assert len(found) == len(rows)
    for row in found:
        for size in sizes:
            want, got = brute_deviation(series[row.symbol][max(0, row.row_idx - size) : row.row_idx]), row[f"dev_{size}"]
            if want is None:
                assert got is None
            elif math.isnan(want):
                assert math.isnan(got)
            else:
                assert got == pytest.approx(want, rel=1e-6) and (got == 0) == (want == 0)


def test_sizes_must_divide(spark):
    with pytest.raises(ValueError, match="multiple"):
        rolling_deviation(spark.createDataFrame([("A", 1, 1.0)], "symbol string, row_idx long, x double"), "x", (5, 12), "dev")


def test_later_bars_change_no_earlier_volatility(spark):
    closes = [100.0, 101.0, 99.0, 0.0, 5.0, 5.0]
    rows = [bar("V", k, c) for k, c in enumerate(closes)]
    whole = {r.open_time_ts: r[2:] for r in volatility_report(bronze_df(spark, rows)).collect()}
    part = {r.open_time_ts: r[2:] for r in volatility_report(bronze_df(spark, rows[:4])).collect()}
    assert all(whole[t] == v for t, v in part.items()) and all(a == b for a, b in whole.values())


def changed(**values) -> tuple:
    row = dict(zip(BRONZE_COLUMNS, bar("S", 0, 1000.0), strict=True)) | values
    return tuple(row.values())


BROKEN = {
    "missing_value": [changed(quote_asset_volume=None), changed(number_of_trades=math.nan)],
    "price_not_positive": [changed(low_price=0.0), changed(low_price=-1.0)],
    "high_exceeded": [changed(close_price=1100.5), changed(open_price=2000.0)],
    "low_undercut": [changed(close_price=499.0), changed(open_price=1.0)],
    "negative_amount": [changed(quote_asset_volume=-0.1), changed(number_of_trades=-1.0)],
    "taker_above_volume": [changed(taker_buy_base_volume=1000.1)],
}


def test_every_rule_fails_and_passes(spark):
    assert list(BROKEN) == list(sanity_rules())
    assert bar_sanity_check(bronze_df(spark, ramp_a(3))).count() == 0
    for rule, rows in BROKEN.items():
        for row in rows:
            assert [r.broken_rules for r in bar_sanity_check(bronze_df(spark, [row])).collect()] == [[rule]]


def test_several_rules_keep_their_order_and_later_fetches_count(spark):
    bad = changed(open_price=-5.0, volume=-1.0, close_price=math.nan)
    found = bar_sanity_check(bronze_df(spark, [bad])).first().broken_rules
    assert found == ["missing_value", "price_not_positive", "low_undercut", "negative_amount", "taker_above_volume"]
    assert bar_sanity_check(bronze_df(spark, [bad, bar("S", 0, 1000.0, seq=2)])).count() == 0
    flat = changed(open_price=7.0, high_price=7.0, low_price=7.0, close_price=7.0, volume=0.0, taker_buy_base_volume=0.0)
    assert bar_sanity_check(bronze_df(spark, [flat])).count() == 0
