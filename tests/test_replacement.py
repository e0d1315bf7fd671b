"""Merges into stored tables: what they read, and what is left when they die midway."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from candlewick.operators.features import silver_features
from candlewick.plans import refresh
from candlewick.plans.refresh import incremental_silver_refresh, write_pair_silver
from candlewick.schemas import LANDING_SCHEMA
from candlewick.sources import replacement
from candlewick.sources.tables import  parquet_scan, write_bronze
from candlewick.storage import new_run_dir
from candlewick.streaming.landing_stream import newest_bars, read_latest_bars, upsert_latest
from tests.ramps import START, START_MS, bar, bronze_df, ramp_a, ramp_b

DAY = 1440


def die_midway(rows, path, partition_by, whole):
    """Leaves the table without rows, as a job does that dies after deleting the old files."""
    rows.limit(0).write.mode("overwrite").parquet(path)
    raise RuntimeError("lost")


def rows_of(df):
    return sorted((r["symbol"], r["open_time"] or 0, r["ingest_seq"]) for r in df.collect())


def test_interrupted_newest_bars_lose_nothing(spark, monkeypatch):
    path = f"{new_run_dir(spark, 'interrupted')}/latest"
    upsert_latest(spark, newest_bars(bronze_df(spark, ramp_a(3))), path)
    monkeypatch.setattr(replacement, "_put_in_place", die_midway)
    with pytest.raises(RuntimeError, match="lost"):
        upsert_latest(spark, newest_bars(bronze_df(spark, ramp_b(3))), path)
    monkeypatch.undo()
    upsert_latest(spark, newest_bars(bronze_df(spark, [bar("NEW", 0, 3.0)])), path)
    assert {r["symbol"] for r in read_latest_bars(spark, path).collect()} == {"RAMPA", "RAMPB", "NEW"}


def test_pair_without_complete_rows_loses_its_silver(spark):
    run = new_run_dir(spark, "emptied")
    bronze = bronze_df(spark, ramp_a(12) + ramp_b(30))
    write_bronze(bronze, f"{run}/bronze")
    write_pair_silver(silver_features(bronze), f"{run}/silver")
    assert silver_features(bronze).where("symbol = 'RAMPA'").count() > 0
    # A made-up response in which the closes of the first three minutes do not read as numbers.
    bars = [[START_MS + i * 60_000, "1", "2", "1", "abc", "9", START_MS + i * 60_000 + 59_999, "9", 3, "4", "4", "0"] for i in range(3)]
    at = START + dt.timedelta(hours=1)
    landing = spark.createDataFrame([(9, "RAMPA", "1m", at, at, 200, json.dumps(bars))], LANDING_SCHEMA)
    refreshed = incremental_silver_refresh(spark, landing, f"{run}/bronze", f"{run}/silver")
    assert {r["symbol"] for r in refreshed.select("symbol").distinct().collect()} == {"RAMPB"}


def made_up_response(symbol: str, minutes, seq: int) -> tuple:
    """A made-up response whose closes differ from those of the ramps."""
    bars = [[START_MS + m * 60_000, "1", "2", "1", str(50 + seq + m % 7), "9", START_MS + m * 60_000 + 59_999, "9", 3, "4", "4", "0"] for m in minutes]
    at = START + dt.timedelta(hours=seq)
    return (seq, symbol, "1m", at, at, 200, json.dumps(bars))


def test_refresh_of_some_days_equals_a_full_one(spark, monkeypatch):
    run = new_run_dir(spark, "refresh")
    spaced = [bar("RAMPA", m, 100.0 + m % 11) for m in range(0, 60 * DAY, 400)]
    write_bronze(bronze_df(spark, [*spaced, *ramp_b(30)]), f"{run}/bronze")
    write_pair_silver(silver_features(bronze_df(spark, [*spaced, *ramp_b(30)])), f"{run}/silver")
    steps = [
        [made_up_response("RAMPA", [20 * DAY + 5, 45 * DAY], 5), made_up_response("NEW", range(25), 6)],
        [made_up_response("RAMPA", range(59 * DAY, 59 * DAY + 30), 7), made_up_response("RAMPA", [-3 * DAY], 8)],
        [made_up_response("RAMPA", [400], 1)],
    ]
    for number, landed in enumerate(steps):
        landing = spark.createDataFrame(landed, LANDING_SCHEMA)
        if number == 1:
            # The job dies between bronze and silver; the next run has nothing new to merge.
            monkeypatch.setattr(refresh, "_replace_days", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                incremental_silver_refresh(spark, landing, f"{run}/bronze", f"{run}/silver")
            monkeypatch.undo()
        found = incremental_silver_refresh(spark, landing, f"{run}/bronze", f"{run}/silver")
        want = silver_features(parquet_scan(spark, f"{run}/bronze"))
        assert found.count() == want.count() > 100
        assert found.exceptAll(want).isEmpty()


def test_days_within_reach(spark):
    days = spark.createDataFrame([("A", n, dt.date(2024, 1, d)) for d, n in enumerate([5, 30, 4, 5, 1, 50, 9], start=1)], refresh.DAYS_SCHEMA)
    marked = days.where("bar_date = '2024-01-03'")
    assert sorted(r.bar_date.day for r in refresh.days_within_reach(days, marked).collect()) == [2, 3, 4, 5, 6]
    assert sorted(r.bar_date.day for r in refresh.days_within_reach(days, marked, reach=6).collect()) == [2, 3, 4, 5]
