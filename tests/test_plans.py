"""Shapes of the physical plans that the scale properties rest on."""

from __future__ import annotations

import re
from candlewick.operators.features import feature_rows


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> list[str]:
    return re.findall(r"hashpartitioning\(([^)]*)\)", plan)


def test_blocked_features_dedup_by_minute_before_day_and_block(spark, tables_tiny):
    bronze = spark.read.parquet(f"{tables_tiny}/kline_bronze.parquet")
    plan = executed(feature_rows(bronze, block_rows=64))
    keys = [re.sub(r"#\d+L?", "", k) for k in exchanges(plan)]
    assert any(k.startswith("symbol, open_time,") for k in keys)
    assert any(k.startswith("symbol, _day,") for k in keys)
    assert any(k.startswith("symbol, _block,") for k in keys)
    assert "WindowGroupLimit" in plan
    assert "SinglePartition" not in plan
