"""Report values on hand-built silver rows, edge cases, and the shape of the plans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from candlewick.operators.features import silver_features
from candlewick.schemas import SILVER_SCHEMA
from tests.ramps import START, bronze_df, ramp_a


@pytest.fixture(scope="module")
def nine_rows(spark):
    return silver_features(bronze_df(spark, ramp_a())).cache()


def silver_rows(spark, closes_volumes, symbol="S", start=START):
    rows = [
        (symbol, start + dt.timedelta(minutes=i), c, c, c, c, v, 0.0, c, c, 0.5, c)
        for i, (c, v) in enumerate(closes_volumes)
    ]
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_silver_plan_has_no_single_partition_or_python(spark, tables_tiny):
    silver = silver_features(spark.read.parquet(f"{tables_tiny}/kline_bronze.parquet"))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert silver.where(F.col("symbol").isNull()).count() == 0
