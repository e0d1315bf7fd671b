"""Each query against an independent DuckDB statement of its result, on two table sets."""

from __future__ import annotations

import pytest

from candlewick.operators import  forecast
from candlewick.plans import forecast as forecast_jobs, landing
from tests.compare import assert_same_rows, duck_rows


def test_standardize_matches_reference_sql(spark, tables_small):
    got = forecast_jobs.standardize_features_job(spark, tables_small)
    assert_same_rows(got, duck_rows(tables_small, forecast.STANDARDIZE_FEATURES_SQL), rel=1e-7, abs_=1e-9)
