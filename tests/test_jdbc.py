"""The serving-database sink raises when the write fails (no database is started here)."""

from __future__ import annotations

import pytest

from candlewick.operators.features import silver_features
from candlewick.sources.jdbc import export_silver_jdbc
from tests.ramps import bronze_df, ramp_a


def test_failed_export_raises(spark):
    silver = silver_features(bronze_df(spark, ramp_a()))
    with pytest.raises(Exception, match="(?i)driver|jdbc|url"):
        export_silver_jdbc(silver, "jdbc:nosuchdb://nowhere/market", "silver")
