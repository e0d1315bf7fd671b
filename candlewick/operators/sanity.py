"""Bars that cannot be true, found before they reach features and training.

A comparison with a NULL or NaN value breaks no rule but ``missing_value``, and equal values break none,
so a minute without trades is sound.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.features import DEDUP_BARS_CTE
from candlewick.operators.series import latest_fetch
from candlewick.schemas import MEASURE_COLUMNS

PRICES = ["open_price", "high_price", "low_price", "close_price"]
AMOUNTS = [c for c in MEASURE_COLUMNS if c not in PRICES]


def _number(name: str) -> Column:
    """The value, or NULL if it is NaN, which Spark holds greater than any number."""
    return F.when(~F.isnan(name), F.col(name))


def _any(conditions: list[Column]) -> Column:
    return reduce(or_, (F.coalesce(c, F.lit(False)) for c in conditions))


def sanity_rules() -> dict[str, Column]:
    """Each rule's name and the condition under which a bar breaks it, in the order they are reported."""
    high, low = _number("high_price"), _number("low_price")
    return {
        "missing_value": _any([_number(c).isNull() for c in MEASURE_COLUMNS]),
        "price_not_positive": _any([_number(c) <= 0 for c in PRICES]),
        "high_exceeded": _any([_number(c) > high for c in ("open_price", "low_price", "close_price")]),
        "low_undercut": _any([_number(c) < low for c in ("open_price", "high_price", "close_price")]),
        "negative_amount": _any([_number(c) < 0 for c in AMOUNTS]),
        "taker_above_volume": _any([_number("taker_buy_base_volume") > _number("volume")]),
    }


def bar_sanity_check(bronze: DataFrame) -> DataFrame:
    """The bars, as last fetched, that break a rule, with all their columns and ``broken_rules``."""
    broken = F.array_compact(F.array(*(F.when(c, F.lit(name)) for name, c in sanity_rules().items())))
    return latest_fetch(bronze).withColumn("broken_rules", broken).where(F.size("broken_rules") > 0)


def _sql(condition: str, names: list[str]) -> str:
    return " OR ".join(f"coalesce(NOT isnan({n}) AND {condition.format(n)}, false)" for n in names)


BAR_SANITY_CHECK_SQL = f"""WITH {DEDUP_BARS_CTE}, checked AS (
  SELECT symbol, open_time_ts, ingest_seq, list_filter([
    CASE WHEN {" OR ".join(f"{c} IS NULL OR isnan({c})" for c in MEASURE_COLUMNS)} THEN 'missing_value' END,
    CASE WHEN {_sql("{} <= 0", PRICES)} THEN 'price_not_positive' END,
    CASE WHEN NOT isnan(high_price) AND ({_sql("{} > high_price", PRICES)}) THEN 'high_exceeded' END,
    CASE WHEN NOT isnan(low_price) AND ({_sql("{} < low_price", PRICES)}) THEN 'low_undercut' END,
    CASE WHEN {_sql("{} < 0", AMOUNTS)} THEN 'negative_amount' END,
    CASE WHEN NOT isnan(volume) AND ({_sql("{} > volume", ["taker_buy_base_volume"])}) THEN 'taker_above_volume' END
  ], lambda x: x IS NOT NULL) AS broken_rules
  FROM bars
)
SELECT * FROM checked WHERE len(broken_rules) > 0"""
