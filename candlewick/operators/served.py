"""Forecasts as they were served, held against the closes that followed.

A forecast's outcome is the close ten rows after the bar it was made from, in the pair's
deduplicated series; there is none if either bar is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import DAY_MS
from candlewick.operators.features import FEATURES_CTE, HORIZON, bars_with_windows, forward_target_column

ANSWER = ["symbol", "bar_time", "model_name", "prediction", "served_at"]


def bars_from_days_on(bronze: DataFrame, days: DataFrame, rows: int) -> DataFrame:
    """The bars of the listed pairs and days (``symbol``, ``day``), and at least ``rows`` bars after each.

    How many bars a day holds is judged from below, by which of 60 slots of 24 minutes have any. That
    takes one number for each pair and day from every task, where counting bars would shuffle them all.
    """
    day = F.floor(F.col("open_time") / DAY_MS)
    slot = F.floor(F.pmod(F.col("open_time"), F.lit(DAY_MS)) / (DAY_MS // 60)).cast("int")
    filled = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot)))
    held = bronze.groupBy("symbol", day.alias("day")).agg(filled.alias("bars"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    ranked = held.join(days.distinct().withColumn("_listed", F.lit(True)), ["symbol", "day"], "left")
    ranked = ranked.withColumn("_end", F.sum("bars").over(by_day))
    last_end = F.last(F.when(F.col("_listed"), F.col("_end")), ignorenulls=True).over(by_day)
    needed = ranked.withColumn("_between", F.col("_end") - F.col("bars") - last_end).where(F.col("_between") < rows)
    return bronze.withColumn("day", day).join(needed.select("symbol", "day"), ["symbol", "day"], "left_semi").select(bronze.columns)


def with_outcomes(forecasts: DataFrame, bronze: DataFrame) -> DataFrame:
    """The forecasts with ``actual_close``, found by pair and ``bar_time``.

    Only days that forecasts were made on, and the ten bars after them, go through the windows.
    """
    bronze = bronze.select("symbol", "open_time", "open_time_ts", "close_price", "ingest_seq")
    days = forecasts.select("symbol", F.floor(F.unix_millis("bar_time") / DAY_MS).alias("day"))
    near = bars_from_days_on(bronze, days, HORIZON)
    bars = bars_with_windows(near, lambda w: {"actual_close": forward_target_column(w)}, reach=HORIZON)
    bars = bars.select("symbol", F.col("open_time_ts").alias("bar_time"), "actual_close")
    return forecasts.join(bars, ["symbol", "bar_time"], "left")


def _is_number(value: str) -> Column:
    return F.abs(value) < F.lit(float("inf"))


def model_drift(served: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per pair, UTC day and model: forecasts served, how many can be scored, and their errors."""
    rows = with_outcomes(served.dropDuplicates(["forecast_id"]), bronze)
    scored = _is_number("prediction") & _is_number("actual_close")
    error = F.when(scored, F.col("actual_close") - F.col("prediction"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("served_at") / 86_400).cast("int"))
    return rows.groupBy("symbol", day.alias("day"), "model_name").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.count(error).alias("scored"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def prediction_history(requests: DataFrame, served: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each answered request with the answer its user saw last and the close that followed."""
    asked = requests.dropDuplicates(["request_id"]).select("request_id", "user_id", "requested_at")
    newest = F.max_by(F.struct(*ANSWER), F.struct("served_at", "forecast_id")).alias("answer")
    answers = served.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(newest)
    rows = with_outcomes(asked.join(answers.select("request_id", "answer.*"), "request_id"), bronze)
    error = (F.col("actual_close") - F.col("prediction")).alias("error")
    return rows.select("request_id", "user_id", "requested_at", *ANSWER, "actual_close", error)


MODEL_DRIFT_SQL = f"""WITH {FEATURES_CTE}, scored AS (
  SELECT f.*, CASE WHEN isfinite(prediction) AND isfinite(target_close) THEN target_close - prediction END AS e
  FROM (SELECT DISTINCT * FROM served_forecasts) f
  LEFT JOIN feats b ON b.symbol = f.symbol AND b.open_time_ts = f.bar_time
)
SELECT symbol, CAST(served_at AS DATE) AS day, model_name, count(*) AS forecasts, count(e) AS scored,
       avg(e) AS mean_error, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse
FROM scored GROUP BY ALL"""

PREDICTION_HISTORY_SQL = f"""WITH {FEATURES_CTE}, answers AS (
  SELECT * FROM served_forecasts WHERE request_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY served_at DESC, forecast_id DESC) = 1
)
SELECT request_id, r.user_id, r.requested_at, a.symbol, a.bar_time, a.model_name, a.prediction, a.served_at,
       b.target_close AS actual_close, b.target_close - a.prediction AS error
FROM (SELECT DISTINCT request_id, user_id, requested_at FROM forecast_requests) r JOIN answers a USING (request_id)
LEFT JOIN feats b ON b.symbol = a.symbol AND b.open_time_ts = a.bar_time"""
