"""Forecasts that stay current as responses land.

Each micro-batch appends its bars to the bronze table and forecasts the pairs it touched anew, from the
last days of their stored bars. So late, revised and repeated deliveries leave what one batch run over
all bars gives, in any order. A pair's newest complete bar may lie any distance back, which is why its
bars are looked up in the table and not kept in the stream's state.

A micro-batch that is replayed after a failure appends copies, which readers resolve, and forecasts the
same again.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.scoring import newest_complete_bars, pair_spans, predict_latest
from candlewick.plans.forecast import load_model
from candlewick.sources.landing import typed_bars
from candlewick.sources.replacement import finish_replacement, replace_rows
from candlewick.sources.tables import bronze_append, dated_bars
from candlewick.storage import path_exists, read_parquet_table
from candlewick.streaming.landing_stream import landing_stream, start_quarantine_stream

LIVE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("first_open", T.LongType()),
        T.StructField("last_open", T.LongType()),
        T.StructField("open_time_ts", T.TimestampType()),
        T.StructField("prediction", T.DoubleType()),
    ]
)


def _forecast(model: PipelineModel, bars: DataFrame, spans: DataFrame) -> DataFrame:
    """The pairs of ``spans`` with their newest forecast, NULL if no bar is complete."""
    return spans.join(predict_latest(model, newest_complete_bars(bars, spans)), "symbol", "left")


def update_forecasts(model: PipelineModel, bars: DataFrame, bronze_path: str, forecasts_path: str) -> None:
    """Add newly landed ``bars`` to bronze and bring the forecasts of their pairs up to date."""
    spark = bars.sparkSession
    bronze_append(bars, bronze_path)
    finish_replacement(spark, forecasts_path)
    held = read_parquet_table(spark, forecasts_path, LIVE_SCHEMA)
    touched = pair_spans(bars)
    known = held.join(touched.select("symbol"), "symbol", "left_semi").select(touched.columns)
    spans = touched.unionByName(known).groupBy("symbol").agg(F.min("first_open").alias("first_open"), F.max("last_open").alias("last_open"))
    others = held.join(touched.select("symbol"), "symbol", "left_anti")
    fresh = _forecast(model, dated_bars(spark, bronze_path), spans)
    replace_rows(others.unionByName(fresh), forecasts_path, [], whole=True)


def read_live_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Each pair's newest forecast and the bar it was made from."""
    rows = read_parquet_table(spark, path, LIVE_SCHEMA).where("open_time_ts is not null")
    return rows.select("symbol", "open_time_ts", "prediction")


def start_live_forecasts(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    model_path: str,
    forecasts_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    *,
    available_now: bool = False,
    files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the forecasts and their side output of unreadable responses.

    ``bronze_path`` is laid out by bar date. The first start forecasts every pair in it; the model is
    loaded once and not retrained.
    """
    model = load_model(model_path)
    finish_replacement(spark, forecasts_path)
    if not path_exists(spark, forecasts_path):
        stored = dated_bars(spark, bronze_path)
        replace_rows(_forecast(model, stored, pair_spans(stored)), forecasts_path, [], whole=True)

    def update(batch: DataFrame, _batch_id: int) -> None:
        bars = typed_bars(batch).checkpoint(eager=True)
        if not bars.isEmpty():
            update_forecasts(model, bars, bronze_path, forecasts_path)

    writer = landing_stream(spark, landing_dir, files_per_trigger).writeStream.foreachBatch(update)
    writer = writer.option("checkpointLocation", f"{checkpoint_root}/forecasts")
    if available_now:
        writer = writer.trigger(availableNow=True)
    options = {"available_now": available_now, "files_per_trigger": files_per_trigger}
    return [writer.start(), start_quarantine_stream(spark, landing_dir, quarantine_path, f"{checkpoint_root}/quarantine", **options)]
