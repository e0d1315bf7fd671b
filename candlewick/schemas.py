"""Declared schemas of every stored relation.

Every read and write goes through one of these, so no type is ever inferred from data.
"""

from pyspark.sql import types as T

# Positions 0-11 of one bar in an exchange kline response, in payload order.
PAYLOAD_FIELDS = [
    "open_time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "ignore",
]

# The nine measures that are cast to double (payload positions 1-5 and 7-10).
MEASURE_COLUMNS = [
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
]

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.LongType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("close_time", T.LongType()),
        T.StructField("quote_asset_volume", T.DoubleType()),
        T.StructField("number_of_trades", T.DoubleType()),
        T.StructField("taker_buy_base_volume", T.DoubleType()),
        T.StructField("taker_buy_quote_volume", T.DoubleType()),
        T.StructField("ignore", T.StringType()),
        T.StructField("open_time_ts", T.TimestampType()),
        T.StructField("close_time_ts", T.TimestampType()),
        T.StructField("ingest_seq", T.LongType()),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

FEATURE_COLUMNS = ["returns", "MA_5", "MA_10", "taker_ratio"]
LABEL_COLUMN = "target_close"

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time_ts", T.TimestampType()),
        T.StructField("open_price", T.DoubleType()),
        T.StructField("high_price", T.DoubleType()),
        T.StructField("low_price", T.DoubleType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("returns", T.DoubleType()),
        T.StructField("MA_5", T.DoubleType()),
        T.StructField("MA_10", T.DoubleType()),
        T.StructField("taker_ratio", T.DoubleType()),
        T.StructField("target_close", T.DoubleType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("base_asset", T.StringType()),
        T.StructField("quote_asset", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("tick_size", T.DoubleType()),
        T.StructField("lot_step", T.DoubleType()),
    ]
)

LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("is_best", T.BooleanType()),
    ]
)

SERVED_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_time", T.TimestampType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("served_at", T.TimestampType()),
    ]
)
