"""Whole jobs over a folder of stored tables.

Each job takes a ``SparkSession`` and the folder holding the tables (``kline_bronze``,
``kline_landing``, ``forecast_requests``, ``trading_pairs``, one Parquet table each) and
returns a DataFrame. Jobs that store results write under the session's work folder (see
``candlewick.storage``) and return what they stored, read back.
"""
