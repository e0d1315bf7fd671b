"""Streams over landed exchange responses.

The landing folder is read as a file stream with the declared landing schema. Every stream
keeps its progress in a checkpoint folder, so a stopped stream restarts where it left off:

* bronze ingest: drops repeated deliveries with per-``ingest_seq`` state (no watermark, so a
  copy arriving days later still adds nothing) and appends bars to a Parquet file sink, which
  commits each micro-batch exactly once;
* quarantine: per-``ingest_seq`` delivery counts of unreadable responses, upserted into the
  quarantine table;
* newest bar: per-pair running maximum of (open time, fetch), upserted into a small table;
* merge: each micro-batch's bars are merged into a deduplicated bar table, rewriting only
  the ``bar_date`` folders they touch.

Upserts choose winners by value (largest count, greatest open time and fetch), never by
arrival, so a micro-batch replayed after a failure leaves the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from candlewick.plans.ingest import QUARANTINE_COLUMNS, merge_bars_into, upsert_quarantine
from candlewick.schemas import LANDING_SCHEMA
from candlewick.sources.landing import classify_responses, spread_responses, typed_bars
from candlewick.sources.replacement import finish_replacement, replace_rows
from candlewick.sources.tables import BAR_DATE, with_bar_date
from candlewick.storage import read_parquet_table


def landing_stream(
    spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Landed responses as a stream, oldest files first, with the declared schema.

    ``files_per_trigger`` caps the files per micro-batch; by default each micro-batch takes
    every file that has arrived.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def quarantine_updates(stream: DataFrame) -> DataFrame:
    """Running per-fetch verdicts of unreadable responses, with delivery counts.

    Responses are spread before their bodies are parsed: a micro-batch may be one large file.
    """
    verdicts = classify_responses(spread_responses(stream)).where(F.col("reason").isNotNull())
    return verdicts.groupBy("ingest_seq").agg(
        F.max("symbol").alias("symbol"),
        F.max("status").alias("status"),
        F.max("reason").alias("reason"),
        F.max("bad_bars").alias("bad_bars"),
        F.count(F.lit(1)).alias("deliveries"),
        F.max("fetched_at").alias("fetched_at"),
    )


def start_quarantine_stream(
    spark: SparkSession,
    landing_dir: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the quarantine table current as responses land."""
    updates = quarantine_updates(landing_stream(spark, landing_dir, files_per_trigger))

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        # The upsert reads the verdicts twice; their counts must not be taken up twice.
        verdicts = batch.select(*QUARANTINE_COLUMNS, "fetched_at").checkpoint(eager=True)
        upsert_quarantine(batch.sparkSession, verdicts, quarantine_path)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def start_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each newly landed fetch's bars to a bronze file sink, exactly once.

    Every fetch id stays in the deduplication state, so a copy landing any time later still
    adds nothing; the state grows with the number of fetches, not bars.
    """
    finish_replacement(spark, bronze_path)
    stream = landing_stream(spark, landing_dir, files_per_trigger).dropDuplicates(["ingest_seq"])
    bars = with_bar_date(typed_bars(stream, distinct=False))
    writer = (
        bars.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(BAR_DATE)
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def stream_ingest_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    *,
    available_now: bool = False,
    files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the bronze sink and its side output of unreadable responses."""
    opts = {"available_now": available_now, "files_per_trigger": files_per_trigger}
    return [
        start_bronze_stream(spark, landing_dir, bronze_path, f"{checkpoint_root}/bronze", **opts),
        start_quarantine_stream(
            spark, landing_dir, quarantine_path, f"{checkpoint_root}/quarantine", **opts
        ),
    ]


LATEST_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("open_time", T.LongType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("open_time_ts", T.TimestampType()),
        T.StructField("close_price", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)
LATEST_BAR_FIELDS = [f.name for f in LATEST_BAR_SCHEMA.fields[1:]]


def newest_bars(bars: DataFrame) -> DataFrame:
    """Per pair, the bar with the greatest (open time, fetch)."""
    best = bars.groupBy("symbol").agg(F.max(F.struct(*LATEST_BAR_FIELDS)).alias("_b"))
    return best.select("symbol", *[F.col("_b").getField(c).alias(c) for c in LATEST_BAR_FIELDS])


def upsert_latest(spark: SparkSession, updates: DataFrame, path: str) -> None:
    """Merge per-pair newest bars into the table at ``path``; the greater bar wins."""
    finish_replacement(spark, path)
    try:
        merged = updates.unionByName(read_parquet_table(spark, path, LATEST_BAR_SCHEMA))
    except FileNotFoundError:
        merged = updates
    replace_rows(newest_bars(merged), path, [], whole=True)


def read_latest_bars(spark: SparkSession, path: str) -> DataFrame:
    """The newest-bar table: one row per pair."""
    return read_parquet_table(spark, path, LATEST_BAR_SCHEMA).select(
        "symbol", "open_time_ts", "close_price", "volume", "ingest_seq"
    )


def start_latest_bar_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep each pair's newest bar current, whatever the arrival order."""
    bars = typed_bars(landing_stream(spark, landing_dir, files_per_trigger), distinct=False)
    updates = newest_bars(bars)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, table_path)

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    return _start(writer, available_now)


def start_merge_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's bars into the deduplicated bar table at ``table_path``.

    Only the dates the bars fall on are read and rewritten; the greatest ``ingest_seq`` wins.
    """
    stream = landing_stream(spark, landing_dir, files_per_trigger)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        bars = typed_bars(batch).persist()
        try:
            if not bars.isEmpty():
                merge_bars_into(batch.sparkSession, bars, table_path, only_touched_dates=True)
        finally:
            bars.unpersist()

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def stream_merge_bronze(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_root: str,
    *,
    available_now: bool = False,
    files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the bar-table upsert and its side output of unreadable responses."""
    opts = {"available_now": available_now, "files_per_trigger": files_per_trigger}
    return [
        start_merge_stream(spark, landing_dir, table_path, f"{checkpoint_root}/merge", **opts),
        start_quarantine_stream(
            spark, landing_dir, quarantine_path, f"{checkpoint_root}/quarantine", **opts
        ),
    ]
