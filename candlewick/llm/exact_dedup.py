"""Exact deduplication of whole texts as a stateful stream.

The documents are read as a stream of files. For each text's SHA-256 digest, state on disk
(RocksDB, without expiry) keeps the row that stays, where its content lies and how many rows
shared the digest. A stopped run goes on from its checkpoint, and later runs over the same state
folder only read files that arrived since. Rows that hit a known digest are then compared with
the kept row's full text, so equal digests alone never drop a document.

Copies are counted inside each task before the shuffle, and the comparison joins every copy to
one kept row, so a group with a third of all rows spreads over many tasks.

Defined results: a NULL text counts as empty, and empty texts equal each other; among copies the
largest doc_id stays, NULL ids lose to any other; of rows repeated with the same id one stays;
an empty table gives no rows; columns other than doc_id and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.stored import stored
from candlewick.storage import new_run_dir, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
KEPT = "digest string, copies long, kept struct<doc_id: long, file: string, row: long>"


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _located(docs: DataFrame, digest) -> DataFrame:
    """Each row with its content, digest and locator (file and row in it)."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return docs.select(place.alias("place"), text.alias("content"), digest(text).alias("digest"))


def update_digests(spark: SparkSession, path: str, state_dir: str, digest=_sha256) -> DataFrame:
    """Take the files that arrived in ``path`` since the last run into the state.

    Returns one row per digest seen so far: ``digest``, ``copies`` and the ``kept`` row's doc_id,
    file and row. ``digest`` is the expression that condenses a text.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # As a pattern that only this path fits, the path may name a single file as well as a folder.
    arriving = session.readStream.schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    seen = _located(arriving, digest).groupBy("digest")
    state = seen.agg(F.count("*").alias("copies"), F.max("place").alias("kept"))
    changes = f"{state_dir}/changes"

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={number}")

    spark.createDataFrame([], KEPT).write.mode("overwrite").parquet(f"{changes}/batch=-1")
    stream = state.writeStream.outputMode("update").foreachBatch(write)
    stream.option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    latest = spark.read.schema(KEPT).parquet(changes).groupBy("digest").agg(F.max(F.struct("copies", "kept")).alias("last"))
    return latest.select("digest", "last.copies", "last.kept")


def exact_duplicates(spark: SparkSession, path: str, state_dir: str | None = None, digest=_sha256) -> DataFrame:
    """One row per document of ``path``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest``."""
    known = stored(update_digests(spark, path, state_dir or new_run_dir(spark, "exact-dedup"), digest), "digests")
    rows = _located(spark.read.parquet(path), digest)
    repeated = known.where("copies > 1")
    originals = rows.join(repeated, "digest").where("place = kept").select("digest", F.col("content").alias("original"))
    checked = rows.join(known, "digest").join(originals, "digest", "left").select(
        "place", "digest", "kept", "copies", (F.col("copies").eqNullSafe(1) | (F.col("content") == F.col("original"))).alias("same")
    )
    checked = stored(checked, "checked-copies")
    different = checked.where("not same")
    if different.isEmpty():
        return _answer(checked)
    texts = rows.join(different.select("place"), "place")
    groups = texts.groupBy("digest", "content").agg(F.count("*").alias("copies"), F.max("place").alias("kept"))
    apart = texts.join(groups, ["digest", "content"]).select("place", "digest", "kept", "copies")
    fewer = different.groupBy("digest").agg(F.count("*").alias("others"))
    same = checked.where("same").join(fewer, "digest", "left")
    same = same.select("place", "digest", "kept", (F.col("copies") - F.coalesce("others", F.lit(0))).alias("copies"))
    return _answer(same.unionAll(apart))


def _answer(rows: DataFrame) -> DataFrame:
    return rows.select(
        "place.doc_id",
        F.col("kept.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("kept")).alias("kept"),
        "digest",
    )


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the equal document that stays, the group's size and its digest."""
    found = exact_duplicates(spark, table_path(tables_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")
