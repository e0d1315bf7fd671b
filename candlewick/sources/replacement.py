"""Replacing files of a stored table so that a job that dies midway loses no row.

Spark deletes a table's old files before it puts new ones in place. The new rows are therefore
written beside the table first, in ``<table>_redo/rows``, and noted as pending. Whoever next writes to
the table, appends included, first calls :func:`finish_replacement`, which puts a pending replacement
in place again. Until then readers may see the table incomplete.

A table must have one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from candlewick.storage import path_exists, read_parquet_table

PENDING_SCHEMA = T.StructType(
    [T.StructField("partition_by", T.ArrayType(T.StringType())), T.StructField("whole", T.BooleanType())]
)


def by_partition_values(df: DataFrame, *cols: str) -> DataFrame:
    """Group rows by the values of the partition columns before a partitioned write.

    A ``rebalance`` lets adaptive execution size the write tasks: small dates are written
    together and a large date is split over several tasks, so each folder gets a few
    well-sized files instead of one small file per upstream task.
    """
    return df.hint("rebalance", *cols)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions keep their files."""
    (
        by_partition_values(df, *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _redo_path(path: str, part: str) -> str:
    return f"{path.rstrip('/')}_redo/{part}"


def _note_pending(spark: SparkSession, path: str, pending: list[tuple[list[str], bool]]) -> None:
    note = spark.createDataFrame(pending, PENDING_SCHEMA).coalesce(1)
    note.write.mode("overwrite").parquet(_redo_path(path, "pending"))


def _put_in_place(rows: DataFrame, path: str, partition_by: list[str], whole: bool) -> None:
    if not whole:
        overwrite_partitions(rows, path, partition_by)
    elif partition_by:
        by_partition_values(rows, *partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        rows.write.mode("overwrite").parquet(path)


def finish_replacement(spark: SparkSession, path: str) -> None:
    """Put a replacement in place that an earlier job noted for this table but did not finish."""
    if not path_exists(spark, _redo_path(path, "pending")):
        return
    pending = read_parquet_table(spark, _redo_path(path, "pending"), PENDING_SCHEMA).first()
    if pending is not None:
        rows = spark.read.parquet(_redo_path(path, "rows"))
        _put_in_place(rows, path, pending["partition_by"], pending["whole"])
        _note_pending(spark, path, [])


def replace_rows(df: DataFrame, path: str, partition_by: list[str], *, whole: bool = False) -> None:
    """Replace the partitions present in ``df``, or with ``whole`` the table, by the rows of ``df``.

    ``df`` may be computed from the table itself, as it is written elsewhere first.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(_redo_path(path, "rows"))
    _note_pending(spark, path, [(partition_by, whole)])
    _put_in_place(spark.read.schema(df.schema).parquet(_redo_path(path, "rows")), path, partition_by, whole)
    _note_pending(spark, path, [])
