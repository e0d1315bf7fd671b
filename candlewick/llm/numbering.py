"""Gapless numbers for the rows of each group, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from candlewick.llm.stored import stored

#: ``monotonically_increasing_id`` holds the partition above this bit and the row in it below.
PARTITION_BIT = 33


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, in ``order``, NULLs first) and ``n``, the rows of the group.

    Rows are cut into ranges of (group, order) and numbered within their range; only one count for
    each group and range is summed up. ``group`` must not be NULL. Equal rows get neighbouring
    places. ``rows`` is read twice, so store what is dear to compute.
    """
    ranges = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    laid = stored(ranges.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    laid = laid.withColumn("__range", F.shiftright("__row", PARTITION_BIT))
    counts = laid.groupBy(group, "__range").agg(F.min("__row").alias("__first"), F.count("*").alias("__rows"))
    before = F.sum("__rows").over(W.partitionBy(group).orderBy("__range")) - F.col("__rows")
    counts = counts.select(
        group,
        "__range",
        (before - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(W.partitionBy(group)).alias("n"),
    )
    placed = laid.join(counts, [group, "__range"])
    return placed.select(*rows.columns, (F.col("__row") + F.col("__shift")).alias("place"), "n")
