"""Intermediate results written once to the shared work folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from candlewick.storage import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet in a new folder under the shared work folder and reread it.

    The copy is computed once, survives lost executors and cuts the plan's lineage.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
