"""New models per pair, held against the forecasts that were served for the same bars.

A new model learns from its pair's earlier bars only, without the last ones before the test period,
whose labels lie in it. Served forecasts for test bars therefore meet a model that has not seen them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.forecast import MIN_TRAIN_ROWS, fit_pair_models, score_pair_models
from candlewick.schemas import LABEL_COLUMN


def pair_models(rows: DataFrame) -> DataFrame:
    """Each pair's least-squares model from its ``train`` rows, if it has enough of them."""
    train = rows.where("split = 'train'")
    enough = train.groupBy("symbol").count().where(F.col("count") >= MIN_TRAIN_ROWS)
    return fit_pair_models(train.join(enough.select("symbol"), "symbol", "left_semi"))


def compare_with_served(rows: DataFrame, models: DataFrame, served: DataFrame) -> DataFrame:
    """Per pair of ``rows``: errors of the served forecasts and of the new model on the same bars.

    Every served forecast with a finite value for a ``test`` row counts, several for one bar each.
    ``replaced`` is true where the new model's error is smaller.
    """
    sizes = rows.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("train_rows"))
    forecasts = served.dropDuplicates(["forecast_id"]).where(F.abs("prediction") < F.lit(float("inf")))
    forecasts = forecasts.select("symbol", F.col("bar_time").alias("open_time_ts"), F.col("prediction").alias("served"))
    shared = rows.where("split = 'test'").join(forecasts, ["symbol", "open_time_ts"])

    def rmse(prediction: str):
        error = F.col(LABEL_COLUMN) - F.col(prediction)
        return F.sqrt(F.avg(error * error))

    old = shared.groupBy("symbol").agg(F.count("*").alias("compared"), rmse("served").alias("served_rmse"))
    new = score_pair_models(shared, models).groupBy("symbol").agg(rmse("prediction").alias("new_rmse"))
    return sizes.join(old, "symbol", "left").join(new, "symbol", "left").select(
        "symbol",
        "train_rows",
        F.coalesce("compared", F.lit(0).cast("long")).alias("compared"),
        "served_rmse",
        "new_rmse",
        F.coalesce(F.col("new_rmse") < F.col("served_rmse"), F.lit(False)).alias("replaced"),
    )
