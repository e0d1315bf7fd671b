"""Forecast jobs: split, scale, fit, compare, store and apply models.

Each job stores silver under its run folder first and reads it back, so the expensive
feature plan runs once, every model pass reads plain Parquet, and the row order the models
see is fixed by the stored files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import backtest
from candlewick.operators import forecast as fc
from candlewick.operators import scoring
from candlewick.plans import inputs
from candlewick.plans.bars import build_silver
from candlewick.schemas import LEADERBOARD_SCHEMA
from candlewick.operators.features import drop_incomplete, silver_projection
from candlewick.sources.tables import BAR_DATE, parquet_scan, read_silver, table_overwrite, with_bar_date
from candlewick.storage import new_run_dir, table_path

LINEAR_MODEL_NAME = "Linear_Regression"


def stored_silver(spark: SparkSession, bronze: DataFrame, run_dir: str) -> DataFrame:
    """Build silver into ``run_dir/silver`` and return it read back."""
    path = f"{run_dir}/silver"
    build_silver(spark, bronze, path)
    return read_silver(spark, path)


def _silver_for(spark: SparkSession, tables_dir: str, job: str) -> tuple[DataFrame, str]:
    run_dir = new_run_dir(spark, job)
    return stored_silver(spark, inputs.bronze(spark, tables_dir), run_dir), run_dir


def _linear_model(spark: SparkSession, tables_dir: str, job: str):
    silver, run_dir = _silver_for(spark, tables_dir, job)
    train, test = fc.split_frames(silver, materialize=True)
    model = fc.fit_pipeline(train, fc.linear_regressor())
    return model, silver, test, run_dir


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline, replacing whatever the folder held."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a stored pipeline from the path given."""
    return PipelineModel.load(path)


def winner_path(root: str) -> str:
    """Where a training job keeps its one winning model."""
    return f"{root}/winning_model"


def stored_bar_features(spark: SparkSession, bronze: DataFrame, run_dir: str) -> DataFrame:
    """Compute every deduplicated bar's features and label once, store them, read them back."""
    path = f"{run_dir}/bar_features"
    table_overwrite(with_bar_date(scoring.bar_features(bronze)), path, partition_by=[BAR_DATE])
    return spark.read.parquet(path).drop(BAR_DATE)


def _scoring_setup(spark: SparkSession, tables_dir: str, job: str):
    """Stored bar features, silver derived from them, and the least-squares model, saved and
    loaded back from storage."""
    run_dir = new_run_dir(spark, job)
    features = stored_bar_features(spark, inputs.bronze(spark, tables_dir), run_dir)
    silver = silver_projection(drop_incomplete(features))
    train, _ = fc.split_frames(silver, materialize=True)
    path = f"{run_dir}/models/{LINEAR_MODEL_NAME}_pipeline"
    save_model(fc.fit_pipeline(train, fc.linear_regressor()), path)
    return load_model(path), features, silver, run_dir


# ---------------------------------------------------------------- split and features


def time_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver row's 1-based position in its pair's series."""
    silver = inputs.silver(spark, tables_dir)
    return fc.time_index(silver).select("symbol", "open_time_ts", "time_index")


def chronological_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each silver row labelled train (first 80% of its pair) or test."""
    rows = fc.chronological_split(inputs.silver(spark, tables_dir))
    return rows.select("symbol", "open_time_ts", "time_index", "split")


def gapped_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like the chronological split, leaving out the 10 training rows before the test period."""
    rows = fc.chronological_split(inputs.silver(spark, tables_dir), gap=10)
    return rows.select("symbol", "open_time_ts", "time_index", "split")


def assemble_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four features of each silver row packed into one array."""
    rows = fc.assemble_features(inputs.silver(spark, tables_dir))
    return rows.select("symbol", "open_time_ts", "features", "target_close")


def standardize_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every silver row scaled with the pooled training rows' statistics."""
    silver, _ = _silver_for(spark, tables_dir, "standardize")
    rows = fc.standardize_features(fc.chronological_split(silver))
    return rows.select("symbol", "open_time_ts", "split", "features_scaled")


# ---------------------------------------------------------------- fits


def fit_linear_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares intercept and weights on scaled features."""
    model, *_ = _linear_model(spark, tables_dir, "fit-linear")
    return fc.coefficient_table(spark, model)


def fit_elastic_net_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elastic-net intercept and weights on scaled features."""
    silver, _ = _silver_for(spark, tables_dir, "fit-elastic-net")
    train, _ = fc.split_frames(silver, materialize=True)
    return fc.coefficient_table(spark, fc.fit_pipeline(train, fc.elastic_net_regressor()))


def fit_random_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature importances of the seeded 100-tree forest."""
    silver, _ = _silver_for(spark, tables_dir, "fit-random-forest")
    train, _ = fc.split_frames(silver, materialize=True)
    return fc.importance_table(spark, fc.fit_pipeline(train, fc.random_forest_regressor()))


def fit_and_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares forecasts for the pooled test rows."""
    model, _, test, _ = _linear_model(spark, tables_dir, "fit-and-score")
    return fc.score(model, test)


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R squared, MAE and RMSE of the least-squares forecasts on the test rows."""
    model, _, test, _ = _linear_model(spark, tables_dir, "metrics")
    return fc.regression_metrics(fc.score(model, test))


def select_best_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaderboard of the three candidates on the pooled test rows."""
    silver, _ = _silver_for(spark, tables_dir, "select-best")
    train, test = fc.split_frames(silver, materialize=True)
    _, board, _ = fc.select_best_model(train, test)
    return board


def train_per_symbol_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair's own least-squares forecaster and its test accuracy."""
    silver, _ = _silver_for(spark, tables_dir, "per-symbol")
    return fc.train_per_symbol_models(silver)


# ---------------------------------------------------------------- stored models


def model_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the least-squares model (twice, replacing), load it, score the test rows."""
    model, _, test, run_dir = _linear_model(spark, tables_dir, "roundtrip")
    path = f"{run_dir}/models/{LINEAR_MODEL_NAME}_pipeline"
    save_model(model, path)
    save_model(model, path)
    return fc.score(load_model(path), test)


def predict_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair, the stored model's forecast from its newest complete bar."""
    model, _, _, run_dir = _linear_model(spark, tables_dir, "predict-latest")
    path = f"{run_dir}/models/{LINEAR_MODEL_NAME}_pipeline"
    save_model(model, path)
    bronze = inputs.bronze(spark, tables_dir)
    newest = scoring.newest_complete_bars(bronze, scoring.pair_spans(bronze))
    return scoring.predict_latest(load_model(path), newest)


def batch_score_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored model's forecast for every silver row."""
    model, _, silver, _ = _scoring_setup(spark, tables_dir, "batch-score")
    return scoring.batch_score(model, silver)


def score_forecast_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged request answered from the newest closed bar before it."""
    model, features, *_ = _scoring_setup(spark, tables_dir, "score-requests")
    return scoring.score_forecast_requests(model, inputs.requests(spark, tables_dir), features)


def forecast_request_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answered requests with the close that followed ten bars later."""
    model, features, *_ = _scoring_setup(spark, tables_dir, "request-outcomes")
    answered = scoring.score_forecast_requests(model, inputs.requests(spark, tables_dir), features)
    return scoring.forecast_request_outcomes(answered, features)


def gold_predictions_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the newest-bar forecasts in the gold store; returns the store's content."""
    model, features, _, run_dir = _scoring_setup(spark, tables_dir, "gold")
    predictions = scoring.predict_latest(model, features)
    path = f"{run_dir}/gold_predictions"
    scoring.gold_predictions_store(predictions, LINEAR_MODEL_NAME, path)
    return scoring.read_gold(spark, path)


# ---------------------------------------------------------------- the training job


def train_forecast_models(spark: SparkSession, bronze_path: str, root: str) -> DataFrame:
    """Bronze to a stored winning model; raises FileNotFoundError if bronze is missing.

    See :func:`train_forecast_models_from`.
    """
    return train_forecast_models_from(spark, parquet_scan(spark, bronze_path), root)


def train_forecast_models_from(spark: SparkSession, bronze: DataFrame, root: str) -> DataFrame:
    """Bronze rows to a stored winning model.

    Replaces ``root/silver``, splits it 80/20 per pair in time order, fits and compares the
    three candidates on the same split, stores the winner (assembly, scaling and regressor as one
    model, with the candidate's name as its uid) in place of the last one, and the leaderboard as
    ``root/leaderboard``; returns the stored leaderboard.
    """
    silver = stored_silver(spark, bronze, root)
    train, test = fc.split_frames(silver, materialize=True)
    best, board, name = fc.select_best_model(train, test)
    if best is not None:
        best.uid = name
        save_model(best, winner_path(root))
    board.coalesce(1).write.mode("overwrite").parquet(f"{root}/leaderboard")
    return spark.read.schema(LEADERBOARD_SCHEMA).parquet(f"{root}/leaderboard")


def train_forecast_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole training job on the stored bronze table."""
    return train_forecast_models(
        spark, table_path(tables_dir, "kline_bronze"), new_run_dir(spark, "training")
    )


def walk_forward_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each week's errors of the three candidates, trained on the weeks before it."""
    bronze = inputs.bronze(spark, tables_dir)
    rows = fc.spread_rows(backtest.weekly_rows(bronze), bronze.count())
    return backtest.walk_forward_backtest(rows.checkpoint(eager=True))
