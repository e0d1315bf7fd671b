"""Forecasting: splits, scaling and least squares against NumPy on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlewick.operators import forecast as fc
from candlewick.operators.features import silver_features
from candlewick.plans import forecast as jobs
from candlewick.schemas import FEATURE_COLUMNS
from tests.ramps import bronze_df, ramp_a, ramp_b


@pytest.fixture(scope="module")
def silver_small(spark, tables_small):
    return silver_features(spark.read.parquet(f"{tables_small}/kline_bronze.parquet")).cache()


def numpy_fit(train: pd.DataFrame):
    x = train[FEATURE_COLUMNS].to_numpy(float)
    m, s = x.mean(axis=0), x.std(axis=0, ddof=1)
    z = np.where(s > 0, (x - m) / np.where(s > 0, s, 1), 0.0)
    design = np.column_stack([np.ones(len(z)), z])
    coef = np.linalg.lstsq(design, train["target_close"].to_numpy(float), rcond=None)[0]
    return coef, m, s


def numpy_predict(coef, m, s, rows: pd.DataFrame):
    x = rows[FEATURE_COLUMNS].to_numpy(float)
    z = np.where(s > 0, (x - m) / np.where(s > 0, s, 1), 0.0)
    return coef[0] + z @ coef[1:]


def test_split_on_ramps(spark):
    silver = silver_features(bronze_df(spark, ramp_a()))
    counts = {r["split"]: r["count"] for r in fc.chronological_split(silver).groupBy("split").count().collect()}
    assert counts == {"train": 7, "test": 2}
    raw = bronze_df(spark, ramp_b()).select("symbol", "open_time_ts")
    rows = sorted((r["time_index"], r["split"]) for r in fc.chronological_split(raw).collect())
    assert [s for _, s in rows] == ["train"] * 16 + ["test"] * 4


def test_gapped_split_with_zero_gap_is_chronological(spark, silver_small):
    a = fc.chronological_split(silver_small).select("symbol", "open_time_ts", "split")
    b = fc.chronological_split(silver_small, gap=0).select("symbol", "open_time_ts", "split")
    assert a.exceptAll(b).count() == 0


def test_one_row_has_empty_training_part(spark):
    silver = silver_features(bronze_df(spark, ramp_a(12)))
    assert [r["split"] for r in fc.chronological_split(silver).collect()] == ["test"]


def test_constant_feature_scales_to_zero(spark):
    rows = fc.chronological_split(silver_features(bronze_df(spark, ramp_a(40))))
    scaled = fc.standardize_features(rows).collect()
    assert all(r["features_scaled"][3] == 0.0 for r in scaled)


def test_linear_fit_matches_numpy(spark, silver_small):
    train, test = fc.split_frames(silver_small)
    model = fc.fit_pipeline(train, fc.linear_regressor())
    coef, m, s = numpy_fit(train.toPandas())
    got = dict(fc.linear_terms(model))
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6)
    for name, c in zip(FEATURE_COLUMNS, coef[1:]):
        assert got[name] == pytest.approx(c, rel=1e-4, abs=1e-6 * abs(coef[1:]).max())
    scored = fc.score(model, test).toPandas().sort_values(["symbol", "open_time_ts"])
    tpd = test.toPandas().sort_values(["symbol", "open_time_ts"])
    expected = numpy_predict(coef, m, s, tpd)
    np.testing.assert_allclose(scored["prediction"].to_numpy(), expected, rtol=1e-6, atol=1e-6)
    e = tpd["target_close"].to_numpy() - expected
    metrics = fc.regression_metrics(fc.score(model, test)).first()
    assert metrics["rows"] == len(tpd)
    assert metrics["mae"] == pytest.approx(np.abs(e).mean(), rel=1e-6)
    assert metrics["rmse"] == pytest.approx(np.sqrt((e * e).mean()), rel=1e-6)
    sst = ((tpd["target_close"] - tpd["target_close"].mean()) ** 2).sum()
    assert metrics["r2"] == pytest.approx(1 - (e * e).sum() / sst, rel=1e-6)


def test_planted_signal(spark):
    rng = np.random.default_rng(42)
    n = 2000
    x = rng.normal(size=(n, 4))
    y = 3.0 + x @ np.array([2.0, -1.0, 0.5, 4.0])
    pdf = pd.DataFrame(x, columns=FEATURE_COLUMNS).assign(target_close=y, symbol="P", open_time_ts=pd.Timestamp("2024-01-01", tz="UTC"))
    df = spark.createDataFrame(pdf)
    ols = dict(fc.linear_terms(fc.fit_pipeline(df, fc.linear_regressor())))
    s = x.std(axis=0, ddof=1)
    for i, name in enumerate(FEATURE_COLUMNS):
        assert ols[name] == pytest.approx([2.0, -1.0, 0.5, 4.0][i] * s[i], rel=1e-9)
    net = dict(fc.linear_terms(fc.fit_pipeline(df, fc.elastic_net_regressor())))
    assert sum(abs(net[n_]) for n_ in FEATURE_COLUMNS) < sum(abs(ols[n_]) for n_ in FEATURE_COLUMNS)
    forest = fc.fit_pipeline(df, fc.random_forest_regressor(trees=10, depth=5))
    scored = fc.score(forest, df, keep=["target_close"])
    err = scored.select(F.avg((F.col("target_close") - F.col("prediction")) ** 2)).first()[0]
    assert err < float(np.var(y))


def test_no_rows_gives_null_metrics(spark):
    empty = spark.createDataFrame([], "target_close double, prediction double")
    r = fc.regression_metrics(empty).first()
    assert r["rows"] == 0 and r["r2"] is None and r["mae"] is None and r["rmse"] is None


def test_pick_best_laws():
    assert fc.pick_best([{"rmse": 2.0}, {"rmse": 1.0}, {"rmse": 1.0}]) == 1
    assert fc.pick_best([{"rmse": float("nan")}, {"rmse": 5.0}]) == 1
    assert fc.pick_best([{"rmse": float("nan")}, {"rmse": None}]) is None
    assert fc.pick_best([{"rmse": 1.0}, {"rmse": 1.0}]) == 0


def test_select_best_model_leaderboard(spark, tables_tiny):
    board = jobs.select_best_model_job(spark, tables_tiny).orderBy("position").collect()
    assert [r["model_name"] for r in board] == ["Linear_Regression", "Random_Forest", "Linear_Regression_ElasticNet"]
    best = [r for r in board if r["is_best"]]
    assert len(best) == 1 and best[0]["rmse"] == min(r["rmse"] for r in board)
    metrics = jobs.regression_metrics_job(spark, tables_tiny).first()
    assert board[0]["rmse"] == pytest.approx(metrics["rmse"], rel=1e-9)


def test_per_symbol_models_match_numpy(spark, silver_small):
    got = {r["symbol"]: r for r in fc.train_per_symbol_models(silver_small).collect()}
    rows = fc.chronological_split(silver_small).toPandas()
    assert set(got) == set(rows.symbol)
    for sym, part in rows.groupby("symbol"):
        train, test = part[part.split == "train"], part[part.split == "test"]
        g = got[sym]
        assert (g["train_rows"], g["test_rows"]) == (len(train), len(test))
        if len(train) < 20 or len(test) == 0:
            assert g["rmse"] is None
            continue
        coef, m, s = numpy_fit(train)
        e = test["target_close"].to_numpy() - numpy_predict(coef, m, s, test)
        assert g["rmse"] == pytest.approx(np.sqrt((e * e).mean()), rel=1e-5)
        assert g["mae"] == pytest.approx(np.abs(e).mean(), rel=1e-5)


def test_training_rows_are_spread_evenly(spark, monkeypatch):
    monkeypatch.setattr(fc, "TASK_ROWS", 100)
    silver = spark.range(3_000).selectExpr("'A' as symbol", "timestamp_seconds(60 * id) as open_time_ts", "id")
    train, test = fc.split_frames(silver, materialize=True)
    sizes = train.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 30 and max(r["count"] for r in sizes) < 150
    assert (train.agg(F.max("id")).first()[0], test.count()) == (2_399, 600)
