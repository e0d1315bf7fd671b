"""Forecasting the close ten bars ahead: split, assemble, scale, fit, score, compare.

Pooled models use MLlib: a ``VectorAssembler`` (rows with a NULL or NaN feature are skipped),
a ``StandardScaler`` fitted on training rows only (mean and sample deviation; a constant
feature scales to 0) and a regressor. The scaler is fitted once and shared by every
candidate, and the winning candidate is stored as one ``PipelineModel``.

Per-pair models need no per-pair task: the least-squares normal equations of each pair are
built from Spark's covariance aggregates (combined map-side, numerically stable), and only the
small per-pair systems are solved, in vectorised batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.operators.features import SILVER_CTE
from candlewick.operators.series import index_series
from candlewick.schemas import FEATURE_COLUMNS, LABEL_COLUMN, LEADERBOARD_SCHEMA

TRAIN_FRACTION = 0.8
MIN_TRAIN_ROWS = 20
SEED = 42
#: Growing 100 trees holds about 1 KB for each training row, so a task gets about so many.
TASK_ROWS = 100_000


# ---------------------------------------------------------------- split


def time_index(silver: DataFrame, *, with_total: bool = False) -> DataFrame:
    """Add ``time_index``: 1, 2, 3 ... per pair in open-time order, no gaps or ties."""
    indexed = index_series(silver, key="symbol", order="open_time_ts", with_total=with_total)
    return indexed.withColumn("time_index", F.col("row_idx").cast("int")).drop("row_idx")


def chronological_split(
    silver: DataFrame, fraction: float = TRAIN_FRACTION, gap: int = 0
) -> DataFrame:
    """Label each pair's rows ``train``, ``gap`` or ``test`` in time order.

    With n rows and p = floor(fraction * n): rows 1..p-gap train, the next ``gap`` rows are
    left out (their labels reach into the test period), rows after p test. The split point
    belongs to training; with one row the training part is empty.
    """
    indexed = time_index(silver, with_total=True)
    p = F.floor(F.lit(float(fraction)) * F.col("series_rows"))
    split = (
        F.when(F.col("time_index") <= p - F.lit(gap), F.lit("train"))
        .when(F.col("time_index") <= p, F.lit("gap"))
        .otherwise(F.lit("test"))
    )
    return indexed.withColumn("split", split).drop("series_rows")


def spread_rows(rows: DataFrame, most: int) -> DataFrame:
    """The same rows, of which there are at most ``most``, in parts of about TASK_ROWS.

    Partitions are cut by their size on disk, which says little about what tree growing holds for
    each row. Few rows, which all cores share anyway, stay as they are.
    """
    tasks = -(-most // TASK_ROWS)
    return rows.repartition(tasks) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def split_frames(
    silver: DataFrame, fraction: float = TRAIN_FRACTION, gap: int = 0, *, materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Pooled training and test rows of all pairs.

    Model fitting reads these rows several times; with ``materialize`` the split is
    checkpointed once to the shared checkpoint folder so that no pass recomputes it.
    """
    rows = chronological_split(silver, fraction, gap)
    if materialize:
        rows = spread_rows(rows, silver.count()).checkpoint(eager=True)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


# ---------------------------------------------------------------- features


def feature_assembler(cols: list[str] | None = None, output: str = "features") -> VectorAssembler:
    """Assembler that skips rows with a NULL or NaN feature instead of failing."""
    return VectorAssembler(
        inputCols=list(cols or FEATURE_COLUMNS), outputCol=output, handleInvalid="skip"
    )


def feature_scaler() -> StandardScaler:
    """Centre and scale by training mean and sample standard deviation."""
    return StandardScaler(
        inputCol="features", outputCol="features_scaled", withMean=True, withStd=True
    )


def assemble_features(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """``features`` as an array of the given columns, for rows where all are numbers."""
    assembled = feature_assembler(cols).transform(df)
    return assembled.withColumn("features", vector_to_array("features"))


def fit_feature_stages(train: DataFrame, cols: list[str] | None = None) -> PipelineModel:
    """Fit assembly and scaling on training rows only."""
    return Pipeline(stages=[feature_assembler(cols), feature_scaler()]).fit(train)


def standardize_features(rows: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Scale every row (train and test) with statistics of the ``train`` rows only."""
    stages = fit_feature_stages(rows.where(F.col("split") == "train"), cols)
    scaled = stages.transform(rows)
    return scaled.withColumn("features_scaled", vector_to_array("features_scaled"))


# ---------------------------------------------------------------- regressors


@dataclass(frozen=True)
class Candidate:
    """A named regressor in the order the comparison runs."""

    position: int
    name: str
    regressor: Estimator


def linear_regressor() -> LinearRegression:
    """Ordinary least squares with an intercept (normal equations)."""
    return LinearRegression(featuresCol="features_scaled", labelCol=LABEL_COLUMN)


def random_forest_regressor(
    trees: int = 100, depth: int = 10, seed: int = SEED
) -> RandomForestRegressor:
    """Seeded random forest.

    Node ids are cached and more nodes are split per pass over the data; neither changes
    the trees, only how many passes building them takes.
    """
    return RandomForestRegressor(
        featuresCol="features_scaled",
        labelCol=LABEL_COLUMN,
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=1024,
    )


def elastic_net_regressor(reg: float = 0.1, l1_ratio: float = 0.5) -> LinearRegression:
    """Linear regression with a mixed L1/L2 penalty."""
    return LinearRegression(
        featuresCol="features_scaled",
        labelCol=LABEL_COLUMN,
        regParam=reg,
        elasticNetParam=l1_ratio,
    )


def default_candidates() -> list[Candidate]:
    """Least squares, random forest and elastic net, in that order."""
    return [
        Candidate(1, "Linear_Regression", linear_regressor()),
        Candidate(2, "Random_Forest", random_forest_regressor()),
        Candidate(3, "Linear_Regression_ElasticNet", elastic_net_regressor()),
    ]


def fit_pipeline(train: DataFrame, regressor: Estimator, cols: list[str] | None = None) -> PipelineModel:
    """Fit assembly, scaling and a regressor as one model on training rows."""
    return Pipeline(stages=[feature_assembler(cols), feature_scaler(), regressor]).fit(train)


def linear_terms(model: PipelineModel, cols: list[str] | None = None) -> list[tuple[str, float]]:
    """(term, coefficient) of a fitted linear pipeline: the intercept, then each feature."""
    lr = model.stages[-1]
    names = list(cols or FEATURE_COLUMNS)
    return [("intercept", float(lr.intercept))] + [
        (n, float(c)) for n, c in zip(names, lr.coefficients.toArray())
    ]


def coefficient_table(spark: SparkSession, model: PipelineModel, cols: list[str] | None = None) -> DataFrame:
    """A fitted linear model's terms as rows ``term``, ``coefficient``."""
    return spark.createDataFrame(linear_terms(model, cols), "term string, coefficient double")


def importance_table(spark: SparkSession, model: PipelineModel, cols: list[str] | None = None) -> DataFrame:
    """A fitted forest's feature importances as rows ``feature``, ``importance``."""
    forest = model.stages[-1]
    names = list(cols or FEATURE_COLUMNS)
    rows = [(n, float(v)) for n, v in zip(names, forest.featureImportances.toArray())]
    return spark.createDataFrame(rows, "feature string, importance double")


def score(model: PipelineModel, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Apply a fitted pipeline: ``prediction`` for each row with complete features."""
    keep = keep or ["symbol", "open_time_ts", LABEL_COLUMN]
    return model.transform(rows).select(*keep, "prediction")


# ---------------------------------------------------------------- metrics


def regression_metrics(scored: DataFrame, label: str = LABEL_COLUMN) -> DataFrame:
    """One row: ``rows``, ``r2``, ``mae``, ``rmse`` of ``prediction`` against ``label``.

    r2 = 1 - sum(e^2) / sum((y - mean y)^2); NULL metrics when there are no rows.
    """
    e = F.col(label) - F.col("prediction")
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("_var"),
    )
    return agg.select(
        "rows",
        (F.lit(1.0) - F.try_divide(F.col("_mse"), F.col("_var"))).alias("r2"),
        "mae",
        F.sqrt("_mse").alias("rmse"),
    )


def pick_best(results: list[dict]) -> int | None:
    """Index of the lowest RMSE; the earlier wins a tie and NaN or NULL never wins."""
    best = None
    for i, r in enumerate(results):
        rmse = r["rmse"]
        if rmse is None or rmse != rmse:
            continue
        if best is None or rmse < results[best]["rmse"]:
            best = i
    return best


def select_best_model(
    train: DataFrame,
    test: DataFrame,
    candidates: list[Candidate] | None = None,
    cols: list[str] | None = None,
) -> tuple[PipelineModel | None, DataFrame, str | None]:
    """Fit every candidate on ``train``, score on ``test``, keep the lowest RMSE.

    Returns the winning pipeline (assembly, scaling, regressor), the leaderboard and the
    winner's name. The scaler is fitted once; training and test rows are scaled once and
    cached for all candidates. Only the three metric rows reach the Spark driver.
    """
    spark = train.sparkSession
    candidates = candidates or default_candidates()
    stages = fit_feature_stages(train, cols)
    keep = ["symbol", "open_time_ts", LABEL_COLUMN, "features", "features_scaled"]
    train_scaled = stages.transform(train).select(*keep).persist()
    test_scaled = stages.transform(test).select(*keep).persist()
    try:
        models, results = [], []
        for cand in candidates:
            fitted = cand.regressor.fit(train_scaled)
            model = PipelineModel(stages=[*stages.stages, fitted])
            metrics = regression_metrics(fitted.transform(test_scaled)).first()
            models.append(model)
            results.append(
                {
                    "position": cand.position,
                    "model_name": cand.name,
                    "r2": metrics["r2"],
                    "mae": metrics["mae"],
                    "rmse": metrics["rmse"],
                }
            )
    finally:
        train_scaled.unpersist()
        test_scaled.unpersist()
    best = pick_best(results)
    rows = [
        (r["position"], r["model_name"], r["r2"], r["mae"], r["rmse"], i == best)
        for i, r in enumerate(results)
    ]
    board = spark.createDataFrame(rows, LEADERBOARD_SCHEMA)
    if best is None:
        return None, board, None
    return models[best], board, results[best]["model_name"]


# ---------------------------------------------------------------- per-pair least squares


def _pair_stats(train: DataFrame, cols: list[str], label: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias("y_mean")]
    for i, a in enumerate(cols):
        aggs.append(F.avg(a).alias(f"m{i}"))
        aggs.append(F.stddev_samp(a).alias(f"s{i}"))
        aggs.append(F.covar_samp(a, label).alias(f"cy{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"c{i}_{j}"))
    return train.groupBy("symbol").agg(*aggs)


def _solve_pairs(k: int):
    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                r = row._asdict()
                s = np.array([r[f"s{i}"] for i in range(k)], dtype=float)
                s = np.where(np.isfinite(s), s, 0.0)
                live = s > 0
                gram = np.zeros((k, k))
                rhs = np.zeros(k)
                for i in range(k):
                    if not live[i]:
                        continue
                    cy = r[f"cy{i}"]
                    rhs[i] = (cy if cy == cy and cy is not None else 0.0) / s[i]
                    for j in range(i, k):
                        if live[j]:
                            c = r[f"c{i}_{j}"]
                            c = c if c is not None and c == c else 0.0
                            gram[i, j] = gram[j, i] = c / (s[i] * s[j])
                w = np.linalg.lstsq(gram, rhs, rcond=None)[0]
                out.append(
                    {
                        "symbol": r["symbol"],
                        "intercept": float(r["y_mean"]),
                        "weights": [float(x) for x in w],
                        "means": [float(r[f"m{i}"]) for i in range(k)],
                        "stds": [float(x) for x in s],
                    }
                )
            yield pd.DataFrame(
                out, columns=["symbol", "intercept", "weights", "means", "stds"]
            )

    return solve


PAIR_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("means", T.ArrayType(T.DoubleType())),
        T.StructField("stds", T.ArrayType(T.DoubleType())),
    ]
)


def fit_pair_models(
    train: DataFrame, cols: list[str] | None = None, label: str = LABEL_COLUMN
) -> DataFrame:
    """Per pair: least squares with intercept on features scaled by the pair's own train rows.

    Weights are in scaled units and least-norm when the design is rank deficient; a feature
    with zero deviation gets weight 0. One row per pair with training rows.
    """
    cols = list(cols or FEATURE_COLUMNS)
    stats = _pair_stats(train, cols, label)
    return stats.mapInPandas(_solve_pairs(len(cols)), PAIR_MODEL_SCHEMA)


def score_pair_models(
    rows: DataFrame, models: DataFrame, cols: list[str] | None = None, key: str = "symbol"
) -> DataFrame:
    """``prediction`` for each row from its own pair's model, or from those that share another ``key``."""
    cols = list(cols or FEATURE_COLUMNS)
    joined = rows.join(models, key)
    pred = F.col("intercept")
    for i, c in enumerate(cols):
        std = F.col("stds")[i]
        scaled = F.when(std > 0, (F.col(c) - F.col("means")[i]) / std).otherwise(F.lit(0.0))
        pred = pred + F.col("weights")[i] * scaled
    return joined.withColumn("prediction", pred).drop("intercept", "weights", "means", "stds")


def train_per_symbol_models(
    silver: DataFrame,
    fraction: float = TRAIN_FRACTION,
    min_train_rows: int = MIN_TRAIN_ROWS,
    cols: list[str] | None = None,
) -> DataFrame:
    """Per pair: its own split, scaling and least-squares fit, and its test accuracy.

    Metrics are NULL when a pair has fewer than ``min_train_rows`` training rows or no test
    rows; r2 is NULL when the test labels are all equal.
    """
    rows = chronological_split(silver, fraction)
    sizes = rows.groupBy("symbol").agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("test_rows"),
    )
    models = fit_pair_models(rows.where(F.col("split") == "train"), cols)
    scored = score_pair_models(rows.where(F.col("split") == "test"), models, cols)
    e = F.col(LABEL_COLUMN) - F.col("prediction")
    metrics = scored.groupBy("symbol").agg(
        F.avg(e * e).alias("_mse"),
        F.avg(F.abs(e)).alias("_mae"),
        F.var_pop(LABEL_COLUMN).alias("_var"),
    )
    out = sizes.join(metrics, "symbol", "left")
    usable = (F.col("train_rows") >= F.lit(min_train_rows)) & (F.col("test_rows") > F.lit(0))
    return out.select(
        "symbol",
        "train_rows",
        "test_rows",
        F.when(usable, F.lit(1.0) - F.try_divide(F.col("_mse"), F.col("_var"))).alias("r2"),
        F.when(usable, F.col("_mae")).alias("mae"),
        F.when(usable, F.sqrt("_mse")).alias("rmse"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Independent statements of the same results over the stored tables, used by the tests.

INDEXED_CTE = SILVER_CTE + """,
indexed AS (
  SELECT *,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY open_time_ts) AS INTEGER) AS time_index,
    count(*) OVER (PARTITION BY symbol) AS n
  FROM silver
)"""

TIME_INDEX_SQL = f"WITH {INDEXED_CTE} SELECT symbol, open_time_ts, time_index FROM indexed"

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {INDEXED_CTE}
SELECT symbol, open_time_ts, time_index,
       CASE WHEN time_index <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM indexed"""

GAPPED_SPLIT_SQL = f"""WITH {INDEXED_CTE}
SELECT symbol, open_time_ts, time_index,
       CASE WHEN time_index <= floor(0.8 * n) - 10 THEN 'train'
            WHEN time_index <= floor(0.8 * n) THEN 'gap'
            ELSE 'test' END AS split
FROM indexed"""

ASSEMBLE_FEATURES_SQL = f"""WITH {SILVER_CTE}
SELECT symbol, open_time_ts, [returns, MA_5, MA_10, taker_ratio] AS features, target_close
FROM silver"""


def _scaled_sql(col: str, i: int) -> str:
    return f"CASE WHEN coalesce(s{i}, 0) = 0 THEN 0.0 ELSE ({col} - m{i}) / s{i} END"


STANDARDIZE_FEATURES_SQL = f"""WITH {INDEXED_CTE},
split AS (
  SELECT *, CASE WHEN time_index <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
  FROM indexed
),
st AS (
  SELECT {", ".join(f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(FEATURE_COLUMNS))}
  FROM split WHERE split = 'train'
)
SELECT symbol, open_time_ts, split,
       [{", ".join(_scaled_sql(c, i) for i, c in enumerate(FEATURE_COLUMNS))}] AS features_scaled
FROM split, st"""
