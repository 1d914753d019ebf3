"""Price regression: encoded features to a fitted Spark ML pipeline.

A fitted model is a ``PipelineModel`` of built-in stages, so it saves, loads and
scores on executors without Python:

1. a ``StringIndexer`` and a ``OneHotEncoder`` that turn currency and country into
   sparse vectors (unseen or null gives zeros);
2. a ``SQLTransformer`` that casts flags to 0/1, divides the numeric features by
   their training IQR (1 where the IQR is 0) and adds the ``ln(1 + price)`` label;
3. a ``VectorAssembler`` (categories, then flags, then numeric features);
4. the regressor, fitted on the log label;
5. a ``SQLTransformer`` that maps the prediction back with ``exp(x) - 1``.

The RBF-kernel regressor is a linear model on seeded random Fourier features (Rahimi and
Recht, 2007), which are worked out in SQL from one column per category.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomescope.operators import features as FT

LABEL = "_log_price"
LOG_PREDICTION = "_log_pred"
PREDICTION = "predicted"
LABEL_SQL = f"LN(1.0 + CAST(`{FT.TARGET}` AS DOUBLE)) AS {LABEL}"
KINDS = ("gbt", "linear", "forest", "kernel")


@dataclass(frozen=True)
class ModelSettings:
    """Regressor settings; ``gbt`` uses absolute-error loss and seed 42 by default.

    Spark's boosting does not refit leaf values for absolute loss (each tree
    fits the sign of the residual), so a smaller step than the usual 0.3 and
    shallower trees give the better held-out error on listing prices."""

    kind: str = "gbt"
    max_iter: int = 30
    max_depth: int = 4
    step_size: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    loss: str = "absolute"
    num_trees: int = 100
    rff_features: int = 64
    seed: int = 42


def _quote(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def encoded_columns(levels: dict[str, list[str]]) -> list[str]:
    return [f"_f{i}" for i in range(len(FT.feature_names(levels)))]


def scaled_features(divisors: dict[str, float]) -> list[str]:
    """SQL of the flags and numeric features in assembly order; a feature without divisor stays as it is."""
    return [f"CAST(`{c}` AS DOUBLE) / {float(divisors.get(c, 1.0))!r}" for c in FT.FLAG_FEATURES + FT.NUMERIC_FEATURES]


def encoding_statement(levels: dict[str, list[str]], divisors: dict[str, float]) -> str:
    """SQL of numbered feature columns in assembly order, categories included, plus the label."""
    exprs = [f"CASE WHEN `{c}` = {_quote(v)} THEN 1.0 ELSE 0.0 END" for c in FT.CATEGORICAL_FEATURES for v in levels[c]]
    cols = [f"{e} AS _f{i}" for i, e in enumerate(exprs + scaled_features(divisors))]
    return f"SELECT *, {', '.join(cols)}, {LABEL_SQL} FROM __THIS__"


def feature_stages(divisors: dict[str, float]) -> list:
    """Stages that gather the features in the vector ``features`` and add the label."""
    indexes, vectors = ([f"_{c}_{what}" for c in FT.CATEGORICAL_FEATURES] for what in ("index", "vector"))
    scaled = [f"{e} AS _f{i}" for i, e in enumerate(scaled_features(divisors))]
    return [
        StringIndexer(inputCols=FT.CATEGORICAL_FEATURES, outputCols=indexes, stringOrderType="alphabetAsc", handleInvalid="keep"),
        # The last index is that of unknown values, which is dropped and leaves zeros.
        OneHotEncoder(inputCols=indexes, outputCols=vectors, dropLast=True),
        SQLTransformer(statement=f"SELECT *, {', '.join(scaled)}, {LABEL_SQL} FROM __THIS__"),
        VectorAssembler(inputCols=[*vectors, *(f"_f{i}" for i in range(len(scaled)))], outputCol="features", handleInvalid="keep"),
    ]


def fourier_statements(inputs: list[str], n_features: int, gamma: float, seed: int) -> tuple[list[str], list[str]]:
    """SQL of seeded random Fourier features ``sqrt(2/D) cos(w.x + b)`` with
    ``w ~ N(0, 2 gamma)``, approximating the RBF kernel ``exp(-gamma |x - y|^2)``.

    The inputs are gathered into one array and each dot product is an array
    ``aggregate``, which keeps the generated code small however many features
    there are."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_features, len(inputs)))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)
    scale = math.sqrt(2.0 / n_features)
    names = [f"_rff{k}" for k in range(n_features)]
    gather = "SELECT *, array(" + ", ".join(inputs) + ") AS _x FROM __THIS__"
    exprs = []
    for k in range(n_features):
        weights = ", ".join(f"{float(x)!r}D" for x in w[k])
        dot = f"aggregate(zip_with(_x, array({weights}), (a, c) -> a * c), 0D, (s, v) -> s + v)"
        exprs.append(f"{float(scale)!r}D * cos({dot} + {float(b[k])!r}D) AS {names[k]}")
    return [gather, "SELECT *, " + ", ".join(exprs) + " FROM __THIS__"], names


def regressor(settings: ModelSettings, label: str = LABEL):
    common = dict(featuresCol="features", labelCol=label, predictionCol=LOG_PREDICTION)
    if settings.kind == "gbt":
        subset = "all" if settings.colsample >= 1.0 else str(settings.colsample)
        return GBTRegressor(
            lossType=settings.loss, maxIter=settings.max_iter, maxDepth=settings.max_depth,
            stepSize=settings.step_size, subsamplingRate=settings.subsample,
            featureSubsetStrategy=subset, seed=settings.seed, **common,
        )
    if settings.kind == "forest":
        return RandomForestRegressor(
            numTrees=settings.num_trees, featureSubsetStrategy="all", maxDepth=settings.max_depth,
            seed=settings.seed, **common,
        )
    if settings.kind == "linear":
        return LinearRegression(**common)
    if settings.kind == "kernel":
        return LinearRegression(loss="huber", regParam=1e-3, **common)
    raise ValueError(f"unknown model kind {settings.kind!r}")


def fit_divisors(train: DataFrame) -> dict[str, float]:
    """IQR divisors of the scaled features."""
    row = FT.iqr_divisors(train, FT.SCALED_FEATURES).collect()[0].asDict()
    return {c: float(v) if v is not None else 1.0 for c, v in row.items()}


def fit_price_model(train: DataFrame, settings: ModelSettings = ModelSettings(), target: str = FT.TARGET,
                    divisors: dict[str, float] | None = None) -> PipelineModel:
    """Fits the price pipeline on training rows only; ``target`` is the column the
    log label is built from (``price`` or ``price_per_volume``)."""
    # The label is ln(1 + target); a target at or below -1 (a reversed box-set
    # range gives a negative per-volume price) has no label and cannot be fitted.
    rows = train.filter(F.col(target).isNotNull() & (F.col(target) > -1))
    if target != FT.TARGET:
        rows = rows.withColumn(FT.TARGET, F.col(target))
    divisors = divisors or fit_divisors(rows)
    if settings.kind == "kernel":
        levels = {c: FT.category_levels(rows, c) for c in FT.CATEGORICAL_FEATURES}
        encoded = encoded_columns(levels)
        gamma = 1.0 / max(len(encoded), 1)
        statements, inputs = fourier_statements(encoded, settings.rff_features, gamma, settings.seed)
        stages = [SQLTransformer(statement=s) for s in (encoding_statement(levels, divisors), *statements)]
        stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    else:
        stages = feature_stages(divisors)
    back = SQLTransformer(statement=f"SELECT *, EXP({LOG_PREDICTION}) - 1.0 AS {PREDICTION} FROM __THIS__")
    return Pipeline(stages=[*stages, regressor(settings), back]).fit(rows)


def assembled_features(rows: DataFrame) -> DataFrame:
    """Each row's unscaled feature vector as an array; the rows' own categories get a place each."""
    model = Pipeline(stages=feature_stages({})).fit(rows)
    return model.transform(rows).select("item_id", vector_to_array("features").alias("features"))


def predict_price(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = keep or ["item_id"]
    scored = model.transform(df if FT.TARGET in df.columns else df.withColumn(FT.TARGET, F.lit(None).cast("double")))
    return scored.select(*keep, F.col(PREDICTION).alias("predicted"))


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted", model_type: str = "model") -> DataFrame:
    """n, R2, MAE, RMSE, MAPE (a fraction) and SMAPE (a percentage; a zero
    denominator is replaced by 1e-10), in one aggregate."""
    y, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    err = p - y
    denom = (F.abs(y) + F.abs(p)) / 2.0
    smape_term = F.try_divide(F.abs(err), F.when(denom == 0, F.lit(1e-10)).otherwise(denom))
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(y).alias("_variance"),
        F.sum(err * err).alias("_sse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.try_divide(F.abs(err), F.abs(y))).alias("mape"),
        (F.lit(100.0) * F.avg(smape_term)).alias("smape"),
    )
    sst = F.col("_variance") * F.col("n")
    return stats.select(
        F.lit(model_type).alias("model_type"),
        "n",
        (F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
        "mae",
        "rmse",
        "mape",
        "smape",
    )


def by_item(left: DataFrame, right: DataFrame) -> DataFrame:
    """Joins two tables that both grow with the listings.

    They are merged, since a broadcast would send one of them through the driver."""
    return left.join(right.hint("merge"), "item_id")


def residuals(scored: DataFrame, metadata: DataFrame) -> DataFrame:
    """Per row: actual minus predicted, its absolute value and that as a
    percentage of actual, with the listing's metadata joined by item_id."""
    res = scored.select(
        "item_id",
        "actual",
        "predicted",
        (F.col("actual") - F.col("predicted")).alias("residual"),
    ).withColumn("abs_error", F.abs("residual"))
    res = res.withColumn("ape_pct", F.try_divide(F.lit(100.0) * F.col("abs_error"), F.col("actual")))
    return by_item(metadata, res)


def worst_errors(residual_rows: DataFrame, k: int = 10) -> DataFrame:
    return residual_rows.orderBy(F.desc("abs_error"), F.asc("item_id")).limit(k)
