"""Price-model jobs over the listing facts, each a job of ``(spark, data_dir)``.

``train_price_model`` is the production job: eligible facts to features, the
training gate, a seeded split written by split, a boosted-tree pipeline fitted
on the training rows only, metrics and residuals written as JSON and the model
saved.  Jobs that need "the fitted price model" load the newest saved one, whichever
session trained it; they train it first where none was fitted on the present listings.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tomescope.models import intervals as IV
from tomescope.models import regression as RG
from tomescope.operators import features as FT
from tomescope.plans.facts import eligible, listing_facts
from tomescope.sources.saved import current_model, is_trained, save_record
from tomescope.sources.tables import input_version, new_run_dir, table_path, write_table

PRICE_MODEL, PRICE_RANGES = "price_model", "price_ranges"


def stand_in_prediction():
    """A fixed arithmetic prediction, 8 + 6 * volume_count, for checking reports
    without a trained model."""
    return F.lit(8.0) + F.lit(6.0) * F.col("volume_count")

METADATA = ["item_id", "title", "is_special_edition", "is_boxset"]

#: Models as this session fitted them, by the path they were saved to.
_fitted: dict[str, PipelineModel] = {}
_grids: dict[tuple, tuple] = {}


def sized_for_fitting(df: DataFrame, rows_per_partition: int = 50_000) -> DataFrame:
    """Persists ``df`` in as many partitions as its size needs.

    Tree fitting runs several small jobs per tree; a few hundred rows spread
    over many partitions spend their time scheduling tasks, while millions of
    rows need the parallelism.  The count is one cheap job.  Rows are placed by
    ``item_id``, so the fitted model does not depend on the cluster's size.
    """
    parts = max(1, -(-df.count() // rows_per_partition))
    return df.repartition(parts, "item_id").sortWithinPartitions("item_id").persist()


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.price_features(eligible(listing_facts(spark, data_dir)))


def priced_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir).filter(F.col("price").isNotNull())


def split_features(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return FT.train_test_split(priced_features(spark, data_dir), "item_id", 0.2, seed)


# Features, gate and splits ------------------------------------------------------


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_of(spark, data_dir)


def training_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.training_gate(features_of(spark, data_dir))


def write_splits(split: DataFrame, metadata: DataFrame, out_dir: str) -> None:
    """Features, targets and metadata of each split, partitioned by split and
    keyed by item_id so they can be rejoined exactly."""
    split.drop("price").write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/features")
    split.select("item_id", "split", "price").write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/targets")
    RG.by_item(split.select("item_id", "split"), metadata).write.mode("overwrite").partitionBy("split").parquet(
        f"{out_dir}/metadata"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_features(spark, data_dir)
    run = new_run_dir(spark, "train_test_split")
    write_splits(split, listing_facts(spark, data_dir).select(*METADATA), run)
    return spark.read.parquet(f"{run}/targets").select("item_id", "split")


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.robust_scale_long(priced_features(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return RG.assembled_features(priced_features(spark, data_dir))


def baseline_row_of(rows: DataFrame) -> DataFrame:
    """Median of each numeric feature and the most frequent value of the others
    (smallest value on ties)."""
    numeric = [F.median(F.col(c).cast("double")).alias(c) for c in FT.NUMERIC_FEATURES]
    other = [F.mode(F.col(c), True).alias(c) for c in FT.CATEGORICAL_FEATURES + FT.FLAG_FEATURES]
    return rows.agg(*numeric, *other)


def baseline_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_row_of(priced_features(spark, data_dir))


def fold_target_profile(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    train = split_features(spark, data_dir).filter(F.col("split") == "train")
    folded = FT.assign_folds(train, "item_id", folds)
    return folded.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
        F.count_if(F.col("price") > 200).alias("above_200"),
    )


# Stand-in prediction reports ----------------------------------------------------


def stand_in_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = priced_features(spark, data_dir).filter(F.col("price") > 0)
    return rows.select("item_id", "volume_count", F.col("price").alias("actual"), stand_in_prediction().alias("predicted"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = RG.regression_metrics(stand_in_scored(spark, data_dir), model_type="stand_in")
    run = new_run_dir(spark, "regression_metrics")
    metrics.coalesce(1).write.mode("overwrite").json(f"{run}/metrics")
    return spark.read.schema(metrics.schema).json(f"{run}/metrics")


def residual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = stand_in_scored(spark, data_dir)
    meta = listing_facts(spark, data_dir).select(*METADATA)
    res = RG.residuals(scored.drop("volume_count"), meta).join(scored.select("item_id", "volume_count"), "item_id")
    return res.select("item_id", "title", "is_special_edition", "is_boxset", "volume_count", "actual", "predicted",
                      "residual", "abs_error", "ape_pct")


def price_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    res = residual_report(spark, data_dir)
    run = new_run_dir(spark, "price_residuals")
    res.write.mode("overwrite").json(f"{run}/residuals")
    return spark.read.schema(res.schema).json(f"{run}/residuals")


def worst_errors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return RG.worst_errors(residual_report(spark, data_dir), k).select(
        "item_id", "title", "actual", "predicted", "abs_error", "ape_pct"
    )


# The production model -------------------------------------------------------------


def gated_split(spark: SparkSession, features: DataFrame, out_dir: str) -> DataFrame:
    """Writes the training gate's counts, raises if it fails, and splits the rows that have a price."""
    FT.training_gate(features).write.mode("overwrite").json(f"{out_dir}/training_gate")
    # Null currency or country is encoded as an all-zero block, exactly like an
    # unseen category, so only numeric and flag features can block training.
    blocking = FT.training_gate(features, FT.NUMERIC_FEATURES + FT.FLAG_FEATURES)
    blocking.write.mode("overwrite").json(f"{out_dir}/blocking_gate")
    FT.enforce_gate(spark.read.schema(blocking.schema).json(f"{out_dir}/blocking_gate"))
    return FT.train_test_split(features.filter(F.col("price").isNotNull()), "item_id", 0.2, 42)


def train_and_evaluate(spark: SparkSession, features: DataFrame, metadata: DataFrame, out_dir: str,
                       settings: RG.ModelSettings = RG.ModelSettings()) -> dict:
    """Gate, split, fit on train, score test, write splits, metrics, residuals
    and the model.  Raises when the training gate fails."""
    split = write_table(gated_split(spark, features, out_dir), f"{out_dir}/split")
    write_splits(split, metadata, f"{out_dir}/splits")
    train = sized_for_fitting(split.filter(F.col("split") == "train"))
    test = split.filter(F.col("split") == "test")
    model = RG.fit_price_model(train, settings)
    train.unpersist()
    model.write().overwrite().save(f"{out_dir}/model")
    scored = RG.predict_price(model, test, keep=["item_id", "price"]).select(
        "item_id", F.col("price").alias("actual"), "predicted"
    )
    scored.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    RG.regression_metrics(predictions, model_type="gbt").coalesce(1).write.mode("overwrite").json(f"{out_dir}/metrics")
    res = RG.by_item(RG.residuals(predictions, metadata), test.select("item_id", "volume_count"))
    res.write.mode("overwrite").json(f"{out_dir}/residuals")
    _fitted[f"{out_dir}/model"] = model
    return {"model": f"{out_dir}/model", "predictions": f"{out_dir}/predictions", "splits": f"{out_dir}/splits"}


def trained(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Output locations of the price model fitted on the present raw listings, which
    is trained first where no session has done so."""
    if not is_trained(spark, data_dir, PRICE_MODEL):
        train_price_model(spark, data_dir)
    return current_model(spark, data_dir, PRICE_MODEL)


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "train_price_model")
    out = train_and_evaluate(spark, features_of(spark, data_dir), listing_facts(spark, data_dir).select(*METADATA), run)
    save_record(spark, data_dir, PRICE_MODEL, out)
    return spark.read.parquet(out["predictions"])


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The newest saved price model; raises ``ModelNotFound`` if there is none."""
    return PipelineModel.load(current_model(spark, data_dir, PRICE_MODEL)["model"])


def saved_ranges(spark: SparkSession, data_dir: str) -> IV.PriceRanges:
    """The newest saved model of price ranges; raises ``ModelNotFound`` if there is none."""
    return IV.PriceRanges.load(spark, current_model(spark, data_dir, PRICE_RANGES)["model"])


def range_quality(scored: DataFrame) -> DataFrame:
    """Rows, the share of prices inside their range, and the mean width of the ranges."""
    inside = F.col("actual").between(F.col("lower"), F.col("upper"))
    return scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"),
    )


def train_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits price ranges on the training rows, saves them and returns the ranges of the test rows."""
    run = new_run_dir(spark, "train_price_intervals")
    split = write_table(gated_split(spark, features_of(spark, data_dir), run), f"{run}/split")
    train = sized_for_fitting(split.filter("split = 'train'"))
    ranges = IV.fit_price_ranges(train)
    train.unpersist()
    ranges.save(f"{run}/model")
    test = split.filter("split = 'test'")
    bounds = IV.PriceRanges.load(spark, f"{run}/model").predict(test, ["item_id"])
    scored = test.select("item_id", F.col("price").alias("actual")).join(bounds, "item_id")
    scored = write_table(scored, f"{run}/ranges")
    range_quality(scored).coalesce(1).write.json(f"{run}/quality")
    save_record(spark, data_dir, PRICE_RANGES, {"model": f"{run}/model", "ranges": f"{run}/ranges"})
    return scored


def predict_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every eligible listing with the saved model (null price allowed)."""
    trained(spark, data_dir)
    return RG.predict_price(saved_model(spark, data_dir), features_of(spark, data_dir))


def save_and_compare(vocabularies: DataFrame, path: str) -> None:
    """Saves vocabularies, which are fitted once for that, and raises an error if they load differently."""
    vocabularies = vocabularies.persist()  # bounded in size
    loaded = write_table(vocabularies, path)
    if not vocabularies.exceptAll(loaded).isEmpty() or not loaded.exceptAll(vocabularies).isEmpty():
        raise RuntimeError(f"the vocabularies in {path} differ from those saved")
    vocabularies.unpersist()


def reload_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the pipeline as it was fitted, and of the one loaded from disk.

    The text vocabularies are saved and loaded alongside; a difference raises an error.
    """
    from tomescope.plans import text as TX

    if trained(spark, data_dir)["model"] not in _fitted:  # another session's
        train_price_model(spark, data_dir)
    out, rows = trained(spark, data_dir), features_of(spark, data_dir)
    before = RG.predict_price(_fitted[out["model"]], rows).withColumnRenamed("predicted", "predicted_before")
    run = new_run_dir(spark, "reload_price_model")
    save_and_compare(TX.vocabularies_of(spark, data_dir), f"{run}/vocabularies")
    after = RG.predict_price(PipelineModel.load(out["model"]), rows).withColumnRenamed("predicted", "predicted_after")
    return RG.by_item(before, after)


# Model comparisons -----------------------------------------------------------------


def split_frames(spark: SparkSession, data_dir: str):
    out = trained(spark, data_dir)
    features, targets = (spark.read.parquet(f"{out['splits']}/{what}") for what in ("features", "targets"))
    stored = RG.by_item(features, targets.drop("split"))
    return stored.filter(F.col("split") == "train"), stored.filter(F.col("split") == "test")


def compare_price_models(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = RG.KINDS) -> DataFrame:
    train, test = split_frames(spark, data_dir)
    train = sized_for_fitting(train)
    parts = []
    for kind in kinds:
        model = RG.fit_price_model(train, RG.ModelSettings(kind=kind))
        scored = RG.predict_price(model, test, keep=["item_id", "price"]).select(
            F.col("price").alias("actual"), "predicted"
        )
        parts.append(RG.regression_metrics(scored, model_type=kind))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = spark.createDataFrame(out.collect(), out.schema)
    train.unpersist()
    return result


def per_volume_experiment(spark: SparkSession, data_dir: str, kinds: tuple[str, ...] = RG.KINDS) -> DataFrame:
    train, test = split_frames(spark, data_dir)
    ppv = listing_facts(spark, data_dir).select("item_id", "price_per_volume")
    train = sized_for_fitting(train.join(ppv, "item_id").filter(F.col("price_per_volume").isNotNull()))
    test = test.join(ppv, "item_id").filter(F.col("price_per_volume").isNotNull())
    parts = []
    for kind in kinds:
        model = RG.fit_price_model(train.drop("price"), RG.ModelSettings(kind=kind), target="price_per_volume")
        scored = RG.predict_price(model, test.withColumnRenamed("price", "listing_price").withColumn("price", F.col("price_per_volume")),
                                  keep=["item_id", "listing_price", "volume_count"])
        scaled = scored.select(F.col("listing_price").alias("actual"), (F.col("predicted") * F.col("volume_count")).alias("predicted"))
        parts.append(RG.regression_metrics(scaled, model_type=kind).drop("smape"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    result = spark.createDataFrame(out.collect(), out.schema)
    train.unpersist()
    return result


# Grid search and diagnostics -------------------------------------------------------

DEFAULT_GRID = {
    "max_depth": [5, 6, 7, 15],
    "learning_rate": [0.01, 0.02, 0.05],
    "subsample": [0.8, 0.9, 1.0],
    "colsample": [0.8, 0.9, 1.0],
    "loss": ["absolute", "squared"],
}
GRID_TREES = 15


def candidates(grid: dict) -> list[dict]:
    out = []
    for depth in grid["max_depth"]:
        for rate in grid["learning_rate"]:
            for sub in grid["subsample"]:
                for col in grid["colsample"]:
                    for loss in grid["loss"]:
                        out.append(dict(max_depth=depth, learning_rate=rate, subsample=sub, colsample=col, loss=loss))
    return [dict(candidate_id=i + 1, **c) for i, c in enumerate(out)]


def grid_scores(spark: SparkSession, data_dir: str, grid: dict | None = None, folds: int = 5, trees: int = GRID_TREES,
                parallelism: int = 8):
    """Per (candidate, fold) held-out MAE on the training rows' folds, with the
    best candidate (lowest mean MAE, then lowest id) flagged.

    Fits run as concurrent Spark jobs from a thread pool, as a cross-validator
    with parallelism does; each fit is distributed over the executors.  Only
    one MAE per fit reaches the driver."""
    grid = grid or DEFAULT_GRID
    train, test = split_frames(spark, data_dir)
    key = (input_version(spark, table_path(data_dir, "raw_listings")), json.dumps(grid, sort_keys=True), folds, trees)
    if key in _grids:
        return _grids[key]
    folded = sized_for_fitting(FT.assign_folds(train, "item_id", folds))
    prepared = {
        k: RG.fit_divisors(folded.filter(F.col("fold") != k)) for k in range(1, folds + 1)
    }

    def fit_one(job):
        c, k = job
        settings = RG.ModelSettings(kind="gbt", max_iter=trees, max_depth=c["max_depth"], step_size=c["learning_rate"],
                                    subsample=c["subsample"], colsample=c["colsample"], loss=c["loss"])
        model = RG.fit_price_model(folded.filter(F.col("fold") != k), settings, divisors=prepared[k])
        held = folded.filter(F.col("fold") == k)
        scored = RG.predict_price(model, held, keep=["price"]).select(F.col("price").alias("actual"), "predicted")
        mae = RG.regression_metrics(scored).collect()[0]["mae"]
        return (c["candidate_id"], c["max_depth"], float(c["learning_rate"]), float(c["subsample"]),
                float(c["colsample"]), c["loss"], k, float(mae))

    jobs = [(c, k) for c in candidates(grid) for k in range(1, folds + 1)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(fit_one, jobs))
    folded.unpersist()
    scores = spark.createDataFrame(
        rows, "candidate_id int, max_depth int, learning_rate double, subsample double, colsample double, "
              "loss string, fold int, mae double",
    )
    means = scores.groupBy("candidate_id").agg(F.avg("mae").alias("_m"))
    best = means.orderBy("_m", "candidate_id").first()["candidate_id"]
    result = (spark.createDataFrame(scores.withColumn("is_best", F.col("candidate_id") == F.lit(best)).collect(),
                                    scores.schema.add("is_best", "boolean")), best, train, test)
    _grids[key] = result
    return result


def grid_search_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated grid; the per-fold table is written, the best candidate is
    refitted on all training rows and its test metrics are written."""
    scores, best, train, test = grid_scores(spark, data_dir)
    run = new_run_dir(spark, "grid_search_price_model")
    scores.write.mode("overwrite").parquet(f"{run}/fold_scores")
    c = scores.filter(F.col("candidate_id") == best).first()
    settings = RG.ModelSettings(kind="gbt", max_iter=GRID_TREES, max_depth=c["max_depth"], step_size=c["learning_rate"],
                                subsample=c["subsample"], colsample=c["colsample"], loss=c["loss"])
    model = RG.fit_price_model(train, settings)
    scored = RG.predict_price(model, test, keep=["price"]).select(F.col("price").alias("actual"), "predicted")
    RG.regression_metrics(scored, model_type="grid_best").write.mode("overwrite").json(f"{run}/best_test_metrics")
    return spark.read.parquet(f"{run}/fold_scores")


def cv_stability_of(scores: DataFrame, top: int = 5) -> DataFrame:
    """Mean, population std, min, max and range of each candidate's fold MAE,
    ranked by mean; the top candidates' bands (mean +/- std) are tested for
    overlap with the best band, touching counting as overlap."""
    per = scores.groupBy("candidate_id").agg(
        F.avg("mae").alias("mean_mae"),
        F.stddev_pop("mae").alias("std_mae"),
        F.min("mae").alias("min_mae"),
        F.max("mae").alias("max_mae"),
    ).withColumn("range_mae", F.col("max_mae") - F.col("min_mae"))
    ranked = per.withColumn("rank", F.row_number().over(Window.orderBy("mean_mae", "candidate_id")))
    best = ranked.filter(F.col("rank") == 1).first()
    lo, hi = F.col("mean_mae") - F.col("std_mae"), F.col("mean_mae") + F.col("std_mae")
    best_lo = F.lit(best["mean_mae"] - best["std_mae"])
    best_hi = F.lit(best["mean_mae"] + best["std_mae"])
    overlap = F.when(F.col("rank") <= top, (lo <= best_hi) & (hi >= best_lo))
    return ranked.select(
        "candidate_id", "rank", "mean_mae", "std_mae", "min_mae", "max_mae", "range_mae",
        overlap.alias("overlaps_best"),
    )


def cv_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, _, _, _ = grid_scores(spark, data_dir)
    return cv_stability_of(scores)


def model_levels(spark: SparkSession, data_dir: str) -> dict[str, list[str]]:
    train = spark.read.parquet(f"{trained(spark, data_dir)['splits']}/features").filter(F.col("split") == "train")
    return {c: FT.category_levels(train, c) for c in FT.CATEGORICAL_FEATURES}


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved tree ensemble's nodes (one row per node of every tree)."""
    return spark.read.parquet(f"{model_path}/stages/*_GBTRegressor_*/data")


def importance_of(nodes: DataFrame, names: list[str]) -> DataFrame:
    """Per named feature: mean split gain, split count and mean rows covered, each
    as a percentage of its total over features, sorted by gain."""
    splits = nodes.filter(F.col("nodeData.leftChild") >= 0).select(
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        F.col("nodeData.gain").alias("gain"),
        F.col("nodeData.rawCount").alias("rows"),
    )
    per = splits.groupBy("feature_index").agg(
        F.avg("gain").alias("_gain"), F.count(F.lit(1)).alias("_splits"), F.avg("rows").alias("_cover")
    )
    name_map = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(i), F.lit(n))])
    everything = Window.partitionBy()

    def pct(c: str):
        return F.bround(F.lit(100.0) * F.col(c) / F.sum(c).over(everything), 2)

    return (
        per.select(
            name_map[F.col("feature_index")].alias("feature"),
            "feature_index",
            pct("_gain").alias("gain_pct"),
            pct("_splits").alias("split_pct"),
            pct("_cover").alias("cover_pct"),
            F.col("_splits").alias("splits"),
        )
        .orderBy(F.desc("gain_pct"), "feature")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature contributes to the saved price model."""
    nodes = node_table(spark, trained(spark, data_dir)["model"])
    return importance_of(nodes, FT.feature_names(model_levels(spark, data_dir)))


def unused_of(nodes: DataFrame, names: list[str]) -> DataFrame:
    """The named features that no tree splits on."""
    used = nodes.filter(F.col("nodeData.leftChild") >= 0).select(F.col("nodeData.split.featureIndex").alias("feature_index"))
    all_features = nodes.sparkSession.createDataFrame(list(enumerate(names)), "feature_index int, feature string")
    return all_features.join(used.distinct(), "feature_index", "left_anti").orderBy("feature")


def unused_features(spark: SparkSession, data_dir: str) -> DataFrame:
    nodes = node_table(spark, trained(spark, data_dir)["model"])
    return unused_of(nodes, FT.feature_names(model_levels(spark, data_dir)))


def partial_dependence(spark: SparkSession, data_dir: str, max_volumes: int = 45) -> DataFrame:
    """Predictions on the baseline listing while one feature varies at a time."""
    train, _ = split_frames(spark, data_dir)
    model = saved_model(spark, data_dir)
    base = baseline_row(spark, data_dir)
    countries = FT.category_levels(train, "seller_location")
    cases = (
        [F.struct(F.lit("seller_location").alias("feature"), F.lit(c).alias("value")) for c in countries]
        + [F.struct(F.lit(f).alias("feature"), F.lit(str(v)).alias("value")) for f in FT.FLAG_FEATURES for v in (0, 1)]
        + [F.struct(F.lit("volume_count").alias("feature"), F.lit(str(v)).alias("value")) for v in range(1, max_volumes + 1)]
        + [F.struct(F.lit("condition_encoded").alias("feature"), F.lit(str(v)).alias("value")) for v in range(1, 8)]
    )
    grid = base.select("*", F.explode(F.array(*cases)).alias("case")).select("*", "case.feature", "case.value").drop("case")
    f, v = F.col("feature"), F.col("value")
    varied = grid.select(
        "feature",
        "value",
        F.lit("pd").alias("item_id"),
        "title_length",
        "title_word_count",
        F.when(f == "volume_count", v.cast("double")).otherwise(F.col("volume_count")).alias("volume_count"),
        F.when(f == "volume_count", FT.volume_tier(v.cast("double"))).otherwise(F.col("volume_tier_encoded")).alias("volume_tier_encoded"),
        F.when(f == "condition_encoded", v.cast("double")).otherwise(F.col("condition_encoded")).alias("condition_encoded"),
        "currency",
        F.when(f == "seller_location", v).otherwise(F.col("seller_location")).alias("seller_location"),
        *[F.when(f == c, v.cast("int")).otherwise(F.col(c)).alias(c) for c in FT.FLAG_FEATURES],
    )
    scored = RG.predict_price(model, varied, keep=["feature", "value"])
    per_feature = Window.partitionBy("feature")
    is_flag = F.col("feature").isin(*FT.FLAG_FEATURES)
    delta = F.max(F.when(F.col("value") == "1", F.col("predicted"))).over(per_feature) - F.max(
        F.when(F.col("value") == "0", F.col("predicted"))
    ).over(per_feature)
    return scored.select("feature", "value", "predicted", F.when(is_flag, delta).alias("delta"))
