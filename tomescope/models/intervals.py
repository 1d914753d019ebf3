"""Price ranges: where 80 % of the prices of listings with the same features lie.

A random forest groups listings with similar log prices in its leaves.  Each leaf keeps
two quantiles of the log prices in it, and a listing's raw range is the mean over the
leaves it falls into.  A quarter of the training rows takes no part in that.  It shows
by how much raw ranges have to be widened, or can be narrowed, to hold the intended
share of prices (Romano, Patterson and Candès, 2019).

A saved model is a folder: the fitted ``pipeline``, the quantiles of its ``leaves`` and
the ``margin``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.models import regression as RG
from tomescope.operators import features as FT


@dataclass(frozen=True)
class RangeSettings:
    low: float = 0.1
    high: float = 0.9
    trees: int = 40
    depth: int = 6
    leaf_rows: int = 10
    seed: int = 42


@dataclass(frozen=True)
class PriceRanges:
    pipeline: PipelineModel
    leaves: DataFrame  # tree, leaf, low, high: at most trees * 2**depth rows
    margin: float

    def raw(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``low`` and ``high`` of the log price for every row; ``keep`` names each row."""
        found = leaves_of(self.pipeline, rows, keep).join(F.broadcast(self.leaves), ["tree", "leaf"])
        return found.groupBy(*keep).agg(F.avg("low").alias("low"), F.avg("high").alias("high"))

    def predict(self, rows: DataFrame, keep: list[str]) -> DataFrame:
        """``lower`` and ``upper`` price for every row."""
        low, high = F.col("low") - self.margin, F.col("high") + self.margin
        # A negative margin can turn a narrow range round.
        ends = F.least(low, high), F.greatest(low, high)
        # Rounded, so that the order of summation does not show.
        lower, upper = (F.round(F.exp(e) - 1.0, 6) for e in ends)
        return self.raw(rows, keep).select(*keep, lower.alias("lower"), upper.alias("upper"))

    def save(self, path: str) -> None:
        self.pipeline.write().save(f"{path}/pipeline")
        self.leaves.coalesce(1).write.parquet(f"{path}/leaves")
        self.leaves.sparkSession.createDataFrame([(self.margin,)], "margin double").coalesce(1).write.parquet(f"{path}/margin")

    @staticmethod
    def load(spark: SparkSession, path: str) -> PriceRanges:
        margin = spark.read.parquet(f"{path}/margin").first()["margin"]
        return PriceRanges(PipelineModel.load(f"{path}/pipeline"), spark.read.parquet(f"{path}/leaves"), margin)


def leaves_of(pipeline: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """The leaf of every tree that each row falls into."""
    if FT.TARGET not in rows.columns:
        rows = rows.withColumn(FT.TARGET, F.lit(None).cast("double"))
    leaves = pipeline.transform(rows).select(*keep, F.posexplode(vector_to_array("_leaves")).alias("tree", "_leaf"))
    return leaves.select(*keep, "tree", F.col("_leaf").cast("int").alias("leaf"))


def fit_price_ranges(train: DataFrame, settings: RangeSettings = RangeSettings()) -> PriceRanges:
    """Fits ranges on rows with features and a price; ``item_id`` names a row."""
    train = train.filter(F.col(FT.TARGET) > -1)
    held = F.pmod(F.xxhash64("item_id"), F.lit(4)) == 0
    fit_rows, held_rows = train.filter(~held), train.filter(held)
    forest = RandomForestRegressor(
        featuresCol="features", labelCol=RG.LABEL, predictionCol=RG.LOG_PREDICTION, leafCol="_leaves",
        numTrees=settings.trees, maxDepth=settings.depth, minInstancesPerNode=settings.leaf_rows,
        featureSubsetStrategy="onethird", seed=settings.seed,
    )
    pipeline = Pipeline(stages=[*RG.feature_stages(RG.fit_divisors(train)), forest]).fit(fit_rows)
    label = F.log1p(F.col(FT.TARGET).cast("double"))
    ends = F.percentile("label", F.array(F.lit(settings.low), F.lit(settings.high)))
    leaves = (
        leaves_of(pipeline, fit_rows.withColumn("label", label), ["label"])
        .groupBy("tree", "leaf").agg(ends.alias("e"))
        .select("tree", "leaf", F.col("e")[0].alias("low"), F.col("e")[1].alias("high"))
    )
    leaves = train.sparkSession.createDataFrame(leaves.collect(), leaves.schema)  # at most trees * 2**depth rows
    ranges = PriceRanges(pipeline, leaves, 0.0)
    raw = ranges.raw(held_rows.withColumn("label", label), ["item_id", "label"])
    outside = F.greatest(F.col("low") - F.col("label"), F.col("label") - F.col("high"))
    margin = raw.agg(F.percentile(outside, settings.high - settings.low)).first()[0]
    return PriceRanges(pipeline, leaves, float(margin or 0.0))
