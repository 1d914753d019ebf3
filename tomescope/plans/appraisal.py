"""Appraisal of fetched listings: facts, counterfeit risk and a fair price range.

The newest document of each listing goes through the rules of the facts build.  Both
estimates come from saved models; nothing is fitted here.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.models import regression as RG
from tomescope.models.intervals import PriceRanges
from tomescope.operators import analysis as A
from tomescope.operators import documents as D
from tomescope.operators import features as FT
from tomescope.operators import staging as S
from tomescope.plans import modeling as MD
from tomescope.plans.facts import eligible
from tomescope.sources.saved import is_trained
from tomescope.sources.tables import new_run_dir, read_table, write_table

FACTS = [
    "item_id", "title", "price", "currency", "condition", "seller_location", "volume_count", "volume_confidence",
    "risk_category",
]


def newest_listings(fetches: DataFrame) -> DataFrame:
    """Raw listing rows of each item's newest readable document, created when it was fetched."""
    newest = D.latest_document_per_item(D.readable_documents(fetches))
    bodies = newest.select(
        "fetch_id", F.lit(None).cast("long").alias("crawl_id"), "fetched_at", F.lit(200).alias("http_status"),
        F.col("document").alias("body"),
    )
    return D.parse_items(D.readable_documents(bodies)).withColumnRenamed("fetched_at", "created_at")


def appraise(facts: DataFrame, prices: PipelineModel, ranges: PriceRanges) -> DataFrame:
    """Facts with ``fair_low``, ``fair_price``, ``fair_high`` and where the asked price lies.

    Rows that are not fit for price modelling have no estimates.  The price itself is
    hidden from the models.
    """
    rows = FT.price_features(eligible(facts)).withColumn("price", F.lit(None).cast("double"))
    point = RG.predict_price(prices, rows).withColumnRenamed("predicted", "fair_price")
    estimates = point.join(ranges.predict(rows, ["item_id"]), "item_id").select(
        "item_id", F.least("lower", "fair_price").alias("fair_low"), "fair_price", F.greatest("upper", "fair_price").alias("fair_high")
    )
    asked = F.col("price").cast("double")
    position = (
        F.when(asked < F.col("fair_low"), "below").when(asked > F.col("fair_high"), "above")
        .when(asked.isNotNull() & F.col("fair_price").isNotNull(), "within")
    )
    return facts.select(*FACTS).join(estimates, "item_id", "left").withColumn("price_position", position)


def appraise_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appraises all fetched listings with the saved models.

    A folder whose listings have no models yet gets them from their training jobs first.
    """
    MD.trained(spark, data_dir)
    if not is_trained(spark, data_dir, MD.PRICE_RANGES):
        MD.train_price_intervals(spark, data_dir)
    run = new_run_dir(spark, "appraise_listings")
    staged = S.build_staging(newest_listings(read_table(spark, data_dir, "item_fetches")))
    # Written once, so the rules are not evaluated again for each estimate.
    facts = write_table(A.listing_facts(A.build_analysis(staged)), f"{run}/facts")
    found = appraise(facts, MD.saved_model(spark, data_dir), MD.saved_ranges(spark, data_dir))
    return write_table(found, f"{run}/appraisals")
