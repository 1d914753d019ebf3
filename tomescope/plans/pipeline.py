"""The scheduled refresh: rebuild the facts, test them, retrain and evaluate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tomescope.plans import facts as FA
from tomescope.plans import modeling as MD
from tomescope.sources.saved import save_record
from tomescope.sources.tables import new_run_dir


def refresh_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts build with its value tests, then the price model's training gate,
    training and evaluation.  The first failing step raises and stops the run;
    on success returns the held-out metrics of the new model."""
    facts = FA.build_listing_facts(spark, data_dir)
    run = new_run_dir(spark, "refresh_listings")
    metadata = facts.select(*MD.METADATA)
    features = MD.FT.price_features(FA.eligible(facts))
    out = MD.train_and_evaluate(spark, features, metadata, run)
    save_record(spark, data_dir, MD.PRICE_MODEL, out)
    return spark.read.json(f"{run}/metrics")
