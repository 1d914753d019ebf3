"""Price ranges and appraisals, and models that are used again without fitting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tomescope.models import intervals as IV
from tomescope.models import regression as RG
from tomescope.plans import appraisal as AP
from tomescope.plans import modeling as MD
from tomescope.sources.saved import ModelNotFound, current_model, save_record


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def ranges(spark, data_dir):
    return MD.train_price_intervals(spark, data_dir)


def test_ranges_hold_prices(spark, data_dir, ranges):
    """70 to 90 % of held-out prices lie in their range, and ranges beat a constant one."""
    features = MD.features_of(spark, data_dir)
    training = features.filter("price is not null").join(ranges, "item_id", "left_anti")
    low, high = training.agg(F.percentile("price", F.array(F.lit(0.1), F.lit(0.9)))).first()[0]

    def loss(lower, upper):
        miss = F.greatest(lower - F.col("actual"), F.col("actual") - upper, F.lit(0.0))
        return F.avg(upper - lower + 10 * miss)

    inside = F.avg(F.col("actual").between(F.col("lower"), F.col("upper")).cast("double"))
    r = ranges.agg(inside.alias("inside"), loss(F.col("lower"), F.col("upper")).alias("own"),
                   loss(F.lit(low), F.lit(high)).alias("constant"), F.count_if(F.col("lower") > F.col("upper")).alias("crossed")).first()
    assert 0.7 <= r.inside <= 0.9 and r.own < r.constant and r.crossed == 0
    by_features = ranges.join(features, "item_id").groupBy(*MD.FT.FEATURE_COLUMNS)
    assert by_features.agg(F.count_distinct("lower", "upper").alias("n")).filter("n > 1").isEmpty()


def test_missing_model(spark, tmp_path):
    with pytest.raises(ModelNotFound, match="train it first"):
        current_model(spark, f"{tmp_path}/never", MD.PRICE_MODEL)


def test_newest_model_counts(spark, data_dir):
    for path in ("b", "a"):
        save_record(spark, data_dir, "test model", {"model": path})
    assert current_model(spark, data_dir, "test model") == {"model": "a"}


def test_appraisals_use_saved_models(spark, data_dir, ranges, monkeypatch):
    MD.trained(spark, data_dir)

    def fail(*args, **kwargs):
        raise AssertionError("nothing may be fitted")

    # What another session would know.
    monkeypatch.setattr(MD, "_fitted", {})
    monkeypatch.setattr(RG, "fit_price_model", fail)
    monkeypatch.setattr(IV, "fit_price_ranges", fail)
    assert MD.predict_price(spark, data_dir).filter("predicted is null").isEmpty()
    found = AP.appraise_listings(spark, data_dir).cache()
    estimated = found.filter("fair_price is not null")
    fit = "risk_category <> 'High Risk' and volume_confidence <> 'low'"
    assert estimated.count() == found.filter(fit).count() > 0
    assert estimated.filter("not (fair_low <= fair_price and fair_price <= fair_high)").isEmpty()
    assert found.filter("price_position is not null and (price is null or fair_price is null)").isEmpty()
    assert {r[0] for r in found.select("price_position").distinct().collect()} >= {"below", "within", "above"}
    assert found.filter("price_position = 'below' and price >= fair_low").isEmpty()
    assert found.count() == found.select("item_id").distinct().count()
    found.unpersist()


def test_vocabularies_are_fitted_once_to_save_and_compare_them(spark, tmp_path):
    path, read = str(tmp_path / "vocabularies"), spark.sparkContext.accumulator(0)

    def counted(i):
        read.add(1)
        return i, f"term {i}"

    MD.save_and_compare(spark.createDataFrame(spark.sparkContext.parallelize(range(5)).map(counted), "idx int, term string"), path)
    assert read.value == 5 and spark.read.parquet(path).count() == 5
