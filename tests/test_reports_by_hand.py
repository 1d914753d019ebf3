"""Model and text reports against values worked out by hand on small tables made up for the tests."""

from __future__ import annotations

import json
import math
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tomescope.models import classifier as NN
from tomescope.models import regression as RG
from tomescope.operators import text_features as TF
from tomescope.plans import ingestion as IN
from tomescope.plans import modeling as MD
from tomescope.plans import text as TX

NODES = "treeID int, nodeData struct<id:int, leftChild:int, gain:double, rawCount:long, split:struct<featureIndex:int>>"


def nodes(spark):
    """Two trees: feature 0 splits twice, feature 2 once; the other rows are leaves."""
    return spark.createDataFrame(
        [(0, (0, 1, 6.0, 100, (0,))), (0, (1, -1, -1.0, 40, (-1,))), (0, (2, -1, -1.0, 60, (-1,))),
         (1, (0, 1, 2.0, 60, (0,))), (1, (1, 2, 12.0, 20, (2,))), (1, (2, -1, -1.0, 20, (-1,)))], NODES)


def test_feature_importance(spark):
    found = [tuple(r) for r in MD.importance_of(nodes(spark), ["a", "b", "c"]).collect()]
    # Mean gains 4 and 12, splits 2 and 1, mean rows 80 and 20.
    assert found == [("c", 2, 75.0, 33.33, 20.0, 1), ("a", 0, 25.0, 66.67, 80.0, 2)]


def test_unused_features(spark):
    assert [tuple(r) for r in MD.unused_of(nodes(spark), ["a", "d", "c", "b"]).collect()] == [(3, "b"), (1, "d")]


def test_cv_stability(spark):
    maes = {1: [1.0, 3.0], 2: [2.0, 2.0], 3: [3.0, 5.0], 4: [9.0, 9.0]}
    scores = spark.createDataFrame([(c, m) for c, two in maes.items() for m in two], "candidate_id int, mae double")
    found = [tuple(r) for r in MD.cv_stability_of(scores, top=3).orderBy("rank").collect()]
    assert found == [
        (1, 1, 2.0, 1.0, 1.0, 3.0, 2.0, True),
        (2, 2, 2.0, 0.0, 2.0, 2.0, 0.0, True),
        (3, 3, 4.0, 1.0, 3.0, 5.0, 2.0, True),  # 3 to 5 touches 1 to 3
        (4, 4, 9.0, 0.0, 9.0, 9.0, 0.0, None),
    ]


@pytest.fixture(scope="module")
def priced(spark):
    """Listings whose log price is 1 + 0.2 per volume, and 0.5 more in Japan."""
    rows = []
    for i in range(240):
        volumes, country = i % 6 + 1, "JP" if i % 4 == 0 else None if i % 4 == 1 else "US"
        price = math.expm1(1 + 0.2 * volumes + 0.5 * (country == "JP"))
        rows.append((f"i{i}", 20 + i % 7, 4, float(volumes), 1 + (volumes > 1), 3, "USD", country, 0, 0, 0, 0, price))
    columns = "item_id string, title_length int, title_word_count int, volume_count double, volume_tier_encoded int, " \
              "condition_encoded int, currency string, seller_location string, is_boxset int, " \
              "boxset_side_story_edition_included int, standalone_side_story_edition int, is_special_edition int, price double"
    return spark.createDataFrame(rows, columns)


@pytest.mark.parametrize(("kind", "tolerance"), [("linear", 0.001), ("forest", 0.1), ("kernel", 0.2)])
def test_regressors_recover_a_known_price(priced, kind, tolerance):
    model = RG.fit_price_model(priced, RG.ModelSettings(kind=kind, max_depth=6))
    found = RG.predict_price(model, priced, ["item_id", "price"])
    error = found.agg(F.avg(F.abs(F.col("predicted") - F.col("price")) / F.col("price"))).first()[0]
    assert error < tolerance


def test_thousands_of_countries(priced):
    """Every country has its own place in the vector, and a model with all of them fits and predicts."""
    many = priced.withColumn("country", F.explode(F.sequence(F.lit(1), F.lit(3000))))
    many = many.withColumn("seller_location", F.format_string("%04d", "country")).drop("country")
    many = many.filter(F.pmod(F.xxhash64("item_id", "seller_location"), F.lit(200)) == 0)
    many = many.withColumn("item_id", F.concat("item_id", "seller_location"))
    model = RG.fit_price_model(many, RG.ModelSettings(max_iter=2, max_depth=3))
    found = RG.predict_price(model, many.union(many.limit(1).withColumn("seller_location", F.lit("never seen"))))
    assert found.filter("predicted is null or predicted <= -1").isEmpty() and many.select("seller_location").distinct().count() > 2000


def test_assembled_features(priced):
    found = {r.item_id: r.features for r in RG.assembled_features(priced.filter("item_id in ('i0', 'i1', 'i2')")).collect()}
    assert found == {  # USD; JP, US; four flags; title length and words, volumes, tier, condition
        "i0": [1, 1, 0, 0, 0, 0, 0, 20, 4, 1, 1, 3],
        "i1": [1, 0, 0, 0, 0, 0, 0, 21, 4, 2, 2, 3],
        "i2": [1, 0, 1, 0, 0, 0, 0, 22, 4, 3, 2, 3],
    }


def test_model_comparisons_report_their_own_predictions(spark, priced, monkeypatch):
    """With a known prediction per kind, the reports hold the errors worked out here."""
    train, test = priced.filter("item_id < 'i2'"), priced.filter("item_id >= 'i2'")
    volumes = priced.select("item_id", (F.col("price") / F.col("volume_count")).alias("price_per_volume"))
    factor = {"linear": 1.1, "forest": 0.5}
    monkeypatch.setattr(MD, "split_frames", lambda *_: (train, test))
    monkeypatch.setattr(MD, "listing_facts", lambda *_: volumes)
    monkeypatch.setattr(RG, "fit_price_model", lambda rows, settings, **_: factor[settings.kind])
    monkeypatch.setattr(RG, "predict_price", lambda by, rows, keep: rows.select(*keep, (F.col("price") * by).alias("predicted")))
    prices = [r.price for r in test.collect()]
    for report in (MD.compare_price_models, MD.per_volume_experiment):
        found = {r.model_type: r for r in report(spark, "", tuple(factor)).collect()}
        for kind, by in factor.items():
            errors = [abs(p * by - p) for p in prices]
            assert found[kind].n == len(prices)
            assert found[kind].mae == pytest.approx(np.mean(errors))
            assert found[kind].rmse == pytest.approx(np.sqrt(np.mean(np.square(errors))))
            assert found[kind].r2 == pytest.approx(1 - np.sum(np.square(errors)) / np.sum(np.square(np.subtract(prices, np.mean(prices)))))


def test_split_report(spark):
    rows = [("train", 1), ("train", 0), ("train", 0), ("val", 0), ("test", 1)]
    found = {tuple(r) for r in TX.split_report(spark.createDataFrame(rows, "split string, label int")).collect()}
    assert found == {("train", 3, 33.33), ("val", 1, 0.0), ("test", 1, 100.0)}


def test_vocabulary_report(spark):
    rows = [("title", "saga"), ("title", "saga vol"), ("description", "reprint"), ("description", "new")]
    found = {tuple(r) for r in TF.vocabulary_report(spark.createDataFrame(rows, "field string, term string"), ("reprint", "saga")).collect()}
    assert found == {
        ("size", "title", None, 2, 1, None), ("size", "description", None, 2, 0, None),
        ("watch", "description", "reprint", None, None, True), ("watch", "description", "saga", None, None, False),
    }


DATA = "item_id string, label int, t_idx array<int>, t_w array<double>, d_idx array<int>, d_w array<double>"


def test_scores_of_a_known_network(spark):
    """One hidden unit per branch: logit = 2 * relu(title) - 3 * relu(description) + 0.5."""
    one = np.ones((1, 1))
    network = {"Wt": np.array([[1.0], [-1.0]]), "bt": np.zeros(1), "Wd": one, "bd": np.zeros(1),
               "W1": np.array([[2.0, 0.0], [0.0, 3.0]]), "b1": np.zeros(2), "W2": np.array([[1.0], [-1.0]]), "b2": np.array([0.5])}
    rows = [("a", 0, [0], [1.0], [], []), ("b", 0, [1], [1.0], [0], [0.5]), ("c", 0, [], [], [], [])]
    sent = spark.sparkContext.broadcast(NN.pack(network))
    found = {r.item_id: r for r in NN.score(spark.createDataFrame(rows, DATA), sent, (2, 1), ["item_id"]).collect()}
    for item, logit in {"a": 2.5, "b": -1.0, "c": 0.5}.items():
        assert found[item].logit == pytest.approx(logit)
        assert found[item].probability == pytest.approx(1 / (1 + math.exp(-logit)))
        assert found[item].predicted == int(logit > 0)


def test_best_epoch_has_the_lowest_validation_loss(spark):
    rows = spark.createDataFrame([(f"i{i}", i % 2, [i % 2], [1.0], [0], [1.0]) for i in range(40)], DATA)
    losses = iter([0.9, 0.4, 0.7, 0.4])
    names = ("accuracy", "precision", "recall", "f1", "auc_score")
    weights = []

    def metrics(scored, pos_weight):
        weights.append([r.logit for r in scored.orderBy("item_id").collect()])
        return {"log_loss": next(losses), **dict.fromkeys(names, 0.0)}

    best, history, epoch = NN.fit(rows, rows, (2, 1), 1.0, NN.NetSettings(epochs=4, early_stopping=False), metrics)
    assert epoch == 2 and [h["val_loss"] for h in history] == [0.9, 0.4, 0.7, 0.4]
    kept = NN.score(rows, spark.sparkContext.broadcast(NN.pack(best)), (2, 1), ["item_id"]).orderBy("item_id").collect()
    assert [r.logit for r in kept] == pytest.approx(weights[1])


def test_snapshots(spark, tmp_path):
    """Each crawl's snapshot is a folder of JSON records with every field."""
    at = datetime(2026, 5, 1, 10, 30)
    rows = [(1, 7, at, "v1|1|0", "Größe", "9.50", None), (2, 7, at.replace(hour=11), "v1|2|0", None, None, "USD"), (3, 8, at, "v1|1|0", "x", "1", "USD")]
    parsed = spark.createDataFrame(rows, "fetch_id long, crawl_id long, fetched_at timestamp, item_id string, title string, price_text string, currency string")
    for name in ("condition", "seller_location", "description"):
        parsed = parsed.withColumn(name, F.lit(None).cast("string"))
    parsed = parsed.withColumn("localized_aspects", F.array().cast("array<struct<name:string,type:string,value:string>>"))
    IN.write_snapshots(parsed, f"{tmp_path}/snapshots")
    found = {}
    for folder, _, files in os.walk(tmp_path / "snapshots"):
        for name in files:
            if name.endswith(".json"):
                with open(os.path.join(folder, name), encoding="utf-8") as lines:
                    found.setdefault(os.path.basename(folder), []).extend(map(json.loads, lines))
    assert set(found) == {"run_stamp=20260501_103000_crawl7", "run_stamp=20260501_103000_crawl8"}
    records = {r["fetch_id"]: r for r in found["run_stamp=20260501_103000_crawl7"]}
    assert set(records) == {1, 2} and set(records[1]) == set(IN.SNAPSHOT_FIELDS)
    assert (records[1]["title"], records[1]["price"], records[1]["currency"], records[2]["title"]) == ("Größe", "9.50", None, None)


def test_network_reads_only_the_columns_that_occur():
    rows = pd.DataFrame({"i": [[5, 2], None, [], [2]], "w": [[0.5, 1.0], None, [], [3.0]]})
    found, columns = NN.matrix(rows["i"], rows["w"], 1_000)
    assert columns.tolist() == [2, 5] and found.tolist() == [[1.0, 0.5], [0.0, 0.0], [0.0, 0.0], [3.0, 0.0]]


def test_rows_are_scored_once_for_all_figures_of_an_epoch(spark):
    rows = spark.createDataFrame([("a", 1, [0], [1.0], [0], [1.0]), ("b", 0, [1], [1.0], [0], [0.5])], DATA)
    kept = []

    def figures(scored, _):
        kept.append(scored.is_cached)
        return dict.fromkeys(("log_loss", "accuracy", "precision", "recall", "f1", "auc_score"), 0.5)

    NN.fit(rows, rows, (2, 1), 1.0, NN.NetSettings(epochs=1), figures)
    assert kept == [True]


def test_listings_are_joined_without_a_broadcast(spark):
    left, right = (spark.createDataFrame([("a", i), ("b", i)], f"item_id string, {c} int") for i, c in enumerate("xy"))
    joined = RG.by_item(left, right)
    assert sorted(map(tuple, joined.collect())) == [("a", 0, 1), ("b", 0, 1)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
