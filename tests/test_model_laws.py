"""Laws of the approximate reports and the price-model jobs, checked on real tables
against exact or brute-force results."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tomescope.models import regression as RG
from tomescope.operators import features as FT
from tomescope.plans import facts as FA
from tomescope.plans import ingestion as IN
from tomescope.plans import modeling as MD
from tomescope.plans import profiling as PF


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_within_five_percent(spark, data_dir):
    approx = {r["crawl_id"]: r for r in IN.approx_distinct_items(spark, data_dir).collect()}
    pages = IN.pages_of(spark, data_dir)
    fetches = IN.fetches_of(spark, data_dir)
    exact_h = {
        r["crawl_id"]: r["n"]
        for r in pages.filter("http_status = 200")
        .select("crawl_id", F.explode("itemSummaries.itemId").alias("i"))
        .filter(F.col("i").isNotNull() & (F.col("i") != ""))
        .groupBy("crawl_id").agg(F.countDistinct("i").alias("n")).collect()
    }
    exact_f = {
        r["crawl_id"]: r["n"]
        for r in fetches.filter("http_status = 200").groupBy("crawl_id").agg(F.countDistinct("item_id").alias("n")).collect()
    }
    for crawl, row in approx.items():
        for got, want in ((row["harvested_approx"], exact_h.get(crawl, 0)), (row["fetched_approx"], exact_f.get(crawl, 0))):
            assert (got == 0) == (want == 0)
            assert abs(got - want) <= 0.05 * want


def test_approx_quantiles_rank_error(spark, data_dir):
    rows = PF.priced_eligible(spark, data_dir).select("seller_location", F.col("price").cast("double").alias("p")).collect()
    groups: dict[str, list[float]] = {"ALL": []}
    for r in rows:
        groups["ALL"].append(r["p"])
        if r["seller_location"] is not None:
            groups.setdefault(r["seller_location"], []).append(r["p"])
    result = PF.approx_price_quantiles(spark, data_dir).collect()
    by_group: dict[str, list] = {}
    for r in result:
        by_group.setdefault(r["grp"], []).append(r)
    assert set(by_group) == set(groups)
    for grp, qs in by_group.items():
        values = sorted(groups[grp])
        n = len(values)
        previous = -math.inf
        for r in sorted(qs, key=lambda r: r["p"]):
            assert r["n"] == n and r["price_q"] in values
            below = sum(v < r["price_q"] for v in values)
            at_or_below = sum(v <= r["price_q"] for v in values)
            target = r["p"] * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1
            assert r["price_q"] >= previous
            previous = r["price_q"]


@pytest.fixture(scope="module")
def trained(spark, data_dir):
    return MD.trained(spark, data_dir)


def test_prediction_laws(spark, data_dir, trained):
    preds = MD.predict_price(spark, data_dir).collect()
    features = MD.features_of(spark, data_dir).count()
    assert len(preds) == features
    assert all(p["predicted"] is not None and math.isfinite(p["predicted"]) and p["predicted"] > -1 for p in preds)
    reloaded = MD.reload_price_model(spark, data_dir).collect()
    assert all(r["predicted_before"] == r["predicted_after"] for r in reloaded)


def test_held_out_quality_beats_median(spark, data_dir, trained):
    train, test = MD.split_frames(spark, data_dir)
    median = train.agg(F.median("price")).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("price") - F.lit(median)))).first()[0]
    metrics = RG.regression_metrics(spark.read.parquet(trained["predictions"])).first()
    assert metrics["mae"] < baseline and metrics["r2"] > 0


def test_unseen_category_scores_as_zero_block(spark, data_dir, trained):
    rows = MD.features_of(spark, data_dir).limit(3)
    unseen = rows.withColumn("currency", F.lit("XXX")).withColumn("seller_location", F.lit(None).cast("string"))
    preds = RG.predict_price(MD.saved_model(spark, data_dir), unseen).collect()
    assert len(preds) == 3 and all(math.isfinite(p["predicted"]) for p in preds)


def test_partial_dependence_rows(spark, data_dir, trained):
    train, _ = MD.split_frames(spark, data_dir)
    countries = len(FT.category_levels(train, "seller_location"))
    rows = MD.partial_dependence(spark, data_dir).collect()
    assert len(rows) == 45 + 7 + 8 + countries
    flags = [r for r in rows if r["feature"] in FT.FLAG_FEATURES]
    for f in FT.FLAG_FEATURES:
        pair = {r["value"]: r for r in flags if r["feature"] == f}
        assert pair["1"]["delta"] == pytest.approx(pair["1"]["predicted"] - pair["0"]["predicted"])


def test_grid_folds_and_best(spark, data_dir, trained):
    grid = {"max_depth": [2], "learning_rate": [0.1], "subsample": [1.0], "colsample": [1.0], "loss": ["absolute", "squared"]}
    scores, best, train, _ = MD.grid_scores(spark, data_dir, grid=grid, trees=3)
    rows = scores.collect()
    assert len(rows) == 2 * 5
    means = {}
    for r in rows:
        means.setdefault(r["candidate_id"], []).append(r["mae"])
    lowest = min(means, key=lambda c: (sum(means[c]) / 5, c))
    assert best == lowest and all(r["is_best"] == (r["candidate_id"] == best) for r in rows)
    folded = FT.assign_folds(train, "item_id", 5).select("item_id", "fold").collect()
    assert len({r["item_id"] for r in folded}) == len(folded)


def test_fold_profile_laws(spark, data_dir):
    profile = MD.fold_target_profile(spark, data_dir).collect()
    train = MD.split_features(spark, data_dir).filter("split = 'train'")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("s"), F.max("price").alias("m"),
                      F.count_if(F.col("price") > 200).alias("a")).first()
    assert sum(r["rows"] for r in profile) == stats["n"]
    assert sum(r["rows"] * r["mean_price"] for r in profile) == pytest.approx(stats["s"])
    assert max(r["max_price"] for r in profile) == stats["m"]
    assert sum(r["above_200"] for r in profile) == stats["a"]
    sizes = [r["rows"] for r in profile]
    assert max(sizes) - min(sizes) <= 1


def test_fact_laws(spark, data_dir):
    facts = FA.listing_facts(spark, data_dir)
    bad = facts.filter(
        ~F.col("total_risk_score").isin(0, 15, 30, 70, 85, 100)
        | (F.col("volume_count") < 1)
        | ((F.col("risk_category") == "High Risk") != (F.col("total_risk_score") >= 50))
    ).count()
    assert bad == 0


def test_classification_metrics_match_brute_force(spark, data_dir):
    from tomescope.plans import text as TX

    labels = {r["item_id"]: (r["label"], r["pos_weight"]) for r in TX.weak_risk_labels(spark, data_dir).collect()}
    lengths = {r["item_id"]: r["title_length"] for r in FA.listing_facts(spark, data_dir).select("item_id", "title_length").collect()}
    ys, ps = [], []
    for item, (y, _) in labels.items():
        tl = lengths[item]
        ys.append(y)
        ps.append(0.0 if tl <= 0 else tl / (tl + 40.0))
    w = next(iter(labels.values()))[1]
    tp = sum(1 for y, p in zip(ys, ps) if p > 0.5 and y == 1)
    fp = sum(1 for y, p in zip(ys, ps) if p > 0.5 and y == 0)
    fn = sum(1 for y, p in zip(ys, ps) if p <= 0.5 and y == 1)
    tn = len(ys) - tp - fp - fn
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    pos = [p for y, p in zip(ys, ps) if y == 1]
    neg = [p for y, p in zip(ys, ps) if y == 0]
    auc = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
    clip = [min(max(p, 1e-7), 1 - 1e-7) for p in ps]
    loss = sum(-(w * y * math.log(p) + (1 - y) * math.log(1 - p)) for y, p in zip(ys, clip)) / len(ys)
    m = TX.classification_metrics(spark, data_dir).first()
    assert m["n"] == len(ys)
    assert m["accuracy"] == pytest.approx((tp + tn) / len(ys))
    assert m["precision"] == pytest.approx(precision) and m["recall"] == pytest.approx(recall)
    assert m["auc_score"] == pytest.approx(auc) and m["log_loss"] == pytest.approx(loss)
    tnr = tn / (tn + fp) if tn + fp else 0.0
    assert m["auc_hard"] == pytest.approx((recall + tnr) / 2)


def test_stratified_split_shares(spark, data_dir):
    from tomescope.plans import text as TX

    rows = TX.stratified_split(spark, data_dir).collect()
    for label in (0, 1):
        part = [r["split"] for r in rows if r["label"] == label]
        n = len(part)
        n_test = part.count("test")
        assert abs(n_test - 0.15 * n) <= 1
        assert abs(part.count("val") - (n - n_test) * 0.15 / 0.85) <= 1
    again = {r["item_id"]: r["split"] for r in TX.stratified_split(spark, data_dir).collect()}
    assert again == {r["item_id"]: r["split"] for r in rows}


def test_archive_matches_brute_force(spark, data_dir):
    import json

    best = {}
    for f in IN.fetches_of(spark, data_dir).collect():
        if f["http_status"] != 200 or f["body"] is None:
            continue
        try:
            doc = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("itemId") is None:
            continue
        key = (f["fetched_at"], f["fetch_id"])
        if doc["itemId"] not in best or key > best[doc["itemId"]][0]:
            best[doc["itemId"]] = (key, f["body"])
    got = {r["item_id"]: r for r in IN.archive_documents(spark, data_dir).collect()}
    assert got.keys() == best.keys()
    for item, ((_, fetch_id), body) in best.items():
        r = got[item]
        assert r["fetch_id"] == fetch_id and r["document"] == body
        assert r["archive_key"] == item.replace("|", "_").replace("/", "_")
