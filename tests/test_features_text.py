"""Feature encoding, splits, metrics, profiling helpers and text features on built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tomescope.models import regression as RG
from tomescope.operators import evaluation as EV
from tomescope.operators import features as FT
from tomescope.operators import profiling as PR
from tomescope.operators import text_features as TF


def test_condition_and_tier_codes(spark):
    df = spark.createDataFrame([("Brand New",), ("Pre-Owned",), (None,), ("Acceptable",)], "condition string")
    assert [r[0] for r in df.select(FT.encode_condition(F.col("condition"))).collect()] == [7, 3, 3, 1]
    counts = spark.createDataFrame([(float(c),) for c in (1, 1.5, 2, 5, 5.5, 6, 15, 16)], "c double")
    assert [r[0] for r in counts.select(FT.volume_tier(F.col("c"))).collect()] == [1, 4, 2, 2, 4, 3, 3, 4]


def test_split_is_exact_and_stable(spark):
    rows = spark.createDataFrame([(f"id{i}",) for i in range(101)], "item_id string")
    a = {r["item_id"]: r["split"] for r in FT.train_test_split(rows, "item_id").collect()}
    b = {r["item_id"]: r["split"] for r in FT.train_test_split(rows.repartition(7).orderBy(F.rand(3)), "item_id").collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.2 * 101)
    c = {r["item_id"]: r["split"] for r in FT.train_test_split(rows, "item_id", seed=7).collect()}
    assert c != a


def test_stratified_split_counts(spark):
    rows = spark.createDataFrame([(f"id{i}", 1 if i % 4 == 0 else 0) for i in range(200)], "item_id string, label int")
    split = FT.stratified_split(rows, "item_id", "label").collect()
    for label, n in ((1, 50), (0, 150)):
        part = [r["split"] for r in split if r["label"] == label]
        n_test = math.floor(0.15 * n + 0.5)
        assert part.count("test") == n_test
        assert part.count("val") == math.floor((n - n_test) * 0.15 / 0.85 + 0.5)


def test_folds_differ_by_at_most_one(spark):
    rows = spark.createDataFrame([(f"id{i}",) for i in range(53)], "item_id string")
    sizes = [r["count"] for r in FT.assign_folds(rows, "item_id", 5).groupBy("fold").count().collect()]
    assert sorted(sizes) == [10, 10, 11, 11, 11]


def test_robust_scale_keeps_zero_spread(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([0, 0, 0, 0, 1])], "item_id string, f double")
    rows = FT.robust_scale_long(df, ["f"]).collect()
    assert all(r["divisor"] == 1.0 and r["scaled"] == r["value"] for r in rows)


def test_regression_metrics_check_values(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (40.0, 30.0)], "actual double, predicted double")
    m = RG.regression_metrics(df).first()
    assert m["r2"] == pytest.approx(0.768571, abs=1e-6)
    assert m["mae"] == pytest.approx(4.666667, abs=1e-6)
    assert m["rmse"] == pytest.approx(6.0)
    assert m["mape"] == pytest.approx(0.183333, abs=1e-6)
    assert m["smape"] == pytest.approx(19.093187, abs=1e-6)


def test_classification_metrics_check_values(spark):
    df = spark.createDataFrame(list(zip([1, 1, 0, 0, 0], [0.9, 0.5, 0.6, 0.2, 0.1])), "label int, probability double")
    m = EV.classification_metrics(df, pos_weight=1.5).first()
    assert m["accuracy"] == pytest.approx(0.6)
    assert m["precision"] == pytest.approx(0.5) and m["recall"] == pytest.approx(0.5) and m["f1"] == pytest.approx(0.5)
    assert m["auc_hard"] == pytest.approx(0.583333, abs=1e-6)
    assert m["auc_score"] == pytest.approx(0.833333, abs=1e-6)
    y = np.array([1, 1, 0, 0, 0.0])
    p = np.array([0.9, 0.5, 0.6, 0.2, 0.1])
    expected = np.mean(-(1.5 * y * np.log(p) + (1 - y) * np.log(1 - p)))
    assert m["log_loss"] == pytest.approx(expected)


def test_score_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.7), (0, 0.2)], "label int, probability double")
    assert EV.score_auc(df, "label", "probability").first()[0] == pytest.approx(0.875)


def test_tfidf_check_values(spark):
    texts = spark.createDataFrame(
        [("a", "not official reprint", ""), ("b", "official reprint copy", ""), ("c", "a clean copy", "")],
        "item_id string, title string, description string",
    )
    analyzed = TF.analyze_fields(texts, fields=("title",))
    vocab = {r["term"]: r for r in TF.fit_vocabulary(analyzed).collect()}
    assert sorted(vocab) == ["copy", "official", "official reprint", "reprint"]
    assert [vocab[t]["idx"] for t in sorted(vocab)] == [0, 1, 2, 3]
    assert all(r["idf"] == pytest.approx(1.287682, abs=1e-6) for r in vocab.values())
    weights = {(r["item_id"], r["term"]): r["weight"] for r in TF.tfidf(analyzed, TF.fit_vocabulary(analyzed)).collect()}
    assert weights[("a", "official")] == pytest.approx(0.577350, abs=1e-6)
    assert weights[("b", "copy")] == pytest.approx(0.5)
    assert weights[("c", "copy")] == pytest.approx(1.0)
    unseen = spark.createDataFrame([("n", "official bootleg", "")], "item_id string, title string, description string")
    rate = TF.oov_rate(TF.analyze_fields(unseen, fields=("title",)), TF.fit_vocabulary(analyzed), fields=("title",)).first()
    assert rate["oov_rate"] == pytest.approx(2 / 3)


def test_analyze_terms(spark):
    df = spark.createDataFrame([("i", "Don't buy a Café-Reprint x", "")], "item_id string, title string, description string")
    (row,) = TF.analyze_fields(df, fields=("title",)).collect()
    # "don" (from "Don't") is in the stop-word list; the lone "x" is too short.
    assert row["terms"] == ["buy", "café", "reprint", "buy café", "café reprint"]


def test_distinct_texts_give_the_same_terms(spark):
    rows = [
        ("a", "Light Novel Vol 3", "The official reprint, not a bootleg"),
        ("b", "Light Novel Vol 3", "The official reprint, not a bootleg"),
        ("a", None, "   "),
        ("c", "", None),
        ("d", "Café Édition vol vol", "the the and"),
        ("e", "Light Novel Vol 3", "different text here"),
    ]
    df = spark.createDataFrame(rows, "item_id string, title string, description string")
    per_row = {tuple(r) for r in TF.distinct_terms(TF.analyze_fields(df)).collect()}
    distinct = {tuple(r) for r in TF.distinct_terms(TF.analyze_distinct_texts(df.drop("item_id"))).collect()}
    assert per_row == distinct and ("description", "official reprint") in distinct
    # A null title counts as "", so the five titles hold three distinct texts.
    analyzed = TF.analyze_distinct_texts(df.drop("item_id"))
    assert analyzed.filter("field = 'title'").count() == 3


def test_clean_text_pair(spark):
    df = spark.createDataFrame(
        [("a", None, " \t", 0), ("b", None, "text", 70), ("c", "  ", None, 0)],
        "item_id string, title string, description string, text_risk_score int",
    )
    rows = {r["item_id"]: r for r in TF.clean_text_pair(df).collect()}
    assert set(rows) == {"b"} and rows["b"]["title"] == ""


def test_sorted_rank_matches_python(spark):
    words = ["b", "ab", "a", "zz", "é", "abc", "b b", "B"]
    df = spark.createDataFrame([("f", w) for w in words], "field string, term string")
    got = {r["term"]: r["_rank"] for r in TF.sorted_rank(df.repartition(3), "term", ["field"]).collect()}
    expected = {w: i for i, w in enumerate(sorted(words, key=lambda s: s.encode("utf-8")))}
    assert got == expected


def test_sorted_rank_of_a_common_prefix(spark):
    """Thousands of values that begin alike are spread over partitions and still ranked exactly."""
    df = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("field"), F.format_string("same %06d", "id").alias("term"))
    found = TF.sorted_rank(df.repartition(8), "term", ["field"])
    within = F.row_number().over(Window.partitionBy("field").orderBy("term")) - 1
    assert found.withColumn("want", within).filter("_rank <> want").isEmpty()
    assert {tuple(r) for r in found.select("field", "_group_rows").distinct().collect()} == {("a", 6667), ("b", 13333)}


def test_histogram_covers_all_rows(spark):
    df = spark.createDataFrame([("m", float(v)) for v in [1, 2, 2, 3, 10]], "measure string, v double")
    bins = PR.histogram(df, "measure", "v", 4).orderBy("bin").collect()
    assert [b["n"] for b in bins] == [4, 0, 0, 1]
    const = spark.createDataFrame([("m", 5.0), ("m", 5.0)], "measure string, v double")
    cb = PR.histogram(const, "measure", "v", 4).orderBy("bin").collect()
    assert cb[0]["lower"] == 4.5 and cb[-1]["upper"] == 5.5 and sum(b["n"] for b in cb) == 2


def test_density_matches_numpy(spark):
    values = [1.0, 2.0, 2.5, 4.0, 7.0]
    df = spark.createDataFrame([("m", v) for v in values], "measure string, v double")
    got = PR.density_curve(df, "measure", "v", 5).orderBy("point").collect()
    v = np.array(values)
    h = v.std(ddof=1) * len(v) ** (-0.2)
    xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 5)
    dens = [np.mean(np.exp(-0.5 * ((x - v) / h) ** 2)) / (h * math.sqrt(2 * math.pi)) for x in xs]
    assert [r["x"] for r in got] == pytest.approx(list(xs))
    assert [r["density"] for r in got] == pytest.approx(dens)


def test_box_stats_whiskers(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0]
    df = spark.createDataFrame([("g", v) for v in vals], "value string, price double")
    r = PR.box_stats(df, "value", "price").first()
    assert (r["q1"], r["median"], r["q3"]) == (2.0, 3.0, 4.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 4.0, 1)


def test_crosstab_fills_missing_cells(spark):
    df = spark.createDataFrame([(True, "New"), (True, "Used"), (False, "New")], "is_us boolean, condition string")
    got = {(r["is_us"], r["value"]): (r["n"], r["share"]) for r in PR.crosstab(df, "is_us", "condition", True).collect()}
    assert got[(False, "Used")] == (0, 0.0) and got[(True, "New")] == (1, 0.5)


def test_text_pipeline_matches_brute_force(spark, data_root):
    import os
    import re
    from collections import Counter

    from tomescope.plans import text as TX

    data_dir = os.path.join(data_root, "sf0.01")
    stops = set(TF.english_stop_words())
    token = re.compile(r"\b\w\w+\b")

    def terms(text):
        kept = [t for t in token.findall(text.lower()) if t not in stops]
        return kept + [f"{a} {b}" for a, b in zip(kept, kept[1:])]

    rows = TX.clean_text_pair(spark, data_dir).collect()
    analyzed = {(r["item_id"], f): terms(r[f]) for r in rows for f in ("title", "description")}
    got = {(r["item_id"], r["field"]): list(r["terms"]) for r in TX.analyze_text(spark, data_dir).collect()}
    assert got == analyzed

    vocab = {}
    for field, cap in TF.MAX_FEATURES.items():
        n = sum(1 for (_, f) in analyzed if f == field)
        df, count = Counter(), Counter()
        for (_, f), ts in analyzed.items():
            if f == field:
                count.update(ts)
                df.update(set(ts))
        kept = sorted((t for t in df if df[t] >= 2), key=lambda t: (-count[t], t.encode("utf-8")))[:cap]
        for i, t in enumerate(sorted(kept, key=lambda t: t.encode("utf-8"))):
            vocab[(field, t)] = (i, df[t], count[t], math.log((1 + n) / (1 + df[t])) + 1)
    got_vocab = {(r["field"], r["term"]): (r["idx"], r["df"], r["term_count"], r["idf"])
                 for r in TX.fit_vocabulary(spark, data_dir).collect()}
    assert got_vocab.keys() == vocab.keys()
    for key, (i, d, c, idf) in vocab.items():
        gi, gd, gc, gidf = got_vocab[key]
        assert (gi, gd, gc) == (i, d, c) and gidf == pytest.approx(idf)

    weights = {}
    for (item, field), ts in analyzed.items():
        raw = {t: k * vocab[(field, t)][3] for t, k in Counter(ts).items() if (field, t) in vocab}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        for t, w in raw.items():
            weights[(item, field, t)] = w / norm
    got_weights = {(r["item_id"], r["field"], r["term"]): r["weight"] for r in TX.tfidf_vectors(spark, data_dir).collect()}
    assert got_weights.keys() == weights.keys()
    assert all(got_weights[k] == pytest.approx(v) for k, v in weights.items())


def test_drift_reports_match_brute_force(spark, data_root):
    import os
    import re

    from tomescope.plans import text as TX
    from tomescope.sources.tables import read_table

    data_dir = os.path.join(data_root, "sf0.01")
    stops = set(TF.english_stop_words())
    token = re.compile(r"\b\w\w+\b")

    def terms(text):
        kept = [t for t in token.findall((text or "").lower()) if t not in stops]
        return kept + [f"{a} {b}" for a, b in zip(kept, kept[1:])]

    vocab = {(r["field"], r["term"]) for r in TX.fit_vocabulary(spark, data_dir).collect()}
    updates = read_table(spark, data_dir, "listing_updates").filter("item_id IS NOT NULL").collect()
    rates, samples, counts = {}, set(), {}
    for field in ("title", "description"):
        distinct = {t for u in updates for t in terms(u[field])}
        oov = sorted((t for t in distinct if (field, t) not in vocab), key=lambda t: t.encode("utf-8"))
        rates[field] = (len(distinct), len(oov), len(oov) / len(distinct) if distinct else 0.0)
        step = max(1, len(oov) // 40)
        samples |= {(field, i, t) for i, t in enumerate(oov) if i % step == 0}
        counts[field] = (sum(" " not in t for t in oov), sum(" " in t for t in oov))
    got = {r["field"]: (r["distinct_terms"], r["oov_terms"], r["oov_rate"]) for r in TX.oov_rate(spark, data_dir).collect()}
    assert got.keys() == rates.keys()
    for field, (d, o, rate) in rates.items():
        assert got[field][:2] == (d, o) and got[field][2] == pytest.approx(rate)
    breakdown = TX.oov_breakdown(spark, data_dir).collect()
    assert {(r["field"], r["sample_no"], r["term"]) for r in breakdown if r["kind"] == "sample"} == samples
    assert {r["field"]: (r["n_unigrams"], r["n_bigrams"]) for r in breakdown if r["kind"] == "counts"} == counts


def test_terms_are_weighted_row_by_row(spark):
    terms = [("a", "title", ["saga", "vol", "saga", "new"]), ("b", "title", ["new"]), ("a", "description", ["vol"])]
    analyzed = spark.createDataFrame(terms, "item_id string, field string, terms array<string>")
    words = [("title", "saga", 0, 1.5), ("title", "vol", 1, 4.0), ("description", "vol", 0, 2.0)]
    found = TF.tfidf(analyzed, spark.createDataFrame(words, "field string, term string, idx int, idf double"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "description", "vol", 0, 1.0), ("a", "title", "saga", 0, pytest.approx(0.6)), ("a", "title", "vol", 1, pytest.approx(0.8))]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_counts_terms_without_a_record_for_each(spark):
    rows = [("1", "title", ["saga", "vol", "saga"]), ("2", "title", ["saga"]), ("3", "title", []), ("4", "title", ["vol", "box"])]
    analyzed = spark.createDataFrame(rows, "item_id string, field string, terms array<string>")
    vocabulary = TF.fit_vocabulary(analyzed, min_df=1)
    assert {r.term: (r.idx, r.df, r.term_count) for r in vocabulary.collect()} == {"box": (0, 1, 1), "saga": (1, 2, 3), "vol": (2, 2, 2)}
    assert "lambda" not in vocabulary._jdf.queryExecution().toString()


def test_splits_and_vocabularies_send_no_table_through_the_driver(spark):
    rows = spark.createDataFrame([(f"id{i}", "red book") for i in range(20)], "item_id string, title string")
    vocabulary = TF.fit_vocabulary(TF.analyze_fields(rows, fields=("title",)))
    for found, n in ((FT.train_test_split(rows, "item_id"), 20), (vocabulary, 3)):
        assert len(found.collect()) == n
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
