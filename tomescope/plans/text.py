"""Counterfeit-risk text jobs: classifier input, labels, TF-IDF, drift and the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.models import classifier as NN
from tomescope.operators import evaluation as EV
from tomescope.operators import features as FT
from tomescope.operators import text_features as TF
from tomescope.plans.facts import listing_analysis, listing_facts
from tomescope.sources.saved import current_model, is_trained, save_record
from tomescope.sources.tables import new_run_dir, read_table, write_table

RISK_CLASSIFIER = "risk_classifier"


def classifier_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with its staged description: item_id, title, description,
    text_risk_score, read from the analysis rows written by the facts build."""
    return listing_analysis(spark, data_dir).select("item_id", "title", "description", "text_risk_score")


def clean_text_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.clean_text_pair(classifier_input(spark, data_dir))


def weak_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.weak_labels(clean_text_pair(spark, data_dir)).select("item_id", "label", "pos_weight")


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.analyze_fields(clean_text_pair(spark, data_dir))


def analyzed_terms(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The classifier input's terms, written once to the run folder: the fit
    reads them once per field and once for the row counts, and tokenising
    every row again for each read would cost more than the write."""
    return write_table(TF.analyze_fields(clean_text_pair(spark, data_dir)), f"{run}/terms")


def vocabularies_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.fit_vocabulary(analyzed_terms(spark, data_dir, new_run_dir(spark, "vocabulary")))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabularies_of(spark, data_dir)


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights over vocabularies fitted on the same rows.  The analysed
    terms feed both the fit and the weighting, so they are written once to the
    run folder (which also cuts the lineage) and read back twice."""
    run = new_run_dir(spark, "tfidf_vectors")
    analyzed = analyzed_terms(spark, data_dir, run)
    vocab = write_table(TF.fit_vocabulary(analyzed), f"{run}/vocabularies")
    return TF.tfidf(analyzed, vocab)


def vocabulary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.vocabulary_report(vocabularies_of(spark, data_dir))


def new_listing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct titles and descriptions of the update feed's rows with an
    id (nulls as empty text), with their terms."""
    updates = read_table(spark, data_dir, "listing_updates").filter(F.col("item_id").isNotNull())
    return TF.analyze_distinct_texts(updates.select("title", "description"))


def oov_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return TF.oov_rate(new_listing_texts(spark, data_dir), vocabularies_of(spark, data_dir))


def oov_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unknown terms are written once: the counts, the bucket sizes and the
    ranked sample each read them."""
    run = new_run_dir(spark, "oov_breakdown")
    oov = write_table(TF.oov_terms(new_listing_texts(spark, data_dir), vocabularies_of(spark, data_dir)), f"{run}/oov_terms")
    return TF.oov_breakdown(oov)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = weak_risk_labels(spark, data_dir)
    split = FT.stratified_split(labels, "item_id", "label")
    run = new_run_dir(spark, "stratified_split")
    split_report(split).write.mode("overwrite").parquet(f"{run}/split_report")
    return split.select("item_id", "label", "split")


def split_report(split: DataFrame) -> DataFrame:
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.bround(100.0 * F.avg(F.col("label").cast("double")), 2).alias("positive_pct")
    )


def stand_in_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = TF.weak_labels(clean_text_pair(spark, data_dir))
    lengths = listing_facts(spark, data_dir).select("item_id", "title_length")
    tl = F.col("title_length").cast("double")
    p = F.when(tl <= 0, F.lit(0.0)).otherwise(tl / (tl + 40.0))
    return labels.join(lengths, "item_id").select("item_id", "label", "pos_weight", p.alias("probability"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = stand_in_classification(spark, data_dir)
    weight = scored.select("pos_weight").first()
    return EV.classification_metrics(scored, "label", "probability", weight["pos_weight"] if weight else None)


def sparse_rows(weighted: DataFrame) -> DataFrame:
    """One row per listing with (index, weight) arrays per field, sorted by index."""
    t, d = (F.any_value(F.when(F.col("field") == f, F.col("weights")), F.lit(True)).alias(f) for f in TF.FIELDS)
    return weighted.groupBy("item_id").agg(t, d).select(
        "item_id", F.col("title.idx").alias("t_idx"), F.col("title.weight").alias("t_w"),
        F.col("description.idx").alias("d_idx"), F.col("description.weight").alias("d_w"),
    )


def network_input(labelled_split: DataFrame, analyzed: DataFrame, vocab: DataFrame) -> DataFrame:
    """The rows as the network reads them; ``analyzed`` has their terms."""
    vectors = sparse_rows(TF.term_weights(analyzed, vocab))
    empty_i, empty_w = F.array().cast("array<int>"), F.array().cast("array<double>")
    return labelled_split.select("item_id", "label", "split").join(vectors, "item_id", "left").select(
        "item_id", "label", "split",
        F.coalesce("t_idx", empty_i).alias("t_idx"), F.coalesce("t_w", empty_w).alias("t_w"),
        F.coalesce("d_idx", empty_i).alias("d_idx"), F.coalesce("d_w", empty_w).alias("d_w"),
    )


def metrics_dict(scored: DataFrame, pos_weight: float) -> dict:
    return EV.classification_metrics(scored, "label", "probability", pos_weight).first().asDict()


def train_classifier(spark: SparkSession, data_dir: str, out_dir: str, settings: NN.NetSettings = NN.NetSettings()) -> dict:
    rows = TF.weak_labels(clean_text_pair(spark, data_dir)).drop("pos_weight")
    split = FT.stratified_split(rows, "item_id", "label")
    split.write.mode("overwrite").parquet(f"{out_dir}/split")
    split = spark.read.parquet(f"{out_dir}/split")
    split_report(split).write.mode("overwrite").parquet(f"{out_dir}/split_report")
    # Written once: the fit reads the terms several times, and the network's input once more.
    analyzed = write_table(TF.analyze_fields(split, keep=("item_id", "split")), f"{out_dir}/terms")
    vocab = TF.fit_vocabulary(analyzed.filter(F.col("split") == "train"))
    vocab.write.mode("overwrite").parquet(f"{out_dir}/vocabularies")
    vocab = spark.read.parquet(f"{out_dir}/vocabularies")
    widths_row = vocab.groupBy("field").agg(F.count(F.lit(1)).alias("n")).collect()
    widths_map = {r["field"]: r["n"] for r in widths_row}
    widths = (max(widths_map.get("title", 0), 1), max(widths_map.get("description", 0), 1))
    data = network_input(split, analyzed, vocab)
    data.write.mode("overwrite").parquet(f"{out_dir}/network_input")
    data = spark.read.parquet(f"{out_dir}/network_input")
    train = data.filter(F.col("split") == "train")
    val = data.filter(F.col("split") == "val")
    pos_weight = TF.positive_weight(train) or 1.0
    params, history, best_epoch = NN.fit(train, val, widths, pos_weight, settings, metrics_dict)
    blob = NN.pack(params)
    spark.createDataFrame([(bytearray(blob), widths[0], widths[1], float(pos_weight))],
                          "params binary, n_title int, n_desc int, pos_weight double").write.mode("overwrite").parquet(
        f"{out_dir}/model"
    )
    params_b = spark.sparkContext.broadcast(blob)
    test_scored = NN.score(data.filter(F.col("split") == "test"), params_b, widths, ["item_id", "label"])
    EV.classification_metrics(test_scored, "label", "probability", pos_weight).write.mode("overwrite").json(
        f"{out_dir}/test_metrics"
    )
    for h in history:
        h["is_best"] = h["epoch"] == best_epoch
    return {"history": history, "model": f"{out_dir}/model", "vocabularies": f"{out_dir}/vocabularies"}


HISTORY_SCHEMA = (
    "epoch int, train_loss double, val_loss double, val_accuracy double, val_precision double, val_recall double, "
    "val_f1 double, val_auc double, learning_rate double, is_best boolean"
)


def trained_classifier(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Output locations of the classifier fitted on the present raw listings, which is
    trained first where no session has done so."""
    if not is_trained(spark, data_dir, RISK_CLASSIFIER):
        train_risk_classifier(spark, data_dir)
    return current_model(spark, data_dir, RISK_CLASSIFIER)


def train_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    out = train_classifier(spark, data_dir, new_run_dir(spark, "train_risk_classifier"))
    history = out.pop("history")
    save_record(spark, data_dir, RISK_CLASSIFIER, out)
    cols = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(h[c] for c in cols) for h in history], HISTORY_SCHEMA)


def score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every classifier-input listing with the saved vocabularies and network."""
    out = trained_classifier(spark, data_dir)
    model = spark.read.parquet(out["model"]).first()
    vocab = spark.read.parquet(out["vocabularies"])
    rows = clean_text_pair(spark, data_dir).withColumn("label", F.lit(0)).withColumn("split", F.lit("score"))
    data = network_input(rows, TF.analyze_fields(rows), vocab)
    params_b = spark.sparkContext.broadcast(bytes(model["params"]))
    scored = NN.score(data, params_b, (model["n_title"], model["n_desc"]), ["item_id"])
    return scored
