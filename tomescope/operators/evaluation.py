"""Binary classification figures for scored rows.

Confusion counts, log loss and the hard AUC come from one aggregate.  The score
AUC (Mann-Whitney, ties counting one half) needs, for every positive, the number
of negatives scored below it.  Rows are first reduced to one row per distinct
score with its positive and negative counts; scores are bucketed by value so
the running count of negatives is a window over the small bucket table plus a
window inside each bucket, never a global sort of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLIP = 1e-7


def confusion_and_loss(df: DataFrame, label: str, prob: str, pos_weight: float | None, threshold: float = 0.5) -> DataFrame:
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(prob).cast("double"), F.lit(CLIP)), F.lit(1 - CLIP))
    w = F.lit(1.0 if pos_weight is None else float(pos_weight))
    pred = F.col(prob) > F.lit(threshold)
    pos = F.col(label) == 1
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-(w * y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.count_if(pred & pos).alias("tp"),
        F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"),
        F.count_if(~pred & ~pos).alias("tn"),
    )


def score_auc(df: DataFrame, label: str, prob: str, buckets: int = 4096) -> DataFrame:
    """AUC of the score with ties counting one half (one row, null without both classes)."""
    per_score = df.groupBy(F.col(prob).cast("double").alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")
    )
    lo_hi = per_score.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([(None,)], "auc_score double")
    width = (hi - lo) / buckets if hi > lo else 1.0
    bucketed = per_score.withColumn("b", F.least(F.floor((F.col("s") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1)))
    sizes = bucketed.groupBy("b").agg(F.sum("neg").alias("bneg"))
    offsets = sizes.select("b", F.coalesce(F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off"))
    inside = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = bucketed.join(offsets, "b").withColumn("neg_below", F.col("off") + F.coalesce(F.sum("neg").over(inside), F.lit(0)))
    return below.agg(
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))), F.sum("pos") * F.sum("neg")).alias("auc_score")
    )


def classification_metrics(df: DataFrame, label: str = "label", prob: str = "probability", pos_weight: float | None = None) -> DataFrame:
    """n, weighted log loss, accuracy, precision, recall, F1 (0 on a zero
    denominator), hard AUC (mean of TPR and TNR) and score AUC, as one row."""
    c = confusion_and_loss(df, label, prob, pos_weight)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    tnr = ratio(tn, tn + fp)
    out = c.select(
        "n",
        "log_loss",
        ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        ratio(2 * precision * recall, precision + recall).alias("f1"),
        ((recall + tnr) / 2).alias("auc_hard"),
    )
    auc = score_auc(df, label, prob).first()["auc_score"]
    return out.withColumn("auc_score", F.lit(auc).cast("double"))
