"""Price-model features, the pre-training gate and seeded splits.

Splits rank rows by ``md5(seed:key)``.  An exact global rank is built without a
global sort: rows fall into hash buckets (the first hex digits of the hash),
bucket sizes are counted, each bucket's offset is a running sum over that small
table, and a row's rank is its bucket offset plus its row number inside the
bucket.  Membership then depends only on the seed and the key, never on
partitioning or row order, and the work per bucket shrinks as buckets grow in
number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ordinal codes of the cleaned condition grades; anything else is 3.
CONDITION_CODES = {
    "Acceptable": 1,
    "Used": 2,
    "Good": 3,
    "Very Good": 4,
    "Like New": 5,
    "New": 6,
    "Brand New": 7,
}
CONDITION_DEFAULT = 3

NUMERIC_FEATURES = ["title_length", "title_word_count", "volume_count", "volume_tier_encoded", "condition_encoded"]
CATEGORICAL_FEATURES = ["currency", "seller_location"]
FLAG_FEATURES = ["is_boxset", "boxset_side_story_edition_included", "standalone_side_story_edition", "is_special_edition"]
SCALED_FEATURES = NUMERIC_FEATURES + FLAG_FEATURES
FEATURE_COLUMNS = [
    "title_length", "title_word_count", "volume_count", "volume_tier_encoded", "condition_encoded",
    "currency", "seller_location", *FLAG_FEATURES,
]
TARGET = "price"


def encode_condition(condition: Column) -> Column:
    codes = F.create_map(*[x for k, v in CONDITION_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(codes, condition), F.lit(CONDITION_DEFAULT)).cast("int")


def volume_tier(count: Column) -> Column:
    """1 for exactly one volume, 2 for 2-5, 3 for 6-15, else 4 (fractions between
    tiers and nulls included)."""
    return (
        F.when(count == 1, 1)
        .when((count >= 2) & (count <= 5), 2)
        .when((count >= 6) & (count <= 15), 3)
        .otherwise(4)
        .cast("int")
    )


def price_features(eligible_facts: DataFrame) -> DataFrame:
    """Model-ready rows: encoded condition and tier, 0/1 flags, target price."""
    return eligible_facts.select(
        "item_id",
        "title_length",
        "title_word_count",
        "volume_count",
        volume_tier(F.col("volume_count")).alias("volume_tier_encoded"),
        encode_condition(F.col("condition")).alias("condition_encoded"),
        "currency",
        "seller_location",
        *[F.col(c).cast("int").alias(c) for c in FLAG_FEATURES],
        F.col("price").cast("double").alias("price"),
    )


def training_gate(features: DataFrame, feature_columns: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Counts of bad rows after dropping null targets; ``passed`` when all are 0."""
    has_target = F.col(TARGET).isNotNull()
    missing = None
    for c in feature_columns:
        test = F.col(c).isNull()
        missing = test if missing is None else missing | test
    counts = features.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~has_target).alias("null_target_dropped"),
        F.count_if(has_target & (F.col(TARGET) < 0)).alias("negative_price"),
        F.count_if(has_target & missing).alias("missing_feature_rows"),
        F.count_if(has_target & (F.col("volume_count") < 0)).alias("negative_volume_count"),
    )
    return counts.withColumn(
        "passed",
        (F.col("negative_price") == 0) & (F.col("missing_feature_rows") == 0) & (F.col("negative_volume_count") == 0),
    )


class TrainingGateFailed(RuntimeError):
    pass


def enforce_gate(gate: DataFrame) -> dict:
    row = gate.collect()[0].asDict()
    if not row["passed"]:
        raise TrainingGateFailed(f"training gate failed: {row}")
    return row


def seeded_hash(key: Column, seed: int, salt: str = "") -> Column:
    return F.md5(F.concat(F.lit(f"{seed}{salt}:"), key.cast("string")))


def hash_rank(df: DataFrame, key: str, seed: int, by: list[str] | None = None, salt: str = "",
              bucket_digits: int = 3) -> DataFrame:
    """Adds ``_rank`` (1-based, by seeded hash, then key, within ``by``) and
    ``_group_rows`` (rows in the ``by`` group) to every row."""
    by = by or []
    h = seeded_hash(F.col(key), seed, salt)
    ranked = df.withColumn("_h", h).withColumn("_bucket", F.substring("_h", 1, bucket_digits))
    sizes = ranked.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    running = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = sizes.select(
        *by,
        "_bucket",
        F.coalesce(F.sum("_bucket_rows").over(running), F.lit(0)).alias("_offset"),
        F.sum("_bucket_rows").over(whole).alias("_group_rows"),
    )
    inside = Window.partitionBy(*by, "_bucket").orderBy("_h", key)
    # Merged, since the rows are shuffled by bucket for their numbers anyway and the driver need not send a table.
    return (
        ranked.join(offsets.hint("merge"), [*by, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(inside))
        .drop("_h", "_bucket", "_offset")
    )


def train_test_split(df: DataFrame, key: str = "item_id", test: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split``: exactly ``ceil(test * n)`` rows are ``test``."""
    ranked = hash_rank(df, key, seed)
    n_test = F.ceil(F.lit(test) * F.col("_group_rows"))
    return ranked.withColumn("split", F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop(
        "_rank", "_group_rows"
    )


def stratified_split(df: DataFrame, key: str, label: str, val: float = 0.15, test: float = 0.15, seed: int = 42) -> DataFrame:
    """Adds ``split`` (train/val/test) per label: test takes ``round(test * n)``
    of the label's rows, validation ``round(val / (1 - test))`` of the rest."""
    ranked = hash_rank(df, key, seed, by=[label])
    n = F.col("_group_rows")
    n_test = F.round(F.lit(test) * n)
    n_val = F.round((n - n_test) * F.lit(val / (1.0 - test)))
    split = F.when(F.col("_rank") <= n_test, "test").when(F.col("_rank") <= n_test + n_val, "val").otherwise("train")
    return ranked.withColumn("split", split).drop("_rank", "_group_rows")


def assign_folds(df: DataFrame, key: str = "item_id", folds: int = 5, seed: int = 42) -> DataFrame:
    """Adds ``fold`` 1..folds by seeded hash rank, so fold sizes differ by at most one."""
    ranked = hash_rank(df, key, seed, salt="fold")
    return ranked.withColumn("fold", (((F.col("_rank") - 1) % folds) + 1).cast("int")).drop("_rank", "_group_rows")


def iqr_divisors(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: the IQR of each column (linear interpolation), 1 where it is 0."""
    aggs = [F.percentile(F.col(c).cast("double"), [0.25, 0.75]).alias(c) for c in columns]
    q = df.agg(*aggs)
    return q.select(
        *[F.when((F.col(c)[1] - F.col(c)[0]) == 0, F.lit(1.0)).otherwise(F.col(c)[1] - F.col(c)[0]).alias(c) for c in columns]
    )


def robust_scale_long(df: DataFrame, columns: list[str] = SCALED_FEATURES, key: str = "item_id") -> DataFrame:
    """One row per (key, feature): value, divisor and value / divisor (no centring)."""
    div = iqr_divisors(df, columns).select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("divisor")) for c in columns])).alias("d")
    ).select("d.feature", "d.divisor")
    from tomescope.operators.profiling import stack

    long = stack(df, columns, "feature", "value", keep=[key])
    return long.join(F.broadcast(div), "feature").select(
        key, "feature", "value", "divisor", (F.col("value") / F.col("divisor")).alias("scaled")
    )


def category_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a categorical column, ascending (a small domain)."""
    return [r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().orderBy(column).collect()]


def feature_names(levels: dict[str, list[str]]) -> list[str]:
    names = [f"{c}_{v}" for c in CATEGORICAL_FEATURES for v in levels[c]]
    return names + FLAG_FEATURES + NUMERIC_FEATURES


def ceil_fraction(fraction: float, n: int) -> int:
    return math.ceil(fraction * n)
