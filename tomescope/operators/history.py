"""Values in the order of a feed: what came before a row, and runs of equal values.

One listing can hold a large share of all updates.  Its rows are therefore cut into
ranges of the order column.  Windows run inside a range, and each range gets what it
needs to know of earlier ones from a small table with one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Width of a range of the order column; a range never holds more rows of a key.
RANGE = 50_000


def _ranges(rows: DataFrame, order: str, width: int) -> DataFrame:
    return rows.withColumn("_range", F.floor(F.col(order) / width))


def with_previous(rows: DataFrame, key: str, order: str, values: list[str], width: int = RANGE) -> DataFrame:
    """Adds ``previous``, a struct of ``values`` in the key's row directly before; null for its first row.

    ``order`` is a whole number that is unique within a key.
    """
    cut = _ranges(rows, order, width)
    value = F.struct(*values)
    lasts = cut.groupBy(key, "_range").agg(F.max_by(value, order).alias("_last"))
    carried = lasts.select(key, "_range", F.lag("_last").over(Window.partitionBy(key).orderBy("_range")).alias("_carried"))
    inside = F.lag(value).over(Window.partitionBy(key, "_range").orderBy(order))
    known = cut.withColumn("_inside", inside).join(carried, [key, "_range"])
    return known.withColumn("previous", F.coalesce("_inside", "_carried")).drop("_range", "_inside", "_carried")


def running_count(rows: DataFrame, key: str, order: str, flag: str, name: str, width: int = RANGE) -> DataFrame:
    """Adds how many of the key's rows up to this one have ``flag`` set."""
    cut = _ranges(rows, order, width)
    totals = cut.groupBy(key, "_range").agg(F.count_if(flag).alias("_total"))
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(key, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    counted = cut.withColumn("_inside", F.count_if(flag).over(inside)).join(offsets, [key, "_range"])
    return counted.withColumn(name, (F.col("_offset") + F.col("_inside")).cast("int")).drop("_range", "_inside", "_offset")


def runs_of_equal(rows: DataFrame, key: str, order: str, values: list[str], width: int = RANGE) -> DataFrame:
    """Adds ``run``: numbers a key's runs of consecutive rows with equal ``values`` from 1; nulls are equal."""
    starts = ~F.col("previous").eqNullSafe(F.struct(*values))
    known = with_previous(rows, key, order, values, width).withColumn("_starts", starts)
    return running_count(known, key, order, "_starts", "run", width).drop("previous", "_starts")


def price_periods(updates: DataFrame, width: int = RANGE) -> DataFrame:
    """One row per period in which a listing's price and currency stayed the same.

    ``updates`` has cleaned ``price`` and ``currency``, one row per ``update_id``.
    """
    runs = runs_of_equal(updates, "item_id", "update_id", ["price", "currency"], width)
    periods = runs.groupBy("item_id", F.col("run").alias("period_no")).agg(
        F.any_value("price").alias("price"),
        F.any_value("currency").alias("currency"),
        F.min_by("fetched_at", "update_id").alias("started_at"),
        F.min("update_id").alias("first_update_id"),
        F.max("update_id").alias("last_update_id"),
        F.count(F.lit(1)).alias("n_updates"),
    )
    lasts = periods.groupBy("item_id").agg(F.max("period_no").alias("_last"))
    known = with_previous(periods, "item_id", "period_no", ["price", "currency"], width).join(lasts, "item_id")
    before = F.col("previous.price")
    comparable = F.col("previous").isNotNull() & F.col("currency").eqNullSafe(F.col("previous.currency"))
    change = F.lit(100.0) * (F.col("price") - before).cast("double") / before.cast("double")
    return known.select(
        "item_id", "period_no", "price", "currency", "started_at", "first_update_id", "last_update_id", "n_updates",
        before.alias("previous_price"),
        F.when(comparable, change).alias("change_pct"),
        (F.col("period_no") == F.col("_last")).alias("is_current"),
    )


def category_changes(scored: DataFrame, width: int = RANGE) -> DataFrame:
    """The updates that moved a listing into another risk category, copies of an update counted once."""
    rows = scored.dropDuplicates(["item_id", "update_id"])
    known = with_previous(rows, "item_id", "update_id", ["risk_category"], width)
    before = F.col("previous.risk_category")
    return known.filter(~before.eqNullSafe(F.col("risk_category"))).select(
        "update_id", "item_id", "fetched_at", before.alias("previous_category"), "risk_category", "total_risk_score"
    )


def lifecycle(fetches: DataFrame) -> DataFrame:
    """First and last good fetch of each item, and when it was first found delisted after the last good one.

    ``fetches`` has ``item_id``, ``fetched_at``, ``fetch_id``, ``http_status``, a flag
    ``good`` and the document's ``price`` and ``currency``.  Nothing is sorted: the
    outer fetches of an item come from one aggregate, and a second one takes the
    earliest of the delistings that lie after them.
    """
    at, good = F.struct("fetched_at", "fetch_id"), F.col("good")
    value = F.struct("fetched_at", "fetch_id", "price", "currency")
    seen = fetches.filter(good).groupBy("item_id").agg(
        F.min_by(value, at).alias("first"), F.max_by(value, at).alias("last"), F.count(F.lit(1)).alias("good_fetches")
    )
    gone = fetches.filter(F.col("http_status") == 404).select("item_id", at.alias("at"))
    after = gone.join(seen.select("item_id", F.struct("last.fetched_at", "last.fetch_id").alias("last")), "item_id")
    delisted = after.filter(F.col("at") > F.col("last")).groupBy("item_id").agg(F.min("at.fetched_at").alias("delisted_at"))
    days = (F.unix_micros("delisted_at") - F.unix_micros("first.fetched_at")) / F.lit(86_400_000_000.0)
    return seen.join(delisted, "item_id", "left").select(
        "item_id",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        "good_fetches",
        F.col("first.price").alias("first_price"),
        F.col("first.currency").alias("first_currency"),
        F.col("last.price").alias("last_price"),
        F.col("last.currency").alias("last_currency"),
        "delisted_at",
        days.alias("days_listed"),
    )
