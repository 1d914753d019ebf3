"""Merging batches of listing rows into the raw listing table.

``merge_batch`` is one upsert: existing listings get all seven payload columns
from the batch (nulls included) and keep ``created_at``; new listings are
inserted with ``created_at`` set to the batch row's fetch time.  Sides are
chosen by presence flags, never by ``coalesce``, so a null in the batch
overwrites a value in the table.  The merge is one full outer join on
``item_id``; the batch is first collapsed to one row per key with a map-side
combined ``max_by`` so a listing repeated many times in a batch costs one row
in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD = ["title", "price", "currency", "condition", "seller_location", "description", "localized_aspects"]
TABLE_COLUMNS = ["item_id", *PAYLOAD, "created_at"]


def merge_batch(table: DataFrame, collapsed: DataFrame, keyless: DataFrame | None = None) -> DataFrame:
    """Upserts a collapsed batch into the table; rows with a null id are kept,
    and ``keyless`` rows (already in table layout) are appended."""
    t = table.select(*TABLE_COLUMNS).filter(F.col("item_id").isNotNull()).withColumn("_in_table", F.lit(True)).alias("t")
    b = collapsed.withColumn("_in_batch", F.lit(True)).alias("b")
    joined = t.join(b, F.col("t.item_id") == F.col("b.item_id"), "full_outer")
    from_batch = F.coalesce(F.col("b._in_batch"), F.lit(False))
    in_table = F.coalesce(F.col("t._in_table"), F.lit(False))
    merged = joined.select(
        F.coalesce(F.col("t.item_id"), F.col("b.item_id")).alias("item_id"),
        *[F.when(from_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in PAYLOAD],
        F.when(in_table, F.col("t.created_at")).otherwise(F.col("b.fetched_at")).alias("created_at"),
    )
    kept_null_ids = table.select(*TABLE_COLUMNS).filter(F.col("item_id").isNull())
    out = merged.unionByName(kept_null_ids)
    if keyless is not None:
        out = out.unionByName(keyless.select(*TABLE_COLUMNS))
    return out


def keyless_updates(batch: DataFrame) -> DataFrame:
    """Update rows without an id, once per distinct update_id, in table layout.

    Rows sharing an update_id are copies of one delivery, so any of them will do."""
    rows = batch.filter(F.col("item_id").isNull())
    first = F.any_value(F.struct(*PAYLOAD, "fetched_at")).alias("row")
    return (
        rows.groupBy("update_id")
        .agg(first)
        .select(F.lit(None).cast("string").alias("item_id"), *[F.col(f"row.{c}").alias(c) for c in PAYLOAD], F.col("row.fetched_at").alias("created_at"))
    )


def apply_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Merges any part of the update feed, of one load batch or of many, in one step.

    A listing gets the payload of its greatest ``(batch_id, update_id)``.  A new
    listing was created when the last update of its first batch was fetched.  The
    order and grouping in which rows arrive, and repeated rows, make no difference.
    """
    newest = F.max_by(F.struct(*PAYLOAD), F.struct("batch_id", "update_id")).alias("row")
    created = F.max_by(F.struct("fetched_at"), F.struct(-F.col("batch_id"), F.col("update_id"))).alias("first")
    collapsed = updates.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(newest, created)
    return merge_batch(table, collapsed.select("item_id", "row.*", "first.fetched_at"), keyless_updates(updates))


def essential_updates(updates: DataFrame) -> DataFrame:
    """The updates that ``apply_updates`` can still need, whatever arrives later.

    Per listing these are its newest update and the one it was created with, and of
    updates without an id one per ``update_id``.
    """
    row = F.struct(*updates.columns)
    newest = F.max_by(row, F.struct("batch_id", "update_id"))
    created = F.max_by(row, F.struct(-F.col("batch_id"), F.col("update_id")))
    listed = updates.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.array(newest, created).alias("rows"))
    kept = listed.select(F.explode("rows").alias("row")).select("row.*")
    return kept.unionByName(updates.filter(F.col("item_id").isNull()).dropDuplicates(["update_id"]))


def apply_crawls(table: DataFrame, parsed: DataFrame) -> DataFrame:
    """Merges the parsed documents of any number of crawls in one step.

    ``parsed`` has each crawl's ``crawl_start``; crawls count in the order of it,
    then of ``crawl_id``.  A listing gets the payload of its last crawl, and there
    of its latest fetch, then greater fetch_id.  A new listing was created with the
    row that wins in its first crawl.  The result is that of merging crawl by crawl.
    """
    newest = F.max_by(F.struct(*PAYLOAD), F.struct("crawl_start", "crawl_id", "fetched_at", "fetch_id")).alias("row")
    earliest_crawl = F.struct(-F.unix_micros("crawl_start"), -F.col("crawl_id"), F.col("fetched_at"), F.col("fetch_id"))
    created = F.max_by("fetched_at", earliest_crawl).alias("fetched_at")
    collapsed = parsed.filter(F.col("item_id").isNotNull()).groupBy("item_id").agg(newest, created)
    return merge_batch(table, collapsed.select("item_id", "row.*", "fetched_at"))
