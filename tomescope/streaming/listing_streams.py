"""Structured Streaming forms of the listing upsert and of the counterfeit watch.

Both read the update feed as a file stream of load batches (one folder or file
per ``batch_id``, as the loader lands them) and keep a Spark checkpoint, so a
stopped query resumes after the last committed micro-batch.

``upsert_stream`` keeps the base table and appends each micro-batch as a small
delta; a reader merges both in one aggregate whose result does not depend on how
the feed was cut into files and micro-batches.  A replayed micro-batch overwrites
its own delta.  After every ``DELTAS`` micro-batches their deltas are compacted to the
updates that still matter, so readers never meet more than a few hundred deltas.

``risk_stream`` scores every update row with the listing rules (row-local, no
state).  The scores of each micro-batch are landed as a delta, compacted like those of
the upsert, and a reader keeps those of each listing's greatest ``update_id``.  Updates
that move a listing into another risk category are appended to a change log as they
occur, also several of one listing that arrive together.

``risk_change_stream`` logs every change of category in the order of ``update_id``,
which may not be the order of arrival.  It lands the scores of each micro-batch, and
derives the log from all landed scores, so late updates move the changes around them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.functions import columns as C
from tomescope.functions import patterns as P
from tomescope.operators import analysis as A
from tomescope.operators import history as H
from tomescope.operators import staging as S
from tomescope.operators import upsert as U
from tomescope.sources.schemas import LISTING_UPDATES
from tomescope.sources.versioned import VersionedTable

SCORE_COLUMNS = ["text_risk_score", "price_risk_score", "total_risk_score", "risk_category"]


def feed_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LISTING_UPDATES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(feed_dir)


#: Micro-batches whose deltas are compacted together.
DELTAS = 200


@dataclass(frozen=True)
class Deltas:
    """Rows that a stream has landed, one delta for each micro-batch.

    Deltas lie in generations of ``DELTAS`` micro-batches.  ``compacted`` is a
    versioned table of the rows that still matter up to a generation, which its
    commit log names.  A compaction that stops half way leaves the former version and
    all its deltas in place.
    """

    spark: SparkSession
    root: str

    def essential(self, rows: DataFrame) -> DataFrame:
        """The rows that can still matter, whatever arrives later."""
        raise NotImplementedError

    def delta_path(self, epoch_id: int) -> str:
        return f"{self.root}/deltas/generation={epoch_id // DELTAS}/epoch={epoch_id}"

    def land(self, micro: DataFrame, epoch_id: int) -> DataFrame:
        """Writes a micro-batch and returns it as written; a replay overwrites its own delta."""
        if epoch_id and epoch_id % DELTAS == 0:
            self.compact(epoch_id // DELTAS - 1)
        micro.write.mode("overwrite").parquet(self.delta_path(epoch_id))
        return self.spark.read.schema(micro.schema).parquet(self.delta_path(epoch_id))

    def updates(self, last: int | None = None, before: int | None = None) -> DataFrame | None:
        """All rows that still matter, or None before any has arrived.

        They end with the generation ``last``, or with the micro-batch ahead of ``before``."""
        compacted = VersionedTable(self.spark, f"{self.root}/compacted")
        known = compacted.current()
        parts = [] if known is None else [compacted.read()]
        generation = 0 if known is None else known.batch_id + 1
        while last is None or generation <= last:
            try:
                rows = self.spark.read.parquet(f"{self.root}/deltas/generation={generation}")
            except AnalysisException:  # nothing has arrived yet
                break
            parts.append((rows if before is None else rows.filter(F.col("epoch") < before)).drop("epoch"))
            generation += 1
        return reduce(DataFrame.unionByName, parts) if parts else None

    def compact(self, generation: int) -> None:
        """Compacts all deltas up to a complete generation, unless that has been done."""
        compacted = VersionedTable(self.spark, f"{self.root}/compacted")
        known, updates = compacted.current(), self.updates(generation)
        if updates is not None and (known is None or known.batch_id < generation):
            compacted.publish(self.essential(updates), batch_id=generation)


class UpsertedListings(Deltas):
    """A base table and the updates that a stream has landed on it."""

    def essential(self, rows: DataFrame) -> DataFrame:
        return U.essential_updates(rows)

    def read(self) -> DataFrame:
        base, updates = self.spark.read.parquet(f"{self.root}/base"), self.updates()
        return base if updates is None else U.apply_updates(base, updates)


class CurrentScores(Deltas):
    """The scores of each listing's newest update, as far as a stream has seen it."""

    def essential(self, rows: DataFrame) -> DataFrame:
        return current_scores(rows)

    def read(self) -> DataFrame:
        scores = self.updates()
        if scores is None:
            raise LookupError(f"no scores have been landed under {self.root}")
        return current_scores(scores)


def upsert_stream(spark: SparkSession, raw: DataFrame, feed_dir: str, out_dir: str,
                  files_per_trigger: int | None = None) -> UpsertedListings:
    """Runs the streaming upsert until the landed feed is consumed; returns the table."""
    table = UpsertedListings(spark, f"{out_dir}/raw_listings")
    # An existing base stays; later runs only add deltas.
    raw.select(*U.TABLE_COLUMNS).write.mode("ignore").parquet(f"{table.root}/base")

    def land(micro: DataFrame, epoch_id: int) -> None:
        table.land(micro, epoch_id)

    query = (
        feed_stream(spark, feed_dir, files_per_trigger)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def score_update_rows(updates: DataFrame, rules: P.RiskRules = P.DEFAULT_RULES) -> DataFrame:
    """Risk scores of each update row on its own, after staging cleaning; rows
    staging would drop (null or merchandise title) get null scores."""
    rows = updates.filter(F.col("item_id").isNotNull())
    norm = rows.select(
        "item_id", "update_id", "fetched_at",
        F.when(F.col("price") > 0, F.col("price")).alias("price"),
        F.trim("title").alias("title"),
        F.upper(F.trim("currency")).alias("currency"),
        C.title_case(C.space_trim(F.col("condition"))).alias("condition"),
        F.upper(F.trim("seller_location")).alias("seller_location"),
        F.trim("description").alias("description"),
        "localized_aspects",
    )
    staged = S.title_stats(S.extract_aspects(S.flag_boxset(norm, rules)))
    scored = A.build_analysis(staged, rules)
    dropped = F.col("title").isNull() | F.coalesce(C.is_merchandise(F.col("title"), rules), F.lit(False))
    return scored.select(
        "item_id", "update_id", "fetched_at",
        *[F.when(~dropped, F.col(c)).alias(c) for c in SCORE_COLUMNS],
    )


def scored_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed with the risk scores of each row.

    The rules take far longer than reading, and a load may be one large file, which one
    task reads.  So the rows of a micro-batch are first dealt evenly to all cores."""
    updates = feed_stream(spark, feed_dir, files_per_trigger)
    return score_update_rows(updates.repartition(spark.sparkContext.defaultParallelism))


def current_scores(scored: DataFrame) -> DataFrame:
    """Per listing, the scores of the row with the greatest update_id."""
    best = F.max_by(F.struct("update_id", *SCORE_COLUMNS), F.col("update_id")).alias("cur")
    return scored.groupBy("item_id").agg(best).select("item_id", *[F.col(f"cur.{c}").alias(c) for c in ["update_id", *SCORE_COLUMNS]])


def category_moves(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """The newly scored updates that moved their listing into another risk category.

    ``old`` has the scores that arrived before.  Updates older than a listing's newest
    one there arrive too late to move it."""
    rows = new.dropDuplicates(["item_id", "update_id"]).withColumn("_new", F.lit(True))
    if old is not None:
        known = current_scores(old.join(new.select("item_id"), "item_id", "left_semi"))
        newest = known.select("item_id", F.col("update_id").alias("_newest"))
        later = F.col("_newest").isNull() | (F.col("update_id") > F.col("_newest"))
        rows = rows.join(newest, "item_id", "left").filter(later).drop("_newest")
        rows = rows.unionByName(known.withColumn("_new", F.lit(False)))
    moved = ~F.col("previous.risk_category").eqNullSafe(F.col("risk_category"))
    return H.with_previous(rows, "item_id", "update_id", ["risk_category"]).filter(F.col("_new") & moved).select(*new.columns)


def risk_stream(spark: SparkSession, feed_dir: str, out_dir: str, files_per_trigger: int | None = None) -> CurrentScores:
    """Runs the streaming counterfeit watch until the landed feed is consumed."""
    table = CurrentScores(spark, f"{out_dir}/current")
    changes = f"{out_dir}/category_changes"

    def merge(micro: DataFrame, epoch_id: int) -> None:
        new = table.land(micro, epoch_id)
        # A replay writes the same folder, and does not compare the delta with itself.
        category_moves(new, table.updates(before=epoch_id)).write.mode("overwrite").parquet(f"{changes}/epoch={epoch_id}")

    query = (
        scored_stream(spark, feed_dir, files_per_trigger)
        .select("item_id", "update_id", *SCORE_COLUMNS)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table


def risk_change_stream(spark: SparkSession, feed_dir: str, out_dir: str, files_per_trigger: int | None = None) -> VersionedTable:
    """Scores the landed feed until it is consumed, then publishes the log of category changes.

    A replayed micro-batch overwrites its own scores.  Readers see a complete log or
    the one before."""
    table, scores = VersionedTable(spark, f"{out_dir}/category_changes"), f"{out_dir}/scores"

    def land(micro: DataFrame, epoch_id: int) -> None:
        micro.write.mode("overwrite").parquet(f"{scores}/epoch={epoch_id}")

    scored = scored_stream(spark, feed_dir, files_per_trigger)
    query = (
        scored.select("item_id", "update_id", "fetched_at", "total_risk_score", "risk_category")
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    landed = spark.read.parquet(scores)
    last = landed.agg(F.max("epoch")).first()[0]
    if table.last_batch() != last:  # the log is not worked out again if nothing has arrived
        table.publish(H.category_changes(landed), batch_id=last)
    return table
