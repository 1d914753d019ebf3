"""Ingestion jobs: search pages and fetched documents to the raw listing table.

Each function taking ``(spark, data_dir)`` is a job over the tables in
``data_dir``; side outputs (quarantine, reports, snapshots, table versions) go
to a fresh run folder under the session's work root.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tomescope.functions import columns as C
from tomescope.operators import documents as D
from tomescope.operators import history as H
from tomescope.operators import search as SR
from tomescope.operators import upsert as U
from tomescope.sources.schemas import ASPECTS
from tomescope.sources.tables import contents_version, new_run_dir, read_table, table_path, work_root, write_table
from tomescope.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

#: Two numbers each: about 30 MB in memory.
BROADCAST_CRAWLS = 1_000_000
SNAPSHOT_FIELDS = [
    "crawl_id", "fetch_id", "item_id", "title", "price", "currency", "condition",
    "seller_location", "description", "localized_aspects",
]


def pages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def fetches_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_fetches")


# Search stage ---------------------------------------------------------------


def expand_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.expand_search_terms(read_table(spark, data_dir, "crawl_keywords"))


def harvest_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.harvest_item_ids(pages_of(spark, data_dir))


def crawl_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per crawl in request order; failed searches are counted per
    crawl into the run's report folder."""
    pages = pages_of(spark, data_dir)
    run = new_run_dir(spark, "crawl_item_ids")
    SR.failed_searches(pages).write.mode("overwrite").parquet(f"{run}/failed_searches")
    return SR.first_seen_ids(SR.harvest_item_ids(pages))


def fetch_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.fetch_accounting(SR.harvest_item_ids(pages_of(spark, data_dir)), fetches_of(spark, data_dir))


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return SR.distinct_items_per_crawl(pages_of(spark, data_dir), fetches_of(spark, data_dir))


# Documents -----------------------------------------------------------------


def read_item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable flag, id and key count per successful fetch; unreadable bodies
    are quarantined with their fetch_id and counted."""
    fetches = fetches_of(spark, data_dir)
    run = new_run_dir(spark, "read_item_documents")
    quarantine = write_table(D.unreadable_documents(fetches), f"{run}/quarantine")
    log.info("unreadable documents: %d", quarantine.count())
    return D.document_summary(fetches)


def parse_item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = D.parse_items(D.readable_documents(fetches_of(spark, data_dir)))
    return parsed.drop("crawl_id", "price_text")


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = D.readable_documents(fetches_of(spark, data_dir)).filter(D.has_key("description"))
    from tomescope.functions.html import html_to_text as convert

    return docs.select("fetch_id", convert(F.col(f"{D.DOC}.description")).alias("text"))


def archive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest full document per item under a file-safe key, written as a keyed table."""
    latest = D.latest_document_per_item(D.readable_documents(fetches_of(spark, data_dir)))
    archive = latest.select(
        "item_id", D.archive_key(F.col("item_id")).alias("archive_key"), "fetch_id", "fetched_at", "document"
    )
    run = new_run_dir(spark, "archive_documents")
    return write_table(archive.repartition("item_id"), f"{run}/archive")


def snapshot_records(parsed: DataFrame) -> DataFrame:
    """Snapshot layout of parsed rows, stamped per crawl: the crawl's first fetch
    time and its id, so stamps are equal within and distinct between crawls."""
    stamped = with_crawl_starts(parsed, crawl_start_times(parsed))
    start = F.col("crawl_start")
    return stamped.select(
        F.concat(F.date_format(start, "yyyyMMdd_HHmmss"), F.lit("_crawl"), F.col("crawl_id").cast("string")).alias("run_stamp"),
        "crawl_id",
        "fetch_id",
        "item_id",
        "title",
        F.col("price_text").alias("price"),
        "currency",
        "condition",
        "seller_location",
        "description",
        "localized_aspects",
    )


def write_snapshots(parsed: DataFrame, out_dir: str) -> DataFrame:
    """One UTF-8 JSON snapshot folder per crawl (``run_stamp=...``), every field
    present; a crawl without rows writes nothing.  Returns the records read back."""
    records = snapshot_records(parsed)
    records.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy("run_stamp").json(out_dir)
    schema = (
        "crawl_id bigint, fetch_id bigint, item_id string, title string, price string, currency string, "
        f"condition string, seller_location string, description string, localized_aspects {ASPECTS.simpleString()}, "
        "run_stamp string"
    )
    return parsed.sparkSession.read.schema(schema).json(out_dir)


def crawl_start_times(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy("crawl_id").agg(F.min("fetched_at").alias("crawl_start"))


def crawl_contents(fetches: DataFrame) -> DataFrame:
    """Per crawl a checksum of its fetches, which does not depend on their order."""
    fetch = F.xxhash64("fetch_id", "item_id", "fetched_at", "http_status", F.length("body"))
    known = fetches.filter(F.col("crawl_id").isNotNull())
    return known.groupBy("crawl_id").agg(F.xxhash64(F.bit_xor(fetch), F.count(F.lit(1))).alias("contents"))


def with_crawl_starts(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Adds each crawl's start.  Up to ``BROADCAST_CRAWLS`` crawls are sent to every
    task, so that the documents of a large crawl stay where they are."""
    few = starts.count() <= BROADCAST_CRAWLS
    return rows.join(F.broadcast(starts) if few else starts, "crawl_id")


def write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = D.parse_items(D.readable_documents(fetches_of(spark, data_dir)))
    run = new_run_dir(spark, "write_snapshot")
    back = write_snapshots(parsed, f"{run}/snapshots")
    return back.select(
        "crawl_id", "run_stamp", "fetch_id", "item_id", "title", "price", "currency", "condition",
        "seller_location", "description",
    )


# Loading the raw table ----------------------------------------------------------


def ingest_crawls(spark: SparkSession, raw: DataFrame, fetches: DataFrame, pages: DataFrame, out_dir: str) -> DataFrame:
    """Applies the parsed documents of every crawl to the raw table.

    Crawls already recorded in the table's log are left out.  All others are parsed
    in one pass, snapshotted as JSON and merged in one step, with the result of
    merging them crawl by crawl.  If fetches of a recorded crawl have come in late or
    changed, the load goes back to the version before that crawl and merges all crawls
    since then again, so that newer crawls keep the last word.  The new version counts only once it is completely written, so a
    run that stops changes nothing and the next one starts at the first unapplied
    crawl.  Each load keeps its reports in a folder of its own: fetch outcomes and
    unreadable documents per crawl, parsed rows and snapshots.
    """
    table = VersionedTable(spark, f"{out_dir}/raw_listings")
    applied = {v.batch_id: v for v in table.versions() if v.batch_id is not None}
    contents = {r["crawl_id"]: r["contents"] for r in crawl_contents(fetches).collect()}
    changed = [v.version for c, v in applied.items() if c in contents and v.contents not in (None, contents[c])]
    if changed:
        applied = {c: v for c, v in applied.items() if v.version < min(changed)}
    base = max(applied.values(), key=lambda v: v.version, default=None)
    crawls = {c: known for c, known in contents.items() if c not in applied}
    if table.current() is not None and not crawls:
        return table.read()
    pending = fetches.filter(~F.col("crawl_id").isin(list(applied)))
    starts = crawl_start_times(pending)
    load = f"{out_dir}/loads/{uuid.uuid4().hex[:12]}"
    SR.fetch_accounting(SR.harvest_item_ids(pages), fetches).write.parquet(f"{load}/fetch_accounting")
    docs = D.with_documents(pending)
    docs.groupBy("crawl_id").agg(F.count_if(~F.col("readable")).alias("unreadable")).write.parquet(f"{load}/unreadable_counts")
    parsed = write_table(D.parse_items(docs.filter("readable")).filter(F.col("item_id").isNotNull()), f"{load}/parsed")
    write_snapshots(parsed, f"{load}/snapshots")
    before = raw.select(*U.TABLE_COLUMNS) if base is None else table.read(base)
    table.publish(U.apply_crawls(before, with_crawl_starts(parsed, starts)), batch_id=crawls)
    return table.read()


def ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads all crawls into a table that belongs to the present raw listings.

    A later call, also from another session, applies only crawls that are new."""
    version = contents_version(spark, table_path(data_dir, "raw_listings"))
    return ingest_crawls(
        spark, read_table(spark, data_dir, "raw_listings"), fetches_of(spark, data_dir), pages_of(spark, data_dir),
        f"{work_root(spark)}/ingest_listings/{version}",
    )


def upsert_feed(raw: DataFrame, updates: DataFrame, out_dir: str) -> DataFrame:
    """Merges the whole update feed into the raw table in one step and writes the result."""
    return write_table(U.apply_updates(raw.select(*U.TABLE_COLUMNS), updates), f"{out_dir}/raw_listings")


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "upsert_listings")
    return upsert_feed(
        read_table(spark, data_dir, "raw_listings"), read_table(spark, data_dir, "listing_updates"), run
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each listing in the update feed (null fetch time wins,
    then the greatest update_id)."""
    from tomescope.operators.staging import latest_per_key as newest

    updates = read_table(spark, data_dir, "listing_updates").filter(F.col("item_id").isNotNull())
    return newest(updates, "item_id", "fetched_at", tie="update_id")


# History ------------------------------------------------------------------------


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's periods of unchanged price in the update feed."""
    updates = read_table(spark, data_dir, "listing_updates", ["item_id", "update_id", "price", "currency", "fetched_at"])
    cleaned = updates.filter(F.col("item_id").isNotNull()).select(
        "item_id", "update_id", "fetched_at",
        F.when(F.col("price") > 0, F.col("price")).alias("price"),
        F.upper(C.space_trim(F.col("currency"))).alias("currency"),
    )
    return H.price_periods(cleaned.dropDuplicates(["item_id", "update_id"]))


def listing_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each fetched listing was first and last on offer, and when it was found delisted."""
    fetches = fetches_of(spark, data_dir)
    good = (F.col("http_status") == 200) & D.readable_body(F.col("body"))
    doc = F.when(good, F.from_json("body", D.ITEM_DOCUMENT))
    seen = fetches.select("item_id", "fetch_id", "fetched_at", "http_status", F.coalesce(good, F.lit(False)).alias("good"), doc.alias("doc"))
    return H.lifecycle(seen.select(
        "item_id", "fetch_id", "fetched_at", "http_status", "good",
        F.col("doc.price.value").try_cast(D.PRICE).alias("price"), F.col("doc.price.currency").alias("currency"),
    ))


# Document profiling ------------------------------------------------------------

PROFILED_FIELDS = ("Unit of Sale", "Style", "Format", "Genre", "Intended Audience")
COVERAGE_ASPECTS = ("Features", "Issue Number", "Series Title")
# Top-level keys that tell a lot listing or availability apart; always reported.
LOT_KEYS = (
    "itemGroupType", "itemGroupHref", "quantityLimitPerBuyer", "estimatedAvailabilities",
    "unitPrice", "unitPricingMeasure",
)


def aspect_names(col=None):
    aspects = F.col(f"{D.DOC}.localizedAspects") if col is None else col
    return F.transform(F.coalesce(aspects, F.array().cast(ASPECTS)), lambda a: a["name"])


def pct_of(n, total):
    return F.when(total > 0, F.bround(F.lit(100.0) * n / total, 1)).otherwise(F.lit(0.0))


def aspect_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable documents, and the share with any aspect and with Features,
    Issue Number and Series Title aspects (one row per fetch)."""
    docs = D.readable_documents(fetches_of(spark, data_dir))
    names = aspect_names()
    agg = docs.agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.size(names) > 0).alias("_any"),
        *[F.count_if(F.array_contains(names, F.lit(a))).alias(f"_{i}") for i, a in enumerate(COVERAGE_ASPECTS)],
    )
    total = F.col("documents")
    return agg.select(
        "documents",
        pct_of(F.col("_any"), total).alias("pct_any"),
        pct_of(F.col("_0"), total).alias("pct_features"),
        pct_of(F.col("_1"), total).alias("pct_issue_number"),
        pct_of(F.col("_2"), total).alias("pct_series_title"),
    )


def top_values(counts: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``n`` per ``by`` group (value ascending on
    ties), ranked 1..k.  The literal bound lets Spark keep only each
    partition's top rows before the shuffle."""
    from pyspark.sql import Window

    order = Window.partitionBy(by).orderBy(F.desc("n"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)


def aspect_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = D.readable_documents(fetches_of(spark, data_dir))
    names = F.array_distinct(F.filter(aspect_names(), lambda n: n.isNotNull() & (n != F.lit(""))))
    name_counts = (
        docs.select(F.explode(names).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("kind", F.lit("aspect_name"))
    )
    path = F.col(f"{D.DOC}.categoryPath")
    path_counts = (
        docs.filter(path.isNotNull() & (path != F.lit(""))).groupBy(path.alias("value")).agg(F.count(F.lit(1)).alias("n"))
        .withColumn("kind", F.lit("category_path"))
    )
    names_top = top_values(name_counts, "kind", 20)
    paths_top = top_values(path_counts, "kind", 10)
    return names_top.unionByName(paths_top).select("kind", "rank", "value", "n")


def aspect_value_profile(spark: SparkSession, data_dir: str, k: int = 15, examples: int = 3) -> DataFrame:
    """Per profiled field: documents carrying it, its top values by documents, and
    up to three distinct titles of documents with each value."""
    from pyspark.sql import Window

    from tomescope.functions.columns import aspect_map

    docs = D.readable_documents(fetches_of(spark, data_dir)).select(
        aspect_map(F.col(f"{D.DOC}.localizedAspects")).alias("m"), F.col(f"{D.DOC}.title").alias("title")
    )
    found = docs.select(
        "title",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), F.map_contains_key("m", F.lit(f)).alias("has"), F.col("m")[F.lit(f)].alias("value"))
            for f in PROFILED_FIELDS
        ])).alias("fv"),
    ).select("title", "fv.field", "fv.has", "fv.value").filter("has")
    # Written once, so that the documents are parsed once for all counts and titles.
    per_field = write_table(found, f"{new_run_dir(spark, 'aspect_value_profile')}/fields")
    presence = per_field.groupBy("field").agg(F.count(F.lit(1)).alias("presence"))
    valued = per_field.filter(F.col("value").isNotNull() & (F.col("value") != F.lit("")))
    counts = valued.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    top = top_values(counts, "field", k)
    # Titles are gathered only for the top values (at most k per field), a
    # bounded table that is broadcast into the semi join.
    titles = (
        valued.filter(F.col("title").isNotNull())
        .join(F.broadcast(top.select("field", "value")), ["field", "value"], "left_semi")
        .select("field", "value", "title")
        .distinct()
    )
    first_titles = titles.withColumn(
        "_r", F.row_number().over(Window.partitionBy("field", "value").orderBy("title"))
    ).filter(F.col("_r") <= examples)
    example_lists = first_titles.groupBy("field", "value").agg(F.array_sort(F.collect_list("title")).alias("examples"))
    ranked = top.join(example_lists, ["field", "value"], "left")
    fields = spark.createDataFrame([(f,) for f in PROFILED_FIELDS], "field string")
    with_presence = fields.join(presence, "field", "left").withColumn("presence", F.coalesce("presence", F.lit(0)).cast("long"))
    out = with_presence.join(ranked, "field", "left").select(
        "field",
        "presence",
        F.coalesce(F.col("rank"), F.lit(0)).cast("int").alias("rank"),
        "value",
        "n",
        "examples",
    )
    return out


def document_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = D.readable_documents(fetches_of(spark, data_dir))
    total = docs.agg(F.count(F.lit(1)).alias("documents"))
    keys = docs.select(F.explode(F.array_distinct(F.col(D.KEYS))).alias("key_name")).groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n")
    )
    wanted = spark.createDataFrame([(k,) for k in LOT_KEYS], "key_name string")
    all_keys = keys.join(wanted, "key_name", "full_outer").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    docs_total = total.first()["documents"]
    return all_keys.select("key_name", "n", pct_of(F.col("n"), F.lit(docs_total)).alias("pct"))


def aspect_examples(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    docs = D.readable_documents(fetches_of(spark, data_dir))
    aspects = F.col(f"{D.DOC}.localizedAspects")
    features = F.get(F.filter(aspects, lambda a: a["name"] == F.lit("Features")), 0)
    base = docs.select(
        "fetch_id", F.col(f"{D.DOC}.itemId").alias("item_id"), F.col(f"{D.DOC}.title").alias("title"),
        features.alias("_feat"), F.coalesce(F.size(aspects), F.lit(0)).alias("_n"),
    )
    with_features = base.filter(F.col("_feat").isNotNull()).orderBy("fetch_id").limit(k).select(
        F.lit("features").alias("grp"), "fetch_id", "item_id", "title", F.col("_feat.value").alias("features_value")
    )
    without = base.filter(F.col("_n") <= 0).orderBy("fetch_id").limit(k).select(
        F.lit("no_aspects").alias("grp"), "fetch_id", "item_id", "title", F.lit(None).cast("string").alias("features_value")
    )
    return with_features.unionByName(without)
