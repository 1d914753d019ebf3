"""Search stage: crawl keywords to search terms, search pages to listing ids,
and the accounting of which ids were fetched.

The request order within a crawl comes from a running count over its pages and
the order within each page, so the ids of a large crawl are never sorted in one
task.  Deduplication of ids is an aggregate with map-side combining, so a promoted
listing that appears on many pages is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tomescope.operators.documents import readable_body

# Suffixes each crawl keyword is searched with, in request order.
SEARCH_SUFFIXES = ("", " special edition", " limited edition")
RESULTS_PER_QUERY = 200


def expand_search_terms(keywords: DataFrame, suffixes: tuple[str, ...] = SEARCH_SUFFIXES) -> DataFrame:
    """Three search terms per active, non-null keyword, kept exactly as stored."""
    active = keywords.filter((F.col("active") == F.lit(True)) & F.col("keyword").isNotNull())
    suffix = F.posexplode(F.array(*[F.lit(s) for s in suffixes])).alias("pos", "suffix")
    return active.select("keyword_id", "keyword", suffix).select(
        "keyword_id",
        (F.col("pos") + 1).cast("int").alias("variant_no"),
        F.concat(F.col("keyword"), F.col("suffix")).alias("search_term"),
    )


def harvest_item_ids(pages: DataFrame, limit: int = RESULTS_PER_QUERY) -> DataFrame:
    """One row per kept result: the first ``limit`` entries of each successful page,
    then entries with a null or empty id dropped."""
    ok = pages.filter((F.col("http_status") == 200) & F.col("itemSummaries").isNotNull())
    entries = F.posexplode(F.slice(F.col("itemSummaries"), 1, limit)).alias("pos", "entry")
    return (
        ok.select("page_id", "crawl_id", "query_no", entries)
        .select(
            "page_id",
            "crawl_id",
            "query_no",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.col("entry.itemId").alias("item_id"),
        )
        .filter(F.col("item_id").isNotNull() & (F.col("item_id") != F.lit("")))
    )


def failed_searches(pages: DataFrame) -> DataFrame:
    """Per crawl, the number of search requests that did not return 200."""
    return pages.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") != 200).alias("failed_requests"),
    )


def first_seen_ids(harvest: DataFrame) -> DataFrame:
    """Distinct ids per crawl in the order the crawler requests them: first
    occurrence by query_no, then page_id, then position."""
    first = (
        harvest.groupBy("crawl_id", "item_id")
        .agg(F.min(F.struct("query_no", "page_id", "position")).alias("first"))
        .select("crawl_id", "item_id", "first.query_no", "first.page_id", "first.position")
    )
    page = ["crawl_id", "query_no", "page_id"]
    earlier = Window.partitionBy("crawl_id").orderBy("query_no", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = first.groupBy(*page).agg(F.count("*").alias("ids")).select(
        *page, F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("offset")
    )
    within = F.row_number().over(Window.partitionBy(*page).orderBy("position"))
    return first.join(offsets, page).select(
        "crawl_id",
        "item_id",
        (F.col("offset") + within).cast("int").alias("request_order"),
        "query_no",
        "page_id",
        "position",
    )


def fetch_accounting(harvest: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per crawl: harvested ids, ids requested, fetched as readable documents,
    skipped after failing, and never requested."""
    harvested = harvest.select("crawl_id", "item_id").distinct().withColumn("in_harvest", F.lit(True))
    good = (F.col("http_status") == 200) & readable_body(F.col("body"))
    requested = fetches.groupBy("crawl_id", "item_id").agg(
        F.lit(True).alias("in_fetch"), F.max(F.coalesce(good, F.lit(False))).alias("good")
    )
    both = harvested.join(requested, ["crawl_id", "item_id"], "full_outer")
    h = F.coalesce(F.col("in_harvest"), F.lit(False))
    f = F.coalesce(F.col("in_fetch"), F.lit(False))
    g = F.coalesce(F.col("good"), F.lit(False))
    return both.groupBy("crawl_id").agg(
        F.count_if(h).alias("harvested"),
        F.count_if(f).alias("attempted"),
        F.count_if(g).alias("fetched"),
        F.count_if(f & ~g).alias("skipped"),
        F.count_if(h & ~f).alias("not_attempted"),
    )


def distinct_items_per_crawl(pages: DataFrame, fetches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ids per crawl in search results (every entry, no cap)
    and in successful fetches, with the exact page count.

    The three inputs are stacked into one narrow frame and grouped once; the
    HyperLogLog++ sketches merge map-side, so the state per crawl stays a few
    kilobytes however many ids it saw.
    """
    none = F.lit(None).cast("string")
    page_rows = pages.select("crawl_id", F.lit(1).alias("page"), none.alias("hid"), none.alias("fid"))
    entries = (
        pages.filter((F.col("http_status") == 200) & F.col("itemSummaries").isNotNull())
        .select("crawl_id", F.explode("itemSummaries.itemId").alias("hid"))
        .filter(F.col("hid") != F.lit(""))
        .select("crawl_id", F.lit(0).alias("page"), "hid", none.alias("fid"))
    )
    # A failed fetch has no id to count, but its crawl is listed all the same.
    fetched = fetches.select(
        "crawl_id", F.lit(0).alias("page"), none.alias("hid"), F.when(F.col("http_status") == 200, F.col("item_id")).alias("fid")
    )
    stacked = page_rows.unionByName(entries).unionByName(fetched)
    return stacked.groupBy("crawl_id").agg(
        F.sum("page").cast("long").alias("pages"),
        F.approx_count_distinct("hid", rsd).cast("long").alias("harvested_approx"),
        F.approx_count_distinct("fid", rsd).cast("long").alias("fetched_approx"),
    )
