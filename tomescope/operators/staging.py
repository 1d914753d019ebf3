"""Staging: raw listings to one clean row per listing.

The steps are row-local projections except ``latest_per_key``, which is the
only shuffle of the staging plan.  It is an aggregate (``max_by``) rather than
a window, so Spark combines rows map-side and a listing that holds a large
share of all rows is reduced to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomescope.functions import columns as C
from tomescope.functions import patterns as P

LISTING_COLUMNS = [
    "item_id", "title", "price", "currency", "condition", "seller_location",
    "description", "localized_aspects",
]

STAGING_COLUMNS = [
    "item_id", "price", "title", "currency", "condition", "seller_location",
    "description", "localized_aspects", "fetched_at", "is_boxset",
    "aspect_book_title", "aspect_issue_number", "aspect_unit_of_sale",
    "title_length", "title_word_count",
]


def drop_null_keys(df: DataFrame, key: str = "item_id") -> DataFrame:
    return df.filter(F.col(key).isNotNull())


def normalize_listings(raw: DataFrame) -> DataFrame:
    """Row-level cleaning: positive prices, space-trimmed text, upper-case codes,
    capitalised condition and ``created_at`` renamed ``fetched_at``; null ids dropped."""
    return drop_null_keys(raw).select(
        "item_id",
        F.when(F.col("price") > 0, F.col("price")).alias("price"),
        C.space_trim(F.col("title")).alias("title"),
        F.upper(C.space_trim(F.col("currency"))).alias("currency"),
        C.title_case(C.space_trim(F.col("condition"))).alias("condition"),
        F.upper(C.space_trim(F.col("seller_location"))).alias("seller_location"),
        C.space_trim(F.col("description")).alias("description"),
        "localized_aspects",
        F.col("created_at").alias("fetched_at"),
    )


def flag_boxset(df: DataFrame, rules: P.RiskRules = P.DEFAULT_RULES) -> DataFrame:
    return df.withColumn("is_boxset", C.is_boxset(F.col("title"), rules))


def extract_aspects(df: DataFrame, aspects: str = "localized_aspects") -> DataFrame:
    """The first value of the three aspects the volume and lot rules read."""
    a = F.col(aspects)
    return df.withColumns(
        {
            "aspect_book_title": C.first_aspect_value(a, "Book Title"),
            "aspect_issue_number": C.first_aspect_value(a, "Issue Number"),
            "aspect_unit_of_sale": C.first_aspect_value(a, "Unit of Sale"),
        }
    )


def aspects_to_map(df: DataFrame, aspects: str = "localized_aspects") -> DataFrame:
    return df.withColumn("aspects", C.aspect_map(F.col(aspects)))


def title_stats(df: DataFrame, title: str = "title") -> DataFrame:
    """Characters and white-space separated words of the space-trimmed title."""
    t = C.space_trim(F.col(title))
    return df.withColumns({"title_length": F.length(t), "title_word_count": C.word_count(t)})


def newest_first_key(ts: Column, tie: Column | None = None) -> Column:
    """Ordering key whose maximum is the newest row; a null timestamp sorts first
    in descending order and therefore wins."""
    parts = [ts.isNull().alias("ts_null"), ts.alias("ts")]
    if tie is not None:
        parts.append(tie.alias("tie"))
    return F.struct(*parts)


def latest_per_key(
    df: DataFrame, key: str = "item_id", ts: str = "fetched_at", tie: str | None = None
) -> DataFrame:
    """One row per key: the latest ``ts`` (null wins), then the greatest ``tie``.

    ``max_by`` aggregates each task's rows before the shuffle, sorting them by key;
    hot keys never gather all their rows in one task.
    """
    cols = df.columns
    order = newest_first_key(F.col(ts), F.col(tie) if tie else None)
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("row")
    return df.groupBy(key).agg(best).select(*[F.col("row")[c].alias(c) for c in cols])


def exclude_merchandise(df: DataFrame, rules: P.RiskRules = P.DEFAULT_RULES) -> DataFrame:
    """Keeps book listings: drops null titles and titles naming merchandise."""
    title = F.col("title")
    return df.filter(title.isNotNull() & ~C.is_merchandise(title, rules))


def build_staging(raw: DataFrame, rules: P.RiskRules = P.DEFAULT_RULES) -> DataFrame:
    """Clean, keep the newest row per listing, drop merchandise, then flag box
    sets, flatten aspects and measure titles.  The merchandise filter runs after
    deduplication so an item whose newest title is merchandise disappears rather
    than falling back to an older version; the row-local rules run after both so
    they see one row per listing."""
    deduped = latest_per_key(normalize_listings(raw), "item_id", "fetched_at")
    books = exclude_merchandise(deduped, rules)
    return title_stats(extract_aspects(flag_boxset(books, rules))).select(*STAGING_COLUMNS)
