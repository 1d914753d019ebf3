"""Declared schemas of every table and document the library reads.

Readers always pass these schemas, so no job infers a schema from data and a
missing or renamed field is a null column rather than a silent type change.
"""

from __future__ import annotations

from pyspark.sql import types as T

ASPECT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
ASPECTS = T.ArrayType(ASPECT)
PRICE = T.DecimalType(12, 2)

RAW_LISTINGS = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("currency", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("seller_location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("localized_aspects", ASPECTS),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LISTING_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", PRICE),
        T.StructField("currency", T.StringType()),
        T.StructField("condition", T.StringType()),
        T.StructField("seller_location", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("localized_aspects", ASPECTS),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

CRAWL_KEYWORDS = T.StructType(
    [
        T.StructField("keyword_id", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
        T.StructField("active", T.BooleanType()),
    ]
)

SEARCH_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("query_no", T.IntegerType()),
        T.StructField("query", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField(
            "itemSummaries",
            T.ArrayType(T.StructType([T.StructField("itemId", T.StringType())])),
        ),
    ]
)

ITEM_FETCHES = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The item document returned by the marketplace's item endpoint.  Only the
# fields the pipeline reads are declared; ``price.value`` is decimal text.
ITEM_DOCUMENT = T.StructType(
    [
        T.StructField("itemId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField(
            "price",
            T.StructType(
                [T.StructField("value", T.StringType()), T.StructField("currency", T.StringType())]
            ),
        ),
        T.StructField("condition", T.StringType()),
        T.StructField(
            "itemLocation",
            T.StructType(
                [T.StructField("country", T.StringType()), T.StructField("postalCode", T.StringType())]
            ),
        ),
        T.StructField("description", T.StringType()),
        T.StructField("categoryPath", T.StringType()),
        T.StructField("localizedAspects", ASPECTS),
    ]
)

TABLE_SCHEMAS = {
    "raw_listings": RAW_LISTINGS,
    "listing_updates": LISTING_UPDATES,
    "crawl_keywords": CRAWL_KEYWORDS,
    "search_pages": SEARCH_PAGES,
    "item_fetches": ITEM_FETCHES,
}
