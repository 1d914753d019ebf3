"""Item documents: fetch bodies to parsed documents and raw listing rows.

A body is readable when it is one JSON object.  Parsing uses ``from_json`` with
the declared document schema, so it runs in the JVM and field names match
exactly; ``json_object_keys`` gives the top-level keys, which tell an absent key
apart from a key holding null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomescope.functions.html import html_to_text
from tomescope.sources.schemas import ASPECTS, ITEM_DOCUMENT, PRICE

DOC = "doc"
KEYS = "doc_keys"


def readable_body(body: Column) -> Column:
    """True when the text is one JSON object (truncated and empty text are not)."""
    keys = F.json_object_keys(body)
    # The JSON functions ignore what follows an object.  Wrapped in an array and in
    # another object, the text must still be a single value.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    inside = F.size(F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit("}")))) == 1
    return F.coalesce(keys.isNotNull() & alone & inside, F.lit(False))


def with_documents(fetches: DataFrame) -> DataFrame:
    """Successful fetches with a body, the parsed document, its keys and a readable flag."""
    ok = fetches.filter((F.col("http_status") == 200) & F.col("body").isNotNull())
    readable = readable_body(F.col("body"))
    return ok.select(
        "*",
        readable.alias("readable"),
        F.when(readable, F.json_object_keys("body")).alias(KEYS),
        F.when(readable, F.from_json("body", ITEM_DOCUMENT)).alias(DOC),
    )


def readable_documents(fetches: DataFrame) -> DataFrame:
    return with_documents(fetches).filter("readable")


def unreadable_documents(fetches: DataFrame) -> DataFrame:
    """Quarantine: successful fetches whose body is not one JSON object."""
    return with_documents(fetches).filter(~F.col("readable")).select("fetch_id", "crawl_id", "item_id", "fetched_at", "body")


def document_summary(fetches: DataFrame) -> DataFrame:
    docs = with_documents(fetches)
    return docs.select(
        "fetch_id",
        "crawl_id",
        "readable",
        F.col(f"{DOC}.itemId").alias("item_id"),
        F.size(KEYS).cast("int").alias("n_keys"),
    ).withColumn("n_keys", F.when(F.col("readable"), F.col("n_keys")))


def has_key(name: str) -> Column:
    return F.coalesce(F.array_contains(F.col(KEYS), F.lit(name)), F.lit(False))


def parse_items(docs: DataFrame, convert_html: bool = True) -> DataFrame:
    """Readable documents to the raw listing columns.

    Missing objects give nulls and a missing aspect list gives ``[]``.  Values
    are passed through untrimmed; the HTML description becomes plain text.
    """
    d = F.col(DOC)
    description = d["description"]
    return docs.select(
        "fetch_id",
        "crawl_id",
        "fetched_at",
        d["itemId"].alias("item_id"),
        d["title"].alias("title"),
        d["price"]["value"].try_cast(PRICE).alias("price"),
        d["price"]["currency"].alias("currency"),
        d["condition"].alias("condition"),
        d["itemLocation"]["country"].alias("seller_location"),
        (html_to_text(description) if convert_html else description).alias("description"),
        F.when(has_key("localizedAspects"), d["localizedAspects"])
        .otherwise(F.array().cast(ASPECTS))
        .alias("localized_aspects"),
        d["price"]["value"].alias("price_text"),
    )


def latest_document_per_item(docs: DataFrame) -> DataFrame:
    """The newest fetch of each item id (latest fetched_at, then greatest fetch_id),
    as a map-side combined aggregate."""
    withid = docs.filter(F.col(f"{DOC}.itemId").isNotNull()).select(
        F.col(f"{DOC}.itemId").alias("item_id"), "fetch_id", "fetched_at", F.col("body").alias("document")
    )
    best = F.max_by(
        F.struct("fetch_id", "fetched_at", "document"), F.struct("fetched_at", "fetch_id")
    ).alias("best")
    return withid.groupBy("item_id").agg(best).select("item_id", "best.fetch_id", "best.fetched_at", "best.document")


def archive_key(item_id: Column) -> Column:
    """A file-safe key: every ``|`` and ``/`` replaced by ``_``."""
    return F.translate(item_id, "|/", "__")
