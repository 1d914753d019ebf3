"""Reference SQL (DuckDB dialect) for the search, fetch and upsert jobs.

Each constant states what its query returns over tables registered as views
under their own names, independently of the Spark code.  The upsert is stated
in closed form: after every batch has been applied, a listing holds the
payload of its update with the greatest (batch_id, update_id), and a listing
first inserted by the feed keeps the fetch time of its winning row in the
first batch that carried it.
"""

from __future__ import annotations

EXPAND_SEARCH_TERMS_SQL = """
SELECT keyword_id, CAST(v.variant_no AS INTEGER) AS variant_no, keyword || v.suffix AS search_term
FROM crawl_keywords,
     (VALUES (1, ''), (2, ' special edition'), (3, ' limited edition')) AS v(variant_no, suffix)
WHERE active AND keyword IS NOT NULL
"""

HARVEST_ITEM_IDS_SQL = """
WITH entries AS (
  SELECT page_id, crawl_id, query_no, UNNEST(itemSummaries) AS entry, generate_subscripts(itemSummaries, 1) AS position
  FROM search_pages WHERE http_status = 200 AND itemSummaries IS NOT NULL
)
SELECT page_id, crawl_id, query_no, CAST(position AS INTEGER) AS position, entry.itemId AS item_id
FROM entries WHERE position <= 200 AND entry.itemId IS NOT NULL AND entry.itemId <> ''
"""

CRAWL_ITEM_IDS_SQL = f"""
WITH h AS ({HARVEST_ITEM_IDS_SQL}),
firsts AS (
  SELECT crawl_id, item_id, query_no, page_id, position,
         row_number() OVER (PARTITION BY crawl_id, item_id ORDER BY query_no, page_id, position) AS k
  FROM h
)
SELECT crawl_id, item_id,
  CAST(row_number() OVER (PARTITION BY crawl_id ORDER BY query_no, page_id, position) AS INTEGER) AS request_order,
  query_no, page_id, position
FROM firsts WHERE k = 1
"""

FETCH_ACCOUNTING_SQL = f"""
WITH h AS (SELECT DISTINCT crawl_id, item_id FROM ({HARVEST_ITEM_IDS_SQL})),
f AS (
  SELECT crawl_id, item_id,
         bool_or(coalesce(http_status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false)) AS good
  FROM item_fetches GROUP BY crawl_id, item_id
),
j AS (
  SELECT coalesce(h.crawl_id, f.crawl_id) AS crawl_id, h.item_id IS NOT NULL AS in_h, f.item_id IS NOT NULL AS in_f,
         coalesce(f.good, false) AS good
  FROM h FULL OUTER JOIN f ON h.crawl_id = f.crawl_id AND h.item_id = f.item_id
)
SELECT crawl_id, count(*) FILTER (WHERE in_h) AS harvested, count(*) FILTER (WHERE in_f) AS attempted,
  count(*) FILTER (WHERE good) AS fetched, count(*) FILTER (WHERE in_f AND NOT good) AS skipped,
  count(*) FILTER (WHERE in_h AND NOT in_f) AS not_attempted
FROM j GROUP BY crawl_id
"""

LATEST_PER_KEY_SQL = """
SELECT update_id, batch_id, item_id, title, price, currency, condition, seller_location, description,
  localized_aspects, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY fetched_at DESC NULLS FIRST, update_id DESC) AS _rn
  FROM listing_updates WHERE item_id IS NOT NULL
) WHERE _rn = 1
"""

UPSERT_LISTINGS_SQL = """
WITH u AS (SELECT * FROM listing_updates WHERE item_id IS NOT NULL),
last_update AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY batch_id DESC, update_id DESC) AS _rn FROM u
  ) WHERE _rn = 1
),
first_insert AS (
  SELECT item_id, fetched_at AS inserted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY batch_id ASC, update_id DESC) AS _rn FROM u
  ) WHERE _rn = 1
),
keyed_raw AS (SELECT * FROM raw_listings WHERE item_id IS NOT NULL)
SELECT coalesce(r.item_id, l.item_id) AS item_id,
  CASE WHEN l.item_id IS NOT NULL THEN l.title ELSE r.title END AS title,
  CASE WHEN l.item_id IS NOT NULL THEN l.price ELSE r.price END AS price,
  CASE WHEN l.item_id IS NOT NULL THEN l.currency ELSE r.currency END AS currency,
  CASE WHEN l.item_id IS NOT NULL THEN l.condition ELSE r.condition END AS condition,
  CASE WHEN l.item_id IS NOT NULL THEN l.seller_location ELSE r.seller_location END AS seller_location,
  CASE WHEN l.item_id IS NOT NULL THEN l.description ELSE r.description END AS description,
  CASE WHEN l.item_id IS NOT NULL THEN l.localized_aspects ELSE r.localized_aspects END AS localized_aspects,
  CASE WHEN r.item_id IS NOT NULL THEN r.created_at ELSE fi.inserted_at END AS created_at
FROM keyed_raw r
FULL OUTER JOIN last_update l ON r.item_id = l.item_id
LEFT JOIN first_insert fi ON fi.item_id = l.item_id
UNION ALL
SELECT item_id, title, price, currency, condition, seller_location, description, localized_aspects, created_at
FROM raw_listings WHERE item_id IS NULL
UNION ALL
SELECT item_id, title, price, currency, condition, seller_location, description, localized_aspects, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY update_id) AS _rn FROM listing_updates WHERE item_id IS NULL
) WHERE _rn = 1
"""

# Readable documents: successful fetches whose body is one JSON object, with
# the aspect list typed and the top-level keys listed.
_DOCS = """
docs AS (
  SELECT fetch_id, crawl_id, body,
    TRY_CAST(json_extract(body, '$.localizedAspects') AS STRUCT(name VARCHAR, type VARCHAR, value VARCHAR)[]) AS aspects,
    json_extract_string(body, '$.itemId') AS item_id,
    json_extract_string(body, '$.title') AS title,
    json_extract_string(body, '$.categoryPath') AS category_path,
    json_keys(body) AS doc_keys
  FROM item_fetches
  WHERE http_status = 200 AND body IS NOT NULL AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
)"""

ASPECT_COVERAGE_SQL = f"""
WITH {_DOCS},
n AS (SELECT coalesce(list_transform(aspects, lambda a: a.name), []) AS names FROM docs)
SELECT count(*) AS documents,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE len(names) > 0) / count(*), 1) ELSE 0.0 END AS pct_any,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE list_contains(names, 'Features')) / count(*), 1) ELSE 0.0 END AS pct_features,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE list_contains(names, 'Issue Number')) / count(*), 1) ELSE 0.0 END AS pct_issue_number,
  CASE WHEN count(*) > 0 THEN round_even(100.0 * count(*) FILTER (WHERE list_contains(names, 'Series Title')) / count(*), 1) ELSE 0.0 END AS pct_series_title
FROM n
"""

DOCUMENT_KEY_PROFILE_SQL = f"""
WITH {_DOCS},
total AS (SELECT count(*) AS documents FROM docs),
present AS (SELECT k AS key_name, count(*) AS n FROM (SELECT DISTINCT fetch_id, UNNEST(doc_keys) AS k FROM docs) GROUP BY k),
wanted AS (SELECT * FROM (VALUES ('itemGroupType'), ('itemGroupHref'), ('quantityLimitPerBuyer'),
                                 ('estimatedAvailabilities'), ('unitPrice'), ('unitPricingMeasure')) w(key_name)),
all_keys AS (
  SELECT coalesce(p.key_name, w.key_name) AS key_name, coalesce(p.n, 0) AS n
  FROM present p FULL OUTER JOIN wanted w ON p.key_name = w.key_name
)
SELECT key_name, n, CASE WHEN (SELECT documents FROM total) > 0
  THEN round_even(100.0 * n / (SELECT documents FROM total), 1) ELSE 0.0 END AS pct
FROM all_keys
"""

ASPECT_EXAMPLES_SQL = f"""
WITH {_DOCS},
f AS (
  SELECT 'features' AS grp, fetch_id, item_id, title,
         list_filter(aspects, lambda a: a.name = 'Features')[1].value AS features_value
  FROM docs WHERE len(list_filter(coalesce(aspects, []), lambda a: a.name = 'Features')) > 0
  ORDER BY fetch_id LIMIT 10
),
e AS (
  SELECT 'no_aspects' AS grp, fetch_id, item_id, title, CAST(NULL AS VARCHAR) AS features_value
  FROM docs WHERE aspects IS NULL OR len(aspects) = 0
  ORDER BY fetch_id LIMIT 10
)
SELECT * FROM f UNION ALL SELECT * FROM e
"""

ASPECT_FREQUENCIES_SQL = f"""
WITH {_DOCS},
names AS (
  SELECT value, count(*) AS n FROM (
    SELECT DISTINCT fetch_id, UNNEST(list_transform(aspects, lambda a: a.name)) AS value FROM docs
  ) WHERE value IS NOT NULL AND value <> '' GROUP BY value
),
paths AS (
  SELECT category_path AS value, count(*) AS n FROM docs
  WHERE category_path IS NOT NULL AND category_path <> '' GROUP BY category_path
)
SELECT 'aspect_name' AS kind, CAST(rank AS INTEGER) AS rank, value, n FROM (
  SELECT value, n, row_number() OVER (ORDER BY n DESC, value) AS rank FROM names) WHERE rank <= 20
UNION ALL
SELECT 'category_path', CAST(rank AS INTEGER), value, n FROM (
  SELECT value, n, row_number() OVER (ORDER BY n DESC, value) AS rank FROM paths) WHERE rank <= 10
"""
