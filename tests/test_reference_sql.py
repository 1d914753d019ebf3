"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import Row
from tomescope.plans import ingestion as IN
from tomescope.plans import ingestion_sql as IS

TABLES = ["raw_listings", "listing_updates", "search_pages", "item_fetches", "crawl_keywords"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(x) for x in row) for row in con.execute(sql).fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


# Medians rounded to two decimals: the two engines interpolate the two middle
# values with different float arithmetic, so an exact tie at the third decimal
# can round either way.  These columns are compared to within one cent.
ROUNDED_MEDIANS = {"category_price_summary": (4,), "country_price_stats": (3,)}


def loosen(rows, columns):
    keyed = {}
    for r in rows:
        key = tuple(v for i, v in enumerate(r) if i not in columns)
        keyed.setdefault(key, []).append([r[i] for i in columns])
    return keyed


def test_aspect_value_profile_counts_and_examples(spark, data_dir):
    # The last aspect of each name holds the field's value; example titles are
    # open, so they are checked for membership rather than compared.
    sql = """
    WITH docs AS (
      SELECT fetch_id, json_extract_string(body, '$.title') AS title,
        TRY_CAST(json_extract(body, '$.localizedAspects') AS STRUCT(name VARCHAR, type VARCHAR, value VARCHAR)[]) AS a
      FROM item_fetches
      WHERE http_status = 200 AND body IS NOT NULL AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
    ),
    fields AS (SELECT * FROM (VALUES ('Unit of Sale'), ('Style'), ('Format'), ('Genre'), ('Intended Audience')) f(field)),
    per AS (
      SELECT d.fetch_id, d.title, f.field,
        list_filter(coalesce(d.a, []), lambda x: x.name = f.field) AS hits
      FROM docs d CROSS JOIN fields f
    ),
    present AS (SELECT fetch_id, title, field, hits[len(hits)].value AS value FROM per WHERE len(hits) > 0)
    SELECT field, value, title FROM present
    """
    rows = duck(data_dir, sql)
    presence: dict = {}
    counts: dict = {}
    titles: dict = {}
    for field, value, title in rows:
        presence[field] = presence.get(field, 0) + 1
        if value is not None and value != "":
            counts[(field, value)] = counts.get((field, value), 0) + 1
            if title is not None:
                titles.setdefault((field, value), set()).add(title)
    got = IN.aspect_value_profile(spark, data_dir).collect()
    for field in ("Unit of Sale", "Style", "Format", "Genre", "Intended Audience"):
        mine = sorted((r for r in got if r["field"] == field), key=lambda r: r["rank"])
        ranked = sorted(((v, n) for (f, v), n in counts.items() if f == field), key=lambda t: (-t[1], t[0]))[:15]
        if not ranked:
            assert [(r["rank"], r["value"], r["n"]) for r in mine] == [(0, None, None)]
            continue
        assert [(r["value"], r["n"]) for r in mine] == ranked
        assert [r["rank"] for r in mine] == list(range(1, len(ranked) + 1))
        for r in mine:
            assert r["presence"] == presence.get(field, 0)
            examples = r["examples"] or []
            assert len(examples) == len(set(examples)) <= 3
            assert set(examples) <= titles.get((field, r["value"]), set())
            assert len(examples) == min(3, len(titles.get((field, r["value"]), set())))
