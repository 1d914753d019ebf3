"""Search pages, item documents, HTML text and the upsert rules on small built rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tomescope.functions.html import html_text
from tomescope.operators import documents as D
from tomescope.operators import search as SR
from tomescope.operators import upsert as U
from tomescope.operators.staging import latest_per_key
from tomescope.sources.schemas import ITEM_FETCHES, LISTING_UPDATES, RAW_LISTINGS, SEARCH_PAGES
from tomescope.sources.versioned import VersionedTable

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def ts(hours):
    return T0 + dt.timedelta(hours=hours)


def naive(value):
    """Collected timestamps come back as naive UTC datetimes."""
    return value.replace(tzinfo=None)


@pytest.mark.parametrize(
    "markup,expected",
    [
        ("<p> A &amp; B</p><br><b>C</b>", "A & B C"),
        ("", None),
        (None, None),
        ("<br>", ""),
        ("<style>p{}</style><script>var x=1;</script><!-- note --><p>Kept&nbsp;</p>", "Kept"),
        ("<p>café &quot;x&quot; &#169;</p>", 'café "x" ©'),
    ],
)
def test_html_text(markup, expected):
    assert html_text(markup) == expected


def test_html_udf_matches_helper(spark):
    rows = [("<p> A &amp; B</p><br><b>C</b>",), (None,), ("<br>",)]
    df = spark.createDataFrame(rows, "h string")
    from tomescope.functions.html import html_to_text

    got = [r[0] for r in df.select(html_to_text(F.col("h"))).collect()]
    assert got == ["A & B C", None, ""]


def pages_df(spark):
    many = [{"itemId": f"id{i}"} for i in range(205)]
    rows = [
        (1, 7, ts(0), 1, "q", 200, [{"itemId": "a"}, {"itemId": None}, {"itemId": ""}, {"itemId": "b"}, {"itemId": "a"}]),
        (2, 7, ts(1), 2, "q2", 200, [{"itemId": "c"}, {"itemId": "b"}]),
        (3, 7, ts(2), 3, "q3", 503, None),
        (4, 8, ts(3), 1, "q", 200, many),
        (5, 8, ts(4), 2, "q", 200, []),
    ]
    return spark.createDataFrame(rows, SEARCH_PAGES)


def test_harvest_keeps_first_200_then_drops_empty_ids(spark):
    got = SR.harvest_item_ids(pages_df(spark)).collect()
    page1 = [(r["position"], r["item_id"]) for r in got if r["page_id"] == 1]
    assert sorted(page1) == [(1, "a"), (4, "b"), (5, "a")]
    assert len([r for r in got if r["page_id"] == 4]) == 200
    assert not [r for r in got if r["page_id"] in (3, 5)]


def test_first_seen_order(spark):
    got = SR.first_seen_ids(SR.harvest_item_ids(pages_df(spark))).filter("crawl_id = 7").orderBy("request_order").collect()
    assert [(r["item_id"], r["request_order"], r["page_id"], r["position"]) for r in got] == [
        ("a", 1, 1, 1), ("b", 2, 1, 4), ("c", 3, 2, 1)
    ]


def test_failed_searches(spark):
    got = {r["crawl_id"]: r["failed_requests"] for r in SR.failed_searches(pages_df(spark)).collect()}
    assert got == {7: 1, 8: 0}


def doc(item_id, **extra):
    body = {"itemId": item_id, "title": f"Saga {item_id}", "price": {"value": "12.50", "currency": "USD"},
            "condition": "New", "itemLocation": {"country": "US"}, "description": "<p>Hi &amp; bye</p>"}
    body.update(extra)
    return json.dumps(body)


def fetches_df(spark):
    rows = [
        (1, 7, "a", ts(0), 200, doc("a")),
        (2, 7, "b", ts(1), 200, '{"itemId": "b", "title": "cut'),
        (3, 7, "b", ts(2), 500, None),
        (4, 7, "c", ts(3), 200, ""),
        (5, 7, "x", ts(4), 404, '{"errors": []}'),
        (6, 8, "a", ts(5), 200, doc("a", localizedAspects=[{"name": "Features", "type": "S", "value": "Signed"}])),
        (7, 8, "d", ts(6), None, None),
        (8, 8, "e", ts(7), 200, doc("e", price={"value": "n/a", "currency": "USD"}).replace('"itemLocation": {"country": "US"}, ', '')),
    ]
    return spark.createDataFrame(rows, ITEM_FETCHES)


def test_readable_documents_and_quarantine(spark):
    summary = {r["fetch_id"]: r for r in D.document_summary(fetches_df(spark)).collect()}
    assert set(summary) == {1, 2, 4, 6, 8}
    assert summary[1]["readable"] and summary[1]["item_id"] == "a" and summary[1]["n_keys"] == 6
    assert not summary[2]["readable"] and summary[2]["n_keys"] is None and summary[2]["item_id"] is None
    assert not summary[4]["readable"]
    quarantined = {r["fetch_id"] for r in D.unreadable_documents(fetches_df(spark)).collect()}
    assert quarantined == {2, 4}


def test_parse_items(spark):
    parsed = {r["fetch_id"]: r for r in D.parse_items(D.readable_documents(fetches_df(spark))).collect()}
    a = parsed[1]
    assert a["price"] == Decimal("12.50") and a["description"] == "Hi & bye" and a["localized_aspects"] == []
    assert parsed[6]["localized_aspects"][0]["value"] == "Signed"
    assert parsed[8]["price"] is None and parsed[8]["seller_location"] is None


def test_unicode_escapes_decode_like_direct_text(spark):
    escaped = '{"itemId": "u", "title": "Se\\u00f1orita"}'
    direct = '{"itemId": "u", "title": "Señorita"}'
    df = spark.createDataFrame([(1, 1, "u", ts(0), 200, escaped), (2, 1, "u", ts(0), 200, direct)], ITEM_FETCHES)
    titles = {r["title"] for r in D.parse_items(D.readable_documents(df)).collect()}
    assert titles == {"Señorita"}


def test_fetch_accounting_laws(spark):
    acc = {r["crawl_id"]: r for r in SR.fetch_accounting(SR.harvest_item_ids(pages_df(spark)), fetches_df(spark)).collect()}
    c7 = acc[7]
    assert (c7["harvested"], c7["attempted"], c7["fetched"], c7["skipped"], c7["not_attempted"]) == (3, 4, 1, 3, 0)
    for r in acc.values():
        assert r["fetched"] + r["skipped"] == r["attempted"]


def raw_row(item_id, title, price, created):
    return {"item_id": item_id, "title": title, "price": None if price is None else Decimal(price), "currency": "USD",
            "condition": "Good", "seller_location": "US", "description": "d", "localized_aspects": [], "created_at": created}


def update_row(update_id, batch_id, item_id, title, price, fetched):
    r = raw_row(item_id, title, price, None)
    r.pop("created_at")
    r.update({"update_id": update_id, "batch_id": batch_id, "fetched_at": fetched})
    return r


def test_update_batch_semantics(spark):
    table = spark.createDataFrame(
        [raw_row("a", "old a", "10.00", ts(0)), raw_row("b", "old b", "20.00", ts(0)), raw_row(None, "keyless", "1.00", ts(0))],
        RAW_LISTINGS,
    )
    batch = spark.createDataFrame(
        [
            update_row(1, 1, "a", "new a", None, ts(5)),
            update_row(2, 1, "a", "newer a", None, ts(-48)),
            update_row(3, 1, "c", "fresh c", "5.00", ts(6)),
            update_row(4, 1, None, "no id", "3.00", ts(7)),
            update_row(4, 1, None, "no id", "3.00", ts(7)),
        ],
        LISTING_UPDATES,
    )
    out = U.apply_updates(table, batch).collect()
    by_id = {r["item_id"]: r for r in out if r["item_id"] is not None}
    assert by_id["a"]["title"] == "newer a" and by_id["a"]["price"] is None and by_id["a"]["created_at"] == naive(ts(0))
    assert by_id["b"]["title"] == "old b"
    assert by_id["c"]["created_at"] == naive(ts(6))
    keyless = sorted(r["title"] for r in out if r["item_id"] is None)
    assert keyless == ["keyless", "no id"]


def test_versioned_table_resumes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    df = spark.createDataFrame([(1,)], "x int")
    table.publish(df, None)
    table.publish(df, 3)
    again = VersionedTable(spark, str(tmp_path / "t"))
    assert again.last_batch() == 3 and again.current().version == 2


def test_latest_per_key_null_wins_then_update_id(spark):
    rows = spark.createDataFrame(
        [
            update_row(1, 1, "k", "t1", "1.00", ts(3)),
            update_row(2, 1, "k", "t2", "1.00", None),
            update_row(3, 1, "m", "t3", "1.00", ts(3)),
            update_row(4, 2, "m", "t4", "1.00", ts(3)),
            update_row(5, 2, "m", "t5", "1.00", ts(1)),
        ],
        LISTING_UPDATES,
    )
    got = {r["item_id"]: r["update_id"] for r in latest_per_key(rows, "item_id", "fetched_at", tie="update_id").collect()}
    assert got == {"k": 2, "m": 4}


def test_expand_search_terms(spark):
    kw = spark.createDataFrame(
        [(1, " Saga ", T0, True), (2, "x", T0, False), (3, None, T0, True), (4, " Saga ", T0, True)],
        "keyword_id int, keyword string, added_at timestamp, active boolean",
    )
    got = sorted((r["keyword_id"], r["variant_no"], r["search_term"]) for r in SR.expand_search_terms(kw).collect())
    assert got[:3] == [(1, 1, " Saga "), (1, 2, " Saga  special edition"), (1, 3, " Saga  limited edition")]
    assert len(got) == 6


def test_ingest_crawls_applies_in_order_and_resumes(spark, tmp_path):
    from tomescope.plans.ingestion import ingest_crawls

    table = spark.createDataFrame(
        [raw_row("a", "old a", "10.00", ts(0)), raw_row("b", "old b", "20.00", ts(0)), raw_row(None, "keyless", "1.00", ts(0))],
        RAW_LISTINGS,
    )
    fetches = spark.createDataFrame(
        [
            (1, 2, "a", ts(30), 200, doc("a", title="late a")),
            (2, 1, "a", ts(10), 200, doc("a", title="early a")),
            (3, 1, "a", ts(11), 200, doc("a", title="early a2")),
            (4, 1, "c", ts(12), 200, doc("c")),
            (5, 2, "d", ts(31), 200, '{"itemId": "d", "title": "cut'),
        ],
        ITEM_FETCHES,
    )
    pages = pages_df(spark)
    out = str(tmp_path / "ingest")
    first = ingest_crawls(spark, table, fetches, pages, out).collect()
    again = ingest_crawls(spark, table, fetches, pages, out).collect()
    # A load that knew only the first crawl is continued by one that knows both.
    steps = str(tmp_path / "steps")
    ingest_crawls(spark, table, fetches.filter("crawl_id = 1"), pages, steps)
    continued = ingest_crawls(spark, table, fetches, pages, steps).collect()
    assert sorted(map(str, continued)) == sorted(map(str, first))
    log = VersionedTable(spark, f"{steps}/raw_listings").versions()
    assert [(v.version, v.batch_id) for v in log] == [(1, 1), (2, 2)]
    # Fetches that arrive after their crawl was applied count as if they had been there.
    late = str(tmp_path / "late")
    for known in ("fetch_id = 2", "fetch_id in (1, 2)", "fetch_id < 4", "true"):
        caught_up = ingest_crawls(spark, table, fetches.filter(known), pages, late).collect()
    assert sorted(map(str, caught_up)) == sorted(map(str, first))
    rows = {r["item_id"]: r for r in first}
    assert rows["a"]["title"] == "late a" and rows["a"]["created_at"] == naive(ts(0))
    assert rows["b"]["title"] == "old b" and rows["b"]["price"] == Decimal("20.00")
    assert rows["c"]["created_at"] == naive(ts(12)) and rows["c"]["description"] == "Hi & bye"
    assert "d" not in rows
    assert sorted(r["title"] for r in first if r["item_id"] is None) == ["keyless"]
    assert sorted(map(str, first)) == sorted(map(str, again))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_document_jobs_match_brute_force(spark, data_root, folder):
    import os
    from decimal import InvalidOperation

    from tomescope.plans import ingestion as IN

    data_dir = os.path.join(data_root, folder)
    fetches = IN.fetches_of(spark, data_dir).collect()
    summary, parsed, texts = {}, {}, {}
    for f in fetches:
        if f["http_status"] != 200 or f["body"] is None:
            continue
        try:
            doc = json.loads(f["body"])
        except ValueError:
            doc = None
        readable = isinstance(doc, dict)
        summary[f["fetch_id"]] = (readable, doc.get("itemId") if readable else None, len(doc) if readable else None)
        if not readable:
            continue
        price = (doc.get("price") or {}).get("value")
        try:
            price = None if price is None else Decimal(str(price)).quantize(Decimal("0.01"))
        except InvalidOperation:
            price = None
        description = html_text(doc.get("description"))
        aspects = doc.get("localizedAspects", [])
        parsed[f["fetch_id"]] = (
            doc.get("itemId"), doc.get("title"), price, (doc.get("price") or {}).get("currency"),
            doc.get("condition"), (doc.get("itemLocation") or {}).get("country"), description,
            None if aspects is None else [(a.get("name"), a.get("type"), a.get("value")) for a in aspects],
        )
        if "description" in doc:
            texts[f["fetch_id"]] = description
    got_summary = {r["fetch_id"]: (r["readable"], r["item_id"], r["n_keys"]) for r in IN.read_item_documents(spark, data_dir).collect()}
    assert got_summary == summary
    got_parsed = {
        r["fetch_id"]: (r["item_id"], r["title"], r["price"], r["currency"], r["condition"], r["seller_location"],
                        r["description"], None if r["localized_aspects"] is None else [tuple(a) for a in r["localized_aspects"]])
        for r in IN.parse_item_documents(spark, data_dir).collect()
    }
    assert got_parsed == parsed
    got_texts = {r["fetch_id"]: r["text"] for r in IN.html_to_text(spark, data_dir).collect()}
    assert got_texts == texts


def brute_force_docs(fetches):
    """Readable documents parsed in plain Python, one dict per successful fetch."""
    from decimal import InvalidOperation

    out = []
    for f in fetches:
        if f["http_status"] != 200 or f["body"] is None:
            continue
        try:
            doc = json.loads(f["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        price = (doc.get("price") or {}).get("value")
        try:
            price = None if price is None else Decimal(str(price)).quantize(Decimal("0.01"))
        except InvalidOperation:
            price = None
        aspects = doc.get("localizedAspects", [])
        out.append({
            "fetch_id": f["fetch_id"], "crawl_id": f["crawl_id"], "fetched_at": f["fetched_at"],
            "item_id": doc.get("itemId"), "title": doc.get("title"), "price": price,
            "currency": (doc.get("price") or {}).get("currency"), "condition": doc.get("condition"),
            "seller_location": (doc.get("itemLocation") or {}).get("country"),
            "description": html_text(doc.get("description")),
            "localized_aspects": None if aspects is None else [
                (a.get("name"), a.get("type"), a.get("value")) for a in aspects],
        })
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_listings_matches_brute_force(spark, data_root, folder):
    import os

    from tomescope.plans import ingestion as IN

    data_dir = os.path.join(data_root, folder)
    fetches = IN.fetches_of(spark, data_dir).collect()
    payload = ["title", "price", "currency", "condition", "seller_location", "description", "localized_aspects"]
    # Every table row is kept; a key repeated in the table updates each copy.
    rows = []
    for r in IN.read_table(spark, data_dir, "raw_listings").collect():
        row = {c: r[c] for c in ["item_id", *payload, "created_at"]}
        row["localized_aspects"] = None if r["localized_aspects"] is None else [tuple(a) for a in r["localized_aspects"]]
        rows.append(row)
    docs = brute_force_docs(fetches)
    starts: dict = {}
    for f in fetches:
        starts[f["crawl_id"]] = min(starts.get(f["crawl_id"], f["fetched_at"]), f["fetched_at"])
    for crawl in sorted(starts, key=lambda c: (starts[c], c)):
        batch: dict = {}
        for d in docs:
            if d["crawl_id"] != crawl or d["item_id"] is None:
                continue
            best = batch.get(d["item_id"])
            if best is None or (d["fetched_at"], d["fetch_id"]) > (best["fetched_at"], best["fetch_id"]):
                batch[d["item_id"]] = d
        for item, d in batch.items():
            copies = [row for row in rows if row["item_id"] == item]
            for row in copies:
                row.update({c: d[c] for c in payload})
            if not copies:
                rows.append({"item_id": item, **{c: d[c] for c in payload}, "created_at": d["fetched_at"]})
    want = Counter(str(tuple(row.values())) for row in rows)
    got_rows = IN.ingest_listings(spark, data_dir).collect()
    got = Counter(
        str(tuple(
            [r["item_id"], *[
                None if c == "localized_aspects" and r[c] is None
                else [tuple(a) for a in r[c]] if c == "localized_aspects" else r[c] for c in payload
            ], r["created_at"]]
        ))
        for r in got_rows
    )
    assert got == want
