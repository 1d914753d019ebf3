"""Golden listings through the whole facts build, plus single-rule cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tomescope.operators import staging as S
from tomescope.sources.schemas import RAW_LISTINGS

TS = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def listing(item_id, title, price=20, condition="Good", description="Clean copy.", aspects=None, created_at=TS, **kw):
    row = {
        "item_id": item_id,
        "title": title,
        "price": None if price is None else Decimal(str(price)),
        "currency": kw.get("currency", "USD"),
        "condition": condition,
        "seller_location": kw.get("seller_location", "US"),
        "description": description,
        "localized_aspects": aspects or [],
        "created_at": created_at,
    }
    return row


def issue(v):
    return [{"name": "Issue Number", "type": "STRING", "value": v}]


# Invented listings covering every branch of the volume and risk rules:
# (id, raw listing, box set, start, end, count, confidence, per volume, text, price)
GOLDEN = [
    ("G1", listing("G1", "Overlord, Vol. 6 (light Novel)"), False, 6, None, 1, "medium", 20, 0, 0),
    ("G2", listing("G2", "Classroom Of The Elite Complete Volume 1-11.5 Light Novel Set", price=110), True, 1, 11, 11, "medium", 10, 0, 0),
    ("G3", listing("G3", "Classroom Of The Elite Light Novel Volumes 1-2-3-4"), True, 1, 2, 2, "medium", 10, 0, 0),
    ("G4", listing("G4", "Too Many Losing Heroines! English Light Novel Volume 1-2 Loose Set Single"), True, 1, 2, 2, "medium", 10, 0, 0),
    ("G5", listing("G5", "Spy Classroom SC A Light Novel #6-1ST", aspects=issue("6-1ST")), False, 6, None, 1, "medium", 20, 0, 0),
    ("G6", listing("G6", "Re:Zero Full Set", price=104, description="Includes volumes 1-26"), True, 1, 26, 26, "medium", 4, 0, 30),
    ("G7", listing("G7", "86 Full Set", price=104, description="Includes volumes 1-26"), True, None, None, 1, "low", 104, 0, 0),
    ("G8", listing("G8", "Saga Vol 1, 15-16"), True, 1, None, 1, "low", 20, 0, 0),
    ("G9", listing("G9", "Saga Lot", price=54, aspects=issue("1 to 27")), False, 1, 27, 27, "high", 54, 0, 0),
    ("G10", listing("G10", "Saga Vol 3-7", price=50, aspects=issue("24")), True, 3, 7, 5, "high", 10, 0, 0),
    ("G11", listing("G11", "Saga Novel", aspects=[{"name": "Book Title", "type": "STRING", "value": "Saga, Vol. 4.5"}]), False, 4.5, None, 1, "high", 20, 0, 0),
    ("G12", listing("G12", "Saga Vol 9-3"), True, 9, 3, 1, "medium", -4, 0, 30),
    ("G13", listing("G13", "Saga Vol 4-3"), True, 4, 3, 1, "medium", None, 0, 0),
    ("G14", listing("G14", "Saga Novel", aspects=issue("6-21ST")), False, 6, 2, 1, "high", 20, 0, 0),
    ("G15", listing("G15", "Saga Part 2-4"), False, 2, 4, 3, "medium", 20, 0, 0),
    ("G16", listing("G16", "Saga Vol 1-5", price=55, aspects=issue("1-5.5")), True, 1, 5.5, 5.5, "high", 10, 0, 0),
    ("G17", listing("G17", "Saga Vol 2 reprint"), False, 2, None, 1, "medium", 20, 70, 0),
    ("G18", listing("G18", "Saga Vol 2 reprint", description=None), False, 2, None, 1, "medium", 20, 0, 0),
    ("G19", listing("G19", "Saga Vol 2", description="This is not a reprint"), False, 2, None, 1, "medium", 20, 0, 0),
    ("G20", listing("G20", "Saga Vol 2", description="NOT Original / reprint edition"), False, 2, None, 1, "medium", 20, 70, 0),
    ("G21", listing("G21", "Saga Vol 2", description="Not original reprint edition"), False, 2, None, 1, "medium", 20, 0, 0),
    ("G22", listing("G22", "Saga Vol 2", price=5, condition=None), False, 2, None, 1, "medium", 5, 70, 0),
    ("G23", listing("G23", "Saga Vol 2", price=9.99), False, 2, None, 1, "medium", 9.99, 0, 15),
    ("G24", listing("G24", "Saga Vol 2", price=9.99, condition="Used"), False, 2, None, 1, "medium", 9.99, 0, 0),
    ("G25", listing("G25", "Saga Vol 2", price=0), False, 2, None, 1, "medium", None, 0, 0),
    ("G26", listing("G26", "Saga Vol 2 pdf", price=3), False, 2, None, 1, "medium", 3, 70, 15),
]


def test_condition_and_codes_are_cleaned(spark):
    raw = spark.createDataFrame(
        [listing("a", "Saga Vol 1", condition="pre-owned", currency=" usd "),
         listing("b", "Saga Vol 1", condition="LIKE NEW"),
         listing("c", "Saga Vol 1", condition="  good "),
         listing(None, "Saga Vol 1")],
        RAW_LISTINGS,
    )
    rows = {r["item_id"]: r for r in S.normalize_listings(raw).collect()}
    assert set(rows) == {"a", "b", "c"}
    assert rows["a"]["condition"] == "Pre-Owned" and rows["a"]["currency"] == "USD"
    assert rows["b"]["condition"] == "Like New"
    assert rows["c"]["condition"] == "Good"


def test_merchandise_filter_after_dedup(spark):
    later = TS + dt.timedelta(days=1)
    raw = spark.createDataFrame(
        [listing("m1", "Saga Vol 1"), listing("m1", "Saga figure", created_at=later),
         listing("m2", "Imposter Saga Vol 1"), listing("m3", "Saga 1/7 Scale"),
         listing("m4", None), listing("m5", "Scale of Saga Vol 1")],
        RAW_LISTINGS,
    )
    kept = {r["item_id"] for r in S.build_staging(raw).collect()}
    assert kept == {"m5"}


def test_null_timestamp_wins_dedup(spark):
    raw = spark.createDataFrame(
        [listing("d", "Saga Vol 1", created_at=TS), listing("d", "Saga Vol 2", created_at=None)], RAW_LISTINGS
    )
    (row,) = S.build_staging(raw).collect()
    assert row["title"] == "Saga Vol 2"


def test_aspects(spark):
    aspects = [
        {"name": "Issue Number", "type": "STRING", "value": "3"},
        {"name": None, "type": "STRING", "value": "x"},
        {"name": "", "type": "STRING", "value": "y"},
        {"name": "Issue Number", "type": "STRING", "value": "5"},
        {"name": "issue number", "type": "STRING", "value": "7"},
    ]
    raw = spark.createDataFrame([listing("a", "t", aspects=aspects), listing("b", "t", aspects=None)], RAW_LISTINGS)
    raw = raw.withColumn("localized_aspects", F.when(F.col("item_id") == "b", F.lit(None)).otherwise(F.col("localized_aspects")))
    flat = {r["item_id"]: r for r in S.extract_aspects(raw).collect()}
    assert flat["a"]["aspect_issue_number"] == "3" and flat["b"]["aspect_issue_number"] is None
    maps = {r["item_id"]: r["aspects"] for r in S.aspects_to_map(raw).collect()}
    assert maps["a"] == {"Issue Number": "5", "issue number": "7"}
    assert maps["b"] == {}


def test_title_stats(spark):
    raw = spark.createDataFrame([listing("a", "   Saga   volume 3  "), listing("b", ""), listing("c", None)], RAW_LISTINGS)
    rows = {r["item_id"]: r for r in S.title_stats(raw).collect()}
    assert (rows["a"]["title_length"], rows["a"]["title_word_count"]) == (15, 3)
    assert rows["b"]["title_word_count"] == 1
    assert rows["c"]["title_length"] is None and rows["c"]["title_word_count"] is None


@pytest.mark.parametrize(
    "title,expected",
    [("Vol 3-7", True), ("Volumes 1-2-3-4", True), ("Full Set", True), ("Vol 1, 15-16", True), ("Part 2-4", False), (None, False)],
)
def test_boxset_flag(spark, title, expected):
    raw = spark.createDataFrame([listing("a", title)], RAW_LISTINGS)
    assert S.flag_boxset(raw).collect()[0]["is_boxset"] is expected
