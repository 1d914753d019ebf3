"""Price periods, risk changes and lifecycles against brute force on rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tomescope.operators import history as H
from tomescope.plans import ingestion as IN
from tomescope.sources.schemas import LISTING_UPDATES
from tomescope.sources.tables import read_table
from tomescope.streaming import listing_streams as LS

START = datetime(2026, 3, 1)


def periods_by_hand(rows):
    """``rows``: item_id, update_id, fetched_at, price, currency."""
    out = []
    for item, mine in itertools.groupby(sorted(rows, key=lambda r: (r[0], r[1])), key=lambda r: r[0]):
        runs = [list(g) for _, g in itertools.groupby(mine, key=lambda r: r[3:5])]
        before = None
        for n, run in enumerate(runs, 1):
            price, currency = run[0][3:5]
            change = None
            if before and None not in (price, before[0]) and currency == before[1]:
                change = pytest.approx(100 * float(price - before[0]) / float(before[0]))
            out.append((item, n, price, currency, run[0][2], run[0][1], run[-1][1], len(run), before and before[0], change, n == len(runs)))
            before = price, currency
    return out


def test_price_periods(spark):
    pick = random.Random(1)
    rows = []
    for update in range(400):
        item = "hot" if update % 2 else f"item {pick.randint(1, 30)}"
        price = pick.choice([None, Decimal("5.00"), Decimal("5.00"), Decimal("7.50")])
        fetched = None if pick.random() < 0.1 else START - timedelta(hours=update)
        rows.append((item, update * 3, fetched, price, pick.choice(["USD", "USD", "USD", None])))
    frame = spark.createDataFrame(rows, "item_id string, update_id long, fetched_at timestamp, price decimal(12,2), currency string")
    for width in (7, 50_000):
        found = H.price_periods(frame.repartition(5), width).orderBy("item_id", "period_no").collect()
        assert [tuple(r) for r in found] == periods_by_hand(rows)
    assert H.price_periods(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_history_of_the_feed(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    updates = {}
    for r in read_table(spark, data_dir, "listing_updates").collect():
        if r.item_id is not None:
            price = r.price if r.price is not None and r.price > 0 else None
            updates[r.update_id] = (r.item_id, r.update_id, r.fetched_at, price, r.currency and r.currency.strip(" ").upper())
    found = IN.listing_price_history(spark, data_dir).orderBy("item_id", "period_no").collect()
    assert [tuple(r) for r in found] == periods_by_hand(updates.values())


def test_lifecycle(spark):
    at = [START + timedelta(days=d) for d in range(8)]
    rows = [  # item, fetch, time, status, good, price
        ("back again", 1, at[0], 200, True, "3.00"), ("back again", 2, at[1], 404, False, None), ("back again", 3, at[2], 200, True, "4.00"),
        ("gone", 4, at[0], 200, True, "3.00"), ("gone", 5, at[3], 404, False, None), ("gone", 6, at[2], 404, False, None),
        ("gone", 7, at[1], 500, False, None),
        ("same time", 9, at[1], 404, False, None), ("same time", 8, at[1], 200, True, None),
        ("never", 10, at[0], 404, False, None), ("unreadable", 11, at[0], 200, False, None),
    ]
    frame = spark.createDataFrame(
        [(i, f, t, s, g, p and Decimal(p), "USD") for i, f, t, s, g, p in rows],
        "item_id string, fetch_id long, fetched_at timestamp, http_status int, good boolean, price decimal(12,2), currency string",
    )
    found = {r.item_id: r for r in H.lifecycle(frame).collect()}
    assert set(found) == {"back again", "gone", "same time"}
    r = found["back again"]
    assert (r.first_seen, r.last_seen, r.good_fetches, r.first_price, r.last_price, r.delisted_at, r.days_listed) == (
        at[0], at[2], 2, Decimal("3.00"), Decimal("4.00"), None, None)
    assert (found["gone"].delisted_at, found["gone"].days_listed) == (at[2], 2.0)
    assert (found["same time"].delisted_at, found["same time"].days_listed) == (at[1], 0.0)


def test_lifecycles_match_fetches(spark, sf001):
    fetches = {}
    for r in read_table(spark, sf001, "item_fetches").collect():
        fetches.setdefault(r.item_id, []).append(r)
    readable = {r.fetch_id: r for r in IN.parse_item_documents(spark, sf001).collect()}
    found = {r.item_id: r for r in IN.listing_lifecycle(spark, sf001).collect()}
    expected = 0
    for item, mine in fetches.items():
        mine.sort(key=lambda r: (r.fetched_at, r.fetch_id))
        good = [k for k, r in enumerate(mine) if r.fetch_id in readable]
        if not good:
            continue
        expected += 1
        gone = [r.fetched_at for r in mine[good[-1] :] if r.http_status == 404]
        first, last = readable[mine[good[0]].fetch_id], readable[mine[good[-1]].fetch_id]
        got = found[item]
        assert (got.first_seen, got.last_seen, got.good_fetches, got.delisted_at) == (
            first.fetched_at, last.fetched_at, len(good), gone[0] if gone else None)
        assert (got.first_price, got.first_currency, got.last_price, got.last_currency) == (
            first.price, first.currency, last.price, last.currency)
    assert len(found) == expected


def test_risk_changes_do_not_depend_on_arrival(spark, sf001, tmp_path):
    updates = read_table(spark, sf001, "listing_updates").select(*LISTING_UPDATES.fieldNames())
    scores = {r.update_id: r for r in LS.score_update_rows(updates).collect()}
    expected, before = set(), {}
    for r in sorted(scores.values(), key=lambda r: r.update_id):
        if before.get(r.item_id) != r.risk_category:
            expected.add((r.update_id, r.item_id, r.fetched_at, before.get(r.item_id), r.risk_category, r.total_risk_score))
        before[r.item_id] = r.risk_category
    # Late updates come first, and a second run meets new files.
    feed, out = f"{tmp_path}/feed", f"{tmp_path}/out"
    updates.filter("update_id % 3 = 0").repartition(2).write.parquet(f"{feed}/part=1")
    LS.risk_change_stream(spark, feed, out)
    updates.filter("update_id % 3 <> 0").union(updates.filter("update_id % 30 = 0")).repartition(3).write.parquet(f"{feed}/part=2")
    found = LS.risk_change_stream(spark, feed, out, files_per_trigger=1).read()
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert LS.risk_change_stream(spark, feed, out).read().count() == len(expected)
