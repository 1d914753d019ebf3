"""Streaming upsert and counterfeit watch on a small landed feed, including restarts."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tomescope.operators import upsert as U
from tomescope.sources.schemas import LISTING_UPDATES, RAW_LISTINGS
from tomescope.streaming import listing_streams as LS

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def row(update_id, batch_id, item_id, title, price, condition="Good", description="Clean copy."):
    return {
        "update_id": update_id, "batch_id": batch_id, "item_id": item_id, "title": title,
        "price": None if price is None else Decimal(price), "currency": "USD", "condition": condition,
        "seller_location": "US", "description": description, "localized_aspects": [],
        "fetched_at": T0 + dt.timedelta(hours=update_id),
    }


FEED = [
    row(1, 1, "a", "Saga Vol 1", "12.00"),
    row(2, 1, "b", "Saga Vol 2 pdf", "3.00"),
    row(3, 1, None, "Saga Vol 9", "8.00"),
    row(4, 2, "a", "Saga Vol 1 reprint", "12.00"),
    row(4, 2, "a", "Saga Vol 1 reprint", "12.00"),
    row(5, 2, "c", "Saga figure", "30.00"),
    row(6, 3, "b", "Saga Vol 2", "15.00"),
    row(7, 3, "a", "Saga Vol 1", "12.00", description=None),
]


def land(spark, rows, folder):
    feed = spark.createDataFrame(rows, LISTING_UPDATES)
    for batch in sorted({r["batch_id"] for r in rows}):
        feed.filter(F.col("batch_id") == batch).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch_id={batch}")
    return feed


def raw(spark):
    return spark.createDataFrame(
        [{"item_id": "a", "title": "Saga Vol 1", "price": Decimal("10.00"), "currency": "USD", "condition": "Good",
          "seller_location": "US", "description": "old", "localized_aspects": [], "created_at": T0}],
        RAW_LISTINGS,
    )


def test_stream_upsert_equals_batch_upsert_and_survives_restart(spark, tmp_path):
    first_two = [r for r in FEED if r["batch_id"] <= 2]
    land(spark, first_two, str(tmp_path / "landing"))
    out = str(tmp_path / "out")
    LS.upsert_stream(spark, raw(spark), str(tmp_path / "landing"), out, files_per_trigger=1)
    land(spark, [r for r in FEED if r["batch_id"] == 3], str(tmp_path / "landing"))
    feed = spark.createDataFrame(FEED, LISTING_UPDATES)
    table = LS.upsert_stream(spark, raw(spark), str(tmp_path / "landing"), out, files_per_trigger=1)
    again = LS.upsert_stream(spark, raw(spark), str(tmp_path / "landing"), out, files_per_trigger=1)
    expected = raw(spark)
    for batch in (1, 2, 3):
        expected = U.apply_updates(expected, feed.filter(F.col("batch_id") == batch))
    got = table.read()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert again.read().exceptAll(got).count() == 0


def test_stream_upsert_keeps_every_file_of_a_split_batch(spark, tmp_path):
    rows = [row(i, 1, item, f"Saga Vol {i}", "9.00") for i, item in enumerate("bcde", start=1)]
    for i, r in enumerate(rows):
        spark.createDataFrame([r], LISTING_UPDATES).write.parquet(str(tmp_path / "landing" / f"part={i}"))
    table = LS.upsert_stream(spark, raw(spark), str(tmp_path / "landing"), str(tmp_path / "out"), files_per_trigger=1)
    assert {r["item_id"] for r in table.read().collect()} == set("abcde")


def test_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    """Late and repeated updates count alike before and after deltas are compacted."""
    rows = [row(i, 1 + i // 4, item, f"Saga Vol {i}", f"{i}.50") for i, item in enumerate("abcabdaebaca" * 2, start=1)]
    pick = random.Random(6)
    pick.shuffle(rows)
    for i, r in enumerate(rows):
        spark.createDataFrame([r, r], LISTING_UPDATES).write.parquet(str(tmp_path / "landing" / f"part={i:02d}"))
    expected = U.apply_updates(raw(spark), spark.createDataFrame(rows, LISTING_UPDATES))
    monkeypatch.setattr(LS, "DELTAS", 5)
    real, calls = LS.VersionedTable.publish, []

    def stops_once(self, *args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return real(self, *args, **kwargs)

    monkeypatch.setattr(LS.VersionedTable, "publish", stops_once)
    arguments = spark, raw(spark), str(tmp_path / "landing"), str(tmp_path / "out")
    with pytest.raises(StreamingQueryException):
        LS.upsert_stream(*arguments, files_per_trigger=1)
    got = LS.upsert_stream(*arguments, files_per_trigger=1).read()
    assert len(calls) > 3
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_risk_stream_keeps_latest_scores(spark, tmp_path):
    land(spark, FEED, str(tmp_path / "landing"))
    out = str(tmp_path / "out")
    LS.risk_stream(spark, str(tmp_path / "landing"), out, files_per_trigger=1)
    table = LS.risk_stream(spark, str(tmp_path / "landing"), out, files_per_trigger=1)
    rows = {r["item_id"]: r for r in table.read().collect()}
    assert set(rows) == {"a", "b", "c"}
    # "a": latest row has a null description, so the reprint-free title scores 0.
    assert rows["a"]["update_id"] == 7 and rows["a"]["risk_category"] == "Low Risk"
    assert rows["b"]["update_id"] == 6 and rows["b"]["total_risk_score"] == 0
    # "c": a merchandise title is dropped by staging, so it has no scores.
    assert rows["c"]["risk_category"] is None and rows["c"]["text_risk_score"] is None
    changes = spark.read.parquet(f"{out}/category_changes")
    assert changes.filter(F.col("item_id") == "b").count() >= 2


def test_risk_stream_logs_each_change_once(spark, tmp_path, monkeypatch):
    """Deltas are compacted on the way, and a micro-batch that stops after landing its delta is replayed."""
    conditions = {"Good": "Saga Vol 1", "Risky": "Saga Vol 1 pdf bootleg"}
    rows = [row(i, i, "ab"[i % 2], conditions["Risky" if i % 4 > 1 else "Good"], "3.00") for i in range(1, 11)]
    land(spark, rows, str(tmp_path / "landing"))
    monkeypatch.setattr(LS, "DELTAS", 3)
    real, calls = LS.category_moves, []

    def stops_once(*args):
        calls.append(1)
        if len(calls) == 4:
            raise RuntimeError("stopped")
        return real(*args)

    monkeypatch.setattr(LS, "category_moves", stops_once)
    arguments = spark, str(tmp_path / "landing"), str(tmp_path / "out")
    with pytest.raises(StreamingQueryException):
        LS.risk_stream(*arguments, files_per_trigger=1)
    table = LS.risk_stream(*arguments, files_per_trigger=1)
    scored = {r.update_id: r for r in LS.score_update_rows(spark.createDataFrame(rows, LISTING_UPDATES)).collect()}
    category, expected = {}, []
    for r in (scored[i] for i in range(1, 11)):
        if category.get(r.item_id) != r.risk_category:
            expected.append((r.update_id, r.risk_category))
        category[r.item_id] = r.risk_category
    changes = spark.read.parquet(str(tmp_path / "out" / "category_changes")).select("update_id", "risk_category")
    assert len(expected) > 4 and sorted(map(tuple, changes.collect())) == expected
    assert {r.item_id: r.risk_category for r in table.read().collect()} == category


def test_changes_that_arrive_together_are_all_logged(spark, tmp_path):
    """Also against what arrived before; an update older than the listing's newest one moves nothing."""
    titles = {True: "Saga Vol 1 pdf bootleg", False: "Saga Vol 1"}
    first = [row(i, 1, "a", titles[i in (2, 4)], "3.00") for i in (1, 2, 3, 4)]
    second = [row(i, 2, "a", titles[i == 6], "3.00") for i in (0, 5, 6, 6, 7)]
    for rows in (first, second):
        land(spark, rows, str(tmp_path / "landing"))
        table = LS.risk_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    changes = spark.read.parquet(str(tmp_path / "out" / "category_changes"))
    assert sorted(r.update_id for r in changes.collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert [r.update_id for r in table.read().collect()] == [7]


def test_change_log_is_published_only_when_updates_have_arrived(spark, tmp_path):
    arguments = spark, str(tmp_path / "landing"), str(tmp_path / "out")
    land(spark, [r for r in FEED if r["batch_id"] == 1], arguments[1])
    LS.risk_change_stream(*arguments)
    assert len(LS.risk_change_stream(*arguments).versions()) == 1
    land(spark, [r for r in FEED if r["batch_id"] == 2], arguments[1])
    assert len(LS.risk_change_stream(*arguments).versions()) == 2


def test_one_large_file_is_scored_by_many_tasks(spark, tmp_path):
    rows = [row(i, 1, f"item-{i}", f"Saga Vol {i}", "9.00") for i in range(1, 65)]
    land(spark, rows, str(tmp_path / "landing"))
    table = LS.risk_stream(spark, str(tmp_path / "landing"), str(tmp_path / "out"))
    assert len(spark.read.parquet(table.delta_path(0)).inputFiles()) == spark.sparkContext.defaultParallelism
    assert table.read().count() == len(rows)
