"""Inputs at the edge of what readers, reports and the published facts accept."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tomescope.functions.html import html_text
from tomescope.operators.documents import readable_body
from tomescope.operators.profiling import crosstab
from tomescope.operators.search import distinct_items_per_crawl
from tomescope.plans import facts


@pytest.mark.parametrize(
    ("body", "readable"),
    [('{"a":1}', True), ('{"a":1}\n', True), ("{}", True), ('{"a":1}{"b":2}', False), ('{"a":1} junk}', False),
     ('{"a":1}] {}', False), ('{"a":', False), ("", False), (None, False)],
)
def test_body_is_one_json_object(spark, body, readable):
    row = spark.createDataFrame([(body,)], "body string").select(readable_body(F.col("body")).alias("ok")).first()
    assert row.ok is readable


def test_bare_less_than_stays_in_its_piece():
    assert html_text("x<3 y") == "x<3 y"
    assert html_text("<p> a </p><!-- c -->b<br>c") == "a b c"


def test_crosstab_takes_any_value_and_fills_every_cell(spark):
    rows = [(True, "Like.New"), (True, "Like.New"), (True, "Good"), (False, None)]
    cells = crosstab(spark.createDataFrame(rows, "is_us boolean, condition string"), "is_us", "condition", normalize=True)
    assert {(r["is_us"], r["value"], r["n"], r["share"]) for r in cells.collect()} == {
        (True, "Like.New", 2, 0.667), (True, "Good", 1, 0.333), (False, "Like.New", 0, 0.0), (False, "Good", 0, 0.0),
    }


def test_crawl_with_failed_fetches_only_is_listed(spark):
    pages = spark.createDataFrame([], "crawl_id long, http_status int, itemSummaries array<struct<itemId:string>>")
    fetches = spark.createDataFrame([(7, 500, "x")], "crawl_id long, http_status int, item_id string")
    assert [tuple(r) for r in distinct_items_per_crawl(pages, fetches).collect()] == [(7, 0, 0, 0)]
