"""Fetching with an injected client, landing, JSON snapshots and the small relational operators."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart.operators import coerce, delete_where, distinct_values, fill_defaults, latest_snapshot, project, require_keys
from tripmart.schemas import RATE_QUOTES
from tripmart.sources import attempts
from tripmart.sources.fetch import WalkNotFinished, fetch_pages, land, land_feed, read_json_snapshot
from tripmart.sources.flights import page_walk
from tripmart.sources.store import Warehouse

RUN = dt.datetime(2024, 2, 15, 1, 0)


def _feed(n_flights: int):
    """A made-up feed of n_flights departures, served 100 per page, failing once at offset 100."""
    calls = Counter()

    def fetch(offset: int, limit: int):
        calls[offset] += 1
        if offset == 100 and calls[offset] == 1:
            return 429, '{"error":"rate limited"}'
        data = [{"flight": {"iata": f"ZZ{i}"}, "departure": {"scheduled": "2024-02-15T10:00:00+09:00"}}
                for i in range(offset, min(offset + limit, n_flights))]
        return 200, json.dumps({"pagination": {"offset": offset, "total": n_flights}, "data": data})
    return fetch


def test_fetch_pages_lands_a_walk_that_ends_at_the_short_page(spark):
    pages = fetch_pages(spark, _feed(250), page_size=100, max_pages=5, partitions=3, attempts=2)
    path = Warehouse.for_session(spark).scoped("fetch").path("landing/flight_pages")
    landed = land(pages, path, RUN)
    assert landed.count() == 5
    walk = {r.offset: (r.state, r.n_flights, r.is_end) for r in page_walk(landed).collect()}
    assert walk == {0: ("ok", 100, False), 100: ("ok", 100, False), 200: ("ok", 50, True)}


def test_read_json_snapshot(spark):
    path = Warehouse.for_session(spark).scoped("json").path("rates")
    # A made-up snapshot: one JSON array spanning several lines.
    text = '[\n {"cur_nm": "미국 달러", "deal_bas_r": "1,326.44"},\n {"cur_nm": "유로", "deal_bas_r": "1,450.00"}\n]'
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    rows = read_json_snapshot(spark, path, RATE_QUOTES.elementType).collect()
    assert [(r.cur_nm, r.deal_bas_r) for r in rows] == [("미국 달러", "1,326.44"), ("유로", "1,450.00")]


def test_small_relational_operators(spark):
    df = spark.createDataFrame([("a", None, "1", "2024-01-01"), (None, 5.0, "x", "2024-01-02"), ("b", 2.0, "3", "2024-01-02")],
                               "k string, v double, n string, d string")
    assert project(df, {"key": "k", "value": "v"}).columns == ["key", "value"]
    assert require_keys(df, ["k"]).count() == 2
    assert delete_where(df, F.col("v") > 3).count() == 2
    assert [r.v for r in fill_defaults(df, {"v": 0.0}).collect()] == [0.0, 5.0, 2.0]
    assert [r.n for r in coerce(df, {"n": "int"}).collect()] == [1, None, 3]
    assert sorted(r.k or "" for r in latest_snapshot(df.withColumn("d", F.to_date("d")), "d").collect()) == ["", "b"]
    assert distinct_values(df, "k").count() == 3 and distinct_values(df, "k", keep_null=False).count() == 2


def test_land_feed_fails_when_the_walk_does_not_reach_the_end(spark):
    store = Warehouse.for_session(spark).scoped("feed")
    landed = land_feed(spark, _feed(250), store.path("ok"), RUN, page_size=100, max_pages=4, partitions=2)
    assert landed.count() == 4
    with pytest.raises(WalkNotFinished):
        land_feed(spark, _feed(1000), store.path("short"), RUN, page_size=100, max_pages=4, partitions=2)
    assert spark.read.parquet(store.path("short")).count() == 4

    def broken(offset, limit):
        # A made-up feed whose second page never answers.
        return (500, "{}") if offset == 100 else _feed(250)(offset, limit)
    with pytest.raises(WalkNotFinished):
        land_feed(spark, broken, store.path("broken"), RUN, page_size=100, max_pages=4, partitions=2)


def test_landed_answers_are_read_in_small_pieces(spark, tmp_path):
    path = str(tmp_path / "log")

    def send(requests):  # made up for the test: 300 large pages, no two alike
        text = F.repeat(F.sha2(F.col("offset").cast("string"), 256), 1500)
        return requests.select("offset", "attempt", F.lit(200).alias("status"), F.concat(F.lit('{"data":["'), text, F.lit('"]}')).alias("body"))

    tries = attempts.send_requests(spark.range(300).withColumnRenamed("id", "offset"), ["offset"], send, attempts.judge_pages, path)
    assert tries.where("attempt = 1 and n_flights = 1 and not failed").count() == tries.count() == 300
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "log").rglob("*.parquet")]
    assert max(m.row_group(i).total_byte_size for m in files for i in range(m.num_row_groups)) < 20_000_000
