"""Golden cases and properties on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripmart.functions import decimal_half_up, epoch_day, grouped_number, name_token, wall_clock
from tripmart.operators import  first_per_key, insert_absent
from tripmart.plans import loads
from tripmart.plans.dimensions import load_city_dimension, load_locations
from tripmart.schemas import EXCHANGE_RATE, FLIGHT_INFO, FLIGHT_PAGES, RATE_RESPONSES
from tripmart.sources.csv_files import CsvFormatError, read_csv_tolerant, wall_clock_text
from tripmart.sources.flights import flatten_flights, page_walk
from tripmart.sources.store import Warehouse, read_stored, replace_table
from tripmart.streaming import stream_flight_ingest, stream_rate_upsert

RUN = dt.datetime(2024, 2, 15, 1, 0)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def store(spark):
    return Warehouse.for_session(spark).scoped("test")


# ---------------------------------------------------------------- expressions

def test_tokens_split_on_any_unicode_space(spark):
    # Made-up quote names: doubled, trailing, no-break and ideographic spaces.
    names = ["미국  달러 ", " 일본 옌", "유로", "  ", None, "중국　위안 extra"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [(r.a, r.b) for r in df.select(name_token(F.col("n"), 0).alias("a"),
                                         name_token(F.col("n"), 1).alias("b")).collect()]
    assert got == [("미국", "달러"), ("일본", "옌"), ("유로", None), (None, None), (None, None), ("중국", "위안")]


def test_numbers_and_times(spark):
    df = spark.createDataFrame([("1,326.44", "100.50", "2024-01-04T00:20:00+09:00", 1704399896)],
                               "r string, p string, t string, e long")
    r = df.select(grouped_number(F.col("r")).alias("r"), decimal_half_up(F.col("p")).alias("p"),
                  wall_clock(F.col("t")).alias("t"), epoch_day(F.col("e")).alias("d")).first()
    assert r.r == 1326.44 and int(r.p) == 101
    assert r.t == dt.datetime(2024, 1, 4, 0, 20) and r.d == dt.date(2024, 1, 4)
    bad = spark.createDataFrame([("", "abc", "not a time")], "r string, p string, t string")
    r = bad.select(grouped_number(F.col("r")), decimal_half_up(F.col("p")), wall_clock(F.col("t"))).first()
    assert tuple(r) == (None, None, None)


def test_flexible_timestamp_text(spark):
    texts = ["2024-02-15 10:00:00", "2024-02-15T10:00:00.5", "2024-02-15T10:00:00+09:00", "2024-02-15", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(wall_clock_text(F.col("t"))).collect()]
    assert got == [dt.datetime(2024, 2, 15, 10), dt.datetime(2024, 2, 15, 10, 0, 0, 500000),
                   dt.datetime(2024, 2, 15, 10), None, None, None]


# ---------------------------------------------------------------- operators

def test_first_per_key_groups_nulls_and_follows_the_order(spark):
    df = spark.createDataFrame([(None, 2, "b"), (None, 1, "a"), ("k", 5, "x"), ("k", 3, "y")], "k string, o int, v string")
    got = {(r.k, r.v) for r in first_per_key(df, ["k"], [F.col("o")]).collect()}
    assert got == {(None, "a"), ("k", "y")}


def test_insert_absent_null_safe_and_plain(spark):
    batch = spark.createDataFrame([("a", None), ("b", 1)], "k string, c int")
    hist = spark.createDataFrame([("a", None)], "k string, c int")
    assert _rows(insert_absent(batch, hist, ["k", "c"], null_safe=True)) == Counter({("b", 1): 1})
    assert _rows(insert_absent(batch, hist, ["k", "c"], null_safe=False)) == Counter({("a", None): 1, ("b", 1): 1})


# ---------------------------------------------------------------- the page walk

def _page(flights, total=None):
    # A made-up feed page listing the given flight codes.
    data = [{"flight": {"iata": f}, "departure": {"airport": "Seoul (Incheon)", "scheduled": "2024-02-15T10:00:00+09:00"},
             "arrival": {"iata": "NRT", "airport": "Narita", "scheduled": "2024-02-15T12:00:00+00:00"}} for f in flights]
    return json.dumps({"pagination": {"total": total}, "data": data})


def test_page_walk_retries_end_and_pages_past_the_end(spark):
    # Made-up attempts: a failure and its retry, a rate limit, a re-landing, a page past the end.
    def t(s):
        return RUN + dt.timedelta(seconds=s)
    full = _page([f"AA{i}" for i in range(100)])
    rows = [
        (1, 0, 500, '{"error":1}', RUN, t(0)),
        (2, 0, 200, full, RUN, t(1)),
        (3, 100, 429, "{}", RUN, t(2)),
        (4, 100, 200, _page(["BB1", "BB2"]), RUN, t(3)),
        (5, 100, 200, _page(["BB1", "BB2"]), RUN, t(4)),          # identical re-landing
        (6, 200, 200, _page([]), RUN, t(5)),                        # fetched past the end
        (7, 300, 200, '{"data":[{"flight":', RUN, t(6)),           # cut off mid-text
    ]
    pages = spark.createDataFrame(rows, FLIGHT_PAGES)
    walk = {r.offset: r for r in page_walk(pages).collect()}
    assert sorted(walk) == [0, 100]
    assert (walk[0].response_id, walk[0].n_flights, walk[0].state, walk[0].is_end) == (2, 100, "ok", False)
    assert (walk[100].response_id, walk[100].n_flights, walk[100].is_end) == (5, 2, True)
    assert flatten_flights(pages).count() == 102


def test_page_walk_without_end_keeps_failed_offsets(spark):
    rows = [(1, 0, 200, _page([f"AA{i}" for i in range(100)]), RUN, RUN),
            (2, 100, 500, "oops", RUN, RUN),
            (3, 200, 200, '{"data":null}', RUN, RUN)]
    walk = {r.offset: r for r in page_walk(spark.createDataFrame(rows, FLIGHT_PAGES)).collect()}
    assert {o: (r.state, r.response_id, r.is_end) for o, r in walk.items()} == {
        0: ("ok", 1, False), 100: ("failed", None, False), 200: ("failed", None, False)}


# ---------------------------------------------------------------- loads and reruns

def test_flight_load_twice_adds_nothing(spark, store):
    pages = spark.createDataFrame([(1, 0, 200, _page(["AA1", "AA1", "AA2"]), RUN, RUN)], FLIGHT_PAGES)
    path = store.path("flight_info")
    loads.seed_flight_history(spark.createDataFrame([], FLIGHT_INFO), path)
    loads.ingest_flights(pages, path)
    once = _rows(loads.read_flight_history(spark, path))
    loads.ingest_flights(pages, path)
    assert _rows(loads.read_flight_history(spark, path)) == once
    assert sum(once.values()) == 2


def _rates(values, run, fetched, rid):
    # A made-up rate snapshot response.
    return (rid, 200, json.dumps([{"cur_nm": f"{c} 달러", "deal_bas_r": v} for c, v in values]), run, fetched)


def test_rate_upsert_late_older_version_loses_and_rerun_changes_nothing(spark, store):
    path = store.path("exchange_rate")
    loads.seed_rate_history(spark.createDataFrame([], EXCHANGE_RATE), path)
    newer = spark.createDataFrame([_rates([("미국", "1,300.00")], RUN, RUN, 2)], RATE_RESPONSES)
    # The day's run fetched again three days later, with another value: same version, later fetch.
    refetch = spark.createDataFrame([_rates([("미국", "1,250.00")], RUN, RUN + dt.timedelta(days=3), 3)],
                                    RATE_RESPONSES)
    older = spark.createDataFrame([_rates([("미국", "1,100.00")], RUN - dt.timedelta(hours=1),
                                          RUN + dt.timedelta(days=4), 4)], RATE_RESPONSES)
    for batch in (newer, refetch, older, older, refetch):
        loads.ingest_rates(batch, path)
    got = read_stored(spark, path, EXCHANGE_RATE).collect()
    assert [(r.country, r.exchange_rate, r.created_date) for r in got] == [("미국", 1250.0, RUN)]


# ---------------------------------------------------------------- streams

def test_stream_restart_resumes_and_equals_batch(spark, store):
    landing, hist, ckpt = store.path("landing"), store.path("flight_info"), store.path("ckpt")
    loads.seed_flight_history(spark.createDataFrame([], FLIGHT_INFO), hist)
    day2 = RUN + dt.timedelta(days=1)
    first_run = [(1, 0, 200, _page(["AA1", "AA2"]), RUN, RUN)]
    second_run = [(2, 0, 200, _page(["AA2", "AA3"]), day2, day2)]
    spark.createDataFrame(first_run, FLIGHT_PAGES).coalesce(1).write.parquet(f"{landing}/a")
    stream_flight_ingest(spark, landing, hist, ckpt)
    spark.createDataFrame(second_run, FLIGHT_PAGES).coalesce(1).write.parquet(f"{landing}/b")
    stream_flight_ingest(spark, landing, hist, ckpt)
    stream_flight_ingest(spark, landing, hist, ckpt)
    streamed = _rows(loads.read_flight_history(spark, hist))
    batch_path = store.path("batch_flight_info")
    loads.seed_flight_history(spark.createDataFrame([], FLIGHT_INFO), batch_path)
    loads.ingest_flights(spark.createDataFrame(first_run + second_run, FLIGHT_PAGES), batch_path)
    assert streamed == _rows(loads.read_flight_history(spark, batch_path))
    assert sum(streamed.values()) == 3


def test_rate_stream_any_arrival_order(spark, store):
    landing, hist = store.path("landing"), store.path("exchange_rate")
    loads.seed_rate_history(spark.createDataFrame([], EXCHANGE_RATE), hist)
    late = [_rates([("미국", "1,100.00")], RUN - dt.timedelta(minutes=30), RUN + dt.timedelta(days=5), 9)]
    now = [_rates([("미국", "1,300.00")], RUN, RUN, 1)]
    spark.createDataFrame(now, RATE_RESPONSES).coalesce(1).write.parquet(f"{landing}/a")
    spark.createDataFrame(late, RATE_RESPONSES).coalesce(1).write.parquet(f"{landing}/b")
    stream_rate_upsert(spark, landing, hist, store.path("ckpt"))
    assert [r.exchange_rate for r in read_stored(spark, hist, EXCHANGE_RATE).collect()] == [1300.0]


# ---------------------------------------------------------------- tables and files

def test_failed_replace_keeps_the_old_table(spark, store):
    path = store.path("t")
    replace_table(spark.createDataFrame([(1,)], "x int"), path)
    failing = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(1).alias("x"))
    with pytest.raises(Exception):
        replace_table(failing.select(F.col("x").cast("int")), path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]


def test_replace_that_fails_at_the_swap_keeps_the_old_table(spark, store, monkeypatch):
    from tripmart.sources import store as tables
    path = store.path("t")
    replace_table(spark.createDataFrame([(1,)], "x int"), path)
    rename = tables._rename

    def fail_for_new_rows(spark, source, target):
        if ".staging-" in source:
            raise OSError("no connection")
        rename(spark, source, target)

    monkeypatch.setattr(tables, "_rename", fail_for_new_rows)
    with pytest.raises(OSError):
        replace_table(spark.createDataFrame([(2,)], "x int"), path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [1]
    monkeypatch.undo()
    replace_table(spark.read.parquet(path).select((F.col("x") + 2).alias("x")), path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [3]


def _write_text(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(path)


def test_strict_dimension_load_keeps_values_and_fails_whole_on_a_bad_line(spark, store):
    # Made-up dimension lines with padding, a quoted comma, an apostrophe and a short line.
    header = "country_code,city_name,city_code,country_name,unused,weather_city,country_kor"
    good = [header, 'KR,Incheon,ICN,South Korea,x,Incheon,한국',
            'FR," Saint-Étienne, Loire ",EBU,France,x,,"프랑스"', "IE,Dún Laoghaire,DLG,Ireland,x,O'Brien,아일랜드"]
    table = store.path("country_city_code")
    loaded = load_city_dimension(spark, _file(spark, store, "good", good), table)
    assert {r.city_code: (r.city_name, r.weather_city) for r in loaded.collect()} == {
        "ICN": ("Incheon", "Incheon"), "EBU": (" Saint-Étienne, Loire ", None), "DLG": ("Dún Laoghaire", "O'Brien")}
    bad = good + ["XX,only,three"]
    with pytest.raises(CsvFormatError):
        load_city_dimension(spark, _file(spark, store, "bad", bad), table)
    assert spark.read.parquet(table).count() == 3


def test_strict_load_keeps_line_breaks_and_empty_text(spark, store):
    # Made-up location lines with a quoted line break, empty text and an empty field.
    lines = ["country,city,lat,lon", '"K\nR","",37.46,126.44', ",Bangkok,,"]
    loaded = load_locations(spark, _file(spark, store, "breaks", lines), store.path("breaks"))
    assert _rows(loaded) == _rows(spark.createDataFrame([("K\nR", "", 37.46, 126.44), (None, "Bangkok", None, None)], loaded.schema))
    with pytest.raises(CsvFormatError):
        load_locations(spark, _file(spark, store, "open", lines + ['KR,"Busan,1,2', "KR,Jeju,3,4"]), store.path("breaks"))


def test_staged_text_reads_back_unchanged(spark, store):
    from tripmart.plans.staging import read_staged_flights, stage_flights
    # Made-up airport names with line breaks, quotes, backslashes and padding.
    names = ["a\nb", "c\r\nd", "", None, ' "q", ', "\\n", "#1"]
    at = dt.datetime(2024, 2, 15, 10)
    flights = spark.createDataFrame([(at, "KE1", at, "NRT", n, n, at, "2024-02-15") for n in names],
                                    "run_ts timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHT_INFO))
    stage_flights(flights, store.path("staged"))
    back = read_staged_flights(spark, store.path("staged")).drop("run_date")
    assert _rows(back) == _rows(flights.drop("run_ts"))


def test_location_load_fails_on_a_non_numeric_coordinate(spark, store):
    # Made-up location lines, one with a coordinate that is not a number.
    lines = ["country,city,lat,lon", "KR,Incheon,37.46,126.44", "TH,Bangkok,13.75,", "SG,Singapore,north,103.8"]
    with pytest.raises(CsvFormatError):
        load_locations(spark, _file(spark, store, "loc", lines), store.path("lat_lon_info"))
    ok = load_locations(spark, _file(spark, store, "loc2", lines[:3]), store.path("lat_lon_info"))
    assert {(r.city, r.lon) for r in ok.collect()} == {("Incheon", 126.44), ("Bangkok", None)}


def _file(spark, store, name, lines):
    path = store.path(f"files/{name}-{uuid.uuid4().hex[:6]}")
    _write_text(spark, path, lines)
    return path


def test_tolerant_load_reasons(spark, store):
    # Made-up staged lines: good, quoted comma, bad time, short line, repeated header, empty time.
    lines = ["a,t", "x,2024-02-15 10:00:00", '"y,z",2024-02-15T10:00:00', "w,never", "only", "a,t", "v,"]
    out = read_csv_tolerant(spark, _file(spark, store, "tol", lines), [("a", None), ("t", wall_clock_text)])
    got = sorted((r.line, r.ok, r.reason, r.a) for r in out.collect())
    assert got == sorted([("x,2024-02-15 10:00:00", True, None, "x"), ('"y,z",2024-02-15T10:00:00', True, None, "y,z"),
                          ("w,never", False, "type", None), ("only", False, "fields", None), ("v,", True, None, "v")])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_with_copies_equals_the_plain_join(spark, how):
    from tripmart.operators.joins import lookup_with_copies
    # One row that makes up most of the table, a key with many different rows, a NULL key and a key the lookup lacks.
    facts = spark.createDataFrame([("hot", 7)] * 500 + [("hot", i) for i in range(50)] + [("cold", 1), (None, 2), (None, 2), ("absent", 3)],
                                  "k string, v int")
    lookup = spark.createDataFrame([("hot", 10.0), ("cold", 20.0), (None, 30.0)], "lk string, price double")
    plain = facts.join(lookup, facts["k"] == lookup["lk"], how)
    for piece in (1, 70, 501, 100_000):
        joined = lookup_with_copies(facts, lookup, ["k"], ["lk"], how, piece)
        assert joined.columns == plain.columns
        assert _rows(joined) == _rows(plain)


def test_business_day_is_the_seoul_date_of_a_utc_time(spark):
    from tripmart.functions import business_day
    df = spark.createDataFrame([("2024-02-14 15:30:00",), ("2024-02-14 14:59:59",)], "t string")
    got = [r[0] for r in df.select(business_day(F.col("t").cast("timestamp_ntz"))).collect()]
    assert got == [dt.date(2024, 2, 15), dt.date(2024, 2, 14)]


def test_stream_with_a_run_split_over_micro_batches_equals_batch(spark, store):
    landing, hist, ckpt = store.path("landing"), store.path("flight_info"), store.path("ckpt")
    loads.seed_flight_history(spark.createDataFrame([], FLIGHT_INFO), hist)
    # Made-up attempts of one run: a full page, then a failure and its retry ending the walk,
    # then a page fetched past the end.
    parts = [
        [(1, 0, 200, _page([f"AA{i}" for i in range(100)]), RUN, RUN)],
        [(2, 100, 500, "oops", RUN, RUN + dt.timedelta(seconds=1)),
         (3, 100, 200, _page(["BB1", "BB2"]), RUN, RUN + dt.timedelta(seconds=2))],
        [(4, 200, 200, _page(["CC1"]), RUN, RUN + dt.timedelta(seconds=3))],
    ]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, FLIGHT_PAGES).coalesce(1).write.parquet(f"{landing}/part-{i}")
    stream_flight_ingest(spark, landing, hist, ckpt, max_files_per_trigger=1)
    batch_path = store.path("batch")
    loads.seed_flight_history(spark.createDataFrame([], FLIGHT_INFO), batch_path)
    loads.ingest_flights(spark.createDataFrame([r for p in parts for r in p], FLIGHT_PAGES), batch_path)
    streamed = _rows(loads.read_flight_history(spark, hist))
    assert streamed == _rows(loads.read_flight_history(spark, batch_path))
    assert sum(streamed.values()) == 102


@pytest.mark.parametrize("gap", ["filled", "closed by the next run", "declared complete"])
def test_pages_after_a_gap_wait_until_the_walk_is_certain(spark, store, gap):
    landing, hist, ckpt = store.path("landing"), store.path("flight_info"), store.path("ckpt")
    loads.seed_flight_history(spark.createDataFrame([], FLIGHT_INFO), hist)
    # Made-up attempts: the page at offset 200 lands before the one at offset 100 is known.
    early = [(1, 0, 200, _page([f"AA{i}" for i in range(100)]), RUN, RUN), (2, 100, 500, "oops", RUN, RUN), (3, 200, 200, _page(["CC1"]), RUN, RUN)]
    late = {"filled": [(4, 100, 200, _page(["BB1", "BB2"]), RUN, RUN + dt.timedelta(seconds=2))],
            "closed by the next run": [(5, 0, 200, _page(["DD1"]), RUN + dt.timedelta(days=1), RUN + dt.timedelta(days=1))],
            "declared complete": []}[gap]
    spark.createDataFrame(early, FLIGHT_PAGES).write.parquet(f"{landing}/early")
    stream_flight_ingest(spark, landing, hist, ckpt)
    assert loads.read_flight_history(spark, hist).count() == 100
    spark.createDataFrame(late, FLIGHT_PAGES).write.parquet(f"{landing}/late")
    stream_flight_ingest(spark, landing, hist, ckpt, last_run_complete=gap == "declared complete")
    batch_path = store.path("batch")
    loads.seed_flight_history(spark.createDataFrame([], FLIGHT_INFO), batch_path)
    loads.ingest_flights(spark.createDataFrame(early + late, FLIGHT_PAGES), batch_path)
    assert _rows(loads.read_flight_history(spark, hist)) == _rows(loads.read_flight_history(spark, batch_path))


def test_warehouse_follows_the_setting_then_the_shared_checkpoint_folder(spark, tmp_path):
    from tripmart.sources.store import WAREHOUSE_CONF, warehouse_root
    before = spark.conf.get(WAREHOUSE_CONF, None)
    try:
        spark.conf.set(WAREHOUSE_CONF, str(tmp_path / "wh"))
        assert warehouse_root(spark) == str(tmp_path / "wh")
        spark.conf.unset(WAREHOUSE_CONF)
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        assert warehouse_root(spark) == ckpt.rstrip("/") + "/tripmart"
    finally:
        if before:
            spark.conf.set(WAREHOUSE_CONF, before)
        else:
            spark.conf.unset(WAREHOUSE_CONF)


def test_flight_routes_origin_is_null_without_a_row_and_an_error_with_several(spark):
    from tripmart.plans import marts
    # Made-up board and coordinate rows.
    board = spark.createDataFrame([("AA1", "10:00:00", "NRT", "JP", "2024-02-15")],
                                  "flight_iata string, departure_sched_time string, city_code string, "
                                  "country_code string, today string")
    coords = spark.createDataFrame([("JP", "NRT", 35.7, 140.4)], "country_code string, city_code string, lat double, lon double")
    row = marts.flight_routes(board, coords).first()
    assert (row.arrival_lat, row.departure_lat, row.departure_lon) == (35.7, None, None)
    two = coords.unionByName(spark.createDataFrame([("KR", "ICN", 37.46, 126.44), ("KR", "ICN", 37.5, 126.4)],
                                                   coords.schema))
    with pytest.raises(Exception):
        marts.flight_routes(board, two).collect()
    one = coords.unionByName(spark.createDataFrame([("KR", "ICN", 37.46, 126.44)], coords.schema))
    row = marts.flight_routes(board, one).first()
    assert (row.departure_lat, row.departure_lon) == (37.46, 126.44)
