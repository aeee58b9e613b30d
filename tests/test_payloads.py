"""The payload jobs match plain-Python versions over the whole landed tables."""

from __future__ import annotations

from collections import Counter

import pytest

from tests import bruteforce
from tests.compare import _norm, diff, rows_of_spark
from tripmart.jobs import catalog, fares, flights, rates, table, weather
from tripmart.plans import loads
from tripmart.sources.store import Warehouse

FOLDERS = ["sf0.01", "odd"]


def _expected(rows: list[dict], columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def _check(df, rows):
    got = rows_of_spark(df)
    want = _expected(rows, df.columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_page_walk(spark, root, folder):
    d = f"{root}/{folder}"
    _check(flights.page_walk(spark, d), bruteforce.page_walk(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_flights(spark, root, folder):
    d = f"{root}/{folder}"
    _check(flights.flatten_flights(spark, d), bruteforce.flatten_flights(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_offers(spark, root, folder):
    d = f"{root}/{folder}"
    _check(fares.flatten_offers(spark, d), bruteforce.flatten_offers(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rate_snapshot_scan(spark, root, folder):
    d = f"{root}/{folder}"
    _check(rates.rate_snapshot_scan(spark, d), bruteforce.rate_snapshot_scan(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_forecast(spark, root, folder):
    d = f"{root}/{folder}"
    _check(weather.flatten_forecast(spark, d), bruteforce.flatten_forecast(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_extract_preview_is_the_head_of_each_run(spark, root, folder):
    d = f"{root}/{folder}"
    rows = sorted(bruteforce.flatten_flights(d), key=lambda r: (r["run_ts"], r["offset"], r["pos"]))
    want, seen = [], Counter()
    for r in rows:
        seen[r["run_ts"]] += 1
        if seen[r["run_ts"]] <= 5:
            want.append({**r, "rank": seen[r["run_ts"]]})
    _check(flights.extract_preview(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fare_requests(spark, root, folder):
    d = f"{root}/{folder}"
    rows = sorted(bruteforce.flatten_flights(d), key=lambda r: (r["run_ts"], r["offset"], r["pos"]))
    anchor = {}
    for r in rows:
        anchor.setdefault(r["run_ts"], r["created_date"])
    keys = {(r["run_ts"], r["arrival_city"]) for r in rows
            if r["created_date"] == anchor[r["run_ts"]] and r["arrival_city"] is not None}
    want = [{"run_ts": run, "origin": "ICN", "destination": dest, "departure_date": anchor[run], "currency": "KRW",
             "adults": 1, "non_stop": True} for run, dest in keys]
    _check(flights.fare_requests(spark, d), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flight_delta_and_ingest(spark, root, folder):
    d = f"{root}/{folder}"
    history = bruteforce.load(d, "flight_info")
    stored = {(r["flight_iata"], r["departure_sched_time"]) for r in history}
    rows = sorted(bruteforce.flatten_flights(d), key=lambda r: (r["run_ts"], r["offset"], r["pos"]))
    delta = {}
    for r in rows:
        k = (r["flight_iata"], r["departure_sched_time"])
        if k not in stored and k not in delta:
            delta[k] = r
    _check(flights.flight_delta(spark, d), list(delta.values()))
    cols = list(history[0].keys())
    _check(flights.flight_ingest(spark, d), history + [{c: r[c] for c in cols} for r in delta.values()])


@pytest.mark.parametrize("folder", FOLDERS)
def test_fare_delta_and_ingest(spark, root, folder):
    d = f"{root}/{folder}"
    history = bruteforce.load(d, "flight_price")
    stored = {(r["flight_iata"], r["departure_sched_time"], r["cabin"]) for r in history}
    offers = sorted(bruteforce.flatten_offers(d), key=lambda r: (r["run_ts"], r["destination"], r["pos"]))
    delta = {}
    for r in offers:
        k = (r["flight_iata"], r["departure_sched_time"], r["cabin"])
        if k not in stored and k not in delta:
            delta[k] = {"flight_iata": r["flight_iata"], "departure_sched_time": r["departure_sched_time"],
                        "price": r["price"], "cabin": r["cabin"], "created_date": r["departure_date"]}
    _check(fares.fare_delta(spark, d), list(delta.values()))
    _check(fares.fare_ingest(spark, d), history + list(delta.values()))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", ["flatten_catalog", "city_catalog", "catalog_distincts", "catalog_profile"])
def test_catalog_jobs(spark, root, folder, name):
    d = f"{root}/{folder}"
    _check(getattr(catalog, name)(spark, d), getattr(bruteforce, name)(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_expand_currency_aliases(spark, root, folder):
    d = f"{root}/{folder}"
    _check(rates.expand_currency_aliases(spark, d), bruteforce.expand_currency_aliases(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rate_conformance(spark, root, folder):
    d = f"{root}/{folder}"
    _check(rates.rate_conformance(spark, d), bruteforce.rate_conformance(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rate_ingest(spark, root, folder):
    d = f"{root}/{folder}"
    _check(rates.rate_ingest(spark, d), bruteforce.rate_ingest(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_conformance(spark, root, folder):
    d = f"{root}/{folder}"
    _check(weather.weather_conformance(spark, d), bruteforce.weather_conformance(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_weather_ingest(spark, root, folder):
    d = f"{root}/{folder}"
    _check(weather.weather_ingest(spark, d), bruteforce.weather_ingest(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_flight_profile_approx_within_five_percent(spark, root, folder):
    d = f"{root}/{folder}"
    exact = {r.column: r for r in flights.flight_profile(spark, d).collect()}
    for r in flights.flight_profile_approx(spark, d).collect():
        e = exact[r.column]
        assert (r.n_rows, r.n_null) == (e.n_rows, e.n_null)
        assert abs(r.n_distinct_approx - e.n_distinct) <= 0.05 * e.n_distinct


@pytest.mark.parametrize("folder", FOLDERS)
def test_fare_request_coverage(spark, root, folder):
    d = f"{root}/{folder}"
    _check(fares.fare_request_coverage(spark, d), bruteforce.fare_request_coverage(d))


@pytest.mark.parametrize("folder", FOLDERS)
def test_side_outputs_hold_what_the_loads_set_aside(spark, root, folder):
    d = f"{root}/{folder}"
    store = Warehouse.for_session(spark).scoped("side")
    loads.seed_flight_history(table(spark, d, "flight_info"), store.path("fi"))
    loads.ingest_flights(table(spark, d, "flight_pages"), store.path("fi"), store.path("failed_pages"))
    failed = {(r["run_ts"], r["offset"]) for r in bruteforce.page_walk(d) if r["state"] == "failed"}
    got = {(r.run_ts, r.offset) for r in spark.read.parquet(store.path("failed_pages")).collect()} if failed else set()
    assert got == failed

    loads.seed_fare_history(table(spark, d, "flight_price"), store.path("fp"))
    loads.ingest_fares(table(spark, d, "offer_responses"), store.path("fp"), store.path("set_aside_offers"))
    unusable = {t["response_id"] for t in bruteforce.triage(d) if t["source"] == "offer_responses" and t["state"] != "ok"}
    aside = spark.read.parquet(store.path("set_aside_offers"))
    assert {r.response_id for r in aside.collect()} == unusable
    assert {r.reason for r in aside.collect()} <= {"status", "malformed", "no_offers"}

    loads.seed_weather_history(table(spark, d, "weather"), store.path("w"))
    loads.ingest_weather(table(spark, d, "forecast_responses"), store.path("w"), store.path("weather_rejects"))
    bad_rows = {(r["response_id"], r["pos"]) for r in bruteforce.weather_conformance(d) if not r["ok"]}
    rows = spark.read.parquet(store.path("weather_rejects/rows")) if bad_rows else None
    assert ({(r.response_id, r.pos) for r in rows.collect()} if rows else set()) == bad_rows
    unusable_forecasts = set()
    for r in bruteforce.load(d, "forecast_responses"):
        body, valid = bruteforce.parsed(r["body"])
        if r["status"] != 200 or not valid or not isinstance(body, dict) or not isinstance(body.get("daily"), list):
            unusable_forecasts.add(r["response_id"])
    responses = spark.read.parquet(store.path("weather_rejects/responses"))
    assert {r.response_id for r in responses.collect()} == unusable_forecasts

    loads.seed_rate_history(table(spark, d, "exchange_rate"), store.path("r"))
    loads.ingest_rates(table(spark, d, "rate_responses"), store.path("r"), store.path("rate_rejects"))
    rejected = Counter((r["response_id"], r["pos"], r["country"]) for r in bruteforce.rate_conformance(d) if not r["ok"])
    got_rates = Counter((r.response_id, r.pos, r.country) for r in spark.read.parquet(store.path("rate_rejects")).collect())
    assert got_rates == rejected


@pytest.mark.parametrize("folder", FOLDERS)
def test_fare_search_trend(spark, root, folder):
    d = f"{root}/{folder}"
    groups = {}
    for r in bruteforce.flatten_offers(d):
        if r["price"] is not None:
            groups.setdefault((r["destination"], r["departure_date"], r["run_ts"]), []).append(r)
    want = []
    for (dest, day, run), rs in groups.items():
        low = min(r["price"] for r in rs)
        cheapest = min((r["flight_iata"] for r in rs if r["price"] == low), key=lambda f: (f is not None, f or ""))
        want.append({"destination": dest, "departure_date": day, "run_ts": run, "min_price": low,
                     "n_offers": len(rs), "cheapest_flight": cheapest})
    _check(fares.fare_search_trend(spark, d), want)
