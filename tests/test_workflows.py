"""Workflows and publishing steps: ordering, reruns, create-once and staging round trips."""

from __future__ import annotations

import threading
from collections import Counter

from pyspark.sql import functions as F

from tripmart.jobs import fares, flights, rates, table, weather
from tripmart.plans import loads, marts, staging
from tripmart.schemas import FLIGHT_INFO, FLIGHT_PRICE
from tripmart.sources.flights import FLIGHT_COLUMNS
from tripmart.sources.store import WAREHOUSE_CONF, Warehouse


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _store(spark, folder, root):
    d = f"{root}/{folder}"
    store = Warehouse.for_session(spark).scoped("workflow-test")
    loads.seed_flight_history(table(spark, d, "flight_info"), store.path("raw/flight_info"))
    loads.seed_fare_history(table(spark, d, "flight_price"), store.path("raw/flight_price"))
    return d, store


def _tables(spark, store):
    names = ["raw/flight_info", "raw/flight_price", "analytics/flight_board", "analytics/flight_routes",
             "analytics/priced_flights"]
    return {n: _rows(spark.read.parquet(store.path(n))) for n in names}


def test_rates_daily_refresh_is_latest_rates_over_the_loaded_history(spark, root):
    d = f"{root}/odd"
    got = _rows(rates.rates_daily_refresh(spark, d))
    assert got == _rows(marts.latest_rates(rates.rate_ingest(spark, d), table(spark, d, "country_city_code")))


def test_weather_daily_refresh_is_weather_today_over_the_loaded_history(spark, root):
    d = f"{root}/odd"
    got = _rows(weather.weather_daily_refresh(spark, d))
    want = marts.weather_today(weather.weather_ingest(spark, d), table(spark, d, "country_city_code"), "2024-02-15")
    assert got == _rows(want)


def test_flight_staging_round_trips_and_reruns_replace_only_their_date(spark, root):
    d = f"{root}/odd"
    flat = flights.flatten_flights(spark, d)
    staged = fares.flight_staging_csv(spark, d)
    want = flat.select(F.to_date("run_ts").alias("run_date"), *FLIGHT_COLUMNS)
    assert _rows(staged) == _rows(want)
    path = Warehouse.for_session(spark).scoped("staging-test").path("flight_info")
    staging.stage_flights(flat, path)
    one_day = flat.where(F.to_date("run_ts") == F.lit("2024-02-15").cast("date")).limit(3)
    staging.stage_flights(one_day, path)
    after = staging.read_staged_flights(spark, path)
    kept = want.where(F.col("run_date") != F.lit("2024-02-15").cast("date"))
    assert _rows(after) == _rows(kept) + _rows(one_day.select(F.to_date("run_ts").alias("run_date"), *FLIGHT_COLUMNS))


def test_fare_staging_round_trips(spark, root):
    d = f"{root}/odd"
    batch = loads.fare_batch(fares.flatten_offers(spark, d))
    want = batch.select(F.to_date("run_ts").alias("run_date"), *FLIGHT_PRICE.fieldNames())
    assert _rows(fares.fare_staging_csv(spark, d)) == _rows(want)


def test_destination_overview_filters(spark, root):
    d = f"{root}/sf0.01"
    full = flights.destination_overview(spark, d)
    some = full.select("country_code", "city_code").first()
    by_country = flights.destination_overview(spark, d, country=some.country_code)
    by_city = flights.destination_overview(spark, d, city=some.city_code)
    assert _rows(by_country) == _rows(full.where(F.col("country_code") == some.country_code))
    assert _rows(by_city) == _rows(full.where(F.col("city_code") == some.city_code))


def test_flight_history_distinct_replaces_the_stored_history(spark, root):
    d = f"{root}/odd"
    repaired = flights.flight_history_distinct(spark, d)
    total = sum(r.n_copies for r in repaired.collect())
    assert total == table(spark, d, "flight_info").count()
    assert _rows(repaired.drop("n_copies")) == _rows(table(spark, d, "flight_info").distinct())
    assert FLIGHT_INFO.fieldNames() == repaired.columns[:-1]


def test_jobs_find_the_tables_of_earlier_runs_in_a_named_warehouse(spark, root, tmp_path):
    d = f"{root}/odd"
    before = spark.conf.get(WAREHOUSE_CONF, None)
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path))
    try:
        loaded = _rows(rates.rate_ingest(spark, d))
        files = set(tmp_path.glob("raw/exchange_rate/*/*.parquet"))
        assert files and _rows(rates.rate_ingest(spark, d)) == loaded
        built = _rows(flights.city_coordinates(spark, d))
        assert built and _rows(flights.city_coordinates(spark, f"{root}/sf0.01")) == built
        assert {p.name for p in tmp_path.iterdir()} == {"raw", "quarantine", "analytics"}
    finally:
        if before is None:
            spark.conf.unset(WAREHOUSE_CONF)
        else:
            spark.conf.set(WAREHOUSE_CONF, before)


def test_upsert_keeps_other_rows_of_the_partitions_between_and_without_a_date(spark):
    # Made-up rates: the batch touches the first and last day and rows without a day.
    rows = [("2024-01-01", "A"), ("2024-01-02", "A"), ("2024-01-03", "A"), (None, "A")]
    stored = spark.createDataFrame(rows, "day string, name string")
    batch = spark.createDataFrame([("2024-01-01", "B"), ("2024-01-03", "B"), (None, "B")], "day string, name string")
    assert _rows(loads.touched_partitions(stored, batch, "day")) == Counter([rows[0], rows[2], rows[3]])
    assert loads.touched_partitions(stored, batch.limit(0), "day").isEmpty()


def test_city_catalog_export_keeps_empty_text_and_null_apart(spark, root):
    from tripmart.plans import catalog
    from tripmart.sources.catalog import flatten_catalog
    from tripmart.sources.csv_files import write_csv
    rows = catalog.city_catalog(flatten_catalog(table(spark, f"{root}/odd", "catalog_pages")))
    path = Warehouse.for_session(spark).scoped("export").path("city_catalog")
    write_csv(rows, path)
    lines = {r.value for r in spark.read.text(path).collect()}
    assert "city_code,city_name,country_code,country_name,currency" in lines
    unmatched = rows.where("country_name = ''").first()
    null_currency = rows.where("currency is null").first()
    assert any(x.startswith(f"{unmatched.city_code},") and x.endswith(',"",""') for x in lines)
    assert any(x.startswith(f"{null_currency.city_code},") and x.endswith(",") for x in lines)


def test_loading_a_run_that_is_still_landing_parses_each_page_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(body: str) -> str:
        read.add(1)
        return body

    # Made up for the test: two runs of three pages, each page with one flight.
    page = F.format_string('{"data":[{"flight":{"iata":"KE%d"},"departure":{"scheduled":"2024-02-15T10:00:00+00:00"}}]}', "id")
    run = F.when(F.col("id") < 3, "2024-02-14 01:00:00").otherwise("2024-02-15 01:00:00").cast("timestamp_ntz")
    pages = spark.range(6).select(F.col("id").alias("response_id"), (F.col("id") % 3 * 100).alias("offset"), F.lit(200).alias("status"),
                                  F.udf(counted)(page).alias("body"), run.alias("fetched_at"), run.alias("run_ts"))
    path = str(tmp_path / "flight_info")
    loads.seed_flight_history(spark.createDataFrame([], FLIGHT_INFO), path)
    loads.ingest_flights(pages, path, open_run=F.lit("2024-02-15 01:00:00").cast("timestamp_ntz"))
    assert sorted(r.flight_iata for r in loads.read_flight_history(spark, path).collect()) == ["KE0", "KE3"]
    assert read.value == 6


def test_flights_and_fares_load_at_the_same_time(spark, root, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def after_the_other_began(load):
        def run(*args):
            both.wait()
            return load(*args)
        return run

    for name in ("ingest_flights", "ingest_fares"):
        monkeypatch.setattr(loads, name, after_the_other_began(getattr(loads, name)))
    assert flights.flights_daily_refresh(spark, f"{root}/sf0.001").columns == list(marts.PRICED_COLUMNS)
