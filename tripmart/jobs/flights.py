"""Flight feed, flight history and flight marts jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import business_day, import_history, run_store, table
from tripmart.plans import comparisons, loads, marts, reports, workflows
from tripmart.sources import flights as feed
from tripmart.sources.store import write_and_read


def page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and offset: the attempt the walk uses, its size, and where the walk ends."""
    return feed.page_walk(table(spark, data_dir, "flight_pages"))


def flatten_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flight row per listed departure of the pages each run's walk uses."""
    return feed.flatten_flights(table(spark, data_dir, "flight_pages"))


def extract_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` flights of each run's extract in arrival order."""
    return feed.extract_preview(feed.flatten_flights(table(spark, data_dir, "flight_pages")), n)


def fare_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare searches each run makes: one per destination flown on its anchor date."""
    return feed.fare_requests(feed.flatten_flights(table(spark, data_dir, "flight_pages")))


def flight_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight rows a load would append to the history."""
    flights = feed.flatten_flights(table(spark, data_dir, "flight_pages"))
    return loads.flight_delta(flights, table(spark, data_dir, "flight_info"))


def _seeded_flight_store(spark: SparkSession, data_dir: str, job: str):
    store = run_store(spark, job)
    import_history(store, "raw/flight_info", table(spark, data_dir, "flight_info"), loads.seed_flight_history)
    return store


def flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed feed pages into the flight history; returns the history after the load."""
    store = _seeded_flight_store(spark, data_dir, "flight_ingest")
    loads.ingest_flights(table(spark, data_dir, "flight_pages"), store.path("raw/flight_info"),
                         store.path("quarantine/flight_pages"))
    return loads.read_flight_history(spark, store.path("raw/flight_info"))


def flight_history_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repairs the flight history to its distinct rows, counting the copies of each.

    The repaired rows replace the stored history; the returned rows carry n_copies.
    """
    store = run_store(spark, "flight_history_distinct")
    history = table(spark, data_dir, "flight_info")
    repaired = write_and_read(reports.flight_history_distinct(history), store.path("repair/flight_info"))
    loads.replace_flight_history(repaired.drop("n_copies"), store.path("raw/flight_info"))
    return repaired


def flight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight keys whose stored rows disagree with each other."""
    return reports.flight_changes(table(spark, data_dir, "flight_info"))


def flight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every flight history column."""
    return reports.flight_profile(table(spark, data_dir, "flight_info"))


def flight_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight history profile with approximate distinct counts."""
    return reports.flight_profile(table(spark, data_dir, "flight_info"), approx=True)


def unknown_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination codes in the flight history that the dimension lacks."""
    return reports.unknown_destinations(table(spark, data_dir, "flight_info"),
                                        table(spark, data_dir, "country_city_code"))


def flight_board(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Publishes the day's flight board, replacing the stored board."""
    as_of = business_day(spark, as_of)
    board = marts.flight_board(table(spark, data_dir, "flight_info"), table(spark, data_dir, "country_city_code"),
                               as_of)
    return write_and_read(board, run_store(spark, "flight_board").path("analytics/flight_board"))


def flight_board_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the board for every departure date, partitioned by date."""
    board = marts.flight_board(table(spark, data_dir, "flight_info"), table(spark, data_dir, "country_city_code"))
    path = run_store(spark, "flight_board_history").path("analytics/flight_board_history")
    return write_and_read(board, path, ["today"]).select(*marts.BOARD_COLUMNS)


def destination_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flight counts per destination country and city."""
    board = marts.flight_board(table(spark, data_dir, "flight_info"), table(spark, data_dir, "country_city_code"))
    return reports.destination_flight_counts(board)


def city_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the city coordinates mart if absent and returns the stored rows."""
    path = run_store(spark, "city_coordinates").path("analytics/lat_lon_info")
    return workflows.publish_city_coordinates(table(spark, data_dir, "lat_lon_info"),
                                              table(spark, data_dir, "country_city_code"), path)


def city_coordinates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the city coordinates mart from the current dimension and locations."""
    path = run_store(spark, "city_coordinates_refresh").path("analytics/lat_lon_info")
    return workflows.publish_city_coordinates(table(spark, data_dir, "lat_lon_info"),
                                              table(spark, data_dir, "country_city_code"), path, refresh=True)


def flight_routes(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Publishes origin and destination coordinates for the day's board."""
    as_of = business_day(spark, as_of)
    dim = table(spark, data_dir, "country_city_code")
    board = marts.flight_board(table(spark, data_dir, "flight_info"), dim, as_of)
    coords = marts.city_coordinates(table(spark, data_dir, "lat_lon_info"), dim)
    return write_and_read(marts.flight_routes(board, coords),
                          run_store(spark, "flight_routes").path("analytics/flight_lat_lon"))


def _board_and_fares(spark: SparkSession, data_dir: str, as_of: str | None):
    board = marts.flight_board(table(spark, data_dir, "flight_info"), table(spark, data_dir, "country_city_code"),
                               as_of)
    return board, table(spark, data_dir, "flight_price")


def priced_flights(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Publishes the day's priced flights, the flagship mart."""
    as_of = business_day(spark, as_of)
    board, fares = _board_and_fares(spark, data_dir, as_of)
    return write_and_read(marts.priced_flights(board, fares, as_of),
                          run_store(spark, "priced_flights").path("analytics/flight_info"))


def priced_flights_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes priced flights for every departure date, partitioned by date."""
    board, fares = _board_and_fares(spark, data_dir, None)
    path = run_store(spark, "priced_flights_history").path("analytics/priced_flights_history")
    return write_and_read(marts.priced_flights(board, fares), path, ["today"]).select(*marts.PRICED_COLUMNS)


def board_fare_merge(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The day's board with price and cabin filled in where a fare matches."""
    as_of = business_day(spark, as_of)
    board, fares = _board_and_fares(spark, data_dir, as_of)
    return marts.board_fare_merge(board, fares, as_of)


def cheapest_fare_by_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest known fare per destination city and departure date."""
    board, fares = _board_and_fares(spark, data_dir, None)
    return reports.cheapest_fare_by_destination(marts.priced_flights(board, fares))


def fare_deals(spark: SparkSession, data_dir: str, days: int = 28) -> DataFrame:
    """Every priced flight beside the usual fare to its city over the ``days`` days before."""
    board, fares = _board_and_fares(spark, data_dir, None)
    return comparisons.fare_deals(marts.priced_flights(board, fares), days)


def flights_daily_refresh(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The daily flights workflow over the data folder's landed responses and histories."""
    as_of = business_day(spark, as_of)
    store = _seeded_flight_store(spark, data_dir, "flights_daily_refresh")
    import_history(store, "raw/flight_price", table(spark, data_dir, "flight_price"), loads.seed_fare_history)
    return workflows.flights_daily_refresh(
        spark, store, table(spark, data_dir, "flight_pages"), table(spark, data_dir, "offer_responses"),
        table(spark, data_dir, "country_city_code"), table(spark, data_dir, "lat_lon_info"), as_of)


def destination_overview(spark: SparkSession, data_dir: str, as_of: str | None = None,
                         country: str | None = None, city: str | None = None) -> DataFrame:
    """Each priced flight of the day with its destination's weather, rate and coordinates."""
    as_of = business_day(spark, as_of)
    dim = table(spark, data_dir, "country_city_code")
    board, fares = _board_and_fares(spark, data_dir, as_of)
    return marts.destination_overview(
        marts.priced_flights(board, fares, as_of),
        marts.weather_today(table(spark, data_dir, "weather"), dim, as_of),
        marts.latest_rates(table(spark, data_dir, "exchange_rate"), dim),
        marts.city_coordinates(table(spark, data_dir, "lat_lon_info"), dim),
        country, city)
