"""The published marts: flight board, priced flights, routes, rates, weather, overview.

Each mart is a pure function of DataFrames. Dimension joins are equi-joins against the
small conformed dimension, which Spark broadcasts by its checked size. The one join
between two fact tables (board and fares) shuffles both sides on the flight key, after
the fares are reduced to one row per key with map-side partial aggregation and equal board
rows to one row with their number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import day_text, on_day, time_text
from tripmart.operators import attach_scalar, first_per_key
from tripmart.operators.joins import lookup_with_copies

ORIGIN = "ICN"

BOARD_COLUMNS = ("flight_iata", "departure_datetime", "departure_sched_time", "city_code", "country_code",
                 "arrival_country", "arrival_city", "arrival_airport", "arrival_sched_time", "today")
PRICED_COLUMNS = BOARD_COLUMNS + ("price", "cabin")

Day = str | dt.date | None


# ---------------------------------------------------------------- flights

def flight_board(flights: DataFrame, dim: DataFrame, day: Day = None) -> DataFrame:
    """Departures with destination city and country from the dimension.

    With ``day``, only flights departing on it. One row per pair of a flight row and a
    dimension row with ``city_code = arrival_city`` (exact); unmatched flights drop out
    and repeats on either side repeat. Times become HH:mm:ss text, ``today`` the
    departure date as yyyy-MM-dd.
    """
    f = flights if day is None else flights.where(on_day(F.col("departure_sched_time"), day))
    d = dim.select("city_code", "country_code", "country_kor", F.col("city_name").alias("__city_name"))
    j = f.join(d, f["arrival_city"] == d["city_code"], "inner")
    return j.select(
        "flight_iata",
        F.col("departure_sched_time").alias("departure_datetime"),
        time_text(F.col("departure_sched_time")).alias("departure_sched_time"),
        d["city_code"],
        "country_code",
        F.col("country_kor").alias("arrival_country"),
        F.col("__city_name").alias("arrival_city"),
        "arrival_airport",
        time_text(F.col("arrival_sched_time")).alias("arrival_sched_time"),
        day_text(F.col("departure_sched_time")).alias("today"),
    )


def cheapest_complete_fares(fares: DataFrame, day: Day = None) -> DataFrame:
    """One fare per (flight_iata, departure_sched_time) among fares with price and cabin.

    The lowest price wins, then the smallest cabin in byte order. ``min`` over a
    (price, cabin) struct is one partially aggregated pass, so a flight with many
    stored fares ships one row per map task.
    """
    f = fares.where(F.col("price").isNotNull() & F.col("cabin").isNotNull())
    if day is not None:
        f = f.where(on_day(F.col("departure_sched_time"), day))
    best = f.groupBy("flight_iata", "departure_sched_time").agg(F.min(F.struct("price", "cabin")).alias("__f"))
    return best.select(F.col("flight_iata").alias("__fi"), F.col("departure_sched_time").alias("__dt"),
                       F.col("__f.price").alias("price"), F.col("__f.cabin").alias("cabin"))


def _with_fares(board: DataFrame, fares: DataFrame, how: str, day: Day) -> DataFrame:
    best = cheapest_complete_fares(fares, day)
    # A flight stored many times would be a hot key of this join. The reduced fares sit behind
    # an aggregate, where adaptive skew handling cannot split the join.
    joined = lookup_with_copies(board, best, ["flight_iata", "departure_datetime"], ["__fi", "__dt"], how)
    return joined.select(*BOARD_COLUMNS, "price", "cabin")


def priced_flights(board: DataFrame, fares: DataFrame, day: Day = None) -> DataFrame:
    """Board rows with their cheapest complete fare; rows without one are dropped.

    Pass the board's ``day`` so the fare scan reads that day only.
    """
    return _with_fares(board, fares, "inner", day)


def board_fare_merge(board: DataFrame, fares: DataFrame, day: Day = None) -> DataFrame:
    """Every board row with price and cabin from its cheapest complete fare, else NULLs."""
    return _with_fares(board, fares, "left", day)


def city_coordinates(locations: DataFrame, dim: DataFrame) -> DataFrame:
    """Each dimension city code with the coordinates of its weather city.

    Inner join on (country, city) = (country_code, weather_city), exact text, NULL
    matching nothing; a weather city shared by several codes gives a row per code.
    """
    d = dim.select("country_code", "city_code", "weather_city")
    j = locations.join(d, (locations["country"] == d["country_code"]) & (locations["city"] == d["weather_city"]))
    return j.select("country_code", "city_code", "lat", "lon")


def flight_routes(board: DataFrame, coords: DataFrame, origin: str = ORIGIN) -> DataFrame:
    """Origin and destination coordinates per board row.

    Destination coordinates come from the coordinate rows with the board's city_code;
    origin coordinates are those of the single coordinate row for ``origin`` (NULL if
    none, an error if several).
    """
    c = coords.select(F.col("city_code").alias("__cc"), F.col("lat").alias("arrival_lat"),
                      F.col("lon").alias("arrival_lon"))
    j = board.join(c, board["city_code"] == c["__cc"])
    out = j.select("flight_iata", "departure_sched_time", "city_code", "country_code",
                   "arrival_lat", "arrival_lon", "today")
    return attach_scalar(out, coords, F.col("city_code") == F.lit(origin),
                         {"departure_lat": "lat", "departure_lon": "lon"})


# ---------------------------------------------------------------- rates

def rate_history_latest(rates: DataFrame) -> DataFrame:
    """One row per (exchange_date, country): the latest created_date.

    Ties go to the greater exchange_rate, then the greater currency_unit.
    """
    order = [F.col("created_date").desc_nulls_last(), F.col("exchange_rate").desc_nulls_last(),
             F.col("currency_unit").desc_nulls_last()]
    latest = first_per_key(rates, ["exchange_date", "country"], order)
    return latest.select("exchange_date", "country", "exchange_rate", "currency_unit", "created_date")


def country_names(dim: DataFrame) -> DataFrame:
    """Distinct (country_code, country_kor) pairs of the dimension."""
    return dim.select("country_code", "country_kor").distinct()


def rate_history_series(rates: DataFrame, dim: DataFrame) -> DataFrame:
    """Every load date's latest rates with ISO country codes; unmatched names drop out."""
    latest = rate_history_latest(rates)
    names = country_names(dim)
    j = latest.join(names, latest["country"] == names["country_kor"])
    return j.select("exchange_date", "country_code", "country_kor", "exchange_rate", "currency_unit")


def latest_rates(rates: DataFrame, dim: DataFrame) -> DataFrame:
    """The newest load date's rates with ISO country codes.

    The newest date is one scalar subquery over the table; a country without a row on
    that date is absent.
    """
    newest = rates.select(F.max("exchange_date")).scalar()
    latest = rate_history_latest(rates.where(F.col("exchange_date") == newest))
    names = country_names(dim)
    j = latest.join(names, latest["country"] == names["country_kor"])
    return j.select(F.col("exchange_date").alias("date"), "country_code", "country_kor",
                    "exchange_rate", "currency_unit")


# ---------------------------------------------------------------- weather

WEATHER_COLUMNS = ("weather_date", "country", "city", "weather_condition", "max_temp", "min_temp",
                   "rain_amount", "created_date")


def weather_history_latest(weather: DataFrame) -> DataFrame:
    """One row per (weather_date, country, city): the latest created_date.

    Ties go to the greater max_temp, then min_temp, rain_amount and weather_condition.
    """
    order = [F.col(c).desc_nulls_last() for c in
             ("created_date", "max_temp", "min_temp", "rain_amount", "weather_condition")]
    latest = first_per_key(weather, ["weather_date", "country", "city"], order)
    return latest.select(*WEATHER_COLUMNS)


def _weather_by_code(latest: DataFrame, dim: DataFrame) -> DataFrame:
    d = dim.select("country_code", "city_code", "weather_city")
    j = latest.join(d, (latest["country"] == d["country_code"]) & (latest["city"] == d["weather_city"]))
    return j.select(F.col("weather_date").alias("date"), "country_code", "city_code", "weather_condition",
                    "max_temp", "min_temp", "rain_amount")


def weather_calendar(weather: DataFrame, dim: DataFrame) -> DataFrame:
    """The newest forecast per city code for every date in the history."""
    return _weather_by_code(weather_history_latest(weather), dim)


def weather_today(weather: DataFrame, dim: DataFrame, day: Day) -> DataFrame:
    """The newest forecast per city code for one date.

    The date filter is applied before the reduction: the date is part of the key, so
    this is exact and lets the scan skip other dates.
    """
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    one_day = weather.where(F.col("weather_date") == F.lit(d))
    return _weather_by_code(weather_history_latest(one_day), dim)


# ---------------------------------------------------------------- dashboard

def destination_overview(priced: DataFrame, weather_day: DataFrame, rates: DataFrame, coords: DataFrame,
                         country: str | None = None, city: str | None = None) -> DataFrame:
    """Each priced flight with its destination's weather, rate and coordinates.

    Left joins: several matches fan out, no match gives NULLs. ``country`` and ``city``
    optionally keep one country code or city code.
    """
    w = weather_day.select(F.col("city_code").alias("__wc"), "weather_condition", "max_temp", "min_temp",
                           "rain_amount")
    r = rates.select(F.col("country_code").alias("__rc"), "exchange_rate", "currency_unit")
    c = coords.select(F.col("city_code").alias("__cc"), F.col("lat").alias("arrival_lat"),
                      F.col("lon").alias("arrival_lon"))
    if country is not None:
        priced = priced.where(F.col("country_code") == F.lit(country))
    if city is not None:
        priced = priced.where(F.col("city_code") == F.lit(city))
    out = (priced.join(w, priced["city_code"] == w["__wc"], "left")
           .join(r, priced["country_code"] == r["__rc"], "left")
           .join(c, priced["city_code"] == c["__cc"], "left"))
    return out.select(*PRICED_COLUMNS, "weather_condition", "max_temp", "min_temp", "rain_amount",
                      "exchange_rate", "currency_unit", "arrival_lat", "arrival_lon")
