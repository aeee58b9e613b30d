"""Tables behind the dashboard's filters and comparisons, and candidates for the city dimension.

Every source is reduced to its distinct keys before sources meet, so that rows stored many
times neither multiply nor pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators import first_per_key
from tripmart.operators.asof import latest_before
from tripmart.plans import marts

FLIGHT = ("flight_iata", "departure_sched_time")


def country_comparison(flights: DataFrame, dim: DataFrame, fares: DataFrame, weather: DataFrame, rates: DataFrame, days: int = 30) -> DataFrame:
    """Per departure day and country: priced flights, the lowest fare, mean weather, and the exchange rate's change over ``days``.

    A day without a rate of its own, such as a weekend, takes the last one before it. Countries without weather or rates stay, with NULLs.
    """
    cities = dim.select("city_code", "country_code").distinct()
    flown = (flights.select(*FLIGHT, "arrival_city").distinct().join(cities, F.col("arrival_city") == F.col("city_code"))
             .select(*FLIGHT, "country_code").distinct())
    best = marts.cheapest_complete_fares(fares)
    priced = flown.join(best, (F.col("flight_iata") == F.col("__fi")) & (F.col("departure_sched_time") == F.col("__dt")))
    compared = priced.groupBy(F.to_date("departure_sched_time").alias("day"), "country_code").agg(
        F.count("*").alias("n_flights"), F.min("price").alias("min_price"))
    skies = (marts.weather_calendar(weather, dim).distinct().groupBy(F.col("date").alias("day"), "country_code")
             .agg(F.avg("max_temp").alias("avg_max_temp"), F.avg("rain_amount").alias("avg_rain")))
    series = marts.rate_history_series(rates, dim).groupBy("country_code", "exchange_date").agg(F.max("exchange_rate").alias("rate"))
    rows = compared.join(skies, ["day", "country_code"], "left")
    rows = latest_before(rows, series, "country_code", F.col("day"), "exchange_date", "rate", "exchange_rate")
    rows = latest_before(rows, series, "country_code", F.date_sub("day", days), "exchange_date", "rate", "rate_before")
    change = F.try_divide("exchange_rate", "rate_before") - 1
    return rows.select(F.col("day").cast("string").alias("today"), "country_code", "n_flights", "min_price", "avg_max_temp", "avg_rain",
                       "exchange_rate", "rate_before", change.alias("rate_change"))


def dashboard_scope(dim: DataFrame, flights: DataFrame, fares: DataFrame, locations: DataFrame, weather: DataFrame, rates: DataFrame) -> DataFrame:
    """For each city of the dimension, what covers it: flights, priced flights, coordinates, days of weather and of rates.

    ``complete`` marks the cities that the dashboard can offer with every figure.
    """
    cities = dim.select("country_code", "city_code").distinct()
    priced = fares.where("price is not null and cabin is not null").select(*FLIGHT, F.lit(1).alias("priced")).distinct()
    flown = (flights.select(*FLIGHT, F.col("arrival_city").alias("city_code")).distinct().join(priced, list(FLIGHT), "left")
             .groupBy("city_code").agg(F.count("*").alias("n_flights"), F.count("priced").alias("n_priced")))
    located = (marts.city_coordinates(locations, dim).where("lat is not null and lon is not null")
               .select("country_code", "city_code", F.lit(True).alias("located")).distinct())
    places = dim.select("country_code", "city_code", "weather_city").distinct()
    forecast = weather.select("weather_date", "country", "city").distinct()
    skies = (forecast.join(places, (F.col("country") == F.col("country_code")) & (F.col("city") == F.col("weather_city")))
             .select("country_code", "city_code", "weather_date").distinct().groupBy("country_code", "city_code").agg(F.count("*").alias("n_weather_days")))
    quoted = rates.select("exchange_date", "country").distinct().join(marts.country_names(dim), F.col("country") == F.col("country_kor"))
    quotes = quoted.select("country_code", "exchange_date").distinct().groupBy("country_code").agg(F.count("*").alias("n_rate_days"))
    counts = ["n_flights", "n_priced", "n_weather_days", "n_rate_days"]
    rows = (cities.join(flown, "city_code", "left").join(located, ["country_code", "city_code"], "left")
            .join(skies, ["country_code", "city_code"], "left").join(quotes, "country_code", "left").fillna(0, counts).fillna(False, ["located"]))
    complete = F.col("located") & (F.least(*counts) > 0)
    return rows.select("country_code", "city_code", "n_flights", "n_priced", "located", "n_weather_days", "n_rate_days", complete.alias("complete"))


def _plain_name(name: Column) -> Column:
    """A name in lower case without white space around it."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def dimension_candidates(catalog: DataFrame, dim: DataFrame, flights: DataFrame, locations: DataFrame) -> DataFrame:
    """Cities of the catalog and flown destinations that the dimension lacks, completed from the other sources.

    The Korean country name is the one that most dimension rows of the country hold, and the weather city the
    location with the city's name; of equals the first by its bytes. ``n_flights`` tells how many flights a row would win back.
    """
    flown = (flights.where("arrival_city is not null").select(*FLIGHT, F.col("arrival_city").alias("city_code")).distinct()
             .groupBy("city_code").agg(F.count("*").alias("n_flights")))
    codes = catalog.select("city_code").union(flown.select("city_code")).distinct().join(dim.select("city_code"), "city_code", "left_anti")
    names = dim.groupBy("country_code", "country_kor").count()
    usual = first_per_key(names, ["country_code"], [F.desc("count"), F.col("country_kor")]).select("country_code", "country_kor")
    places = (locations.groupBy(F.col("country").alias("country_code"), _plain_name(F.col("city")).alias("__name"))
              .agg(F.min("city").alias("weather_city")))
    rows = (codes.join(catalog, "city_code", "left").withColumn("__name", _plain_name(F.col("city_name")))
            .join(usual, "country_code", "left").join(places, ["country_code", "__name"], "left").join(flown, "city_code", "left"))
    return rows.select("country_code", "city_code", "country_name", "city_name", "weather_city", "country_kor", F.coalesce("n_flights", F.lit(0)).alias("n_flights"))
