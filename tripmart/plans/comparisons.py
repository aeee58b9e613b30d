"""Comparisons with the past: fares with earlier fares to the same city, forecasts with what came."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import first_per_key
from tripmart.plans.loads import WEATHER_COLUMNS, WEATHER_KEY, weather_version_order


def fare_deals(priced: DataFrame, days: int = 28) -> DataFrame:
    """Each distinct priced flight with the usual fare to its city: the median in its cabin over the ``days`` days before.

    ``ratio`` is below 1 for a bargain. Without earlier flights the count is 0 and the fare NULL; a usual fare of 0 has no ratio.

    Fares are counted by day and price first. Each count is then handed to the days it matters for,
    so a busy city sends one row per price and day, however many flights it has.
    """
    flights = priced.select("today", "city_code", "flight_iata", "departure_datetime", "price", "cabin").distinct()
    counts = flights.groupBy("today", "city_code", "cabin", "price").agg(F.count("*").alias("n"))
    later = F.explode(F.transform(F.sequence(F.lit(1), F.lit(days)), lambda d: F.date_add(F.to_date("today"), d).cast("string")))
    usual = (counts.select("city_code", "cabin", "price", "n", later.alias("today")).groupBy("today", "city_code", "cabin")
             .agg(F.sum("n").alias("n_usual"), F.percentile(F.col("price").cast("double"), 0.5, F.col("n")).alias("usual_price")))
    return (flights.join(usual, ["today", "city_code", "cabin"], "left")
            .select("today", "city_code", "flight_iata", "departure_datetime", "price", "cabin", F.coalesce("n_usual", F.lit(0)).alias("n_usual"),
                    "usual_price", F.try_divide(F.col("price").cast("double"), "usual_price").alias("ratio")))


def forecast_reliability(versions: DataFrame) -> DataFrame:
    """How well forecasts made some days ahead agree with the one made on the day itself or later, per country.

    ``versions`` holds all forecasts, stored and loaded, with their load metadata. The newest version of
    a day's forecast is taken for what came, if it was made on that day or later. Repeated forecasts count once.
    """
    key = list(WEATHER_KEY)
    made = F.to_date("created_date")
    came = (first_per_key(versions, key, weather_version_order()).where(made >= F.col("weather_date"))
            .select(*key, F.struct("max_temp", "min_temp", "weather_condition", "rain_amount").alias("came")))
    ahead = F.date_diff("weather_date", made)
    judged = versions.where(ahead > 0).select(*WEATHER_COLUMNS).distinct().join(came, key)
    return judged.groupBy("country", ahead.alias("days_ahead")).agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs(F.col("max_temp") - F.col("came.max_temp"))).alias("max_temp_error"),
        F.avg(F.abs(F.col("min_temp") - F.col("came.min_temp"))).alias("min_temp_error"),
        F.avg((F.col("weather_condition") == F.col("came.weather_condition")).cast("int")).alias("condition_agreement"),
        F.avg(((F.col("rain_amount") > 0) == (F.col("came.rain_amount") > 0)).cast("int")).alias("rain_agreement"))
