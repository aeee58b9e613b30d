"""Weather jobs: forecast requests, flattening, conformance, loads and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import business_day, import_history, run_store, table
from tripmart.plans import comparisons, loads, marts, reports, workflows
from tripmart.schemas import WEATHER
from tripmart.sources import forecasts
from tripmart.sources.store import read_stored


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One forecast request per stored location."""
    return forecasts.weather_requests(table(spark, data_dir, "lat_lon_info"))


def flatten_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location and forecast day of every usable forecast."""
    return forecasts.flatten_forecast(table(spark, data_dir, "forecast_responses"))


def weather_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flattened forecast row marked ok or with the rules it breaks."""
    marked = loads.weather_conformance(forecasts.flatten_forecast(table(spark, data_dir, "forecast_responses")))
    return marked.select("response_id", "pos", "ok", "violations")


def _seeded_weather_store(spark: SparkSession, data_dir: str, job: str):
    store = run_store(spark, job)
    import_history(store, "raw/weather", table(spark, data_dir, "weather"), loads.seed_weather_history)
    return store


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the landed forecasts into the weather history; returns the history after the load."""
    store = _seeded_weather_store(spark, data_dir, "weather_ingest")
    loads.ingest_weather(table(spark, data_dir, "forecast_responses"), store.path("raw/weather"),
                         store.path("quarantine/forecasts"))
    return read_stored(spark, store.path("raw/weather"), WEATHER)


def weather_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather history compacted to the newest forecast per city and date."""
    return marts.weather_history_latest(table(spark, data_dir, "weather"))


def weather_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest forecast per city code for every date in the history."""
    return marts.weather_calendar(table(spark, data_dir, "weather"), table(spark, data_dir, "country_city_code"))


def weather_today(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Publishes the day's newest forecast per city code, replacing that day of the mart."""
    as_of = business_day(spark, as_of)
    today = marts.weather_today(table(spark, data_dir, "weather"), table(spark, data_dir, "country_city_code"),
                                as_of)
    return workflows.publish_weather_day(today, run_store(spark, "weather_today"), as_of)


def weather_daily_refresh(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The daily weather workflow: upsert the landed forecasts, then rebuild the day's mart."""
    as_of = business_day(spark, as_of)
    store = _seeded_weather_store(spark, data_dir, "weather_daily_refresh")
    return workflows.weather_daily_refresh(spark, store, table(spark, data_dir, "forecast_responses"),
                                           table(spark, data_dir, "country_city_code"), as_of)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts stored in more than one version, and how far their versions lie apart."""
    return reports.forecast_revisions(table(spark, data_dir, "weather"))


def forecast_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far off forecasts were, by country and the number of days ahead that they were made."""
    return comparisons.forecast_reliability(loads.weather_versions(table(spark, data_dir, "forecast_responses"), table(spark, data_dir, "weather")))
