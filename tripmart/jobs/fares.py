"""Fare search, fare history and fare staging jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import import_history, run_store, table
from tripmart.plans import loads, reports, staging
from tripmart.sources import flights as feed
from tripmart.sources.offers import flatten_offers as flatten_offer_responses


def flatten_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per offer of each fare search's chosen response."""
    return flatten_offer_responses(table(spark, data_dir, "offer_responses"))


def fare_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare rows a load would insert into the fare history."""
    offers = flatten_offer_responses(table(spark, data_dir, "offer_responses"))
    return loads.fare_delta(offers, table(spark, data_dir, "flight_price"))


def fare_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the landed fare searches into the fare history; returns the history after the load."""
    store = run_store(spark, "fare_ingest")
    import_history(store, "raw/flight_price", table(spark, data_dir, "flight_price"), loads.seed_fare_history)
    loads.ingest_fares(table(spark, data_dir, "offer_responses"), store.path("raw/flight_price"),
                       store.path("quarantine/offer_responses"))
    return loads.read_fare_history(spark, store.path("raw/flight_price"))


def fare_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare history reduced to the cheapest known fare per flight, departure and cabin."""
    return reports.fare_per_key(table(spark, data_dir, "flight_price"))


def fare_request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's fare searches checked against the responses that landed."""
    return reports.fare_request_coverage(table(spark, data_dir, "flight_pages"),
                                         table(spark, data_dir, "offer_responses"))


def flight_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages each day's extracted flights as CSV and returns the staged rows read back."""
    path = run_store(spark, "flight_staging_csv").path("staging/flight_info")
    staging.stage_flights(feed.flatten_flights(table(spark, data_dir, "flight_pages")), path)
    return staging.read_staged_flights(spark, path)


def fare_staging_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages each day's deduplicated fare batch as CSV and returns the staged rows read back."""
    path = run_store(spark, "fare_staging_csv").path("staging/flight_price")
    batch = loads.fare_batch(flatten_offer_responses(table(spark, data_dir, "offer_responses")))
    staging.stage_fares(batch, path)
    return staging.read_staged_fares(spark, path)



def fare_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare keys stored with more than one price."""
    return reports.fare_conflicts(table(spark, data_dir, "flight_price"))


def fare_search_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest offered fare of every run's search per destination and departure date."""
    return reports.fare_search_trend(flatten_offer_responses(table(spark, data_dir, "offer_responses")))
