"""Exchange-rate jobs: snapshot scans, conformance, loads and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import import_history, run_store, table
from tripmart.plans import loads, marts, reports, workflows
from tripmart.schemas import EXCHANGE_RATE
from tripmart.sources.rates import rate_snapshot_scan as scan_snapshots
from tripmart.sources.store import read_stored, write_and_read


def rate_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per quote of every usable rate snapshot."""
    return scan_snapshots(table(spark, data_dir, "rate_responses"))


def expand_currency_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes with their country names mapped to the dimension's names."""
    return loads.expanded_quotes(table(spark, data_dir, "rate_responses")).select(
        "response_id", "pos", "run_ts", "fetched_at", "country", "unit", "rate")


def rate_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expanded quotes as rate rows, each marked loadable or rejected with a reason."""
    marked = loads.rate_conformance(loads.expanded_quotes(table(spark, data_dir, "rate_responses")))
    return marked.drop("fetched_at")


def _seeded_rate_store(spark: SparkSession, data_dir: str, job: str):
    store = run_store(spark, job)
    import_history(store, "raw/exchange_rate", table(spark, data_dir, "exchange_rate"), loads.seed_rate_history)
    return store


def rate_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the landed snapshots into the rate history; returns the history after the load."""
    store = _seeded_rate_store(spark, data_dir, "rate_ingest")
    loads.ingest_rates(table(spark, data_dir, "rate_responses"), store.path("raw/exchange_rate"),
                       store.path("quarantine/rate_quotes"))
    return read_stored(spark, store.path("raw/exchange_rate"), EXCHANGE_RATE)


def rate_history_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate history compacted to the newest version per country and load date."""
    return marts.rate_history_latest(table(spark, data_dir, "exchange_rate"))


def rate_history_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rate series per ISO country code over the whole history."""
    return marts.rate_history_series(table(spark, data_dir, "exchange_rate"),
                                     table(spark, data_dir, "country_city_code"))


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the newest load date's rates with ISO country codes."""
    mart = marts.latest_rates(table(spark, data_dir, "exchange_rate"), table(spark, data_dir, "country_city_code"))
    return write_and_read(mart, run_store(spark, "latest_rates").path("analytics/exchange_analytics"))


def rates_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily rates workflow: upsert the landed quotes, then rebuild the rates mart."""
    store = _seeded_rate_store(spark, data_dir, "rates_daily_refresh")
    return workflows.rates_daily_refresh(spark, store, table(spark, data_dir, "rate_responses"),
                                         table(spark, data_dir, "country_city_code"))


def rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates stored in more than one version per country and load date."""
    return reports.rate_revisions(table(spark, data_dir, "exchange_rate"))
