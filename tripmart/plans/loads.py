"""Loads into the raw history tables.

Flights and fares are insert-only: a batch adds the first row of every key the history
lacks, and a stored row is never updated. Rates and weather are upserts: stored and new
rows are reduced to the newest version per key, and only the date partitions the batch
touches are rewritten. Both kinds are safe to rerun: loading the same responses twice
leaves every table as one load did.

Every load parses its responses once, writes its batch before touching the history, and
reads only the history partitions the batch can match: the flight and fare histories
are stored partitioned by departure day (derived from the key), rates by exchange date
and weather by forecast date. A load's cost therefore follows its batch, not the
history it is added to.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators import Rule, expand_aliases, first_per_key, insert_absent, null_columns, violations
from tripmart.schemas import EXCHANGE_RATE, FLIGHT_INFO, FLIGHT_PRICE, LOAD_META, WEATHER
from tripmart.sources.flights import flatten_walk, parse_pages, settled_pages, walk_parsed_pages
from tripmart.sources.forecasts import flatten_parsed_forecasts, parse_forecasts, set_aside_forecasts
from tripmart.sources.offers import flatten_parsed_offers, parse_offers, set_aside_offers
from tripmart.sources.rates import CURRENCY_ALIASES, rate_snapshot_scan
from tripmart.sources.store import (
    append_missing,
    append_table,
    drop_materialized,
    materialize,
    overwrite_partitions,
    read_stored,
    replace_table,
    seed_table,
)

FLIGHT_KEY = ("flight_iata", "departure_sched_time")
FARE_KEY = ("flight_iata", "departure_sched_time", "cabin")
RATE_KEY = ("exchange_date", "country")
WEATHER_KEY = ("weather_date", "country", "city")

FLIGHT_INFO_COLUMNS = tuple(FLIGHT_INFO.fieldNames())
FLIGHT_PRICE_COLUMNS = tuple(FLIGHT_PRICE.fieldNames())
EXCHANGE_RATE_COLUMNS = tuple(EXCHANGE_RATE.fieldNames())
WEATHER_COLUMNS = tuple(WEATHER.fieldNames())

# Stored upsert tables carry load metadata beside the public columns.
EXCHANGE_RATE_STORED = T.StructType(EXCHANGE_RATE.fields + LOAD_META.fields)
WEATHER_STORED = T.StructType(WEATHER.fields + LOAD_META.fields)

# The stored flight and fare histories are partitioned by the day of departure, a
# column derived from the key, so a load can read exactly the days its batch touches.
DEPARTURE_DAY = "departure_day"
FLIGHT_INFO_STORED = T.StructType(FLIGHT_INFO.fields + [T.StructField(DEPARTURE_DAY, T.DateType())])
FLIGHT_PRICE_STORED = T.StructType(FLIGHT_PRICE.fields + [T.StructField(DEPARTURE_DAY, T.DateType())])
RATE_PARTITION = "exchange_date"
WEATHER_PARTITION = "weather_date"


def with_departure_day(df: DataFrame) -> DataFrame:
    """Adds the stored histories' partition column: the calendar day of departure_sched_time."""
    return df.withColumn(DEPARTURE_DAY, F.to_date(F.col("departure_sched_time")))


def seed_flight_history(history: DataFrame, path: str) -> None:
    """Stores an existing flight history, partitioned by departure day."""
    seed_table(with_departure_day(history.select(*FLIGHT_INFO_COLUMNS)), path, [DEPARTURE_DAY])


def seed_fare_history(history: DataFrame, path: str) -> None:
    """Stores an existing fare history, partitioned by departure day."""
    seed_table(with_departure_day(history.select(*FLIGHT_PRICE_COLUMNS)), path, [DEPARTURE_DAY])


def _on_departure_day(stored: DataFrame, day) -> DataFrame:
    if day is None:
        return stored
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    return stored.where(F.col(DEPARTURE_DAY) == F.lit(d))


def read_flight_history(spark: SparkSession, path: str, day=None) -> DataFrame:
    """The stored flight history with flight_info's columns; with ``day``, only that
    departure day's partition is read."""
    stored = _on_departure_day(read_stored(spark, path, FLIGHT_INFO_STORED), day)
    return stored.select(*FLIGHT_INFO_COLUMNS)


def read_fare_history(spark: SparkSession, path: str, day=None) -> DataFrame:
    """The stored fare history with flight_price's columns; with ``day``, only that
    departure day's partition is read."""
    stored = _on_departure_day(read_stored(spark, path, FLIGHT_PRICE_STORED), day)
    return stored.select(*FLIGHT_PRICE_COLUMNS)


def replace_flight_history(rows: DataFrame, path: str) -> None:
    """Replaces the stored flight history in full (safely, through a staging folder)."""
    replace_table(with_departure_day(rows.select(*FLIGHT_INFO_COLUMNS)), path, [DEPARTURE_DAY])


def history_near_batch(spark: SparkSession, path: str, stored_schema: T.StructType, batch: DataFrame) -> DataFrame:
    """The stored rows whose departure day is one of the batch's, read by partition pruning.

    Exact for matching on departure_sched_time: equal departures fall on the same day,
    and a NULL departure lives in the NULL partition.
    """
    days = batch.select(F.to_date(F.col("departure_sched_time")).alias(DEPARTURE_DAY))
    return touched_partitions(read_stored(spark, path, stored_schema), days, DEPARTURE_DAY)


def touched_partitions(stored: DataFrame, batch: DataFrame, partition: str) -> DataFrame:
    """The stored rows in partitions that ``batch`` touches; NULL is a partition like any other.

    The batch's least and greatest value become a static partition filter, so that only
    this range is read. A semi join then leaves out the values between that the batch lacks.
    """
    values = batch.select(F.col(partition).alias("__touched"))
    low, high = values.agg(F.min("__touched"), F.max("__touched")).first()
    in_range = F.col(partition).isNull() | F.col(partition).between(F.lit(low), F.lit(high))
    return stored.where(in_range).join(values.distinct(), F.col(partition).eqNullSafe(F.col("__touched")), "left_semi")


# ---------------------------------------------------------------- flights

def flight_batch(flights: DataFrame) -> DataFrame:
    """The first flight row per key in arrival order (run_ts, offset, pos)."""
    return first_per_key(flights, list(FLIGHT_KEY), [F.col("run_ts"), F.col("offset"), F.col("pos")])


def flight_delta(flights: DataFrame, history: DataFrame) -> DataFrame:
    """Rows a load appends: first batch row of each key the history lacks.

    Columns: the flight_info columns plus run_ts, offset and pos of the chosen row.
    """
    new = insert_absent(flight_batch(flights), history, FLIGHT_KEY, null_safe=True)
    return new.select(*FLIGHT_INFO_COLUMNS, "run_ts", "offset", "pos")


def ingest_flights(pages: DataFrame, history_path: str, failed_path: str | None = None,
                   open_run: F.Column | None = None) -> None:
    """Walks the landed pages and appends unseen flights to the history at ``history_path``.

    Offsets that never succeeded are appended to ``failed_path`` when given. Of a run that is
    still landing (``open_run``), pages after its first gap are left for a later load.
    """
    spark = pages.sparkSession
    # The walk reads the pages several times; keeping them for this load parses each once.
    parsed = parse_pages(pages).persist(StorageLevel.MEMORY_AND_DISK)
    walked = walk_parsed_pages(parsed)
    if open_run is not None:
        walked = settled_pages(walked, open_run)
    if failed_path is not None:
        append_missing(walked.where(F.col("state") == "failed").drop("data"), failed_path)
    batch, batch_path = materialize(flight_batch(flatten_walk(walked)), history_path)
    parsed.unpersist()
    history = history_near_batch(spark, history_path, FLIGHT_INFO_STORED, batch)
    delta = insert_absent(batch, history, FLIGHT_KEY, null_safe=True).select(*FLIGHT_INFO_COLUMNS)
    append_table(with_departure_day(delta), history_path, [DEPARTURE_DAY])
    drop_materialized(spark, batch_path)


# ---------------------------------------------------------------- fares

def fare_batch(offers: DataFrame) -> DataFrame:
    """The first offer per NULL-safe (flight, departure, cabin) in (run_ts, destination, pos) order."""
    rows = offers.withColumn("created_date", F.col("departure_date"))
    order = [F.col("run_ts"), F.col("destination"), F.col("departure_date"), F.col("pos")]
    return first_per_key(rows, list(FARE_KEY), order)


def fare_delta(offers: DataFrame, history: DataFrame) -> DataFrame:
    """Rows a load inserts: first batch offer of each key the fare history lacks."""
    return insert_absent(fare_batch(offers), history, FARE_KEY, null_safe=True).select(*FLIGHT_PRICE_COLUMNS)


def ingest_fares(responses: DataFrame, history_path: str, failed_path: str | None = None) -> None:
    """Flattens landed fare searches and inserts fares whose key is not stored yet.

    Responses the load does not use (failed, malformed or without offers) are appended to
    ``failed_path`` with a reason when given.
    """
    spark = responses.sparkSession
    parsed = parse_offers(responses)
    if failed_path is not None:
        # Two outputs read the parsed responses; keeping them for this load parses once.
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        append_missing(set_aside_offers(parsed), failed_path)
    batch, batch_path = materialize(fare_batch(flatten_parsed_offers(parsed)), history_path)
    parsed.unpersist()
    history = history_near_batch(spark, history_path, FLIGHT_PRICE_STORED, batch)
    delta = insert_absent(batch, history, FARE_KEY, null_safe=True).select(*FLIGHT_PRICE_COLUMNS)
    append_table(with_departure_day(delta), history_path, [DEPARTURE_DAY])
    drop_materialized(spark, batch_path)


# ---------------------------------------------------------------- upserts

def _is_new() -> F.Column:
    return F.col("fetched_at").isNotNull()


def rate_version_order() -> list[F.Column]:
    """Newest version first: created_date, then loaded rows over older stored ones,
    then later fetched_at and pos; among stored rows greater rate, then greater unit."""
    return [F.col("created_date").desc_nulls_last(), _is_new().desc(), F.col("fetched_at").desc_nulls_last(),
            F.col("pos").desc_nulls_last(), F.col("response_id").desc_nulls_last(),
            F.col("exchange_rate").desc_nulls_last(), F.col("currency_unit").desc_nulls_last()]


def weather_version_order() -> list[F.Column]:
    """Newest version first: created_date, then loaded rows, later fetched_at and pos;
    among stored rows greater max_temp, min_temp, rain_amount, weather_condition."""
    return [F.col("created_date").desc_nulls_last(), _is_new().desc(), F.col("fetched_at").desc_nulls_last(),
            F.col("pos").desc_nulls_last(), F.col("response_id").desc_nulls_last(),
            F.col("max_temp").desc_nulls_last(), F.col("min_temp").desc_nulls_last(),
            F.col("rain_amount").desc_nulls_last(), F.col("weather_condition").desc_nulls_last()]


def _with_empty_meta(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in LOAD_META.fields])


def seed_rate_history(history: DataFrame, path: str) -> None:
    """Stores an existing rate history as an upsert table: one row per key, its newest version."""
    rows = first_per_key(_with_empty_meta(history), list(RATE_KEY), rate_version_order())
    seed_table(rows.select(*EXCHANGE_RATE_STORED.fieldNames()), path, [RATE_PARTITION])


def seed_weather_history(history: DataFrame, path: str) -> None:
    """Stores an existing weather history as an upsert table: one row per key, its newest version."""
    rows = first_per_key(_with_empty_meta(history), list(WEATHER_KEY), weather_version_order())
    seed_table(rows.select(*WEATHER_STORED.fieldNames()), path, [WEATHER_PARTITION])


def upsert_latest(new_rows: DataFrame, path: str, stored_schema: T.StructType, keys: tuple[str, ...],
                  order: list[F.Column], partition: str) -> None:
    """Folds ``new_rows`` into the table at ``path``, keeping the newest version per key.

    The batch is written first; then only the partitions it touches are read (by
    partition pruning) and rewritten, and every other partition stays as it is.
    """
    spark = new_rows.sparkSession
    new_rows, batch_path = materialize(new_rows.select(*stored_schema.fieldNames()), path)
    stored = touched_partitions(read_stored(spark, path, stored_schema), new_rows, partition)
    merged = first_per_key(stored.unionByName(new_rows), list(keys), order)
    overwrite_partitions(merged.select(*stored_schema.fieldNames()), path, [partition])
    drop_materialized(spark, batch_path)


# ---------------------------------------------------------------- rates

def expanded_quotes(responses: DataFrame) -> DataFrame:
    """Snapshot quotes with quote names mapped to the dimension's country names."""
    quotes = rate_snapshot_scan(responses).drop("cur_nm")
    return expand_aliases(quotes, "country", CURRENCY_ALIASES, unit_col="unit")


RATE_CONTRACT = ("country", "exchange_rate", "currency_unit")


def rate_conformance(expanded: DataFrame) -> DataFrame:
    """Each expanded quote as a rate row, marked ok or with the names of its NULL columns.

    exchange_date is the calendar date of run_ts (UTC), created_date is run_ts.
    """
    rows = expanded.select(
        "response_id", "pos", F.to_date("run_ts").alias("exchange_date"), "country",
        F.col("rate").alias("exchange_rate"), F.col("unit").alias("currency_unit"),
        F.col("run_ts").alias("created_date"), "fetched_at")
    reason = null_columns(RATE_CONTRACT)
    return rows.select("*", reason.isNull().alias("ok"), reason.alias("reason"))


def new_rate_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows with load metadata, rejected quotes with a reason)."""
    return _rate_rows(rate_conformance(expanded_quotes(responses)))


def _rate_rows(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = marked.where("ok").select(*EXCHANGE_RATE_COLUMNS, "fetched_at", "response_id", "pos")
    return good, marked.where(~F.col("ok"))


def rate_versions(responses: DataFrame, history: DataFrame) -> DataFrame:
    """All versions of all rates, with load metadata: those of ``history`` and the loadable ones that landed."""
    return _with_empty_meta(history).unionByName(new_rate_rows(responses)[0])


def ingest_rates(responses: DataFrame, history_path: str, rejects_path: str | None = None) -> None:
    """Upserts one rate per (exchange_date, country) from the landed snapshots.

    Rejected quotes go to ``rejects_path`` with a reason when given.
    """
    marked = rate_conformance(expanded_quotes(responses))
    if rejects_path is not None:
        # Two outputs read the marked quotes; keeping them for this load parses once.
        marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
    good, rejected = _rate_rows(marked)
    if rejects_path is not None:
        append_missing(rejected, rejects_path)
    upsert_latest(good, history_path, EXCHANGE_RATE_STORED, RATE_KEY, rate_version_order(), RATE_PARTITION)
    marked.unpersist()


# ---------------------------------------------------------------- weather

WEATHER_CONTRACT = (
    Rule("weather_date"), Rule("country", 2), Rule("city", 32), Rule("weather_condition", 32),
    Rule("max_temp"), Rule("min_temp"), Rule("rain_amount"),
)


def weather_conformance(flat: DataFrame) -> DataFrame:
    """Flattened forecast rows with ``ok`` and their ``violations`` array.

    A day whose weather names no condition is stored like one without weather, with ''.
    """
    named = flat.withColumn("weather_condition", F.coalesce("weather_condition", F.lit("")))
    marked = named.withColumn("violations", violations(WEATHER_CONTRACT))
    return marked.withColumn("ok", F.size("violations") == 0)


def new_weather_rows(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows with created_date = run_ts and load metadata, rejected rows)."""
    return _weather_rows(parse_forecasts(responses))


def _weather_rows(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    marked = weather_conformance(flatten_parsed_forecasts(parsed))
    good = marked.where("ok").withColumn("created_date", F.col("run_ts"))
    good = good.select(*WEATHER_COLUMNS, "fetched_at", "response_id", "pos")
    return good, marked.where(~F.col("ok"))


def weather_versions(responses: DataFrame, history: DataFrame) -> DataFrame:
    """All versions of all forecasts, with load metadata: those of ``history`` and the loadable ones that landed."""
    return _with_empty_meta(history).unionByName(new_weather_rows(responses)[0])


def ingest_weather(responses: DataFrame, history_path: str, rejects_path: str | None = None) -> None:
    """Upserts the newest forecast per (weather_date, country, city) from landed forecasts.

    Rejected rows and unusable responses (with a reason) go to ``rejects_path`` when given.
    """
    parsed = parse_forecasts(responses)
    if rejects_path is not None:
        # Three outputs read the parsed responses; keeping them for this load parses once.
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    good, rejected = _weather_rows(parsed)
    if rejects_path is not None:
        append_missing(rejected, f"{rejects_path}/rows")
        append_missing(set_aside_forecasts(parsed), f"{rejects_path}/responses")
    upsert_latest(good, history_path, WEATHER_STORED, WEATHER_KEY, weather_version_order(), WEATHER_PARTITION)
    parsed.unpersist()
